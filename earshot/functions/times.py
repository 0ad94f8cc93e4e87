"""Date and time functions. All use UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    struct,
    substring,
    to_csv,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from earshot.functions.columns import ColumnOrName, as_column
from earshot.functions.text import is_full_match

HOUR = 3600
DAY = 24 * HOUR

ISO_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)?"

# Options for Spark's JSON and CSV writers, whose default format drops microseconds.
ISO_OUTPUT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def to_utc(dt: date | datetime) -> datetime:
    """Convert to a UTC datetime. Dates become midnight UTC, and naive datetimes are assumed to be UTC."""
    if not isinstance(dt, datetime):
        return datetime.combine(dt, time(), UTC)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def truncate_to_hour(dt: datetime) -> datetime:
    """Truncate a datetime to the start of its UTC hour."""
    return to_utc(dt).replace(minute=0, second=0, microsecond=0)


def timestamp_literal(dt: date | datetime) -> Column:
    """Create a timestamp literal, normalized with :func:`to_utc`."""
    return lit(to_utc(dt))


def parse_iso(text: ColumnOrName) -> Column:
    """Parse a full ISO 8601 timestamp, defaulting to UTC. Any other input, even a bare date or year, returns null."""
    text = as_column(text)
    has_offset = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    with_offset = when(has_offset, text).otherwise(concat(text, lit("Z")))
    return when(is_full_match(text, ISO_TIME), with_offset.try_cast("timestamp"))


def iso_to_epoch(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp into fractional epoch seconds, or null if it is invalid."""
    return unix_micros(parse_iso(text)) / 1e6


def format_iso(timestamp: ColumnOrName) -> Column:
    """Write a time as the networks' search APIs take it: ``2025-03-23T22:00:00.000000Z``."""
    timestamp = as_column(timestamp)
    return when(timestamp.isNotNull(), to_csv(struct(timestamp), ISO_OUTPUT))


def period_start(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the start, in epoch seconds, of the tumbling window of the given length that contains the timestamp."""
    epoch = unix_seconds(timestamp)
    return epoch - pmod(epoch, lit(seconds))


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return trunc(utc_date(timestamp), "week")
