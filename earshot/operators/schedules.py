"""Compute each product's scheduled run times and assign archived pages to runs.

Each schedule uses tumbling lookback windows, so it processes every page exactly once. Windows are aligned to a Sunday
at midnight UTC; a monthly run therefore occurs every 720 hours rather than on the first of the month.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    substring_index,
    timestamp_seconds,
    unix_seconds,
    when,
)

from earshot.functions.times import DAY, HOUR, timestamp_literal
from earshot.operators.joins import broadcast_if_small
from earshot.schemas import PRODUCT_KEY

# Lookback window for each schedule, in hours.
LOOKBACK_HOURS = {"@hourly": 1, "@daily": 24, "@weekly": 168, "@monthly": 720}

_FIRST_SUNDAY_EPOCH_SECONDS = 3 * DAY


def validate_schedule(schedule: str) -> None:
    """Raise ``ValueError`` if the schedule is not supported."""
    if schedule not in LOOKBACK_HOURS:
        raise ValueError(
            f"Unknown schedule {schedule!r}; choose from {list(LOOKBACK_HOURS)}"
        )


def filter_due_pages(
    pages: DataFrame,
    plan: DataFrame,
    first_run: datetime | None,
    last_run: datetime | None,
) -> DataFrame:
    """Keep pages due for any product in the tracking plan within the inclusive run range. ``None`` means unbounded."""
    if first_run:
        max_lookback = plan.agg(F.max(_lookback_seconds())).first()[0] or 0
        pages = pages.filter(
            col("fetched_at")
            >= timestamp_literal(first_run - timedelta(seconds=max_lookback))
        )
    if last_run:
        pages = pages.filter(col("fetched_at") < timestamp_literal(last_run))
    query_schedules = broadcast_if_small(
        plan.select(
            col("query_hash").alias("planned"), "network", "schedule"
        ).distinct()
    )
    is_planned = (col("query_hash") == col("planned")) & (
        substring_index("endpoint", "_", 1) == col("network")
    )
    return pages.join(
        query_schedules, is_planned & _in_run_range(first_run, last_run), "left_semi"
    )


def count_records_per_run(
    pages: DataFrame,
    plan: DataFrame,
    first_run: datetime | None,
    last_run: datetime | None,
) -> DataFrame:
    """Sum the pages' ``records`` by product, schedule, run and ``table_name`` for runs in the given range."""
    product_schedules = broadcast_if_small(
        plan.select(*PRODUCT_KEY, "query_hash", "network", "schedule").distinct()
    )
    scheduled_pages = pages.withColumn(
        "network", substring_index("table_name", "_", 1)
    ).join(product_schedules, ["query_hash", "network"])
    window_start = timestamp_seconds(_window_start()).alias("window_start")
    runs = scheduled_pages.filter(_in_run_range(first_run, last_run)).groupBy(
        *PRODUCT_KEY,
        "schedule",
        _run_time().alias("run_time"),
        "table_name",
        window_start,
    )
    return runs.agg(F.sum("records").alias("records"))


def _lookback_seconds() -> Column:
    return coalesce(
        *(
            when(col("schedule") == name, hours * HOUR)
            for name, hours in LOOKBACK_HOURS.items()
        )
    )


def _window_start() -> Column:
    fetched_seconds = unix_seconds("fetched_at")
    return fetched_seconds - pmod(
        fetched_seconds - _FIRST_SUNDAY_EPOCH_SECONDS, _lookback_seconds()
    )


def _run_time() -> Column:
    return timestamp_seconds(_window_start() + _lookback_seconds())


def _in_run_range(first_run: datetime | None, last_run: datetime | None) -> Column:
    meets_lower_bound = (
        _run_time() >= timestamp_literal(first_run) if first_run else lit(True)
    )
    return (
        meets_lower_bound & (_run_time() <= timestamp_literal(last_run))
        if last_run
        else meets_lower_bound
    )
