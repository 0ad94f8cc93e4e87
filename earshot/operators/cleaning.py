"""Clean landing records for the trusted layer: check required fields, parse timestamps and deduplicate per keyword."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, when

from earshot.functions.times import parse_iso
from earshot.operators.frames import all_of
from earshot.operators.ranking import keep_max_per_key
from earshot.schemas import RECORDS, ColumnTypes

# Sentinel that collectors write when YouTube returns no value.
PLACEHOLDER = "Unknown"


@dataclass(frozen=True)
class CleaningRule:
    """Cleaning configuration for one record type.

    Deduplication keeps the capture with the latest ``time``. A refetched post keeps its creation time, so ties are
    common; they are broken by the greatest ``counters`` and then the greatest ``details``, in the order given.
    """

    table: str
    ids: tuple[str, ...]
    time: str
    counters: tuple[str, ...]
    details: tuple[str, ...]
    required_details: tuple[str, ...] = ()
    placeholders: tuple[str, ...] = ()

    @property
    def keys(self) -> tuple[str, ...]:
        return ("query_hash", *self.ids)

    @property
    def required(self) -> tuple[str, ...]:
        return (*self.ids, self.time, *self.required_details)

    @property
    def order(self) -> tuple[str, ...]:
        return (self.time, *self.counters, *self.details)

    @property
    def trusted_columns(self) -> ColumnTypes:
        return {"query_hash": "string", **RECORDS[self.table], self.time: "timestamp"}


RULES = {
    rule.table: rule
    for rule in (
        CleaningRule(
            "bluesky_posts",
            ids=("uri",),
            time="created_at",
            counters=("like_count", "repost_count", "reply_count", "quote_count"),
            details=("text", "author_did", "author_handle", "author_display_name"),
            required_details=("text",),
        ),
        CleaningRule(
            "bluesky_likes",
            ids=("post_uri", "actor_did"),
            time="created_at",
            counters=(),
            details=("actor_handle", "actor_display_name"),
        ),
        CleaningRule(
            "twitter_posts",
            ids=("uri",),
            time="created_at",
            counters=("like_count", "reply_count", "repost_count"),
            details=("text",),
            required_details=("text",),
        ),
        CleaningRule(
            "youtube_videos",
            ids=("video_id",),
            time="published_at",
            counters=("view_count", "like_count", "comment_count"),
            details=(
                "title",
                "description",
                "url",
                "channel",
                "tags",
                "thumbnail",
                "duration",
                "definition",
                "captions",
            ),
        ),
        CleaningRule(
            "youtube_comments",
            ids=("thread_id",),
            time="published_at",
            counters=("likes", "replies"),
            details=("video_id", "channel_name", "channel_id", "comment_text"),
            required_details=("video_id", "comment_text"),
            placeholders=("channel_id", "published_at"),
        ),
    )
}

# Presets for ``omit``: the long text columns, or everything except IDs, timestamps and counters.
BODY_COLUMNS = frozenset({"text", "captions", "comment_text"})
DETAIL_COLUMNS = frozenset(name for rule in RULES.values() for name in rule.details)


def sentinel_to_null(
    df: DataFrame, columns: Sequence[str], sentinel: str = PLACEHOLDER
) -> DataFrame:
    """Replace exact matches of the sentinel value with null."""
    return df.withColumns({name: nullif(name, lit(sentinel)) for name in columns})


def drop_missing(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column. Empty strings are kept."""
    return df.filter(all_not_null(required_columns))


def fill_defaults(df: DataFrame, defaults: Mapping[str, int | str]) -> DataFrame:
    return df.withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def cast_columns(df: DataFrame, column_types: ColumnTypes) -> DataFrame:
    """Cast columns, parsing timestamps as ISO 8601. Values that cannot be cast become null."""
    return df.withColumns(
        {
            name: (
                parse_iso(name)
                if data_type == "timestamp"
                else col(name).try_cast(data_type)
            )
            for name, data_type in column_types.items()
        }
    )


def all_not_null(columns: Sequence[str]) -> Column:
    return all_of(col(name).isNotNull() for name in columns)


def get_valid_captures(landing_df: DataFrame, rule: CleaningRule) -> DataFrame:
    """Return the valid landing rows with the trusted table's types, before deduplication.

    Required fields are checked before parsing, so a row with an unparseable timestamp is kept with a null timestamp.
    """
    valid_df = drop_missing(
        sentinel_to_null(landing_df, rule.placeholders), rule.required
    )
    return cast_columns(
        fill_defaults(valid_df, dict.fromkeys(rule.counters, 0)),
        {rule.time: "timestamp"},
    )


def get_dedup_order(rule: CleaningRule, omit: Collection[str]) -> list[str]:
    """Return the rule's sort columns minus trailing omitted details, which only break ties between otherwise equal rows."""
    order_by = list(rule.order)
    while order_by[-1] in omit and order_by[-1] in rule.details:
        order_by.pop()
    return order_by


def nullify_omitted_columns(
    df: DataFrame, rule: CleaningRule, omit: Collection[str]
) -> DataFrame:
    """Set the omitted detail columns to null."""
    return df.withColumns(
        {name: lit(None).cast("string") for name in rule.details if name in omit}
    )


def clean(
    landing_df: DataFrame, rule: CleaningRule, omit: Collection[str] = ()
) -> DataFrame:
    """Validate and deduplicate a landing table to produce its trusted rows.

    Detail columns in ``omit`` are returned as null. Spark cannot prune tie-breaker columns, so reports that need no
    text use ``omit`` to avoid shuffling it. The other columns are unaffected.
    """
    deduplicated = keep_max_per_key(
        get_valid_captures(landing_df, rule), rule.keys, get_dedup_order(rule, omit)
    )
    return nullify_omitted_columns(deduplicated, rule, omit).select(
        *rule.trusted_columns
    )


def upsert_captures(
    trusted_df: DataFrame, landing_df: DataFrame, rule: CleaningRule
) -> DataFrame:
    """Upsert new landing rows into the trusted rows. The result is equivalent to reprocessing the full history.

    Each row's ``outcome`` is ``'inserted'``, ``'updated'`` or ``'unchanged'``.
    """
    existing = trusted_df.withColumn("stored", lit(True))
    incoming = get_valid_captures(landing_df, rule).select(
        *rule.trusted_columns, lit(False).alias("stored")
    )
    merged = (
        existing.unionByName(incoming)
        .groupBy(*rule.keys)
        .agg(
            F.max(struct(*rule.order, "stored")).alias("winner"),
            F.max("stored").alias("known"),
        )
    )
    outcome = (
        when(col("winner.stored"), "unchanged")
        .when(col("known"), "updated")
        .otherwise("inserted")
    )
    return merged.select(*rule.keys, "winner.*", outcome.alias("outcome")).select(
        *rule.trusted_columns, "outcome"
    )
