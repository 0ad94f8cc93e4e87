"""Reconstruct all historical snapshots from record fetch times.

Replaying the batch for each past run would reprocess all earlier rows every time. Instead, each post's history is split
into validity spans: ranges of runs in which it did not change. Shuffling and scoring happen once per span, and spans
are exploded into runs only at the end. Run times are in epoch seconds.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lead,
    lit,
    struct,
    timestamp_seconds,
)

from earshot.functions.times import DAY, period_start
from earshot.operators.cleaning import (
    RULES,
    CleaningRule,
    nullify_omitted_columns,
    get_dedup_order,
    get_valid_captures,
)
from earshot.operators.frames import union_all
from earshot.operators.ranking import keep_max_per_key
from earshot.operators.unify import (
    DEDUP_ORDER_COLUMNS,
    FIELD_MAPPINGS,
    NETWORK_TABLES,
    POST_TABLES,
    align_to_unified,
    route_to_products,
)
from earshot.schemas import PRODUCT_POST_KEY

_MAX_VALID_UNTIL = 2**63 - 1


def _first_seen_run(period_seconds: int) -> Column:
    """Return the first run that includes a landing row, which is the end of the period in which it was fetched."""
    return period_start("fetched_at", period_seconds) + period_seconds


def get_run_times(
    landing_tables: Mapping[str, DataFrame], period_seconds: int = DAY
) -> Column:
    """Return an array literal of the end times of periods with fetched data. Its size is bounded by the date range."""
    runs = union_all(
        landing_tables[name].select(_first_seen_run(period_seconds).alias("run"))
        for name in POST_TABLES
    )
    return lit(sorted(row.run for row in runs.distinct().collect())).cast(
        "array<bigint>"
    )


def build_post_history(
    landing_tables: Mapping[str, DataFrame],
    plan: DataFrame,
    period_seconds: int = DAY,
    omit: Collection[str] = (),
) -> DataFrame:
    """Return each product's post versions, valid from ``valid_from`` (inclusive) to ``valid_until`` (exclusive)."""
    likes = {
        "bluesky": _count_new_likes(landing_tables["bluesky_likes"], period_seconds)
    }
    versions_by_network = {
        network: _build_record_versions(
            landing_tables[table],
            RULES[table],
            period_seconds,
            omit,
            likes.get(network),
        )
        for network, table in NETWORK_TABLES.items()
    }
    versions = union_all(
        align_to_unified(df, network, ["run", "next_run"])
        for network, df in versions_by_network.items()
    )

    # A product's version of a post can change whenever the version for any of its keywords does. Each window partition
    # holds at most one row per keyword and run.
    change_runs = collect_set("run").over(Window.partitionBy(*PRODUCT_POST_KEY))
    product_versions = route_to_products(versions, plan).withColumn(
        "changes", change_runs
    )
    spans = product_versions.withColumn(
        "valid_from", explode(_filter_runs_between(col("changes"), "run", "next_run"))
    )
    next_change = array_min(F.filter("changes", lambda run: run > col("valid_from")))
    spans = spans.withColumn(
        "valid_until", coalesce(next_change, lit(_MAX_VALID_UNTIL))
    )
    return keep_max_per_key(
        spans, [*PRODUCT_POST_KEY, "valid_from", "valid_until"], DEDUP_ORDER_COLUMNS
    )


def build_post_lifetimes(
    landing_tables: Mapping[str, DataFrame], plan: DataFrame, period_seconds: int = DAY
) -> DataFrame:
    """Return one open-ended span per product and post, without the post's attributes.

    Posts are never removed from later snapshots, so this is sufficient for counts.
    """
    observations = route_to_products(
        get_post_observations(landing_tables, period_seconds), plan
    )
    return observations.groupBy(*PRODUCT_POST_KEY).agg(
        F.min("run").alias("valid_from"), lit(_MAX_VALID_UNTIL).alias("valid_until")
    )


def get_post_observations(
    landing_tables: Mapping[str, DataFrame], period_seconds: int = DAY
) -> DataFrame:
    """Return the query hash, source and URI of every valid post capture, with the first ``run`` that includes it."""
    return union_all(
        get_valid_captures(landing_tables[table], RULES[table]).select(
            "query_hash",
            lit(network).alias("source"),
            col(FIELD_MAPPINGS[network]["uri"]).alias("uri"),
            _first_seen_run(period_seconds).alias("run"),
        )
        for network, table in NETWORK_TABLES.items()
    )


def aggregate_spans(
    spans: DataFrame, by: Sequence[str], counters: Sequence[str] = ()
) -> DataFrame:
    """Pre-aggregate spans with the same validity range, so history charts avoid exploding individual posts per run.

    ``weight`` is the number of posts each row represents.
    """
    grouped = spans.groupBy(*by, "valid_from", "valid_until")
    return grouped.agg(
        count("*").alias("weight"), *(F.sum(name).alias(name) for name in counters)
    )


def covered_runs(runs: Column) -> Column:
    """Filter an array of runs to those within the row's validity span."""
    return _filter_runs_between(runs, "valid_from", "valid_until")


def explode_spans_by_run(spans: DataFrame, runs: Column) -> DataFrame:
    """Explode each span into one row per run it covers, with the run time as ``transaction_timestamp``."""
    snapshots = spans.withColumn("run", explode(covered_runs(runs)))
    timestamped = snapshots.withColumn(
        "transaction_timestamp", timestamp_seconds("run")
    )
    return timestamped.drop("run", "valid_from", "valid_until")


def _filter_runs_between(runs: Column, start_col: str, end_col: str) -> Column:
    return F.filter(runs, lambda run: (run >= col(start_col)) & (run < col(end_col)))


def _count_new_likes(likes: DataFrame, period_seconds: int) -> DataFrame:
    """Count the trusted likes first seen in each run, per keyword and post."""
    rule = RULES["bluesky_likes"]
    first_seen = (
        get_valid_captures(likes, rule)
        .groupBy(*rule.keys)
        .agg(F.min(_first_seen_run(period_seconds)).alias("run"))
    )
    return first_seen.groupBy("query_hash", col("post_uri").alias("uri"), "run").agg(
        count("*").alias("new_likes")
    )


def _build_record_versions(
    landing_df: DataFrame,
    rule: CleaningRule,
    period_seconds: int,
    omit: Collection[str],
    likes: DataFrame | None,
) -> DataFrame:
    """Return the trusted row and cumulative like count per keyword and record at each run with new captures or likes."""
    updates = get_valid_captures(landing_df, rule).select(
        *rule.keys,
        _first_seen_run(period_seconds).alias("run"),
        struct(*get_dedup_order(rule, omit)).alias("capture"),
        lit(None).cast("bigint").alias("new_likes"),
    )
    if likes is not None:
        updates = updates.unionByName(likes, allowMissingColumns=True)
    per_run = updates.groupBy(*rule.keys, "run").agg(
        F.max("capture").alias("capture"), F.sum("new_likes").alias("likes")
    )

    run_window = Window.partitionBy(*rule.keys).orderBy("run")
    versions = per_run.select(
        *rule.keys,
        "run",
        lead("run", 1, _MAX_VALID_UNTIL).over(run_window).alias("next_run"),
        F.max("capture").over(run_window).alias("best"),
        F.sum("likes").over(run_window).alias("recounted_likes"),
    )
    return nullify_omitted_columns(
        versions.filter(col("best").isNotNull()).select("*", "best.*"), rule, omit
    )
