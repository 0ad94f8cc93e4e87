"""Queries that build the lake's zones from the input tables and return the stored data."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds

from earshot.functions.times import HOUR, timestamp_literal, period_start
from earshot.operators.audits import (
    audit_cleaning,
    profile_landing,
    find_untracked_rows,
)
from earshot.operators.cleaning import RULES
from earshot.operators.joins import broadcast_if_small
from earshot.operators.unify import POST_TABLES
from earshot.plans.batch import run_batch
from earshot.plans.compaction import TARGET_FILE_BYTES, compact, count_small_files
from earshot.plans.ingest import ArchivedResponses
from earshot.plans.lake import Lake
from earshot.plans.landing import drain, land
from earshot.plans.parallel import for_each_table
from earshot.plans.trusted import merge_into_trusted, rebuild_trusted
from earshot.plans.warehouse import append_snapshot, backfill_warehouse, load_warehouse
from earshot.queries.inputs import (
    EARLIER_RUN_TIME,
    RUN_TIME,
    WATCH_URL,
    QueryInputs,
    create_temp_lake,
)
from earshot.schemas import LANDING, PRODUCT_KEY, PRODUCT_POST_KEY
from earshot.sources.tables import Table

WAVE_STARTS = (datetime(2025, 3, 10, tzinfo=UTC), datetime(2025, 3, 17, tzinfo=UTC))


def landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all input records into the landing zone via the buffer, and profile them per table and keyword."""
    inputs = QueryInputs(spark, data_dir)
    lake = create_temp_lake(spark)

    def load_table(table: str) -> None:
        buffer = lake.buffer(table)
        landing = lake.landing(table)
        drain(buffer, landing, [buffer.append(inputs.read(table))])
        # A second load picks up only the records that arrived during the first.
        drain(buffer, landing)

    for_each_table(spark, LANDING, load_table)
    return profile_landing({table: lake.landing(table).read() for table in LANDING})


def landing_load_restart(
    spark: SparkSession,
    data_dir: str,
    wave_starts: Sequence[datetime] = WAVE_STARTS,
    stopped_wave: int = 1,
) -> DataFrame:
    """Simulate failure recovery: load Bluesky posts in batches, interrupting one load before its buffer cleanup."""
    lake = create_temp_lake(spark)
    buffer = lake.buffer("bluesky_posts")
    landing = lake.landing("bluesky_posts")
    posts = QueryInputs(spark, data_dir).read("bluesky_posts")
    since_start = [
        lit(True),
        *(col("fetched_at") >= timestamp_literal(start) for start in wave_starts),
        lit(False),
    ]

    buffered_batches = []
    for batch_index in range(len(wave_starts) + 1):
        buffered_batches.append(
            buffer.append(
                posts.filter(since_start[batch_index] & ~since_start[batch_index + 1])
            )
        )
        if batch_index == stopped_wave:
            land(buffer, landing)
        else:
            drain(buffer, landing, buffered_batches)
    return landing.read()


def compact_landing(
    spark: SparkSession,
    data_dir: str,
    first_until: datetime = WAVE_STARTS[1],
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Load likes in hourly batches, compact them at ``first_until`` and again at the end, and read them back."""
    likes = QueryInputs(spark, data_dir).read("bluesky_likes")
    landing = create_temp_lake(spark).landing("bluesky_likes")
    hour = period_start("fetched_at", HOUR)
    is_before_cutoff = timestamp_seconds(hour) < timestamp_literal(first_until)
    for new_likes in (likes.filter(is_before_cutoff), likes.filter(~is_before_cutoff)):
        landing.append_each(new_likes, hour.cast("string"))
        compact(landing, target_bytes)
    small_file_counts = broadcast_if_small(count_small_files(landing, target_bytes))
    return (
        landing.read()
        .join(small_file_counts, "query_hash")
        .select(*likes.columns, "small_files")
    )


def _rebuild_trusted_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    trusted = create_temp_lake(spark).trusted(table)
    rebuild_trusted(QueryInputs(spark, data_dir).landing(table), trusted, RULES[table])
    return trusted.read()


def clean_bluesky_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the trusted Bluesky posts: one row per keyword and post."""
    return _rebuild_trusted_table(spark, data_dir, "bluesky_posts")


def clean_bluesky_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the trusted Bluesky likes: one row per keyword, post and account."""
    return _rebuild_trusted_table(spark, data_dir, "bluesky_likes")


def clean_twitter_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the trusted Twitter posts: one row per keyword and post."""
    return _rebuild_trusted_table(spark, data_dir, "twitter_posts")


def clean_youtube_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the trusted YouTube videos: one row per keyword and video."""
    return _rebuild_trusted_table(spark, data_dir, "youtube_videos")


def clean_youtube_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the trusted YouTube comments: one row per keyword and thread."""
    return _rebuild_trusted_table(spark, data_dir, "youtube_comments")


def trusted_incremental_upsert(
    spark: SparkSession, data_dir: str, since: datetime = EARLIER_RUN_TIME
) -> DataFrame:
    """Write the trusted Bluesky posts as of ``since``, upsert later records, and return each row with its outcome."""
    inputs = QueryInputs(spark, data_dir)
    rule = RULES["bluesky_posts"]
    trusted = create_temp_lake(spark).trusted(rule.table)
    trusted.overwrite_partitions(inputs.trusted(rule.table, before=since))
    changes = merge_into_trusted(
        inputs.read(rule.table).filter(col("fetched_at") >= timestamp_literal(since)),
        trusted,
        rule,
    )
    return (
        trusted.read()
        .join(changes, list(rule.keys), "left")
        .fillna({"outcome": "unchanged"})
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landing rows that cleaning keeps, rejects or drops as duplicates, per table and keyword."""
    inputs = QueryInputs(spark, data_dir)
    return audit_cleaning({table: inputs.read(table) for table in LANDING})


def untracked_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landing rows not mapped to any product, per table and keyword, with the reason."""
    inputs = QueryInputs(spark, data_dir)
    return find_untracked_rows(
        {table: inputs.read(table) for table in LANDING}, inputs.plan()
    )


def normalize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trusted posts from all networks in a common schema."""
    return QueryInputs(spark, data_dir).normalized()


def _create_lake_with_snapshot(inputs: QueryInputs, run_time: datetime) -> Lake:
    lake = create_temp_lake(inputs.spark)
    append_snapshot(
        {name: inputs.trusted(name) for name in POST_TABLES},
        inputs.plan(),
        lake.exploitation,
        run_time,
    )
    return lake


def unify_product_posts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write a snapshot of each product's posts to the exploitation zone."""
    return _create_lake_with_snapshot(
        QueryInputs(spark, data_dir), run_time
    ).exploitation.read()


def load_sentiment_warehouse(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Write a snapshot and load it into the warehouse with sentiment labels for text, title and description."""
    inputs = QueryInputs(spark, data_dir)
    lake = _create_lake_with_snapshot(inputs, run_time)
    load_warehouse(lake.exploitation, lake.warehouse, inputs.lexicon(), run_time)
    return lake.warehouse.read()


def batch_run_all_products(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    watch_url: str = WATCH_URL,
) -> DataFrame:
    """Run the scheduled batch pipeline end to end, treating the input tables as existing landing data."""
    inputs = QueryInputs(spark, data_dir)
    lake = replace(create_temp_lake(spark), earlier=inputs)
    responses = ArchivedResponses(
        inputs.read("api_pages"), inputs.read("caption_tracks"), watch_url
    )
    run_batch(lake, inputs.catalog(), inputs.lexicon(), run_time, responses)
    return lake.warehouse.read().select(
        *(*PRODUCT_POST_KEY, "created_at", "author_uri", "title"),
        *(
            "views",
            "likes",
            "reposts",
            "replies",
            "quotes",
            "sentiment",
            "transaction_timestamp",
        ),
    )


def build_backfilled_warehouse(inputs: QueryInputs) -> Table:
    warehouse = create_temp_lake(inputs.spark).warehouse
    backfill_warehouse(inputs.post_tables(), inputs.plan(), warehouse, inputs.lexicon())
    return warehouse


def warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a sentiment-scored, point-in-time snapshot of every product for each past daily run."""
    snapshots = build_backfilled_warehouse(QueryInputs(spark, data_dir)).read()
    return snapshots.select(
        *PRODUCT_KEY,
        "transaction_timestamp",
        "source",
        "uri",
        "views",
        "likes",
        "replies",
        "sentiment",
    )
