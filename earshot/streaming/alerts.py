"""Streaming hour-over-hour alerts. Messages count toward the hour of their timestamp, however late they arrive."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    stack,
    timestamp_seconds,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.sentiment import sentiment_score
from earshot.functions.text import is_filled, short_digest
from earshot.functions.times import HOUR, period_start
from earshot.operators.frames import all_of
from earshot.operators.joins import bloom_prefilter
from earshot.operators.sentiment import Lexicon, with_sentiment_labels
from earshot.schemas import PRODUCT_KEY
from earshot.sources.scratch import materialize
from earshot.streaming.firehose import (
    FIREHOSE,
    LIKE,
    REPOST,
    is_create_event,
    decode_events,
)
from earshot.streaming.live_catalog import Catalog
from earshot.streaming.live_tables import UpsertTable
from earshot.streaming.normalize import read_keyword_events, build_product_router
from earshot.streaming.runs import StreamRun
from earshot.streaming.topics import Source


class HourlyCounters:
    """Counters per key and ``hour`` (epoch seconds), with ``previous_`` columns for the prior hour and derived flags.

    Each delta is applied twice: to its own hour and to the next hour's ``previous_`` column. Every row is then a plain
    sum whose flags can be evaluated independently, so a batch reads and writes only the affected rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        counters: Sequence[str],
        flags: Mapping[str, Column],
    ) -> None:
        self._keys = keys
        self._counters = counters
        self._flags = flags
        self._sums = [*counters, *(f"previous_{name}" for name in counters)]
        value_schema = {
            **dict.fromkeys(self._sums, "bigint"),
            **dict.fromkeys(flags, "boolean"),
        }
        self._table = UpsertTable(
            spark,
            path,
            {**dict.fromkeys(keys, "string"), "hour": "bigint"},
            value_schema,
        )

    def read(self) -> DataFrame:
        return self._table.read().withColumn("hour_start", timestamp_seconds("hour"))

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Apply counter deltas by key and ``hour``. Deltas may be negative."""
        counters = [col(name) for name in self._counters]
        zeros = [lit(0)] * len(self._counters)
        stack_rows = [
            [col("hour"), *counters, *zeros],
            [col("hour") + HOUR, *zeros, *counters],
        ]
        stack_expr = stack(
            lit(2), *(value.cast("bigint") for row in stack_rows for value in row)
        )
        updates_df = self._summed(
            deltas_df.select(*self._keys, stack_expr.alias("hour", *self._sums))
        )
        if not self._table.has_rows_before(batch_id):
            self._table.upsert(updates_df.withColumns(self._flags), batch_id)
            return
        updates_df.persist()
        try:
            totals_df = self._summed(
                updates_df.unionByName(
                    self._stored_rows(updates_df, batch_id).drop(*self._flags)
                )
            )
            self._table.upsert(totals_df.withColumns(self._flags), batch_id)
        finally:
            updates_df.unpersist()

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._table.keys).agg(
            *(F.sum(name).alias(name) for name in self._sums)
        )

    def _stored_rows(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        # Filter on the hour range so that the scan can skip files outside it.
        in_range = col("hour").between(
            *updates_df.agg(F.min("hour"), F.max("hour")).first()
        )
        return self._table.read(
            batch_id,
            lambda df: df.filter(in_range).join(
                updates_df, self._table.keys, "left_semi"
            ),
        )


class SentimentAlerts:
    """Hourly mean sentiment per product, alerting when it shifts by ``min_change`` and both hours reach ``min_posts``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_posts: int = 5,
        min_change: Fraction = Fraction("0.4"),
    ) -> None:
        posts, net, prev_posts, prev_net = (
            col(name).cast("decimal(15)")
            for name in ("posts", "net", "previous_posts", "previous_net")
        )
        # Compare the means as exact fractions, since 0.6 - 0.2 is less than 0.4 in floating point.
        scaled_diff = (
            F.abs(net * prev_posts - prev_net * posts) * min_change.denominator
        )
        alert = (least(posts, prev_posts) >= min_posts) & (
            scaled_diff >= posts * prev_posts * min_change.numerator
        )
        self._hours = HourlyCounters(
            spark, path, PRODUCT_KEY, ("posts", "net"), {"alert": alert}
        )

    def start(
        self, source: Source, catalog: Catalog, lexicon: Lexicon, config: StreamRun
    ) -> StreamingQuery:
        route_to_products = build_product_router(catalog)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            labelled_df = with_sentiment_labels(
                route_to_products(batch_df), {"label": "text"}, lexicon
            )
            counters = {
                "hour": period_start("msg_time", HOUR),
                "posts": lit(1),
                "net": sentiment_score("label"),
            }
            self._hours.add(
                labelled_df.withColumns(counters).dropna(subset="net"), batch_id
            )

        return config.each_batch(
            read_keyword_events(source, config).select(
                "topic", "handler", "msg_time", "text"
            ),
            process_batch,
        )

    def read(self) -> DataFrame:
        active_hours_df = self._hours.read().filter(col("posts") > 0)
        score = try_divide("net", "posts")
        previous_score = try_divide("previous_net", "previous_posts")
        return active_hours_df.select(
            *PRODUCT_KEY,
            "hour_start",
            "posts",
            score.alias("avg_score"),
            previous_score.alias("previous_score"),
            "alert",
        )


class EngagementSpikes:
    """Hourly likes and reposts per post, flagging a spike when they reach ``min_events`` and grow by ``growth_factor``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_events: int = 10,
        growth_factor: int = 3,
    ) -> None:
        event_count = col("likes") + col("reposts")
        self._previous = col("previous_likes") + col("previous_reposts")
        is_spike = (event_count >= min_events) & (
            event_count >= growth_factor * self._previous
        )
        self._hours = HourlyCounters(
            spark, path, ["post_uri"], ("likes", "reposts"), {"spike": is_spike}
        )

    def start(self, source: Source, config: StreamRun) -> StreamingQuery:
        """Start the query. Duplicate reactions count once, in the earliest hour, even if that record arrives last."""
        reactions_df = _extract_reactions(source.subscribe(FIREHOSE, config))
        path = f"{config.checkpoint}/reactions"
        dedup_table = UpsertTable(
            reactions_df.sparkSession, path, {"reaction": "binary"}, {"hour": "bigint"}
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            earliest_df = batch_df.groupBy("reaction", "post_uri", "collection").agg(
                F.min("hour").alias("hour")
            )
            earliest_df = materialize(earliest_df, "reactions")
            seen_df = dedup_table.read(
                batch_id, lambda df: bloom_prefilter(df, earliest_df, "reaction")
            ).toDF("reaction", "counted")
            updates_df = earliest_df.join(seen_df, "reaction", "left").filter(
                "counted IS NULL OR hour < counted"
            )
            self._hours.add(_compute_reaction_deltas(updates_df), batch_id)
            dedup_table.upsert(updates_df, batch_id)

        return config.each_batch(reactions_df, process_batch)

    def read(self) -> DataFrame:
        active_hours_df = self._hours.read().filter(col("likes") + col("reposts") > 0)
        previous_total = self._previous.alias("previous_total")
        return active_hours_df.select(
            "post_uri", "hour_start", "likes", "reposts", previous_total, "spike"
        )


def _extract_reactions(messages: DataFrame) -> DataFrame:
    """Extract likes and reposts with their hour and a 16-byte ``reaction`` digest used as the deduplication key."""
    events = decode_events(messages, "subject: struct<uri: string>").filter(
        is_create_event(LIKE, REPOST)
    )
    key_columns = ("did", "collection", "rkey", "post_uri")
    reactions_df = events.select(
        *("event.did", "event.commit.collection", "event.commit.rkey"),
        col("event.commit.record.subject.uri").alias("post_uri"),
        period_start("msg_time", HOUR).alias("hour"),
    ).filter(all_of(map(is_filled, key_columns)))
    return reactions_df.select(
        short_digest(*key_columns).alias("reaction"), "post_uri", "collection", "hour"
    )


def _compute_reaction_deltas(updates_df: DataFrame) -> DataFrame:
    """Emit +1 for each reaction's ``hour`` and a -1 retraction for the hour it was previously ``counted`` in, if any."""
    deltas_df = updates_df.selectExpr(
        "post_uri", "collection", "stack(2, hour, 1, counted, -1) AS (hour, change)"
    )
    delta_columns = {
        name: when(col("collection") == collection, col("change")).otherwise(0)
        for name, collection in (("likes", LIKE), ("reposts", REPOST))
    }
    return (
        deltas_df.filter(col("hour").isNotNull())
        .withColumns(delta_columns)
        .select("post_uri", "hour", *delta_columns)
    )
