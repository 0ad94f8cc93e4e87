"""Dead-letter queue for streaming messages dropped by a handler or the sentiment router, with the rejection reason."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.payloads import to_object
from earshot.functions.text import is_filled
from earshot.functions.times import parse_iso
from earshot.operators.catalog import ROUTES, Route, stream_routes
from earshot.operators.frames import union_all
from earshot.operators.joins import broadcast_if_small
from earshot.sources.scratch import materialize
from earshot.streaming.firehose import parse_posts
from earshot.streaming.live_catalog import Catalog, follow
from earshot.streaming.live_tables import UpsertTable
from earshot.streaming.normalize import parse_videos, get_route_subscription
from earshot.streaming.routing import TRUSTED_TOPICS, parse_routing_fields
from earshot.streaming.runs import StreamRun
from earshot.streaming.topics import Sink, Source, Subscription, to_messages

DEAD_LETTER_TOPIC = "dead-letters"
ROUTER_HANDLER_NAME = "sentiment-router"

# All fields except handler and reason are copied from the rejected message.
DEAD_LETTER_SCHEMA = {
    "topic": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_time": "timestamp",
    "handler": "string",
    "reason": "string",
    "msg_value": "string",
}


class DeadLetterQueue:
    """Publishes rejected messages and maintains a table at ``path`` of rejection counts by topic and reason."""

    def __init__(
        self, spark: SparkSession, path: str, topic: str = DEAD_LETTER_TOPIC
    ) -> None:
        self._counts = UpsertTable(
            spark,
            path,
            {"topic": "string", "reason": "string"},
            {"rejections": "bigint"},
        )
        self._topic = topic

    def start(
        self,
        source: Source,
        catalog: Catalog,
        sink: Sink,
        run: StreamRun,
        routes: Mapping[str, Route] = ROUTES,
    ) -> StreamingQuery:
        """Start the stream, ignoring keyword topics not currently routed to a product. Unknown handlers raise ``ValueError``."""
        if unknown := sorted(set(routes) - set(_VALIDATORS)):
            raise ValueError(f"Unknown handlers {unknown}")
        subscriptions = {
            **{name: get_route_subscription(route) for name, route in routes.items()},
            ROUTER_HANDLER_NAME: TRUSTED_TOPICS,
        }
        messages = source.subscribe(
            Subscription(
                pattern="|".join(sub.pattern for sub in subscriptions.values())
            ),
            run,
        )
        validated = union_all(
            _VALIDATORS[name](messages.filter(sub.condition()))
            .withColumn("handler", lit(name))
            .select(*DEAD_LETTER_SCHEMA)
            for name, sub in subscriptions.items()
        )

        def build_routed_topics(catalog_df: DataFrame) -> DataFrame:
            routed_topics = stream_routes(catalog_df, routes).selectExpr(
                "in_topic AS topic", "handler", "true AS is_routed"
            )
            return broadcast_if_small(routed_topics.distinct())

        def publish_batch(batch: DataFrame, batch_id: int) -> None:
            joined = batch.join(get_routed_topics(), ["topic", "handler"], "left")
            dead_letters = materialize(
                joined.filter(
                    col("is_routed") | (col("handler") == ROUTER_HANDLER_NAME)
                ),
                "rejections",
            )
            sink.send(
                to_messages(
                    dead_letters,
                    lit(self._topic),
                    to_object(*DEAD_LETTER_SCHEMA),
                    "reason",
                ),
                run,
                batch_id,
            )
            partial_counts = self._counts.read(before=batch_id).union(
                dead_letters.select(*self._counts.keys, lit(1))
            )
            totals = partial_counts.groupBy(*self._counts.keys).agg(
                F.sum("rejections").alias("rejections")
            )
            self._counts.replace(totals, batch_id)

        get_routed_topics = follow(catalog, build_routed_topics)
        return run.each_batch(
            validated.filter(col("reason").isNotNull()), publish_batch
        )

    def counts(self) -> DataFrame:
        return self._counts.read()


def _with_rejection_reason(parsed: DataFrame, **checks: Column) -> DataFrame:
    """Add a ``reason`` column with the name of the first failed check, or null if all checks pass."""
    failures = (
        when(~is_valid, reason)
        for reason, is_valid in {"bad_json": col("event").isNotNull(), **checks}.items()
    )
    return parsed.withColumn("reason", coalesce(*failures))


def _build_timestamp_checks() -> dict[str, Column]:
    return {
        "missing_time": is_filled("created_at"),
        "unreadable_time": parse_iso("created_at").isNotNull(),
    }


def _validate_posts(messages: DataFrame) -> DataFrame:
    posts = parse_posts(messages)
    return _with_rejection_reason(
        posts,
        missing_id=is_filled("uri"),
        missing_text=is_filled("text"),
        **_build_timestamp_checks(),
    )


def _validate_videos(messages: DataFrame) -> DataFrame:
    return _with_rejection_reason(
        parse_videos(messages), missing_id=is_filled("uri"), **_build_timestamp_checks()
    )


def _validate_routing_fields(messages: DataFrame) -> DataFrame:
    return _with_rejection_reason(
        parse_routing_fields(messages),
        missing_product=is_filled("product"),
        missing_type=is_filled("type"),
    )


_VALIDATORS = {
    "bluesky-posts": _validate_posts,
    "youtube-videos": _validate_videos,
    ROUTER_HANDLER_NAME: _validate_routing_fields,
}
