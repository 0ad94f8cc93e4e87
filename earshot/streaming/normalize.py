"""Normalize posts and videos to a common schema and route them from keyword topics to product topics."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, struct
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.payloads import parse_json_object, to_object
from earshot.functions.templates import template_pattern
from earshot.functions.text import is_filled
from earshot.functions.times import iso_to_epoch
from earshot.operators.catalog import ROUTES, Route, stream_routes
from earshot.operators.frames import union_all, with_column_evaluated_once
from earshot.operators.joins import broadcast_if_small
from earshot.schemas import PRODUCT_KEY
from earshot.streaming.firehose import parse_posts
from earshot.streaming.live_catalog import Catalog, follow
from earshot.streaming.runs import StreamRun
from earshot.streaming.topics import (
    ORIGIN_COLUMNS,
    Sink,
    Source,
    Subscription,
    publish,
    to_messages,
)

EVENT_TYPE = "posts"

# Schema of product topic messages. created_at is in epoch seconds, and source is the handler name.
NORMALIZED_EVENT_SCHEMA = """
    uri: string, text: string, created_at: double,
    _meta: struct<source: string, company_id: string, product_id: string, query_hash: string, type: string>"""


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Convert ``created_at`` to epoch seconds and drop events with a missing ``uri`` or an invalid timestamp."""
    parsed_df = with_column_evaluated_once(
        events.filter(is_filled("uri")), "created_at", iso_to_epoch("created_at")
    )
    return parsed_df.filter(col("created_at").isNotNull())


def clean_bluesky_events(messages: DataFrame) -> DataFrame:
    """Parse and validate posts, requiring ``text``. ``uri`` is the author ID, so it is not unique per post."""
    return filter_valid_events(parse_posts(messages).filter(is_filled("text")))


def parse_videos(messages: DataFrame) -> DataFrame:
    """Add the decoded ``event``, its video ID as ``uri``, its raw ``created_at`` and its captions as ``text``."""
    event = parse_json_object(
        "msg_value", "videoId: string, publishedAt: string, captions: string"
    )
    fields = {
        "uri": "event.videoId",
        "created_at": "event.publishedAt",
        "text": "event.captions",
    }
    decoded_df = with_column_evaluated_once(messages, "event", event)
    return decoded_df.withColumns({name: col(field) for name, field in fields.items()})


def clean_youtube_events(messages: DataFrame) -> DataFrame:
    """Parse and validate video events. ``text`` is optional."""
    return filter_valid_events(parse_videos(messages))


# A handler drops invalid messages and adds the uri, text and created_at columns.
Handler = Callable[[DataFrame], DataFrame]
HANDLERS = {
    "bluesky-posts": clean_bluesky_events,
    "youtube-videos": clean_youtube_events,
}


def get_route_subscription(route: Route) -> Subscription:
    return Subscription(pattern=template_pattern(route.in_topic))


def read_keyword_events(
    source: Source,
    config: StreamRun,
    routes: Mapping[str, Route] = ROUTES,
    handlers: Mapping[str, Handler] = HANDLERS,
) -> DataFrame:
    """Return a stream of valid events from all keyword topics. Raises ``ValueError`` for an unknown handler."""
    unknown_handlers = sorted(set(routes) - set(handlers))
    if unknown_handlers:
        raise ValueError(
            f"Unknown handlers {unknown_handlers}; choose from {sorted(handlers)}"
        )
    subscriptions = {
        name: get_route_subscription(route) for name, route in routes.items()
    }
    messages = source.subscribe(
        Subscription(pattern="|".join(sub.pattern for sub in subscriptions.values())),
        config,
    )
    return union_all(
        handlers[name](messages.filter(sub.condition())).select(
            *ORIGIN_COLUMNS.values(),
            "msg_time",
            "uri",
            "text",
            "created_at",
            lit(name).alias("handler"),
        )
        for name, sub in subscriptions.items()
    )


def build_product_router(
    catalog: Catalog, routes: Mapping[str, Route] = ROUTES
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that fans out each event from :func:`read_keyword_events` to the products tracking its keyword."""
    get_routing_table = follow(
        catalog,
        lambda catalog_df: broadcast_if_small(stream_routes(catalog_df, routes)),
    )
    return lambda events: events.withColumn("in_topic", col("topic")).join(
        get_routing_table(), ["in_topic", "handler"]
    )


def build_normalized_event() -> Column:
    """Build a product event payload matching ``NORMALIZED_EVENT_SCHEMA``."""
    meta = struct(
        col("handler").alias("source"),
        *PRODUCT_KEY,
        "query_hash",
        lit(EVENT_TYPE).alias("type"),
    )
    return to_object("uri", "text", "created_at", meta.alias("_meta"))


def normalize_products(
    source: Source,
    catalog: Catalog,
    sink: Sink,
    config: StreamRun,
    routes: Mapping[str, Route] = ROUTES,
    handlers: Mapping[str, Handler] = HANDLERS,
) -> StreamingQuery:
    """Merge keyword topics into one topic per product. A post matching two of a product's keywords is emitted twice."""
    events = read_keyword_events(source, config, routes, handlers)
    route_to_products = build_product_router(catalog, routes)
    return publish(
        events,
        sink,
        config,
        lambda batch_df: to_messages(
            route_to_products(batch_df), "out_topic", build_normalized_event()
        ),
    )


def audit_messages(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the archived messages, rejected messages and destination products for each keyword topic."""
    tagged_dfs = []
    for name, route in ROUTES.items():
        received = messages.filter(
            get_route_subscription(route).condition()
        ).withColumn("handler", lit(name))
        for df, accepted in ((received, False), (HANDLERS[name](received), True)):
            tagged_dfs.append(
                df.select("topic", "handler", lit(accepted).alias("accepted"))
            )
    received = count_if(~col("accepted"))
    accepted = count_if("accepted")
    grouped_by_topic = union_all(tagged_dfs).groupBy("topic", "handler")
    message_counts = grouped_by_topic.agg(
        received.alias("messages"), (received - accepted).alias("rejected")
    )
    product_counts = (
        stream_routes(catalog)
        .groupBy(col("in_topic").alias("topic"))
        .agg(count("*").alias("products"))
    )
    return message_counts.join(product_counts, "topic", "left").fillna({"products": 0})
