"""Route streaming events to their product's topic, keyed by sentiment label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.columns import ColumnOrName
from earshot.functions.payloads import parse_json_object
from earshot.functions.text import is_filled
from earshot.operators.catalog import get_valid_keywords, get_tracked_keywords
from earshot.operators.frames import with_column_evaluated_once
from earshot.operators.joins import broadcast_if_small
from earshot.operators.keywords import KeywordIndex
from earshot.operators.sentiment import Lexicon, with_sentiment_labels
from earshot.schemas import PRODUCT_KEY
from earshot.streaming.firehose import FIREHOSE, parse_created_posts
from earshot.streaming.live_catalog import Catalog, follow
from earshot.streaming.normalize import (
    EVENT_TYPE,
    NORMALIZED_EVENT_SCHEMA,
    filter_valid_events,
    build_normalized_event,
)
from earshot.streaming.runs import StreamRun
from earshot.streaming.topics import (
    ORIGIN_COLUMNS,
    Sink,
    Source,
    Subscription,
    publish,
    to_messages,
)

TRUSTED_TOPICS = Subscription(pattern="trusted-[^-]*-[^-]*-.*")


def _build_product_topic(product: ColumnOrName, event_type: ColumnOrName) -> Column:
    return concat_ws("-", lit("product"), product, event_type)


def parse_routing_fields(messages: DataFrame) -> DataFrame:
    """Add the normalized ``event``, its ``type`` and its ``product``, which falls back to the keyword's query hash."""
    events = with_column_evaluated_once(
        messages, "event", parse_json_object("msg_value", NORMALIZED_EVENT_SCHEMA)
    )
    meta = col("event._meta")
    product = when(is_filled(meta["product_id"]), meta["product_id"]).otherwise(
        meta["query_hash"]
    )
    return events.withColumns({"product": product, "type": meta["type"]})


def get_routable_events(messages: DataFrame) -> DataFrame:
    """Return the normalized events that have a product and a type, with ``text`` and ``out_topic`` columns."""
    routable = parse_routing_fields(messages).filter(
        is_filled("product") & is_filled("type")
    )
    out_topic = _build_product_topic("product", "type").alias("out_topic")
    return routable.select(
        *ORIGIN_COLUMNS.values(), "msg_value", "event.text", out_topic
    )


def route_sentiment(
    source: Source,
    lexicon: Lexicon,
    sink: Sink,
    run: StreamRun,
    subscription: Subscription = TRUSTED_TOPICS,
) -> StreamingQuery:
    """Forward normalized events, unchanged, to ``product-<product>-<type>`` with their label as the key."""

    def build_labelled_messages(events: DataFrame) -> DataFrame:
        return to_messages(
            with_sentiment_labels(events, {"label": "text"}, lexicon),
            "out_topic",
            "msg_value",
            "label",
        )

    return publish(
        get_routable_events(source.subscribe(subscription, run)),
        sink,
        run,
        build_labelled_messages,
    )


def _build_keyword_lookups(catalog: DataFrame) -> tuple[KeywordIndex, DataFrame]:
    products = get_valid_keywords(catalog).select(*PRODUCT_KEY, "keyword").distinct()
    return KeywordIndex(get_tracked_keywords(catalog)), broadcast_if_small(products)


def live_sentiment(
    source: Source, catalog: Catalog, lexicon: Lexicon, sink: Sink, run: StreamRun
) -> StreamingQuery:
    """Run the pipeline from the firehose to labelled product topics as one query, without intermediate topics."""
    get_keyword_lookups = follow(catalog, _build_keyword_lookups)

    def build_labelled_messages(posts: DataFrame) -> DataFrame:
        keyword_index, products = get_keyword_lookups()
        labelled = with_sentiment_labels(
            keyword_index.match(posts), {"label": "text"}, lexicon
        )
        events = labelled.join(products, "keyword").withColumn(
            "handler", lit("bluesky-posts")
        )
        return to_messages(
            events,
            _build_product_topic("product_id", lit(EVENT_TYPE)),
            build_normalized_event(),
            "label",
        )

    posts = filter_valid_events(parse_created_posts(source.subscribe(FIREHOSE, run)))
    return publish(
        posts.select(*ORIGIN_COLUMNS.values(), "uri", "text", "created_at"),
        sink,
        run,
        build_labelled_messages,
    )
