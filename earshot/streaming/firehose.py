"""Parse the network-wide Bluesky firehose and filter it to new posts that match tracked keywords."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.payloads import parse_json_object, to_object
from earshot.operators.catalog import get_tracked_keywords
from earshot.operators.frames import with_column_evaluated_once
from earshot.operators.keywords import KeywordIndex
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

FIREHOSE = Subscription("firehose")
KEYWORD_TOPICS = Subscription(pattern="bluesky-[0-9a-f]{8}")

# Bluesky record collection names.
POST = "app.bsky.feed.post"
LIKE = "app.bsky.feed.like"
REPOST = "app.bsky.feed.repost"

POST_RECORD_SCHEMA = "createdAt: string, text: string"
PARSED_POST_SCHEMA = "uri: string, created_at: string, text: string"


def decode_events(
    messages: DataFrame, record_schema: str = POST_RECORD_SCHEMA
) -> DataFrame:
    """Add the decoded ``event``, parsing its record with ``record_schema``. Malformed JSON yields a null event."""
    commit_schema = f"operation: string, collection: string, rkey: string, record: struct<{record_schema}>"
    event = parse_json_object(
        "msg_value", f"did: string, kind: string, commit: struct<{commit_schema}>"
    )
    return with_column_evaluated_once(messages, "event", event)


def is_create_event(*collections: str) -> Column:
    """Check whether the ``event`` creates a record in one of the given collections."""
    is_creation = (col("event.kind") == "commit") & (
        col("event.commit.operation") == "create"
    )
    return is_creation & col("event.commit.collection").isin(*collections)


def parse_posts(messages: DataFrame) -> DataFrame:
    """Add each event's author as ``uri``, along with its raw ``created_at`` and ``text``."""
    record = col("event.commit.record")
    fields = {
        "uri": col("event.did"),
        "created_at": record["createdAt"],
        "text": record["text"],
    }
    return decode_events(messages).withColumns(fields)


def parse_created_posts(messages: DataFrame) -> DataFrame:
    """Parse post creation events, dropping edits, deletions, likes and account events."""
    return parse_posts(messages).filter(is_create_event(POST)).drop("event")


def capture_firehose(
    source: Source, catalog: Catalog, sink: Sink, config: StreamRun
) -> StreamingQuery:
    """Forward each new post, unchanged, to the topic of every tracked keyword in it. The firehose is read only once."""
    get_keyword_index = follow(
        catalog, lambda catalog_df: KeywordIndex(get_tracked_keywords(catalog_df))
    )

    def route_posts(posts: DataFrame) -> DataFrame:
        topic = concat(lit("bluesky-"), "query_hash")
        return to_messages(
            get_keyword_index().match(posts),
            topic,
            "msg_value",
            headers={**ORIGIN_COLUMNS, "keyword": "keyword"},
        )

    posts = parse_created_posts(source.subscribe(FIREHOSE, config)).select(
        *ORIGIN_COLUMNS.values(), "msg_value", "text"
    )
    return publish(posts, sink, config, route_posts)


def parse_topics(
    source: Source,
    sink: Sink,
    config: StreamRun,
    subscription: Subscription = KEYWORD_TOPICS,
) -> StreamingQuery:
    """Republish the author, timestamp and text of every event to ``<topic>-parsed``, without filtering."""
    parsed_df = parse_posts(source.subscribe(subscription, config))
    messages = to_messages(
        parsed_df,
        concat("topic", lit("-parsed")),
        to_object("uri", "created_at", "text"),
    )
    return publish(messages, sink, config)
