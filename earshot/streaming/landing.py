"""Ingest streamed posts and videos into landing tables, so they outlive broker retention and feed the batch zones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, nullif, substring_index
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.payloads import parse_json_object
from earshot.operators.frames import with_column_evaluated_once
from earshot.plans.lake import Lake
from earshot.schemas import LANDING
from earshot.streaming.firehose import KEYWORD_TOPICS, decode_events
from earshot.streaming.polls import VIDEO_EVENT_SCHEMA
from earshot.streaming.runs import StreamRun
from earshot.streaming.topics import Source, Subscription

VIDEO_TOPICS = Subscription(pattern="youtube-[0-9a-f]{8}")

# Map landing columns to field paths in the message payload. Unmapped columns default to null.
POST_FIELDS = {
    "text": "commit.record.text",
    "created_at": "commit.record.createdAt",
    "author_did": "did",
}
VIDEO_FIELDS = {
    "video_id": "videoId",
    "published_at": "publishedAt",
    **{
        name: name
        for name in (
            "title",
            "description",
            "url",
            "channel",
            "tags",
            "thumbnail",
            "captions",
        )
    },
    "view_count": "statistics.viewCount",
    "like_count": "statistics.likeCount",
    "comment_count": "statistics.commentCount",
    "duration": "statistics.duration",
    "definition": "statistics.definition",
}


def to_post_landing_rows(messages: DataFrame) -> DataFrame:
    """Convert Bluesky keyword topic messages to landing rows. ``uri`` is null if any of its components is missing."""
    uri_fields = ("event.did", "event.commit.collection", "event.commit.rkey")
    did, collection, record_key = (nullif(field, lit("")) for field in uri_fields)
    uri = concat(lit("at://"), did, lit("/"), collection, lit("/"), record_key)
    return _to_landing_rows(
        decode_events(messages.filter(KEYWORD_TOPICS.condition())),
        "bluesky_posts",
        POST_FIELDS,
        uri=uri,
    )


def to_video_landing_rows(messages: DataFrame) -> DataFrame:
    """Convert YouTube keyword topic messages to landing rows."""
    video_messages = messages.filter(VIDEO_TOPICS.condition())
    events = with_column_evaluated_once(
        video_messages, "event", parse_json_object("msg_value", VIDEO_EVENT_SCHEMA)
    )
    return _to_landing_rows(events, "youtube_videos", VIDEO_FIELDS)


def ingest_live_posts(source: Source, lake: Lake, config: StreamRun) -> StreamingQuery:
    """Append keyword topic messages to their landing tables without cleaning. Only malformed JSON is dropped.

    Each load is named after its micro-batch, so replays are idempotent.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table_name, landing_df in (
            ("bluesky_posts", to_post_landing_rows(batch_df)),
            ("youtube_videos", to_video_landing_rows(batch_df)),
        ):
            if not landing_df.isEmpty():
                lake.landing(table_name).append(
                    landing_df, config.batch_name(lake.spark, batch_id)
                )

    subscription = Subscription(
        pattern=f"{KEYWORD_TOPICS.pattern}|{VIDEO_TOPICS.pattern}"
    )
    return config.each_batch(
        source.subscribe(subscription, config).select("topic", "msg_value", "msg_time"),
        append_batch,
    )


def _to_landing_rows(
    events: DataFrame,
    table_name: str,
    field_paths: dict[str, str],
    **derived_columns: Column,
) -> DataFrame:
    exprs = {name: col(f"event.{field}") for name, field in field_paths.items()}
    exprs |= {
        "query_hash": substring_index("topic", "-", -1),
        "fetched_at": col("msg_time"),
        **derived_columns,
    }
    columns = (
        exprs.get(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in LANDING[table_name].items()
    )
    return events.filter(col("event").isNotNull()).select(*columns)
