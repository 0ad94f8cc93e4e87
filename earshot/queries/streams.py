"""Queries on the archived messages. Most run a streaming job over all available input and return its output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit
from pyspark.sql.streaming import StreamingQuery

from earshot.operators import activity, responses
from earshot.plans.lake import Lake
from earshot.queries.inputs import WATCH_URL, QueryInputs
from earshot.schemas import API_PAGES, PRODUCT_KEY, RECORDS, TOPIC_RECORDS, to_ddl
from earshot.sources.scratch import new_folder
from earshot.sources.tables import Table
from earshot.streaming import (
    alerts,
    firehose,
    landing,
    monitors,
    normalize,
    polls,
    rejections,
    routing,
)
from earshot.streaming.runs import StreamRun
from earshot.streaming.topics import ORIGIN_COLUMNS, FileTopics, stream_files

_POSITION = ("msg_partition", "msg_offset")


class _StreamReplay:
    """Replays the archived messages as a streaming source, with fresh checkpoint and output directories."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        temp_dir = new_folder(spark, "stream").path
        self.inputs = QueryInputs(spark, data_dir)
        self.source = FileTopics(spark, self.inputs.path("topic_records"))
        self.run = StreamRun(f"{temp_dir}/checkpoint")
        self.output = f"{temp_dir}/output"
        self.sink = FileTopics(spark, self.output)

    def pages(self) -> DataFrame:
        return stream_files(self.inputs.spark, self.inputs.path("api_pages"), API_PAGES)

    def published(self, query: StreamingQuery) -> DataFrame:
        """Wait for the query to finish and return its output messages with their source topic, partition and offset."""
        query.awaitTermination()
        origin_cols = (
            _extract_header(header, TOPIC_RECORDS[column]).alias(column)
            for header, column in ORIGIN_COLUMNS.items()
        )
        output_cols = (
            col("topic").alias("out_topic"),
            col("msg_key").alias("out_key"),
            "msg_value",
            "headers",
        )
        return self.sink.read().select(*origin_cols, *output_cols)


def _extract_header(name: str, kind: str) -> Column:
    return col("headers")[name].cast(kind).alias(name)


def _decode_messages(messages: DataFrame, schema: str) -> DataFrame:
    return messages.select(
        "*", inline(array(from_json("msg_value", f"struct<{schema}>")))
    )


def stream_firehose_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route new firehose posts to the topic of each matching keyword."""
    replay = _StreamReplay(spark, data_dir)
    messages = replay.published(
        firehose.capture_firehose(
            replay.source, replay.inputs.catalog(), replay.sink, replay.run
        )
    )
    return messages.select(
        _extract_header("keyword", "string"), *_POSITION, "out_topic", "msg_value"
    )


def stream_parse_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the author, timestamp and text of every event on a Bluesky keyword topic."""
    replay = _StreamReplay(spark, data_dir)
    messages = replay.published(
        firehose.parse_topics(replay.source, replay.sink, replay.run)
    )
    return _decode_messages(messages, firehose.PARSED_POST_SCHEMA).select(
        "topic", *_POSITION, "out_topic", "uri", "created_at", "text"
    )


def stream_new_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new videos in each poll, and flag polls that may have missed some."""
    replay = _StreamReplay(spark, data_dir)
    new_videos = Table(spark, replay.output, polls.NEW_VIDEOS_SCHEMA)
    polls.detect_new_videos(replay.pages(), new_videos, replay.run).awaitTermination()
    return new_videos.read()


def stream_video_capture(
    spark: SparkSession, data_dir: str, watch_url: str = WATCH_URL
) -> DataFrame:
    """Enrich new videos with statistics and captions, and publish them to their keyword topics."""
    replay = _StreamReplay(spark, data_dir)
    tracks = replay.inputs.read("caption_tracks")
    query = polls.capture_videos(
        replay.pages(), lambda: tracks, replay.sink, replay.run, watch_url
    )
    stats_schema = to_ddl(
        {name: RECORDS["youtube_videos"][name] for name in responses.VIDEO_STATS}
    )
    return _decode_messages(replay.published(query), polls.VIDEO_EVENT_SCHEMA).select(
        *(
            _extract_header("page_id", "bigint"),
            _extract_header("list_index", "int"),
            "out_topic",
        ),
        *(col("videoId").alias("video_id"), "title", "description", "url", "channel"),
        *(col("publishedAt").alias("published_at"), "tags", "thumbnail"),
        *(col("statistics").cast(f"struct<{stats_schema}>"), "captions"),
    )


def stream_normalize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize events from all keyword topics and merge them into per-product topics."""
    replay = _StreamReplay(spark, data_dir)
    query = normalize.normalize_products(
        replay.source, replay.inputs.catalog(), replay.sink, replay.run
    )
    events = _decode_messages(
        replay.published(query), normalize.NORMALIZED_EVENT_SCHEMA
    ).select("*", "_meta.*")
    handler = col("source").alias("handler")
    return events.select(
        *PRODUCT_KEY,
        "topic",
        *_POSITION,
        "out_topic",
        handler,
        "uri",
        "text",
        "created_at",
    )


def stream_route_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route normalized events to their product's topic, keyed by sentiment."""
    replay = _StreamReplay(spark, data_dir)
    messages = replay.published(
        routing.route_sentiment(
            replay.source, replay.inputs.lexicon(), replay.sink, replay.run
        )
    )
    return messages.select("topic", *_POSITION, "out_topic", "out_key", "msg_value")


def stream_live_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline end to end, from the firehose to sentiment-labelled product topics."""
    replay = _StreamReplay(spark, data_dir)
    catalog = replay.inputs.catalog()
    lexicon = replay.inputs.lexicon()
    messages = replay.published(
        routing.live_sentiment(replay.source, catalog, lexicon, replay.sink, replay.run)
    )
    events = _decode_messages(messages, normalize.NORMALIZED_EVENT_SCHEMA).select(
        "*", "_meta.*"
    )
    return events.select(
        *PRODUCT_KEY,
        "query_hash",
        *_POSITION,
        "out_topic",
        "out_key",
        "uri",
        "text",
        "created_at",
    )


def stream_rejections(
    spark: SparkSession, data_dir: str, out_topic: str = rejections.DEAD_LETTER_TOPIC
) -> DataFrame:
    """Publish messages rejected by a handler or the sentiment router to the dead-letter topic, with the reason."""
    replay = _StreamReplay(spark, data_dir)
    dlq = rejections.DeadLetterQueue(spark, f"{replay.output}-counts", out_topic)
    dlq.start(
        replay.source, replay.inputs.catalog(), replay.sink, replay.run
    ).awaitTermination()
    dead_letter = from_json("msg_value", to_ddl(rejections.DEAD_LETTER_SCHEMA))
    *metadata_cols, value_col = rejections.DEAD_LETTER_SCHEMA
    messages = replay.sink.read().select(
        col("topic").alias("out_topic"), inline(array(dead_letter))
    )
    return messages.select(*metadata_cols, "out_topic", value_col)


def stream_land_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posts and videos from all keyword topics into the landing zone, and return the union of both tables."""
    replay = _StreamReplay(spark, data_dir)
    lake = Lake(spark, replay.output)
    landing.ingest_live_posts(replay.source, lake, replay.run).awaitTermination()
    tables = ("bluesky_posts", "youtube_videos")
    posts, videos = (
        lake.landing(table).read().withColumn("table_name", lit(table))
        for table in tables
    )
    return posts.unionByName(videos, allowMissingColumns=True).select(
        "table_name",
        "query_hash",
        "fetched_at",
        "uri",
        *landing.POST_FIELDS,
        *RECORDS["youtube_videos"],
    )


def stream_event_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages on all topics."""
    replay = _StreamReplay(spark, data_dir)
    counter = monitors.EventCounter(spark, replay.output)
    counter.start(replay.source, replay.run).awaitTermination()
    return counter.read()


def stream_recent_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a feed of the 20 most recent messages across all topics."""
    replay = _StreamReplay(spark, data_dir)
    feed = monitors.RecentFeed(spark, replay.output)
    feed.start(replay.source, replay.run).awaitTermination()
    return feed.read()


def stream_latest_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest record for each video on the YouTube topics."""
    replay = _StreamReplay(spark, data_dir)
    videos = monitors.LatestVideos(spark, replay.output)
    videos.start(replay.source, replay.run).awaitTermination()
    return videos.read()


def stream_sentiment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly sentiment per product, and alert on sharp changes."""
    replay = _StreamReplay(spark, data_dir)
    monitor = alerts.SentimentAlerts(spark, replay.output)
    monitor.start(
        replay.source, replay.inputs.catalog(), replay.inputs.lexicon(), replay.run
    ).awaitTermination()
    return monitor.read()


def stream_engagement_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly likes and reposts per post, and flag spikes."""
    replay = _StreamReplay(spark, data_dir)
    monitor = alerts.EngagementSpikes(spark, replay.output)
    monitor.start(replay.source, replay.run).awaitTermination()
    return monitor.read()


def message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total messages, rejected messages and subscribed products per keyword topic."""
    inputs = QueryInputs(spark, data_dir)
    return normalize.audit_messages(inputs.read("topic_records"), inputs.catalog())


def cumulative_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of messages for the last 2,000 non-empty one-second buckets."""
    return activity.cumulative_events(
        QueryInputs(spark, data_dir).read("topic_records")
    )
