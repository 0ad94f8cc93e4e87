"""Streaming topic monitors: total message count, most recent messages, and the latest state of each video."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.payloads import parse_json_object
from earshot.functions.text import is_filled
from earshot.functions.times import parse_iso
from earshot.operators.activity import FEED_COLUMNS, get_latest_messages
from earshot.operators.frames import with_column_evaluated_once
from earshot.streaming.live_tables import UpsertTable
from earshot.streaming.runs import StreamRun
from earshot.streaming.topics import ALL_TOPICS, Source, Subscription

VIDEO_TOPICS = Subscription(pattern="youtube-.*")


class EventCounter:
    """A running count of messages across all topics, published after each batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(spark, path, {}, {"events": "bigint"})

    def start(self, source: Source, config: StreamRun) -> StreamingQuery:
        count_df = source.subscribe(ALL_TOPICS, config).agg(count("*").alias("events"))
        return config.each_batch(count_df, self._table.replace, "complete")

    def read(self) -> DataFrame:
        return self._table.read().agg(zeroifnull(F.max("events")).alias("events"))


class RecentFeed:
    """The most recent messages across all topics. Each batch is ranked only against the stored feed."""

    def __init__(self, spark: SparkSession, path: str, size: int = 20) -> None:
        self._table = UpsertTable(spark, path, {"place": "int"}, FEED_COLUMNS)
        self._size = size

    def start(self, source: Source, config: StreamRun) -> StreamingQuery:
        return config.each_batch(
            source.subscribe(ALL_TOPICS, config).select(*FEED_COLUMNS), self._update
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _update(self, messages: DataFrame, batch_id: int) -> None:
        candidates = messages.unionByName(
            self._table.read(before=batch_id).drop("place")
        )
        self._table.replace(get_latest_messages(candidates, self._size), batch_id)


class LatestVideos:
    """The latest record and message count for each video across all video topics."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        value_schema = {
            "published_at": "timestamp",
            "title": "string",
            "view_count": "bigint",
            "messages": "bigint",
        }
        self._table = UpsertTable(spark, path, {"video_id": "string"}, value_schema)

    def start(self, source: Source, config: StreamRun) -> StreamingQuery:
        """Start the query, upserting only the videos in each batch. There is no watermark, so late data is kept."""
        schema = "videoId: string, title: string, publishedAt: string, statistics: struct<viewCount: bigint>"
        events = with_column_evaluated_once(
            source.subscribe(VIDEO_TOPICS, config),
            "event",
            parse_json_object("msg_value", schema),
        )
        parsed_df = events.filter(is_filled("event.videoId")).withColumn(
            "published_at", parse_iso("event.publishedAt")
        )
        version = struct(
            *(
                "published_at",
                "msg_time",
                "topic",
                "msg_partition",
                "msg_offset",
                "event.title",
            ),
            col("event.statistics.viewCount").alias("view_count"),
        )
        videos = (
            parsed_df.filter(col("published_at").isNotNull())
            .groupBy(col("event.videoId").alias("video_id"))
            .agg(F.max(version).alias("latest"), count("*").alias("messages"))
        )
        return config.each_batch(
            videos.select("video_id", "latest.*", "messages"),
            self._table.upsert,
            "update",
        )

    def read(self) -> DataFrame:
        return self._table.read()
