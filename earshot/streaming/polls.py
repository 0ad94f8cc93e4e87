"""Detect new videos. YouTube has no firehose, so each keyword's latest videos are polled and diffed against the last poll.

The state is one marker per keyword: the first video of its last poll. A marker depends only on its own poll, so a
batch does not need to process a keyword's polls sequentially; each poll is simply paired with the previous one.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    lit,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.payloads import to_object
from earshot.operators import responses
from earshot.operators.frames import with_column_evaluated_once
from earshot.operators.joins import make_key_prefilter
from earshot.operators.ranking import keep_max_per_key, with_lag
from earshot.schemas import RECORDS
from earshot.sources.tables import Table
from earshot.streaming.live_tables import UpsertTable
from earshot.streaming.runs import StreamRun
from earshot.streaming.topics import Sink, to_messages

NEW_VIDEOS_SCHEMA = {
    "query_hash": "string",
    "page_id": "bigint",
    "list_index": "int",
    "video_id": "string",
    "gap": "boolean",
}

# Message schema for the youtube-<query_hash> topics.
VIDEO_STATISTICS_SCHEMA = "viewCount: bigint, likeCount: bigint, commentCount: bigint, duration: string, definition: string"
VIDEO_EVENT_SCHEMA = f"""
    videoId: string, title: string, description: string, url: string, channel: string, publishedAt: string,
    tags: string, thumbnail: string, statistics: struct<{VIDEO_STATISTICS_SCHEMA}>, captions: string"""

_POLL_ORDER_COLUMNS = responses.PAGE_ORDER_COLUMNS
_STATS_SNAPSHOT_SCHEMA = {
    **dict(zip(responses.RECENCY_COLUMNS, ("timestamp", "bigint", "int"))),
    **{name: RECORDS["youtube_videos"][name] for name in responses.VIDEO_STATS},
}


def filter_non_empty_polls(pages: DataFrame) -> DataFrame:
    """Return the polls that contain at least one video, with the video results in ``items``."""
    videos = F.filter(
        responses.parse_page_items("youtube_poll"),
        lambda item: item["id"]["videoId"].isNotNull(),
    )
    polls = with_column_evaluated_once(
        pages.filter(col("endpoint") == "youtube_poll"), "items", videos
    )
    return polls.filter(size("items") > 0).select(
        "query_hash", *_POLL_ORDER_COLUMNS, "items"
    )


def _get_poll_markers(polls: DataFrame) -> DataFrame:
    return polls.select(
        "query_hash", *_POLL_ORDER_COLUMNS, col("items.id.videoId")[0].alias("marker")
    )


def find_new_videos(polls: DataFrame, markers: DataFrame) -> DataFrame:
    """Return one ``item`` row for each result listed before the previous poll's marker.

    If the marker is no longer listed, all results are returned with ``gap`` set. ``markers`` holds the state from
    earlier polls. A keyword's first poll has no baseline, so it produces no rows.
    """
    all_markers = _get_poll_markers(polls).unionByName(
        markers, allowMissingColumns=True
    )
    previous_markers = (
        with_lag(all_markers, ["query_hash"], _POLL_ORDER_COLUMNS, "marker")
        .select("page_id", "previous")
        .dropna()
    )
    marker_position = array_position("items.id.videoId", col("previous")).cast("int")
    new_items = when(marker_position == 0, col("items")).otherwise(
        F.slice("items", 1, marker_position - 1)
    )
    return polls.join(previous_markers, "page_id").select(
        "query_hash",
        "page_id",
        (marker_position == 0).alias("gap"),
        posexplode(new_items).alias("list_index", "item"),
    )


def _start_new_video_stream(
    pages: DataFrame,
    run: StreamRun,
    on_batch: Callable[[DataFrame, DataFrame, int], None],
) -> StreamingQuery:
    """Start a stream that calls ``on_batch`` with each micro-batch's new videos, pages and batch ID."""
    markers = UpsertTable(
        pages.sparkSession,
        f"{run.checkpoint}/markers",
        {"query_hash": "string"},
        {"marker": "string"},
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        polls = filter_non_empty_polls(batch).persist()
        try:
            on_batch(
                find_new_videos(polls, markers.read(before=batch_id)), batch, batch_id
            )
            markers.upsert(
                keep_max_per_key(
                    _get_poll_markers(polls),
                    ["query_hash"],
                    [*_POLL_ORDER_COLUMNS, "marker"],
                ),
                batch_id,
            )
        finally:
            polls.unpersist()

    return run.each_batch(pages, process_batch)


def detect_new_videos(
    pages: DataFrame, output: Table, run: StreamRun
) -> StreamingQuery:
    """Append new videos to ``output`` as ``NEW_VIDEOS_SCHEMA`` rows. API pages must arrive in fetch order."""

    def write_batch(new_videos: DataFrame, batch: DataFrame, batch_id: int) -> None:
        output.append(
            new_videos.withColumn("video_id", col("item.id.videoId")),
            run.batch_name(output.spark, batch_id),
        )

    return _start_new_video_stream(
        pages.filter(col("endpoint") == "youtube_poll"), run, write_batch
    )


def enrich_videos(videos: DataFrame, stats: DataFrame, tracks: DataFrame) -> DataFrame:
    """Add ``captions`` and a ``statistics`` struct, which is null for videos without statistics."""
    nested_stats = stats.select(
        "video_id", struct(*responses.VIDEO_STATS).alias("statistics")
    )
    return responses.join_video_captions(
        responses.join_video_stats(videos, nested_stats), tracks
    )


def capture_videos(
    pages: DataFrame,
    tracks: Callable[[], DataFrame],
    sink: Sink,
    run: StreamRun,
    watch_url: str = responses.WATCH_URL,
) -> StreamingQuery:
    """Publish each new video, with its statistics and English captions, to its keyword's topic.

    Statistics pages are parsed once, on arrival, and upserted into a table of the latest statistics per video.
    ``tracks`` is called for every batch to pick up the caption tracks of new videos.
    """
    latest_stats = UpsertTable(
        pages.sparkSession,
        f"{run.checkpoint}/stats",
        {"video_id": "string"},
        _STATS_SNAPSHOT_SCHEMA,
        by_value=True,
    )
    origin_headers = {"page_id": "page_id", "list_index": "list_index"}
    event = to_object(
        col("video_id").alias("videoId"),
        *("title", "description", "url", "channel"),
        col("published_at").alias("publishedAt"),
        *("tags", "thumbnail"),
        col("statistics")
        .cast(f"struct<{VIDEO_STATISTICS_SCHEMA}>")
        .alias("statistics"),
        "captions",
    )

    def publish_batch(new_videos: DataFrame, batch: DataFrame, batch_id: int) -> None:
        latest_stats.upsert(responses.latest_video_reports(batch), batch_id)
        videos = new_videos.select(
            "query_hash",
            *origin_headers,
            *responses.extract_video_fields(col("item"), watch_url),
        )
        prefilter = make_key_prefilter(videos.select("video_id"))
        enriched = enrich_videos(
            videos, latest_stats.read(narrow=prefilter), prefilter(tracks())
        )
        topic = concat(lit("youtube-"), "query_hash")
        sink.send(
            to_messages(enriched, topic, event, headers=origin_headers), run, batch_id
        )

    return _start_new_video_stream(pages, run, publish_batch)
