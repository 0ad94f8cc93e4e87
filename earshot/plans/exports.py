"""Export per-video JSON documents from the trusted tables. Re-exporting a video overwrites its documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last

from earshot.functions.text import is_full_match
from earshot.operators.ranking import top_n_per_group
from earshot.schemas import RECORDS
from earshot.sources import documents

SAFE_VIDEO_ID_PATTERN = "[A-Za-z0-9_-]{1,64}"

VIDEO_DOCUMENT_SCHEMA = {
    **{
        name: dtype
        for name, dtype in RECORDS["youtube_videos"].items()
        if name != "captions"
    },
    "published_at": "timestamp",
}
COMMENT_DOCUMENT_SCHEMA = {**RECORDS["youtube_comments"], "published_at": "timestamp"}


def _deduplicate_across_keywords(
    trusted: DataFrame, keys: list[str], count_column: str
) -> DataFrame:
    """Return the latest record per key, dropping records whose video id is not safe to use in a file name."""
    order = [desc_nulls_last("published_at"), desc(count_column), "query_hash"]
    return top_n_per_group(
        trusted.filter(is_full_match("video_id", SAFE_VIDEO_ID_PATTERN)), keys, order, 1
    )


def export_videos(videos: DataFrame, folder: str) -> DataFrame:
    """Write each video's metadata as a JSON object in ``<shard>/video-<id>.json``, and return the written files."""
    latest = _deduplicate_across_keywords(videos, ["video_id"], "view_count").select(
        *VIDEO_DOCUMENT_SCHEMA
    )
    return documents.write_objects(
        latest, folder, documents.document_path("video", "video_id")
    )


def read_videos(spark: SparkSession, folder: str) -> DataFrame:
    return documents.read_objects(spark, folder, VIDEO_DOCUMENT_SCHEMA)


def export_comments(comments: DataFrame, folder: str) -> DataFrame:
    """Write each video's comments, oldest first, as a JSON array in ``<shard>/comments-<id>.json``."""
    latest = _deduplicate_across_keywords(
        comments, ["video_id", "thread_id"], "likes"
    ).select(*COMMENT_DOCUMENT_SCHEMA)
    order = [asc_nulls_last("published_at"), "thread_id"]
    return documents.write_arrays(
        latest, folder, documents.document_path("comments", "video_id"), order
    )


def read_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per exported comment, with its position in the video's array as ``place``."""
    return documents.read_arrays(spark, folder, COMMENT_DOCUMENT_SCHEMA)
