"""Queries that ingest archived API responses."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import responses
from earshot.operators.audits import audit_responses
from earshot.operators.catalog import TIERS
from earshot.plans.ingest import ArchivedResponses, ingest, ingest_runs
from earshot.queries.inputs import WATCH_URL, QueryInputs, create_temp_lake
from earshot.schemas import RECORDS

TIER_SCHEDULES = {"premium": "@hourly", "standard": "@daily", "basic": "@weekly"}


def _ingest_to_buffer(archive: ArchivedResponses, table: str) -> DataFrame:
    buffer = create_temp_lake(archive.pages.sparkSession).buffer(table)
    ingest(archive, table, buffer)
    return buffer.read().select("query_hash", *RECORDS[table])


def _read_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return QueryInputs(spark, data_dir).read("api_pages")


def ingest_bluesky_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posts from Bluesky search responses into the buffer and read them back."""
    return _ingest_to_buffer(
        ArchivedResponses(_read_api_pages(spark, data_dir)), "bluesky_posts"
    )


def ingest_bluesky_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest likes on the posts matched by each keyword into the buffer and read them back."""
    return _ingest_to_buffer(
        ArchivedResponses(_read_api_pages(spark, data_dir)), "bluesky_likes"
    )


def ingest_twitter_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posts from Twitter search responses into the buffer and read them back."""
    return _ingest_to_buffer(
        ArchivedResponses(_read_api_pages(spark, data_dir)), "twitter_posts"
    )


def ingest_youtube_videos(
    spark: SparkSession, data_dir: str, watch_url: str = WATCH_URL
) -> DataFrame:
    """Ingest videos from YouTube search responses, with statistics and captions, into the buffer and read them back."""
    caption_tracks = QueryInputs(spark, data_dir).read("caption_tracks")
    return _ingest_to_buffer(
        ArchivedResponses(_read_api_pages(spark, data_dir), caption_tracks, watch_url),
        "youtube_videos",
    )


def ingest_youtube_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest comments on the videos matched by each keyword into the buffer and read them back."""
    return _ingest_to_buffer(
        ArchivedResponses(_read_api_pages(spark, data_dir)), "youtube_comments"
    )


def scheduled_ingestion(
    spark: SparkSession, data_dir: str, schedules: Mapping[str, str] = TIER_SCHEDULES
) -> DataFrame:
    """Replay the full archive into the landing zone on each product's schedule and count the records per run."""
    inputs = QueryInputs(spark, data_dir)
    tier_overrides = {
        name: replace(TIERS[name], schedule=schedule)
        for name, schedule in schedules.items()
    }
    archive = ArchivedResponses(
        inputs.read("api_pages"), inputs.read("caption_tracks"), WATCH_URL
    )
    return ingest_runs(
        create_temp_lake(spark), archive, inputs.catalog(), {**TIERS, **tier_overrides}
    )


def latest_video_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's latest engagement counts, duration and definition."""
    return responses.latest_video_stats(_read_api_pages(spark, data_dir))


def pick_caption_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one English caption track per video."""
    return responses.pick_caption_track(
        QueryInputs(spark, data_dir).read("caption_tracks")
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records ingestion would produce per network and keyword, without writing them."""
    return responses.ingest_counts(_read_api_pages(spark, data_dir))


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unusable and empty responses per endpoint and day."""
    return audit_responses(_read_api_pages(spark, data_dir))
