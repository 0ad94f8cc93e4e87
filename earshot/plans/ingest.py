"""Ingest archived API responses into the buffer, or directly into the landing zone by scheduled run."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from earshot.operators import responses, schedules
from earshot.operators.catalog import TIERS, Tier, build_tracking_plan
from earshot.operators.frames import union_all
from earshot.operators.joins import bloom_prefilter
from earshot.plans.lake import Lake
from earshot.plans.parallel import for_each_table
from earshot.schemas import LANDING
from earshot.sources import scratch
from earshot.sources.storage import ManagedDirectory
from earshot.sources.tables import Table

# Schema of a load's manifest, with one row per page that contributed records.
LANDED_PAGES_SCHEMA = {
    "page_id": "bigint",
    "query_hash": "string",
    "fetched_at": "timestamp",
    "records": "bigint",
}


@dataclass(frozen=True)
class ArchivedResponses:
    """API response pages and video caption tracks archived by the collectors.

    If ``due`` is set, records are extracted only from those pages. Parents and statistics are still looked up in all
    pages, since a post and its likes may be fetched on opposite sides of a window boundary. If an ``index`` folder is
    set, these lookups are persisted there, so a run parses only the pages that arrived since the previous run.
    """

    pages: DataFrame
    tracks: DataFrame | None = None
    watch_url: str = responses.WATCH_URL
    due: DataFrame | None = None
    index: str | None = None

    def records(self, table: str) -> DataFrame:
        """Extract the records for one landing table."""
        due_pages = self.pages if self.due is None else self.due
        if table == "bluesky_likes":
            parent_keys = self._looked_up("bluesky_search", responses.found_post_keys)
            return responses.filter_by_matched_parent(
                responses.flatten_bluesky_likes(due_pages), parent_keys
            )
        if table == "youtube_comments":
            parent_keys = self._looked_up("youtube_search", responses.found_video_keys)
            return responses.filter_by_matched_parent(
                responses.flatten_youtube_comments(due_pages), parent_keys
            )
        if table == "youtube_videos":
            return self._with_stats_and_captions(
                responses.flatten_youtube_search(due_pages, self.watch_url)
            )
        return {
            "bluesky_posts": responses.flatten_bluesky_posts,
            "twitter_posts": responses.flatten_tweets,
        }[table](due_pages)

    def _with_stats_and_captions(self, videos: DataFrame) -> DataFrame:
        if self.tracks is None:
            raise ValueError("Videos cannot be ingested without their caption tracks")
        reports, tracks = (
            self._looked_up("youtube_stats", responses.latest_video_reports),
            self.tracks,
        )
        if self.due is not None:
            reports, tracks = (
                bloom_prefilter(df, videos, "video_id") for df in (reports, tracks)
            )
        stats = (
            responses.keep_latest_video_stats(reports) if self.index else reports
        ).drop(*responses.RECENCY_COLUMNS)
        return responses.join_video_captions(
            responses.join_video_stats(videos, stats), tracks
        )

    def _looked_up(
        self, endpoint: str, extract: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``extract`` to all pages of an endpoint. With an index, process only new pages and persist the results."""
        if self.index is None:
            return extract(self.pages)
        index_table = Table(
            self.pages.sparkSession,
            f"{self.index}/{endpoint}",
            dict(extract(self.pages).dtypes),
        )
        new_pages = _find_new_pages(
            self.pages.filter(col("endpoint") == endpoint),
            index_table.manifests({"page_id": "bigint"}),
        )
        if new_pages is not None:
            index_table.append(extract(new_pages), manifest=new_pages.select("page_id"))
        return index_table.read()


def _find_new_pages(pages: DataFrame, processed_pages: DataFrame) -> DataFrame | None:
    """Return the unprocessed pages, or None. They are found by id first, so the scan can skip older response bodies."""
    new_pages = pages.join(processed_pages.select("page_id"), "page_id", "left_anti")
    earliest_micros = new_pages.agg(F.min(unix_micros("fetched_at"))).first()[0]
    return (
        None
        if earliest_micros is None
        else new_pages.filter(
            col("fetched_at") >= timestamp_micros(lit(earliest_micros))
        )
    )


def ingest(
    archived: ArchivedResponses, table: str, buffer: Table, run_name: str | None = None
) -> ManagedDirectory | None:
    """Append one record type to its buffer and return the created folder. Idempotent when ``run_name`` is given."""
    return buffer.append(archived.records(table), run_name)


def ingest_runs(
    lake: Lake,
    archived: ArchivedResponses,
    catalog: DataFrame,
    tiers: Mapping[str, Tier] = TIERS,
    first_run: datetime | None = None,
    last_run: datetime | None = None,
) -> DataFrame:
    """Ingest every product's runs from ``first_run`` to ``last_run``, and return record counts per run and table.

    Each product's tier sets its schedule, and an omitted bound is open-ended. Each landing load is committed with a
    manifest of its page ids, so a record lands exactly once across products, schedules and reruns.
    """
    plan = build_tracking_plan(catalog, tiers)
    due_pages = schedules.filter_due_pages(archived.pages, plan, first_run, last_run)

    def read_landed_pages(table: str) -> DataFrame:
        return (
            lake.landing(table).manifests(LANDED_PAGES_SCHEMA).dropna(subset="page_id")
        )

    @scratch.scope()
    def ingest_new_pages(table: str) -> None:
        new_pages = due_pages.join(
            read_landed_pages(table).select("page_id"), "page_id", "left_anti"
        )
        records = scratch.materialize(
            replace(archived, due=new_pages, index=lake.index).records(table), "records"
        )
        if not records.isEmpty():
            page_counts = records.groupBy("page_id", "query_hash", "fetched_at").agg(
                count("*").alias("records")
            )
            lake.landing(table).append(records, manifest=page_counts)

    for_each_table(lake.spark, LANDING, ingest_new_pages)
    landed_pages = union_all(
        read_landed_pages(table).withColumn("table_name", lit(table))
        for table in LANDING
    )
    return schedules.count_records_per_run(landed_pages, plan, first_run, last_run)
