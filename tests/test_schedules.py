"""Tests for scheduled ingestion runs, using synthetic API responses."""

import json

import pytest
from pyspark.sql.functions import col, when

from earshot import schemas
from earshot.operators.catalog import Tier
from earshot.operators.search import LookbackSearch
from earshot.plans.batch import run_batch
from earshot.plans.ingest import ArchivedResponses, ingest_runs
from earshot.plans.lake import Lake
from tests.odd_tables import keyword_hash, product
from tests.support import at, create_df, collect_rows, collect_values

TIERS = {
    name: Tier(f"@{name}", ("bluesky", "youtube"))
    for name in ("hourly", "daily", "weekly", "monthly")
}


@pytest.fixture
def archived(spark):
    """Two search responses fetched just before 11:00 on a Monday, with follow-up responses fetched at 11:00."""
    before = at("2025-03-10T10:59:58")
    after = at("2025-03-10T11:00:00")
    pages = [
        ("bluesky_search", None, {"posts": [{"uri": "p"}]}, before),
        ("youtube_search", None, {"items": [{"id": {"videoId": "v"}}]}, before),
        ("bluesky_likes", "p", {"likes": [{"actor": {"did": "ann"}}] * 2}, after),
        (
            "youtube_stats",
            None,
            {"items": [{"id": "v", "statistics": {"viewCount": "7"}}]},
            after,
        ),
        ("youtube_comments", "v", {"items": [{"id": "t"}]}, after),
        ("twitter_search", None, {"data": [{"id": "not in any tier"}]}, after),
    ]
    rows = [
        (page_id, endpoint, keyword_hash("one"), parent, json.dumps(body), fetched_at)
        for page_id, (endpoint, parent, body, fetched_at) in enumerate(pages)
    ]
    return ArchivedResponses(
        create_df(spark, schemas.API_PAGES, rows),
        create_df(spark, schemas.CAPTION_TRACKS, []),
    )


def create_catalog_df(spark, *tiers):
    return create_df(
        spark,
        schemas.CATALOG,
        [(0, "acme", [product(tier, ["one", "ONE"], tier) for tier in tiers])],
    )


def test_child_records_and_statistics_join_across_window_boundary(archived):
    def get_hourly_responses(hour: int) -> ArchivedResponses:
        due_df = archived.pages.filter(
            LookbackSearch("@hourly", at(f"2025-03-10T{hour}:00")).condition(
                "fetched_at"
            )
        )
        return ArchivedResponses(archived.pages, archived.tracks, due=due_df)

    assert collect_values(
        get_hourly_responses(11).records("youtube_videos"), "view_count"
    ) == [7]
    assert [
        get_hourly_responses(hour).records("bluesky_likes").count() for hour in (11, 12)
    ] == [0, 2]
    assert [
        get_hourly_responses(hour).records("youtube_comments").count()
        for hour in (11, 12)
    ] == [0, 1]


def test_indexed_pages_are_not_reparsed(archived, tmp_path):
    is_due = col("page_id") >= 2
    masked_df = archived.pages.withColumn("body", when(is_due, col("body")))
    for pages_df in (archived.pages, masked_df):
        assert (
            ArchivedResponses(
                pages_df, due=pages_df.filter(is_due), index=str(tmp_path)
            )
            .records("bluesky_likes")
            .count()
            == 2
        )


def test_overlapping_runs_ingest_each_record_once(spark, tmp_path, archived):
    lake = Lake(spark, str(tmp_path))
    catalog_df = create_catalog_df(spark, *TIERS)
    noon = at("2025-03-10T12:00")
    single_run_df = ingest_runs(lake, archived, catalog_df, TIERS, noon, noon)
    expected = [("hourly", "bluesky_likes", 2), ("hourly", "youtube_comments", 1)]
    assert (
        collect_rows(single_run_df, "product_id", "table_name", "records") == expected
    )
    assert [lake.landing(table).read().count() for table in schemas.LANDING] == [
        0,
        2,
        0,
        0,
        1,
    ]

    all_runs_df = ingest_runs(lake, archived, catalog_df, TIERS).filter(
        "table_name = 'bluesky_likes'"
    )
    assert collect_rows(
        all_runs_df, "product_id", "window_start", "run_time", "records"
    ) == [
        ("daily", at("2025-03-10"), at("2025-03-11"), 2),
        ("hourly", at("2025-03-10T11:00"), noon, 2),
        ("monthly", at("2025-02-14"), at("2025-03-16"), 2),
        ("weekly", at("2025-03-09"), at("2025-03-16"), 2),
    ]
    assert [lake.landing(table).read().count() for table in schemas.LANDING] == [
        1,
        2,
        0,
        1,
        1,
    ]


def test_batch_derives_product_window_from_tier(spark, tmp_path, archived, lexicon):
    lake = Lake(spark, str(tmp_path))
    for run_time, expected_likes in (
        ("2025-03-10T12:00", 0),
        ("2025-03-11T00:00:05", 2),
    ):
        run_batch(
            lake,
            create_catalog_df(spark, "daily"),
            lexicon,
            at(run_time),
            archived,
            TIERS,
            by_tier=True,
        )
        assert lake.landing("bluesky_likes").read().count() == expected_likes


def test_rejects_unknown_schedule():
    with pytest.raises(ValueError, match="@yearly"):
        Tier("@yearly", ("bluesky",))
