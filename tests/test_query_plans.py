"""Test the physical plan properties that determine query scalability."""

import pytest

from earshot.queries.registry import get_all_queries
from tests.support import get_executed_plan


@pytest.fixture
def plan_of(spark, data_dir, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return lambda name: get_executed_plan(get_all_queries()[name](spark, data_dir))


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    "name",
    [
        "product_daily_sentiment",
        "sentiment_trend",
        "search_by_relevance",
        "ingest_counts",
        "stream_routes",
    ],
)
def test_plan_has_no_cross_joins_python_udfs_or_single_partition_shuffles(
    plan_of, name
):
    plan = plan_of(name)
    assert not any(
        node in plan
        for node in (
            "CartesianProduct",
            "NestedLoopJoin",
            "EvalPython",
            "SinglePartition",
        )
    )


@pytest.mark.parametrize(
    "name", ["sentiment_scores", "match_keywords", "search_posts", "filter_post_facets"]
)
def test_text_queries_scan_once_and_never_shuffle(plan_of, name):
    plan = plan_of(name)
    assert (
        len(find_file_scans(plan, "post_archive")) == 1
        and "ShuffleQueryStage" not in plan
    )


def test_filters_are_pushed_down_to_scan(plan_of):
    assert (
        "EqualTo(endpoint,youtube_stats)"
        in find_file_scans(plan_of("latest_video_stats"), "api_pages")[0]
    )
    assert (
        "GreaterThanOrEqual(created_at"
        in find_file_scans(plan_of("lookback_posts"), "post_archive")[0]
    )


def test_response_body_is_parsed_once(plan_of):
    assert plan_of("latest_video_stats").count("from_json(") == 1


def test_ingestion_dry_run_scans_api_pages_once(plan_of):
    plan = plan_of("ingest_counts")
    assert len(find_file_scans(plan, "api_pages")) == 1 and "Join" not in plan


def test_engagement_kpis_prunes_captions_and_description_columns(plan_of):
    [videos_scan] = find_file_scans(plan_of("engagement_kpis"), "youtube_videos")
    assert "captions" not in videos_scan and "description" not in videos_scan


@pytest.mark.parametrize("name", ["keyword_yield", "platform_share", "daily_volume"])
def test_post_count_queries_do_not_scan_likes(plan_of, name):
    assert find_file_scans(plan_of(name), "bluesky_likes") == []


@pytest.mark.parametrize(
    "name",
    ["top_liked_posts", "search_top_posts", "top_product_authors", "trending_tags"],
)
def test_top_n_queries_apply_partial_limit_before_shuffle(plan_of, name):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in plan_of(name).splitlines()
    )
