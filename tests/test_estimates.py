import math

import pytest
from pyspark.sql.functions import col, lit

from earshot.operators.reports import estimate_audience_reach
from earshot.queries import reports
from earshot.queries.catalog_sql import TRACKING_PLAN
from earshot.queries.common_sql import to_utc
from earshot.queries.zones_sql import UNIFY_PRODUCT_POSTS
from tests.support import at, create_df, collect_rows, run_sql


@pytest.fixture(params=["collected", "odd"])
def folder(request, data_root, odd_dir):
    return str(data_root / "sf0.1") if request.param == "collected" else odd_dir


def test_approx_reach_is_close_to_exact_count(spark, folder):
    exact_sql = f"""
        SELECT company_id, product_id, period, count(DISTINCT actor_did)
        FROM (SELECT *, unnest([date_trunc('week', {to_utc("fetched_at")})::DATE::VARCHAR, 'all']) AS period
              FROM bluesky_likes WHERE post_uri IS NOT NULL AND actor_did IS NOT NULL)
        JOIN ({TRACKING_PLAN}) USING (query_hash) WHERE network = 'bluesky' GROUP BY ALL"""
    estimates = collect_rows(reports.approx_audience_reach(spark, folder))
    for (*key, estimate), (*expected_key, count) in zip(
        estimates, collect_rows(run_sql(folder, exact_sql)), strict=True
    ):
        assert (
            key == expected_key
            and estimate >= 1
            and estimate == pytest.approx(count, rel=0.03, abs=1)
        )


def test_approx_reach_deduplicates_large_audience_across_keywords(spark):
    likes_df = spark.range(900_000).select(
        (col("id") % 2).cast("string").alias("query_hash"),
        (col("id") % 300_001).cast("string").alias("actor_did"),
        lit("viral").alias("post_uri"),
        lit(at("2025-03-10")).alias("fetched_at"),
    )
    schema = dict.fromkeys(
        ["company_id", "product_id", "keyword", "query_hash", "network"], "string"
    )
    plan_df = create_df(
        spark,
        schema,
        [("acme", "phone", query_hash, query_hash, "bluesky") for query_hash in "01"],
    )
    reach = dict(
        collect_rows(estimate_audience_reach(likes_df, plan_df), "period", "accounts")
    )
    assert reach == pytest.approx({"2025-03-10": 300_001, "all": 300_001}, rel=0.03)


def test_approx_percentiles_are_within_rank_tolerance(spark, folder):
    exact_sql = f"""
        SELECT company_id, product_id, source, list(likes ORDER BY likes)
        FROM ({UNIFY_PRODUCT_POSTS}) WHERE likes IS NOT NULL GROUP BY ALL"""
    estimates = collect_rows(reports.approx_engagement_percentiles(spark, folder))
    for estimate, (*key, likes) in zip(
        estimates, collect_rows(run_sql(folder, exact_sql)), strict=True
    ):
        assert [*estimate[:4], estimate[-1]] == [*key, len(likes), likes[-1]]
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[4:7]):
            min_rank = math.floor((quantile - 0.005) * len(likes))
            max_rank = math.ceil((quantile + 0.005) * len(likes))
            assert value in likes[max(min_rank, 1) - 1 : max_rank]
