"""Dashboard metrics for all products, computed directly from the landing tables."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.times import timestamp_literal
from earshot.operators import dashboard
from earshot.operators.catalog import get_valid_products
from earshot.operators.cleaning import BODY_COLUMNS, DETAIL_COLUMNS
from earshot.operators.dashboard import LOAD_TIME_COLUMN
from earshot.operators.sentiment import fill_unknown, score_posts
from earshot.plans.warehouse import read_product
from earshot.queries.inputs import RUN_TIME, QueryInputs
from earshot.queries.zones import build_backfilled_warehouse


def engagement_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's post count, average likes, average replies and top platform."""
    inputs = QueryInputs(spark, data_dir)
    return dashboard.engagement_kpis(
        inputs.posts(omit=DETAIL_COLUMNS), get_valid_products(inputs.catalog())
    )


def platform_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each product's posts by platform."""
    return dashboard.platform_share(
        QueryInputs(spark, data_dir).posts(omit=DETAIL_COLUMNS)
    )


def top_liked_posts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each product's ten most liked posts."""
    posts = (
        QueryInputs(spark, data_dir)
        .posts(omit=BODY_COLUMNS)
        .withColumn(LOAD_TIME_COLUMN, timestamp_literal(run_time))
    )
    return fill_unknown(dashboard.top_liked_posts(posts))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's posts by overall sentiment."""
    return dashboard.sentiment_distribution(
        QueryInputs(spark, data_dir).labelled_posts()
    )


def sentiment_vs_engagement(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return one row per product and post, with sentiment labels and engagement counts."""
    inputs = QueryInputs(spark, data_dir)
    scored_posts = score_posts(inputs.posts(), inputs.lexicon()).withColumn(
        LOAD_TIME_COLUMN, timestamp_literal(run_time)
    )
    return dashboard.sentiment_vs_engagement(scored_posts)


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts in each product's snapshot by load date and platform."""
    return dashboard.daily_volume(
        QueryInputs(spark, data_dir).daily_history(["source"]), weight="weight"
    )


def engagement_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's likes and replies per load, with rolling averages over seven loads."""
    return dashboard.engagement_momentum(
        QueryInputs(spark, data_dir).daily_history(counters=["likes", "replies"])
    )


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's average sentiment by load date."""
    return dashboard.sentiment_trend(
        QueryInputs(spark, data_dir).daily_history(["sentiment"]), weight="weight"
    )


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available platforms and date range for each product that has data."""
    return dashboard.filter_options(
        QueryInputs(spark, data_dir).daily_history(["source"])
    )


def recent_posts(
    spark: SparkSession,
    data_dir: str,
    company_id: str = "quorvane_labs",
    product_id: str = "zelphi_phone",
    platforms: Sequence[str] = ("bluesky", "youtube"),
    start: date | None = date(2025, 3, 18),
    end: date | None = date(2025, 3, 22),
) -> DataFrame:
    """Return one product's warehouse rows, filtered by platform and date range, latest load first."""
    posts = read_product(
        build_backfilled_warehouse(QueryInputs(spark, data_dir)),
        company_id,
        product_id,
        start,
        end,
    )
    return dashboard.recent_posts(
        dashboard.filter_platforms(dashboard.filter_valid_time(posts), platforms)
    )
