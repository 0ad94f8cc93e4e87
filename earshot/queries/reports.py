"""Reports for product teams, computed directly from the landing tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import captions, influence, reports
from earshot.operators.cleaning import BODY_COLUMNS, DETAIL_COLUMNS
from earshot.operators.unify import normalize_youtube, build_product_posts
from earshot.queries.inputs import EARLIER_RUN_TIME, QueryInputs


def product_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's average sentiment by post date."""
    return reports.aggregate_daily_sentiment(
        QueryInputs(spark, data_dir).labelled_posts()
    )


def weekly_product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's weekly volume, likes, sentiment, week-over-week change and share of company posts."""
    return reports.build_weekly_report(QueryInputs(spark, data_dir).labelled_posts())


def like_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each Bluesky post's reported like count with the collected likes."""
    inputs = QueryInputs(spark, data_dir)
    return reports.reconcile_likes(
        inputs.trusted("bluesky_posts", DETAIL_COLUMNS),
        inputs.trusted("bluesky_likes", DETAIL_COLUMNS),
    )


def snapshot_changes(
    spark: SparkSession, data_dir: str, since: datetime = EARLIER_RUN_TIME
) -> DataFrame:
    """Return posts that are new or whose engagement has changed since an earlier run."""
    inputs = QueryInputs(spark, data_dir)
    return reports.snapshot_changes(
        inputs.posts(DETAIL_COLUMNS, before=since), inputs.posts(DETAIL_COLUMNS)
    )


def comment_sentiment_by_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment sentiment by video."""
    inputs = QueryInputs(spark, data_dir)
    videos = inputs.trusted("youtube_videos", omit=DETAIL_COLUMNS - {"title"})
    return reports.aggregate_comment_sentiment(
        videos, inputs.trusted("youtube_comments"), inputs.lexicon()
    )


def caption_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mention of a product in its videos' captions, with its time offset and sentiment."""
    inputs = QueryInputs(spark, data_dir)
    videos = build_product_posts(
        normalize_youtube(inputs.trusted("youtube_videos")), inputs.plan()
    )
    return captions.caption_mentions(videos, inputs.plan(), inputs.lexicon())


def keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts matched by each product keyword, and those matched by that keyword alone."""
    inputs = QueryInputs(spark, data_dir)
    return reports.keyword_yield(inputs.normalized(omit=DETAIL_COLUMNS), inputs.plan())


def top_product_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts or channels by likes for each product and platform."""
    return reports.rank_top_authors(
        QueryInputs(spark, data_dir).posts(omit=BODY_COLUMNS)
    )


def trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-growing tags per day."""
    return reports.trending_tags(QueryInputs(spark, data_dir).read("post_archive"))


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank Bluesky accounts by influence, giving more weight to likes from influential accounts."""
    inputs = QueryInputs(spark, data_dir)
    return influence.rank_accounts(
        influence.build_like_edges(
            inputs.read("bluesky_posts"), inputs.read("bluesky_likes")
        )
    )


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience overlap between products from the accounts that liked posts about both."""
    inputs = QueryInputs(spark, data_dir)
    return reports.audience_overlap(inputs.read("bluesky_likes"), inputs.plan())


def approx_audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts that liked posts about each product, per week and overall."""
    inputs = QueryInputs(spark, data_dir)
    return reports.estimate_audience_reach(inputs.read("bluesky_likes"), inputs.plan())


def approx_engagement_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate like count percentiles per product and platform."""
    return reports.estimate_engagement_percentiles(
        QueryInputs(spark, data_dir).posts(omit=DETAIL_COLUMNS)
    )
