"""Reports for product teams, built from trusted records and product snapshots."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    percentile_approx,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from earshot.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE, sentiment_score
from earshot.functions.text import is_filled
from earshot.functions.times import utc_date, week_start
from earshot.operators.dashboard import total
from earshot.operators.joins import broadcast_if_small
from earshot.operators.ranking import top_n_per_group
from earshot.operators.sentiment import Lexicon, with_sentiment_labels
from earshot.operators.unify import count_likes, route_to_products
from earshot.schemas import PRODUCT_KEY, PRODUCT_POST_KEY
from earshot.sources.scratch import materialize

PERCENTILES = {"likes_p50": 0.5, "likes_p90": 0.9, "likes_p99": 0.99}

# 2**14 HyperLogLog registers give a standard error of 0.8% on distinct counts.
SKETCH_BITS = 14


def _count_sentiment(label: str, alias: str) -> Column:
    return count_if(col("sentiment") == label).alias(alias)


def _mean_score() -> Column:
    return avg(sentiment_score("sentiment")).alias("avg_score")


def aggregate_daily_sentiment(posts: DataFrame) -> DataFrame:
    """Compute mean sentiment, post count and scored post count per product and post date."""
    dated_posts = posts.filter(col("created_at").isNotNull())
    return dated_posts.groupBy(
        *PRODUCT_KEY, utc_date("created_at").alias("post_date")
    ).agg(
        count("*").alias("posts"),
        count(sentiment_score("sentiment")).alias("scored_posts"),
        _mean_score(),
    )


def build_weekly_report(posts: DataFrame) -> DataFrame:
    """Aggregate weekly posts, likes and sentiment per product, with week-over-week and company share metrics."""
    dated_posts = posts.filter(col("created_at").isNotNull())
    weekly_stats = dated_posts.groupBy(
        *PRODUCT_KEY, week_start("created_at").alias("week_start")
    ).agg(
        count("*").alias("posts"),
        _count_sentiment(POSITIVE, "positive_posts"),
        _count_sentiment(NEGATIVE, "negative_posts"),
        total("likes"),
        _mean_score(),
    )
    previous_week_window = (
        Window.partitionBy(*PRODUCT_KEY)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    company_week_window = Window.partitionBy("company_id", "week_start")
    return weekly_stats.withColumns(
        {
            "previous_score": F.max("avg_score").over(previous_week_window),
            "posts_change": col("posts")
            - coalesce(F.max("posts").over(previous_week_window), lit(0)),
            "company_share": col("posts") / F.sum("posts").over(company_week_window),
        }
    )


def reconcile_likes(posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Reconcile each trusted Bluesky post's reported like count with the collected likes, and flag orphaned likes."""
    reported = posts.select("query_hash", "uri", col("like_count").alias("reported"))
    recounted = coalesce("recounted_likes", lit(0))
    difference = recounted - col("reported")
    status = (
        when(difference == 0, "equal")
        .when(difference > 0, "more")
        .when(difference < 0, "fewer")
    )
    return reported.join(count_likes(likes), ["query_hash", "uri"], "full").select(
        "query_hash",
        "uri",
        "reported",
        recounted.alias("recounted"),
        difference.alias("difference"),
        status.otherwise("no_post").alias("status"),
    )


def snapshot_changes(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return posts that are new or whose engagement changed between snapshots, with the delta for each metric."""
    metrics = ("views", "likes", "replies")
    before = old_snapshot.select(*PRODUCT_POST_KEY, struct(*metrics).alias("before"))
    after = new_snapshot.select(*PRODUCT_POST_KEY, struct(*metrics).alias("after"))
    changed = after.join(before, list(PRODUCT_POST_KEY), "left").filter(
        ~col("after").eqNullSafe(col("before"))
    )
    change_type = when(col("before").isNull(), "new").otherwise("changed")
    deltas = {
        f"{name}_delta": zeroifnull(f"after.{name}") - zeroifnull(f"before.{name}")
        for name in metrics
    }
    return changed.withColumns({"change": change_type, **deltas}).drop(
        "before", "after"
    )


def aggregate_comment_sentiment(
    videos: DataFrame, comments: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Aggregate comment sentiment per trusted video, alongside the sentiment of its title."""
    video_key = ["query_hash", "video_id"]
    count_columns = {
        f"{label}_comments": label for label in (POSITIVE, NEUTRAL, NEGATIVE)
    }
    comment_stats = (
        with_sentiment_labels(comments, {"sentiment": "comment_text"}, lexicon)
        .groupBy(*video_key)
        .agg(
            count("*").alias("comments"),
            *(_count_sentiment(label, name) for name, label in count_columns.items()),
            _mean_score(),
        )
    )
    titles = with_sentiment_labels(
        videos, {"title_sentiment": "title"}, lexicon
    ).select(*video_key, "title_sentiment")
    return titles.join(comment_stats, video_key, "left").fillna(
        0, ["comments", *count_columns]
    )


def keyword_yield(posts: DataFrame, plan: DataFrame) -> DataFrame:
    """Count the posts each product keyword matches, and how many match none of the product's other keywords.

    ``posts`` must have one row per ``query_hash``, ``source`` and ``uri``.
    """
    group_keys = [*PRODUCT_KEY, "keyword"]
    matched_posts = route_to_products(posts.select("query_hash", "source", "uri"), plan)
    keyword_count = count("*").over(Window.partitionBy(*PRODUCT_POST_KEY))
    counts = (
        matched_posts.withColumn("catchers", keyword_count)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("posts"),
            count_if(col("catchers") == 1).alias("exclusive_posts"),
        )
    )
    return (
        plan.select(*group_keys).distinct().join(counts, group_keys, "left").fillna(0)
    )


def rank_top_authors(posts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top accounts and channels by total likes for each product and platform."""
    group_keys = [*PRODUCT_KEY, "source"]
    author_stats = (
        posts.filter(col("author_uri").isNotNull())
        .groupBy(*group_keys, "author_uri")
        .agg(count("*").alias("posts"), total("likes"), total("replies"))
    )
    top_authors = top_n_per_group(
        author_stats, group_keys, [desc("likes"), desc("posts"), "author_uri"], limit
    )
    return top_authors.select(
        *group_keys, "place", "author_uri", "posts", "likes", "replies"
    )


def trending_tags(archive: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top tags by day-over-day increase in post count. Tags are case-insensitive."""
    distinct_tags = array_distinct(transform("tags", lambda tag: lower(tag)))
    tagged_posts = archive.filter(col("created_at").isNotNull() & (F.size("tags") > 0))
    post_tags = tagged_posts.select(
        utc_date("created_at").alias("post_date"), explode(distinct_tags).alias("tag")
    )
    daily_counts = (
        post_tags.filter(is_filled("tag"))
        .groupBy("post_date", "tag")
        .agg(count("*").alias("posts"))
    )

    previous_day_window = (
        Window.partitionBy("tag").orderBy(unix_date("post_date")).rangeBetween(-1, -1)
    )
    with_previous = daily_counts.withColumn(
        "previous_posts", coalesce(F.max("posts").over(previous_day_window), lit(0))
    )
    delta = col("posts") - col("previous_posts")
    top_tags = top_n_per_group(
        with_previous.filter(delta > 0),
        ["post_date"],
        [delta.desc(), desc("posts"), "tag"],
        limit,
    )
    return top_tags.select("post_date", "place", "tag", "posts", "previous_posts")


def estimate_audience_reach(likes: DataFrame, plan: DataFrame) -> DataFrame:
    """Estimate distinct accounts that liked each product's Bluesky posts, per collection week and overall (``'all'``).

    Likes are pre-aggregated into one HyperLogLog sketch per keyword and week before the shuffle. Sketches merge
    without double counting, so the per-product and overall estimates need no second pass.
    """
    account_sketch = hll_sketch_agg(xxhash64("actor_did"), SKETCH_BITS)
    sketches = (
        likes.dropna(subset=["post_uri", "actor_did"])
        .groupBy("query_hash", week_start("fetched_at").alias("week"))
        .agg(account_sketch.alias("sketch"))
    )
    routed = route_to_products(sketches.withColumn("source", lit("bluesky")), plan)
    periods = routed.withColumn(
        "period", explode(array(col("week").cast("string"), lit("all")))
    )
    return periods.groupBy(*PRODUCT_KEY, "period").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("accounts")
    )


def audience_overlap(likes: DataFrame, plan: DataFrame) -> DataFrame:
    """Count the accounts that liked Bluesky posts about both products of each pair, with ``jaccard`` and ``lift``.

    Accounts are first aggregated by product set, so pairs are generated once per distinct set, avoiding a self-join
    on likes. The size of each set is bounded by the size of the catalog.
    """
    likers = (
        likes.dropna(subset=["post_uri", "actor_did"])
        .select("query_hash", "actor_did")
        .distinct()
    )
    routed = route_to_products(likers.withColumn("source", lit("bluesky")), plan)
    accounts = routed.groupBy("actor_did").agg(
        sort_array(collect_set(struct(*PRODUCT_KEY))).alias("products")
    )
    product_set_counts = materialize(accounts.groupBy("products").count(), "tastes")
    total_accounts = product_set_counts.agg(F.sum("count")).first()[0]

    exploded = product_set_counts.withColumn("product", explode("products"))
    audience_sizes = broadcast_if_small(
        exploded.groupBy("product").agg(F.sum("count").alias("accounts"))
    )
    pairs = exploded.withColumn("other", explode("products")).filter(
        col("product") != col("other")
    )
    pair_counts = pairs.groupBy("product", "other").agg(
        F.sum("count").alias("shared_accounts")
    )
    size, other_size, overlap = (
        col(name).cast("double")
        for name in ("accounts", "other_accounts", "shared_accounts")
    )
    return (
        pair_counts.join(audience_sizes, "product")
        .join(audience_sizes.toDF("other", "other_accounts"), "other")
        .select(
            "product.*",
            *(col(f"other.{name}").alias(f"other_{name}") for name in PRODUCT_KEY),
            *("accounts", "other_accounts", "shared_accounts"),
            (overlap / (size + other_size - overlap)).alias("jaccard"),
            (overlap * total_accounts / (size * other_size)).alias("lift"),
        )
    )


def estimate_engagement_percentiles(
    posts: DataFrame,
    percentiles: Mapping[str, float] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate like count percentiles per product and platform, since viral posts skew the mean."""
    group_keys = [*PRODUCT_KEY, "source"]
    estimates = percentile_approx(
        "likes", list(percentiles.values()), round(1 / rank_error)
    )
    summaries = (
        posts.filter(col("likes").isNotNull())
        .groupBy(*group_keys)
        .agg(
            count("*").alias("posts"),
            estimates.alias("estimates"),
            F.max("likes").alias("max_likes"),
        )
    )
    percentile_columns = (
        col("estimates")[index].alias(name) for index, name in enumerate(percentiles)
    )
    return summaries.select(*group_keys, "posts", *percentile_columns, "max_likes")
