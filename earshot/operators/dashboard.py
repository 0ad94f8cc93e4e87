"""Dashboard filters, views and metrics over warehouse rows.

Metrics are grouped ``by`` product, so one pass covers all products; pass ``by=()`` for a global aggregate. Time series
use the load time unless ``time`` names another column, such as ``created_at``. For pre-aggregated input, ``weight``
names the column holding the number of posts each row represents.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from earshot.functions.sentiment import sentiment_score
from earshot.functions.times import timestamp_literal, parse_iso, utc_date
from earshot.operators.ranking import with_row_number, top_n_per_group
from earshot.schemas import PRODUCT_KEY, PRODUCT_POST_KEY

LOAD_TIME_COLUMN = "transaction_timestamp"
NO_PLATFORM = "N/A"

COUNTER_COLUMNS = (
    "likes",
    "views",
    "shares",
    "dislikes",
    "reposts",
    "quotes",
    "replies",
)
LABEL_COLUMNS = (
    "text_sentiment",
    "title_sentiment",
    "description_sentiment",
    "sentiment",
)


def total(counter_col: str) -> Column:
    """Sum a counter column, keeping its name. The result is 0 if all values are null."""
    return coalesce(F.sum(counter_col), lit(0)).alias(counter_col)


def _row_weight(weight: str | None) -> Column:
    return col(weight) if weight else lit(1)


def filter_valid_time(rows: DataFrame, time: str = LOAD_TIME_COLUMN) -> DataFrame:
    """Keep rows with a non-null timestamp, first parsing the column as ISO 8601 if it is a string."""
    if dict(rows.dtypes)[time] == "string":
        rows = rows.withColumn(time, parse_iso(time))
    return rows.filter(col(time).isNotNull())


def filter_platforms(rows: DataFrame, platforms: Sequence[str]) -> DataFrame:
    """Keep rows from the given platforms. An empty list matches no rows."""
    return rows.filter(col("source").isin(list(platforms)))


def filter_date_range(
    rows: DataFrame, start: date | None, end: date | None, time: str = LOAD_TIME_COLUMN
) -> DataFrame:
    """Keep rows between two UTC dates, inclusive. No filter is applied if either bound is None."""
    if start is None or end is None:
        return rows
    return rows.filter(
        (col(time) >= timestamp_literal(start))
        & (col(time) < timestamp_literal(end + timedelta(days=1)))
    )


def dashboard_view(rows: DataFrame) -> DataFrame:
    """Select the columns for the engagement dashboard."""
    return rows.select(
        LOAD_TIME_COLUMN,
        "source",
        "uri",
        "author_uri",
        "title",
        "description",
        "sentiment",
        *COUNTER_COLUMNS,
    )


def sentiment_view(rows: DataFrame) -> DataFrame:
    """Select the columns for the sentiment page."""
    return rows.select(
        *PRODUCT_POST_KEY,
        LOAD_TIME_COLUMN,
        "author_uri",
        "title",
        "description",
        *COUNTER_COLUMNS,
        *LABEL_COLUMNS,
    )


def sentiment_vs_engagement(rows: DataFrame) -> DataFrame:
    """Return each post's sentiment labels, numeric score and counters for the scatter plot."""
    return sentiment_view(rows).withColumn(
        "sentiment_score", sentiment_score("sentiment")
    )


def engagement_kpis(rows: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Compute KPIs for each of ``products``, or globally if None. With no posts, they default to 0 and ``'N/A'``."""
    by = () if products is None else PRODUCT_KEY
    per_platform = rows.groupBy(*by, "source").agg(
        count("*").alias("posts"),
        *(F.sum(col(name).cast("double")).alias(name) for name in ("likes", "replies")),
        *(count(name).alias(f"with_{name}") for name in ("likes", "replies")),
    )
    platform_sort_key = when(col("source").isNotNull(), struct(-col("posts"), "source"))
    kpis = per_platform.groupBy(*by).agg(
        F.sum("posts").alias("total_posts"),
        *(
            try_divide(F.sum(name), F.sum(f"with_{name}")).alias(f"avg_{name}")
            for name in ("likes", "replies")
        ),
        F.min(platform_sort_key)["source"].alias("top_platform"),
    )
    if products is not None:
        kpis = products.join(kpis, list(by), "left")
    defaults = {
        "total_posts": 0,
        "avg_likes": 0.0,
        "avg_replies": 0.0,
        "top_platform": NO_PLATFORM,
    }
    no_posts = col("total_posts").isNull()
    return kpis.withColumns(
        {
            name: when(no_posts, value).otherwise(col(name))
            for name, value in defaults.items()
        }
    )


def daily_volume(
    rows: DataFrame,
    time: str = LOAD_TIME_COLUMN,
    by: Sequence[str] = PRODUCT_KEY,
    weight: str | None = None,
) -> DataFrame:
    """Count posts per day and platform. Days without posts are omitted."""
    grouped = rows.groupBy(*by, utc_date(time).alias("load_date"), "source")
    return grouped.agg(F.sum(_row_weight(weight)).alias("post_count"))


def platform_share(rows: DataFrame, by: Sequence[str] = PRODUCT_KEY) -> DataFrame:
    """Count rows per platform and rank the platforms, with the highest count in ``place`` 1."""
    with_source = rows.filter(col("source").isNotNull())
    counts = with_source.groupBy(*by, col("source").alias("platform")).agg(
        count("*").alias("post_count")
    )
    rank_window = Window.partitionBy(*by).orderBy(desc("post_count"), "platform")
    return counts.withColumn("place", row_number().over(rank_window))


def engagement_totals(
    rows: DataFrame, time: str = LOAD_TIME_COLUMN, by: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Sum likes and replies per distinct timestamp."""
    return rows.groupBy(*by, time).agg(total("likes"), total("replies"))


def engagement_momentum(
    rows: DataFrame,
    loads: int = 7,
    time: str = LOAD_TIME_COLUMN,
    by: Sequence[str] = PRODUCT_KEY,
) -> DataFrame:
    """Return per-load totals and their moving average over ``loads`` loads, which is null until the window is full."""
    rolling_window = (
        Window.partitionBy(*by).orderBy(time).rowsBetween(1 - loads, Window.currentRow)
    )
    is_window_full = count("*").over(rolling_window) == loads
    moving_averages = {
        f"{name}_{loads}d_avg": when(is_window_full, avg(name).over(rolling_window))
        for name in ("likes", "replies")
    }
    return engagement_totals(rows, time, by).withColumns(moving_averages)


def sentiment_trend(
    rows: DataFrame,
    time: str = LOAD_TIME_COLUMN,
    by: Sequence[str] = PRODUCT_KEY,
    weight: str | None = None,
) -> DataFrame:
    """Compute the mean sentiment score per day. It is null for days with only unknown sentiments."""
    score = sentiment_score("sentiment")
    post_count = _row_weight(weight)
    weighted_mean = F.sum(score * post_count) / F.sum(
        when(score.isNotNull(), post_count)
    )
    return rows.groupBy(*by, utc_date(time).alias("load_date")).agg(
        weighted_mean.alias("avg_score")
    )


def sentiment_distribution(
    rows: DataFrame, by: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Count rows per overall sentiment, including ``'unknown'``."""
    return rows.groupBy(*by, "sentiment").agg(count("*").alias("post_count"))


def distinct_platforms(rows: DataFrame, by: Sequence[str] = PRODUCT_KEY) -> DataFrame:
    """Return the distinct non-null platforms, sorted."""
    return (
        rows.select(*by, "source")
        .dropna(subset="source")
        .distinct()
        .orderBy(*by, "source")
    )


def date_bounds(
    rows: DataFrame, time: str = LOAD_TIME_COLUMN, by: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Return the earliest and latest UTC dates in the data."""
    return rows.groupBy(*by).agg(
        utc_date(F.min(time)).alias("first_date"),
        utc_date(F.max(time)).alias("last_date"),
    )


def filter_options(
    rows: DataFrame, time: str = LOAD_TIME_COLUMN, by: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Compute the dashboard's filter options in one pass: the sorted platforms and the date range."""
    return (
        date_bounds(rows, time, [*by, "source"])
        .groupBy(*by)
        .agg(
            sort_array(collect_list("source")).alias("platforms"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )


def list_tenants(rows: DataFrame, company_id: str | None = None) -> DataFrame:
    """Return the sorted distinct company IDs, or one company's product IDs if ``company_id`` is given."""
    if company_id is None:
        return rows.select("company_id").distinct().orderBy("company_id")
    return (
        rows.filter(col("company_id") == company_id)
        .select("product_id")
        .distinct()
        .orderBy("product_id")
    )


def top_liked_posts(
    rows: DataFrame, limit: int = 10, by: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Return the most liked posts per group. Posts with a null like count rank last."""
    output_columns = (
        LOAD_TIME_COLUMN,
        "source",
        "uri",
        "title",
        "description",
        "likes",
        "replies",
    )
    order_by = [desc_nulls_last("likes"), LOAD_TIME_COLUMN, "source", "uri"]
    return top_n_per_group(
        rows.select(*by, *output_columns), by, order_by, limit
    ).select(*by, "place", *output_columns)


def recent_posts(rows: DataFrame, limit: int | None = None) -> DataFrame:
    """Rank a single product's dashboard rows by load time, latest first."""
    view = dashboard_view(rows)
    order_by = [desc(LOAD_TIME_COLUMN), "source", "uri"]
    ranked = (
        with_row_number(view, [], order_by)
        if limit is None
        else top_n_per_group(view, [], order_by, limit)
    )
    return ranked.select(col("place").cast("bigint"), *view.columns)
