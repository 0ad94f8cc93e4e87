"""Estimate a video's like count from its other statistics, for channels that hide likes."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    regexp_extract,
    sqrt,
    stddev_pop,
    when,
    zeroifnull,
)

from earshot.operators.ranking import keep_max_per_key

# ln(2**63), the upper bound for a bigint counter on the log scale.
MAX_LOG_LIKES = 43.7


def get_most_viewed_captures(videos: DataFrame) -> DataFrame:
    """Deduplicate landed rows by video, keeping the row with the most views."""
    valid = videos.filter(col("video_id").isNotNull() & (col("view_count") >= 0))
    return keep_max_per_key(
        valid,
        ["video_id"],
        ["view_count", "like_count", "comment_count", "duration", "definition"],
    )


def _has_likes() -> Column:
    return col("like_count") >= 0


def _build_features() -> list[Column]:
    log_comments = log1p(when(col("comment_count") >= 0, col("comment_count")))
    comments_missing = log_comments.isNull().cast("double")
    seconds = sum(
        zeroifnull(
            regexp_extract("duration", rf"T.*?(\d{{1,9}}){unit}", 1).try_cast("double")
        )
        * unit_seconds
        for unit, unit_seconds in (("H", 3600), ("M", 60), ("S", 1))
    )
    log_views = log1p("view_count")
    is_hd = col("definition").eqNullSafe("hd").cast("double")
    return [
        log_views,
        zeroifnull(log_comments),
        comments_missing,
        comments_missing * log_views,
        log1p(seconds),
        is_hd,
    ]


@dataclass(frozen=True)
class LikesModel:
    """Log-log linear regression, since likes scale with views and both span many orders of magnitude."""

    intercept: float = 0.0
    weights: tuple[float, ...] = ()

    @classmethod
    def train(cls, videos: DataFrame) -> "LikesModel":
        """Train in a single pass on videos with known like counts. If there are none, the model predicts 0."""
        features = array_to_vector(array(*_build_features()))
        examples = videos.filter(_has_likes()).select(
            features.alias("features"), log1p("like_count").alias("label")
        )
        if examples.isEmpty():
            return cls()
        # Light regularization keeps the normal equations solvable when a feature is constant.
        model = LinearRegression(solver="normal", regParam=1e-4).fit(examples)
        return cls(model.intercept, tuple(map(float, model.coefficients)))

    def predict(self, videos: DataFrame) -> DataFrame:
        """Add ``predicted_likes``, which is finite and non-negative."""
        log_likes = sum(
            (
                feature * weight
                for feature, weight in zip(_build_features(), self.weights)
            ),
            lit(self.intercept),
        )
        clipped = least(greatest(log_likes, lit(0.0)), lit(MAX_LOG_LIKES))
        return videos.withColumn("predicted_likes", expm1(clipped))


def error_report(predictions: DataFrame) -> DataFrame:
    """Return the count of ``videos`` with known likes, the ``rmse`` of ln(1 + likes) and a mean-predictor baseline."""
    actual = log1p("like_count")
    return predictions.filter(_has_likes()).agg(
        count("*").alias("videos"),
        sqrt(avg((log1p("predicted_likes") - actual) ** 2)).alias("rmse"),
        stddev_pop(actual).alias("baseline"),
    )
