"""A sentiment classifier trained on hand-labelled posts, to handle slang that lexicons do not cover."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    element_at,
    greatest,
    lit,
    rint,
    transform,
)

from earshot.functions.columns import bind_once
from earshot.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE
from earshot.models.features import tokenize_with_negation
from earshot.sources.scratch import materialize

# Listed in tie-breaking order.
LABELS = [NEUTRAL, POSITIVE, NEGATIVE]

# Feature hashing covers every word without storing a vocabulary.
NUM_FEATURES = 2**17
MAX_ITERATIONS = 30


def is_labelled() -> Column:
    return col("reviewed_label").isin(LABELS)


def _hash_features(tokenized: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    ).transform(tokenized)


@dataclass(frozen=True)
class SentimentClassifier:
    """Logistic regression on negation-aware binary bag-of-words features. Predicts ``fallback`` when untrained."""

    fallback: str = NEUTRAL
    regression: LogisticRegressionModel | None = None

    @classmethod
    def train(cls, posts: DataFrame) -> "SentimentClassifier":
        """Train on the ``text`` of the posts whose ``reviewed_label`` is in ``LABELS``."""
        label = array_position(lit(LABELS), col("reviewed_label")) - 1
        labelled = posts.filter(is_labelled()).select(
            tokenize_with_negation("text").alias("words"), label.alias("label")
        )
        examples = materialize(labelled.hint("rebalance"), "examples")
        counts = dict(examples.groupBy("label").count().collect())
        majority_label = LABELS[max(sorted(counts), key=counts.get, default=0)]
        if len(counts) < 2:
            return cls(majority_label)
        # Regularize with a unit Gaussian prior on the weights, whose effect shrinks as the training set grows.
        estimator = LogisticRegression(
            family="multinomial",
            regParam=1 / sum(counts.values()),
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )
        return cls(majority_label, estimator.fit(_hash_features(examples)))

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add ``predicted_label``, which depends only on ``text``."""
        if self.regression is None:
            return posts.withColumn("predicted_label", lit(self.fallback))
        scored = self.regression.transform(
            _hash_features(posts.withColumn("words", tokenize_with_negation("text")))
        )
        # Round the margins so that floating-point noise from task completion order cannot break ties.
        margins = transform(
            vector_to_array(col("rawPrediction")), lambda margin: rint(margin * 1e6)
        )
        best_index = bind_once(
            margins,
            lambda scores: array_position(scores, array_max(scores)).cast("int"),
        )
        return scored.select(
            *posts.columns, element_at(lit(LABELS), best_index).alias("predicted_label")
        )


def accuracy_report(predictions: DataFrame) -> DataFrame:
    """Return the number of labelled ``posts``, the ``accuracy`` on them and the majority-class ``baseline``."""
    label_shares = (
        avg((col("reviewed_label") == label).cast("int")) for label in LABELS
    )
    return predictions.filter(is_labelled()).agg(
        count("*").alias("posts"),
        avg((col("predicted_label") == col("reviewed_label")).cast("int")).alias(
            "accuracy"
        ),
        greatest(*label_shares).alias("baseline"),
    )
