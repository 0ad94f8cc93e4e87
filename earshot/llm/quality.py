"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text independently. Documents from the same host, and especially the same path, tend to be
similar, so each document gets a prior from the rest of its site: host means are shrunk towards the corpus mean, and
path means towards their host. Shrinkage is estimated from the variance between hosts and between paths, so sparse
sites stay near their parent. The document's own score then updates that prior.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    pmod,
    regexp_extract,
    xxhash64,
)

from earshot.functions.columns import ColumnOrName, as_column
from earshot.functions.text import link_host
from earshot.llm.batches import map_rows
from earshot.llm.corpus import select_texts
from earshot.llm.joins import salted_join
from earshot.sources.scratch import materialize

MAX_TRAINING_ROWS = 100_000
# Bounds on prior strength: the weight of a parent's estimate, as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e9

_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 25
_MAX_LOGIT = 12.0
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,",
    "!?",
    "#$%&*+<=>@[\\]^_`{|}~",
)
_CHAR_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHAR_CLASSES], float
)


def extract_site(url: ColumnOrName) -> tuple[Column, Column]:
    """Extract a URL's host and top-level directory, for use with :func:`score_quality`."""
    return link_host(url), regexp_extract(url, "://[^/?#]*/([^/?#]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: ColumnOrName = "host",
    path: ColumnOrName = "path",
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return each document's ``text_score``, ``host_prior``, ``path_prior``, combined ``score`` and ``kept`` flag.

    ``labels`` has ``doc_id`` and a ``quality`` of 0 or 1; other values are ignored and duplicates are averaged. The
    classifier is fitted on a hash-based sample of at most ``max_training_rows``; site statistics cover all documents,
    and texts are not truncated. Without labels every text scores 0.5. The threshold is inclusive. A null or blank text
    is scored but never kept. A null host or path is treated as an empty string.
    Drops null ids, deduplicates by id and ignores other columns. Empty input gives empty output.
    """
    site_columns = (
        coalesce(as_column(column).cast("string"), lit("")) for column in (host, path)
    )
    texts = select_texts(docs, *site_columns).toDF("doc_id", "text", "host", "path")
    encoded = texts.withColumn("text", col("text").cast("binary"))
    features = materialize(
        map_rows(
            encoded,
            ["text"],
            "features array<double>, has_words boolean",
            _extract_features,
        ),
        "features",
    )

    logit = _fit_logistic_regression(features, labels, max_training_rows)
    text_scores = materialize(
        features.withColumn("text_score", _sigmoid(logit)).drop("features"), "scores"
    )
    scored = with_site_priors(text_scores)
    is_kept = col("has_words") & (col("score") >= threshold)
    return scored.select(
        "doc_id",
        "text_score",
        "host_prior",
        "path_prior",
        "score",
        is_kept.alias("kept"),
    )


def with_site_priors(text_scores: DataFrame) -> DataFrame:
    """Add the priors and the ``score`` to rows with ``doc_id``, ``host``, ``path`` and a ``text_score`` in (0, 1).

    Priors are leave-one-out, so a document's own score is not counted twice.
    """
    text_score = col("text_score")
    path_aggs = (
        F.count("*").alias("path_docs"),
        F.sum(text_score).alias("path_sum"),
        F.sum(text_score * text_score).alias("squares"),
    )
    path_stats = materialize(
        text_scores.groupBy("host", "path").agg(*path_aggs), "paths"
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_docs").alias("host_docs"),
        F.sum("path_sum").alias("host_sum"),
        F.count("*").alias("paths"),
        F.sum("squares").alias("squares"),
        F.sum(expr("pow(path_sum, 2) / path_docs")).alias("path_squares"),
        F.sum(F.pow("path_docs", 2)).alias("path_weights"),
    )
    shrinkage = _Shrinkage.estimate(host_stats)
    site_stats = salted_join(
        path_stats.drop("squares"),
        host_stats.select("host", "host_docs", "host_sum"),
        ["host"],
        "path",
    )

    def compute_prior(level: str, strength: float, parent_mean: Column) -> Column:
        return (col(f"{level}_sum") - text_score + strength * parent_mean) / (
            col(f"{level}_docs") - 1 + strength
        )

    score = _sigmoid(
        _logit(text_score) + _logit(col("path_prior")) - _logit(lit(shrinkage.mean))
    )
    return (
        salted_join(text_scores, site_stats, ["host", "path"], "doc_id")
        .withColumn(
            "host_prior",
            compute_prior("host", shrinkage.host_strength, lit(shrinkage.mean)),
        )
        .withColumn(
            "path_prior",
            compute_prior("path", shrinkage.path_strength, col("host_prior")),
        )
        .select(
            *text_scores.columns,
            "host_prior",
            "path_prior",
            F.round(score, 9).alias("score"),
        )
    )


@dataclass(frozen=True)
class _Shrinkage:
    """The corpus mean and the prior strengths at host and path level, as pseudo-counts of documents."""

    mean: float = 0.5
    host_strength: float = MAX_STRENGTH
    path_strength: float = MAX_STRENGTH

    @classmethod
    def estimate(cls, host_stats: DataFrame) -> "_Shrinkage":
        """Estimate by the method of moments, from an analysis of variance at each level."""
        totals = host_stats.selectExpr(
            "count(*) AS hosts",
            "sum(paths) AS paths",
            "sum(host_docs) AS docs",
            "sum(host_sum) AS sum",
            "sum(squares) AS squares",
            "sum(path_squares) AS path_squares",
            "sum(pow(host_sum, 2) / host_docs) AS host_squares",
            "sum(host_docs - path_weights / host_docs) AS path_weight",
            "sum(host_docs) - sum(pow(host_docs, 2)) / sum(host_docs) AS host_weight",
        ).first()
        if not totals.hosts:
            return cls()

        def estimate_strength(
            num_groups: int,
            squares: float,
            num_parents: int,
            parent_squares: float,
            weight: float,
        ) -> float:
            if num_groups in (totals.docs, num_parents):
                return MAX_STRENGTH
            within_var = (totals.squares - squares) / (totals.docs - num_groups)
            between_var = (
                squares - parent_squares - (num_groups - num_parents) * within_var
            ) / weight
            return (
                min(max(within_var / between_var, MIN_STRENGTH), MAX_STRENGTH)
                if between_var > 0
                else MAX_STRENGTH
            )

        return cls(
            totals.sum / totals.docs,
            estimate_strength(
                totals.hosts,
                totals.host_squares,
                1,
                totals.sum**2 / totals.docs,
                totals.host_weight,
            ),
            estimate_strength(
                totals.paths,
                totals.path_squares,
                totals.hosts,
                totals.host_squares,
                totals.path_weight,
            ),
        )


def _extract_features(text: bytes) -> tuple[list[float], bool]:
    """Return language-agnostic features (character classes, word lengths, repetition) and whether there are words."""
    words, lines = text.split(), text.splitlines()
    word_counts = Counter(words)
    num_words = max(1, len(words))
    char_ratios = (
        _CHAR_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(1, len(text))
    )
    features = [
        *char_ratios.tolist(),
        math.log(num_words),
        1 / math.sqrt(num_words),
        math.log1p(len(text) / num_words),
        sum(
            count
            for word, count in word_counts.items()
            if len(word) <= 3 and word.isalpha()
        )
        / num_words,
        (max(word_counts.values(), default=1) - 1) / num_words,
        1 - len(word_counts) / num_words,
        sum(map(eq, words, words[1:])) / num_words,
        (max(0, len(words) - 2) - len(set(zip(words, words[1:], words[2:]))))
        / num_words,
        (len(lines) - len(set(lines))) / max(1, len(lines)),
    ]
    return features, bool(words)


def _fit_logistic_regression(
    features: DataFrame, labels: DataFrame, max_rows: int
) -> Column:
    """Fit a ridge logistic regression by Newton's method, and return its log odds as a column over ``features``."""
    quality = col("quality").try_cast("double")
    targets = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(quality).alias("target"))
    )
    targets = materialize(targets.join(features, "doc_id", "left_semi"), "labels")
    # Downsample by hash first, so the single task applying the global limit doesn't get max_rows from every partition.
    downsampled = targets.filter(
        pmod(xxhash64("doc_id"), lit(max(1, targets.count() // (2 * max_rows)))) == 0
    )
    labelled = features.select("doc_id", "features").join(downsampled, "doc_id")
    sample = labelled.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows).toArrow()
    if not sample.num_rows:
        return lit(0.0)
    raw = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(sample.num_rows, -1)
    )
    mean = raw.mean(axis=0)
    scale = raw.std(axis=0).clip(1e-3)
    inputs = np.column_stack([(raw - mean) / scale, np.ones(len(raw))])
    target = sample["target"].to_numpy()
    weights = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(inputs @ weights / 2)) / 2
        hessian = (
            inputs.T * (predicted * (1 - predicted))
        ) @ inputs + _RIDGE_PENALTY * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, inputs.T @ (predicted - target) + _RIDGE_PENALTY * weights
        )
    coefficients = weights[:-1] / scale
    terms = (
        col("features")[index] * coefficient
        for index, coefficient in enumerate(coefficients.tolist())
    )
    return sum(terms, lit(float(weights[-1] - coefficients @ mean)))


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-greatest(least(logit, lit(_MAX_LOGIT)), lit(-_MAX_LOGIT))))


def _logit(probability: Column) -> Column:
    return log(probability / (1 - probability))
