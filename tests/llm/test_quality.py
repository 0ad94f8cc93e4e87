from statistics import mean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from earshot.llm import queries
from earshot.llm.quality import score_quality, extract_site, with_site_priors
from tests.llm.support import documents
from tests.support import create_df, collect_rows, collect_values

SCORED_DOCS_SCHEMA = {
    "doc_id": "bigint",
    "host": "string",
    "path": "string",
    "text_score": "double",
}
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def compute_priors(spark, rows: list[tuple]):
    return with_site_priors(
        create_df(
            spark,
            SCORED_DOCS_SCHEMA,
            [(doc_id, *row) for doc_id, row in enumerate(rows)],
        )
    )


def test_shrinkage_matches_hand_computed_values(spark):
    # Within-host variance is 0.04 and between-host variance is (0.06 - 0.04) / 3, so the global mean (0.5) has a pseudocount of 6.
    rows = [("a", "", score) for score in (0.2, 0.4, 0.6)] + [
        ("b", "", score) for score in (0.4, 0.6, 0.8)
    ]
    _, host_prior, path_prior, score = collect_rows(
        compute_priors(spark, rows), "doc_id", "host_prior", "path_prior", "score"
    )[1]
    assert (host_prior, path_prior) == pytest.approx([(0.8 + 6 * 0.5) / 8] * 2)
    assert score / (1 - score) == pytest.approx(0.4 / 0.6 * 0.475 / 0.525)


def test_neutral_text_score_shifts_toward_site_mean_weighted_by_sample_size(spark):
    site_means = dict.fromkeys([("good", "news"), ("good", "blog")], 0.85)
    site_means |= dict.fromkeys([("good", "spam"), ("bad", "a"), ("bad", "b")], 0.15)
    rows = [
        (*site, mean_score + delta)
        for site, mean_score in site_means.items()
        for delta in (-0.1, 0.1) * 25
    ]
    expected_ranking = [
        ("good", "news"),
        ("tiny", ""),
        ("good", "new"),
        ("alone", ""),
        ("good", "spam"),
        ("bad", "a"),
    ]
    scored_df = compute_priors(
        spark, [*rows, ("tiny", "", 0.85), *((*site, 0.5) for site in expected_ranking)]
    )
    scores = {
        (row.host, row.path): row.score
        for row in scored_df.filter("text_score = 0.5").collect()
    }
    assert sorted(scores, key=scores.get, reverse=True) == expected_ranking
    assert (
        scores["alone", ""] == pytest.approx(0.5)
        and scores["good", "news"] > 0.85
        and scores["good", "spam"] < 0.25
    )


def test_predicts_held_out_labels(spark, data_dir):
    docs, labels_df = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = pmod(F.hash("doc_id"), lit(3)) == 0
    scored_df = score_quality(
        docs, labels_df.filter(~is_held_out), "source", "lang", max_training_rows=250
    )
    outcomes = collect_rows(
        scored_df.join(labels_df.filter(is_held_out), "doc_id"), "quality", "kept"
    )
    assert mean(is_kept for quality, is_kept in outcomes if quality) >= 0.97
    assert mean(not is_kept for quality, is_kept in outcomes if not quality) >= 0.6


@pytest.mark.parametrize(
    ("labels", "kept"),
    [
        ([], True),
        ([(0, None), (None, 1), (3, 7)], True),
        ([(3, 0), (3, 0)], False),
        ([(3, 1)], True),
    ],
)
def test_handles_sparse_or_invalid_labels_and_blank_texts(spark, labels, kept):
    docs = documents(spark, [None, "", " \n", "Some text."])
    scored_df = score_quality(
        docs, create_df(spark, LABELS_SCHEMA, labels), "source", "lang"
    )
    assert collect_rows(scored_df, "doc_id", "kept") == list(
        enumerate([False, False, False, kept])
    )
    assert all(0 < score < 1 for score in collect_values(scored_df, "score"))


def test_extract_site_returns_host_and_top_level_directory(spark):
    urls_df = create_df(
        spark,
        {"url": "string"},
        zip(["https://A.example/blog/2025/x?y=/", "http://b.example/x.html", None]),
    )
    assert collect_rows(urls_df, *extract_site("url")) == [
        (None, None),
        ("a.example", "blog"),
        ("b.example", ""),
    ]
