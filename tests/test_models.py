import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, sort_array, when

from earshot import schemas
from earshot.models import emotions, topics
from earshot.models.sentiment_classifier import LABELS, SentimentClassifier
from earshot.models.video_likes import LikesModel
from earshot.queries import models, zones_sql
from earshot.queries.common_sql import blank
from earshot.queries.inputs import QueryInputs
from tests.odd_tables import write_tables
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    run_sql,
    collect_values,
)

POSTS_SCHEMA = dict.fromkeys(
    [*schemas.PRODUCT_POST_KEY, "title", "text", "description", "sentiment"], "string"
)


def test_classifier_beats_baseline_on_held_out_posts(spark, data_dir):
    report = models.learned_sentiment_accuracy(spark, data_dir).first()
    assert report.posts >= 100 and report.accuracy >= report.baseline + 0.25


def test_held_out_labels_do_not_leak_into_predictions(spark, data_dir, tmp_path):
    modified_label = when(sha2("uri", 256).rlike("^[0-3]"), "negative").otherwise(
        col("reviewed_label")
    )
    archive = (
        QueryInputs(spark, data_dir)
        .read("post_archive")
        .withColumn("reviewed_label", modified_label)
    )
    archive.repartition(3).write.parquet(str(tmp_path / "post_archive.parquet"))
    assert_same_rows(
        models.learned_sentiment(spark, str(tmp_path)),
        models.learned_sentiment(spark, data_dir),
    )


def test_classifier_labels_every_non_blank_post_using_only_text(spark, odd_dir):
    predictions = {
        uri: (held_out, label)
        for uri, held_out, label in collect_rows(
            models.learned_sentiment(spark, odd_dir)
        )
    }
    non_blank_posts_sql = f"SELECT uri, sha256(uri)[1] <= '3', text FROM post_archive WHERE NOT {blank('text')}"
    posts = collect_rows(run_sql(odd_dir, non_blank_posts_sql))
    assert {uri: held_out for uri, (held_out, _) in predictions.items()} == {
        uri: held_out for uri, held_out, _ in posts
    }
    text_label_pairs = {(text, predictions[uri][1]) for uri, _, text in posts}
    assert len(text_label_pairs) == len({text for text, _ in text_label_pairs}) and {
        label for _, label in text_label_pairs
    } <= set(LABELS)


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], "neutral"),
        ([("zingy", "Positive")], "neutral"),
        ([("other", "negative")], "negative"),
        ([("...", "negative"), ("!", "positive"), ("?", "positive")], "positive"),
        (
            [("zingy", "positive"), ("never zingy", "negative"), ("phone", "neutral")]
            * 5,
            "negative",
        ),
    ],
)
def test_classifier_handles_minimal_training_data(spark, examples, expected):
    classifier = SentimentClassifier.train(
        create_df(spark, {"text": "string", "reviewed_label": "string"}, examples)
    )
    posts = create_df(spark, {"text": "string"}, [("isn't really zingy",)])
    assert collect_values(classifier.predict(posts), "predicted_label") == [expected]


def test_likes_model_rmse_is_at_most_half_of_baseline_on_held_out_videos(
    spark, data_dir
):
    report = models.predict_video_likes_error(spark, data_dir).first()
    assert report.videos >= 30 and report.rmse <= report.baseline / 2


def test_every_video_gets_a_finite_prediction(spark, odd_dir):
    predictions = models.predict_video_likes(spark, odd_dir)
    expected_sql = """
        SELECT video_id, view_count, like_count, sha256(video_id)[1] <= '3' AS held_out
        FROM youtube_videos WHERE video_id IS NOT NULL AND view_count >= 0
        QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY view_count DESC, like_count DESC NULLS LAST) = 1"""
    assert_same_rows(
        predictions.drop("predicted_likes"), run_sql(odd_dir, expected_sql)
    )
    assert all(
        0 <= likes < math.inf
        for likes in collect_values(predictions, "predicted_likes")
    )


@pytest.mark.parametrize(
    ("likes", "expected"), [([], 0), ([None, -1], 0), ([7], 7), ([0, 0], 0)]
)
def test_likes_model_handles_minimal_training_data(spark, likes, expected):
    def create_videos_df(like_counts):
        return create_df(
            spark,
            schemas.LANDING["youtube_videos"],
            [{"view_count": 9, "like_count": n} for n in like_counts],
        )

    predictions = LikesModel.train(create_videos_df(likes)).predict(
        create_videos_df([None])
    )
    assert collect_values(predictions, "predicted_likes") == [pytest.approx(expected)]


def test_recovers_synthetic_topics_with_top_words_and_sentiment(spark):
    topic_words = {
        "negative": ["battery", "charger", "cable"],
        "positive": ["courier", "parcel", "delivery"],
    }
    product_key = {"company_id": "acme", "product_id": "phone"}
    rows = [
        {
            **product_key,
            "sentiment": label,
            "text": f"the Zelphi {words[n % 3]} {words[n % 2]}",
        }
        for label, words in topic_words.items()
        for n in range(12)
    ]
    posts = create_df(
        spark, POSTS_SCHEMA, [*rows, {**product_key, "sentiment": "unknown"}]
    )
    assignments = topics.assign_topics(
        posts, create_df(spark, {"word": "string"}, [("zelphi",)]), max_topics=2
    )
    actual = collect_rows(
        topics.summarize_topics(assignments),
        "avg_score",
        "posts",
        sort_array("leading_words"),
    )
    assert actual == [
        (None, 1, []),
        (-1.0, 12, sorted(topic_words["negative"])),
        (1.0, 12, sorted(topic_words["positive"])),
    ]


def test_recovers_small_product_topics_and_dominant_topic_of_large_product(spark):
    rng = random.Random(3)
    noise_words = [f"w{i}" for i in range(6000)]
    small_topic_words = [
        ["5g", "antenna", "modem", "roaming", "signal"],
        ["4k", "glare", "panel", "pixel", "ui"],
    ]
    dominant_words_per_post = [["battery", "fire", "recall"]] * 2400 + [[]] * 5600
    rows = [
        {
            "product_id": "large",
            "text": " ".join(rng.sample(noise_words, 4) + dominant_words),
        }
        for dominant_words in dominant_words_per_post
    ]
    rows += [
        {"product_id": "small", "text": " ".join(rng.sample(words, 3))}
        for words in small_topic_words * 20
    ]
    posts = create_df(
        spark, POSTS_SCHEMA, [{"company_id": "acme", **row} for row in rows]
    )
    summary = topics.summarize_topics(
        topics.assign_topics(posts, create_df(spark, {"word": "string"}, []))
    )
    actual = collect_rows(summary, "product_id", "posts", "leading_words")
    small_product_topics = sorted(
        (sorted(words), post_count)
        for product_id, post_count, words in actual
        if product_id == "small"
    )
    assert small_product_topics == sorted(zip(small_topic_words, [20, 20]))
    [post_count] = [
        post_count
        for _, post_count, words in actual
        if sorted(words[:3]) == ["battery", "fire", "recall"]
    ]
    assert 2400 <= post_count <= 2500


def test_topics_account_for_every_post(spark, odd_dir):
    by_product = models.discussion_topics(spark, odd_dir).groupBy(*schemas.PRODUCT_KEY)
    totals = by_product.agg(
        F.sum("posts").alias("posts"), F.sum("post_share").alias("share")
    )
    expected_sql = f"""
        SELECT company_id, product_id, count(*) AS posts, 1e0 AS share
        FROM ({zones_sql.UNIFY_PRODUCT_POSTS}) GROUP BY ALL"""
    assert_same_rows(totals, run_sql(odd_dir, expected_sql))


def test_label_emotions_uses_highest_cue_count_and_handles_negation(spark):
    expected = {
        "I LOVE it! 😍 but the app is slow": "love",
        "it isn't very reliable": "sadness",
        "I don't hate it": "neutral",
        "great and useless": "anger",
        "unpacked it today": "neutral",
        " ": "unknown",
    }
    posts = create_df(
        spark, POSTS_SCHEMA, [{"uri": text, "title": text} for text in expected]
    )
    assert (
        dict(collect_rows(emotions.label_emotions(posts), "uri", "predicted_label"))
        == expected
    )


def test_every_product_post_gets_an_emotion_and_shares_sum_to_one(spark, odd_dir):
    labelled_df = models.emotion_labels(spark, odd_dir)
    posts_sql = f"SELECT company_id, product_id, source, uri FROM ({zones_sql.UNIFY_PRODUCT_POSTS})"
    assert_same_rows(
        labelled_df.select(*schemas.PRODUCT_POST_KEY), run_sql(odd_dir, posts_sql)
    )
    distribution = models.emotion_distribution(spark, odd_dir)
    assert_same_rows(labelled_df.drop("source", "uri").distinct(), distribution)
    shares = defaultdict(float)
    for company, product, share in collect_rows(
        distribution, *schemas.PRODUCT_KEY, "emotion_share"
    ):
        shares[company, product] += share
    assert list(shares.values()) == pytest.approx([1] * len(shares))


@pytest.mark.parametrize(
    "query",
    ["learned_sentiment", "predict_video_likes", "discussion_topics", "emotion_labels"],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert getattr(models, query)(spark, write_tables(tmp_path, {})).isEmpty()
