"""Queries that train and apply models on the landing tables. Metrics on held-out rows are also logged."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from earshot.functions.text import is_blank, tokens
from earshot.models import emotions, topics
from earshot.models.features import held_out
from earshot.models.sentiment_classifier import SentimentClassifier, accuracy_report
from earshot.models.video_likes import (
    LikesModel,
    error_report,
    get_most_viewed_captures,
)
from earshot.operators.catalog import get_tracked_keywords
from earshot.operators.joins import broadcast_if_small
from earshot.operators.sentiment import POST_TEXT_COLUMNS, with_overall_sentiment
from earshot.queries.inputs import QueryInputs
from earshot.schemas import PRODUCT_KEY, PRODUCT_POST_KEY
from earshot.sources.scratch import materialize

log = logging.getLogger(__name__)


def _classify_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = QueryInputs(spark, data_dir).read("post_archive")
    posts = archive.filter(~is_blank("text")).select(
        "uri", "text", "reviewed_label", held_out("uri").alias("held_out")
    )
    return SentimentClassifier.train(posts.filter(~col("held_out"))).predict(posts)


def learned_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the hand-labelled training split and predict a label for every post with text."""
    predictions = _classify_posts(spark, data_dir)
    log.info(
        "Sentiment classifier on held-out posts: %s",
        accuracy_report(predictions.filter("held_out")).first().asDict(),
    )
    return predictions.select("uri", "held_out", "predicted_label")


def learned_sentiment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classifier's accuracy on held-out posts with a majority-class baseline."""
    return accuracy_report(_classify_posts(spark, data_dir).filter("held_out"))


def _predict_video_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    captures = get_most_viewed_captures(
        QueryInputs(spark, data_dir).read("youtube_videos")
    )
    videos = materialize(
        captures.withColumn("held_out", held_out("video_id")), "videos"
    )
    return LikesModel.train(videos.filter(~col("held_out"))).predict(videos)


def predict_video_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training split and predict every video's likes from its other statistics."""
    predictions = _predict_video_likes(spark, data_dir)
    log.info(
        "Likes model on held-out videos: %s",
        error_report(predictions.filter("held_out")).first().asDict(),
    )
    return predictions.select(
        "video_id", "view_count", "like_count", "held_out", "predicted_likes"
    )


def predict_video_likes_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the likes model's error on held-out videos with a baseline that predicts the mean."""
    return error_report(_predict_video_likes(spark, data_dir).filter("held_out"))


def discussion_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's discussion topics with their top terms, size and sentiment."""
    inputs = QueryInputs(spark, data_dir)
    keyword_tokens = get_tracked_keywords(inputs.catalog()).select(
        explode(tokens("keyword")).alias("word")
    )
    stop_words = keyword_tokens.union(inputs.read("sentiment_lexicon").select("token"))
    posts = with_overall_sentiment(inputs.posts(), inputs.lexicon()).select(
        *PRODUCT_KEY, "sentiment", *POST_TEXT_COLUMNS
    )
    return topics.summarize_topics(topics.assign_topics(posts, stop_words))


def emotion_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product post's emotion, with the count and share of that product's posts with the same label."""
    labelled_posts = materialize(
        emotions.label_emotions(QueryInputs(spark, data_dir).posts()).drop("text"),
        "emotions",
    )
    shares = broadcast_if_small(emotions.emotion_distribution(labelled_posts))
    posts_with_shares = labelled_posts.join(shares, [*PRODUCT_KEY, "predicted_label"])
    return posts_with_shares.select(
        *PRODUCT_POST_KEY, "predicted_label", "emotion_posts", "emotion_share"
    )


def emotion_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each product's posts by emotion."""
    return emotions.emotion_distribution(
        emotions.label_emotions(QueryInputs(spark, data_dir).posts())
    )
