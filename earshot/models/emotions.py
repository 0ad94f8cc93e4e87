"""Emotion classification for posts, based on keywords and emoji."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    concat_ws,
    count,
    lit,
    size,
    struct,
    when,
)

from earshot.functions.columns import ColumnOrName, bind_once
from earshot.functions.sentiment import NEUTRAL, UNKNOWN
from earshot.functions.text import is_blank
from earshot.models.features import NEGATION_PREFIX, tokenize_with_negation
from earshot.operators.governance import Contract, conform_to_contract
from earshot.operators.sentiment import POST_TEXT_COLUMNS
from earshot.schemas import PRODUCT_KEY, PRODUCT_POST_KEY

# Keywords for each emotion. Ties go to the emotion that is listed first.
EMOTION_KEYWORDS = {
    "anger": """angry annoyed annoying furious hate hated hates infuriating outrageous overpriced rage ripoff scam
                useless 😠 😡 🤬""",
    "disgust": "awful disgusting dreadful gross horrible nasty revolting terrible ugly yuck 👎 🤢 🤮",
    "fear": "afraid anxious dangerous doubt dread fear nervous risky scared scary unsafe worried worry 😨 😰 😱",
    "sadness": """bad broken buggy clunky disappointed disappointing dislike dismal faulty flimsy letdown noisy poor
                  regret sad slow unhappy weak 😞 😢 😭""",
    "surprise": "amazed astonishing shocked stunning surprised surprising unbelievable unexpected wow 😮 😲 🤯",
    "love": "adorable adore adored favorite favourite love loved lovely loves 😍 🥰 ❤️",
    "joy": """awesome brilliant comfy delighted delightful enjoy enjoyed excellent fantastic flawless fun glad good
              great happy neat smooth superb top-notch wonderful 🎉 😀 😊""",
    "trust": "dependable durable handy recommend recommended reliable solid sturdy trust trusted 👍",
}

# Negated positive keywords ("not great") signal disappointment. Other negated keywords are ignored.
OPPOSITE_EMOTIONS = {"love": "sadness", "joy": "sadness", "trust": "sadness"}

EMOTION_CONTRACT = Contract(
    "emotions", dict.fromkeys([*PRODUCT_POST_KEY, "text", "predicted_label"], "string")
)


def classify_emotion(
    text: ColumnOrName, lexicon: Mapping[str, str] = EMOTION_KEYWORDS
) -> Column:
    """Return the emotion with the most keyword matches, ``'neutral'`` if none match, or ``'unknown'`` for blank text."""
    keywords_by_emotion = {emotion: words.split() for emotion, words in lexicon.items()}
    for emotion, opposite in OPPOSITE_EMOTIONS.items():
        if emotion in lexicon and opposite in lexicon:
            keywords_by_emotion[opposite] += [
                NEGATION_PREFIX + word for word in lexicon[emotion].split()
            ]

    def get_top_emotion(words: Column) -> Column:
        scores = [
            struct(
                size(_filter_words(words, keywords)).alias("cues"),
                lit(-rank).alias("rank"),
                lit(name).alias("name"),
            )
            for rank, (name, keywords) in enumerate(
                {NEUTRAL: [], **keywords_by_emotion}.items()
            )
        ]
        return array_max(array(*scores))["name"]

    matches = _filter_words(
        tokenize_with_negation(text),
        [word for words in keywords_by_emotion.values() for word in words],
    )
    return when(is_blank(text), UNKNOWN).otherwise(bind_once(matches, get_top_emotion))


def _filter_words(words: Column, keywords: list[str]) -> Column:
    return F.filter(words, lambda word: word.isin(keywords))


def label_emotions(
    posts: DataFrame, contract: Contract = EMOTION_CONTRACT
) -> DataFrame:
    """Add each post's combined ``text`` and its emotion as ``predicted_label``, then apply the governance contract."""
    with_text = posts.withColumn("text", concat_ws("\n", *POST_TEXT_COLUMNS))
    return conform_to_contract(
        with_text.withColumn("predicted_label", classify_emotion("text")), contract
    )


def emotion_distribution(labelled: DataFrame) -> DataFrame:
    """Return the count and share of each product's posts by emotion."""
    counts = labelled.groupBy(*PRODUCT_KEY, "predicted_label").agg(
        count("*").alias("emotion_posts")
    )
    product_total = F.sum("emotion_posts").over(Window.partitionBy(*PRODUCT_KEY))
    return counts.withColumn("emotion_share", col("emotion_posts") / product_total)
