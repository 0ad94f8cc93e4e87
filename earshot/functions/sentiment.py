"""Lexicon- and rule-based sentiment scoring, implemented as a single per-row column expression.

The five rules (capitalization, degree modifiers, negation, contrast and exclamation) follow Hutto and Gilbert, "VADER:
A Parsimonious Rule-based Model for Sentiment Analysis of Social Media Text" (ICWSM 2014).
"""

from collections.abc import Callable
from math import prod

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    get,
    least,
    lit,
    lower,
    octet_length,
    replace,
    signum,
    sqrt,
    struct,
    transform,
    upper,
    when,
)

from earshot.functions.columns import ColumnOrName, as_column, bind_once
from earshot.functions.text import is_blank, tokens

POSITIVE = "positive"
NEUTRAL = "neutral"
NEGATIVE = "negative"
UNKNOWN = "unknown"

# Stored labels are reused only if their version matches, so bump this whenever the rules or their weights change.
RULES_VERSION = 1

# Rule weights.
CAPITALS_BOOST = 0.733
DEGREE_BOOST = 0.293
DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_BOOST, MAX_EXCLAMATIONS = 0.292, 4
NORMALIZATION = 15
NEUTRAL_BAND = 0.05

# Maps a lowercase token to its ``token_effect``, or to null if it is not in the lexicon.
Lookup = Callable[[Column], Column]


def token_effect(kind: Column, valence: Column) -> Column:
    """Build a struct of a lexicon entry's valence and the boost and factor it applies to the next three tokens."""
    return struct(
        when(kind == "word", valence).alias("valence"),
        when(kind == "booster", DEGREE_BOOST)
        .when(kind == "dampener", -DEGREE_BOOST)
        .alias("boost"),
        when(kind == "negator", NEGATION_FACTOR).alias("factor"),
    )


def compound_score(text: Column, lookup: Lookup) -> Column:
    """Score text from -1 to 1, rounded to four decimals. Return 0 if no lexicon words match, and null for blank text."""
    tokenized = struct(
        tokens(text).alias("tokens"), _is_all_caps(text).alias("shouted")
    )
    valence = bind_once(
        tokenized, lambda x: _valence_sum(x["tokens"], x["shouted"], lookup)
    )
    exclamation_count = octet_length(text) - octet_length(replace(text, lit("!")))
    emphasis = least(exclamation_count, lit(MAX_EXCLAMATIONS)) * EXCLAMATION_BOOST
    raw_score = bind_once(F.round(valence, 9), lambda x: x + signum(x) * emphasis)
    return when(
        ~is_blank(text),
        bind_once(raw_score, lambda x: F.round(x / sqrt(x * x + NORMALIZATION), 4)),
    )


def _is_all_caps(text: Column) -> Column:
    # The regex check short-circuits for nearly all input, avoiding case conversion, which is slow for non-ASCII text.
    return ~text.rlike("[a-z]") & (upper(text) == text) & (lower(text) != text)


def _valence_sum(words: Column, is_all_caps_text: Column, lookup: Lookup) -> Column:
    def annotate_tokens(lowercase_words: Column) -> Column:
        first_but_index = array_position(lowercase_words, "but") - 1
        return struct(
            transform(lowercase_words, lambda word: lookup(word)).alias("effects"),
            first_but_index.alias("but"),
        )

    def sum_valences(annotations: Column) -> Column:
        effects = annotations["effects"]
        but_index = annotations["but"]

        def adjust_valence(effect: Column, index: Column) -> Column:
            valence = effect["valence"]
            preceding = [
                (get(effects, index - distance), weight)
                for distance, weight in enumerate(DISTANCE_WEIGHTS, 1)
            ]
            caps_boost = when(
                ~is_all_caps_text & _is_all_caps(get(words, index)), CAPITALS_BOOST
            ).otherwise(0.0)
            degree_boost = sum(
                coalesce(modifier["boost"] * weight, lit(0.0))
                for modifier, weight in preceding
            )
            negation = prod(
                coalesce(modifier["factor"], lit(1.0)) for modifier, _ in preceding
            )
            contrast = (
                when(index < but_index, BEFORE_BUT)
                .when((but_index >= 0) & (index > but_index), AFTER_BUT)
                .otherwise(1.0)
            )
            adjusted = (
                (valence + signum(valence) * (caps_boost + degree_boost))
                * negation
                * contrast
            )
            return when(valence.isNotNull(), adjusted).otherwise(0.0)

        return aggregate(
            transform(effects, adjust_valence), lit(0.0), lambda acc, x: acc + x
        )

    return bind_once(
        bind_once(transform(words, lambda word: lower(word)), annotate_tokens),
        sum_valences,
    )


def label_of(compound: ColumnOrName) -> Column:
    """Map a compound score to a sentiment label, or to ``'unknown'`` if the score is null."""
    compound = as_column(compound)
    return (
        when(compound >= NEUTRAL_BAND, POSITIVE)
        .when(compound <= -NEUTRAL_BAND, NEGATIVE)
        .when(compound.isNotNull(), NEUTRAL)
        .otherwise(UNKNOWN)
    )


def overall_sentiment(*labels: ColumnOrName) -> Column:
    """Return the first label that is not ``'unknown'``, so a neutral title takes precedence over later negative text."""
    known_labels = [when(label != UNKNOWN, label) for label in map(as_column, labels)]
    return coalesce(*known_labels, lit(UNKNOWN))


def sentiment_score(label: ColumnOrName) -> Column:
    """Map positive, neutral and negative labels to 1, 0 and -1. Other labels map to null, so averages ignore them."""
    label = as_column(label)
    return (
        when(label == POSITIVE, 1).when(label == NEUTRAL, 0).when(label == NEGATIVE, -1)
    )
