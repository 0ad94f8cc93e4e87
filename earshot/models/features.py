"""Feature extraction and holdout splitting shared by the models."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    greatest,
    lit,
    lower,
    sha2,
    transform,
    when,
)

from earshot.functions.columns import ColumnOrName, bind_once
from earshot.functions.text import tokens

NEGATORS = ("not", "no", "never", "nor", "neither", "cannot", "hardly", "without")
NEGATION_WINDOW = 3
NEGATION_PREFIX = "not "


def held_out(key: ColumnOrName) -> Column:
    """Return whether a row is in the 25% holdout set. Hashing the key keeps the split stable as the data grows."""
    return sha2(key, 256) < "4"


def tokenize_with_negation(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens, prefixing the ``NEGATION_WINDOW`` tokens after a negator with ``'not '``."""

    def is_negator(word: Column) -> Column:
        return word.isin(*NEGATORS) | word.endswith("n't") | word.endswith("n’t")

    def mark_negation(words: Column, negator_flags: Column) -> Column:
        def prefix_if_negated(word: Column, index: Column) -> Column:
            is_negated = greatest(
                *(
                    get(negator_flags, index - offset)
                    for offset in range(1, NEGATION_WINDOW + 1)
                )
            )
            return when(is_negated, concat(lit(NEGATION_PREFIX), word)).otherwise(word)

        return transform(words, prefix_if_negated)

    return bind_once(
        tokens(lower(text)),
        lambda words: bind_once(
            transform(words, is_negator), lambda flags: mark_negation(words, flags)
        ),
    )
