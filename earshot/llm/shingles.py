"""Explode texts into word shingles (n-grams)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    concat_ws,
    explode_outer,
    greatest,
    lit,
    size,
)


def explode_shingles(texts: DataFrame, words: Column, width: int) -> DataFrame:
    """Replace ``text`` with one row per space-joined ``shingle`` of ``width`` consecutive words, keeping duplicates.

    A text with fewer words gives one shingle containing them all. A text with none gives one row with an empty shingle.
    Zips shifted slices of the word array because that supports codegen, whereas a lambda would be interpreted.
    """
    if width < 1:
        raise ValueError("A shingle needs at least one word")
    other_columns = texts.drop("text").columns
    num_shingles = greatest(size("_words") - (width - 1), lit(1))
    shingles = arrays_zip(
        *(F.slice("_words", i + 1, num_shingles).alias(f"w{i}") for i in range(width))
    )
    exploded = texts.select(*other_columns, words.alias("_words")).select(
        *other_columns, explode_outer(shingles).alias("_run")
    )
    return exploded.select(
        *other_columns,
        concat_ws(" ", *(f"_run.w{i}" for i in range(width))).alias("shingle"),
    )
