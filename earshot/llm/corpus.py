"""Utilities for selecting, deduplicating and removing documents in a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    shiftright,
    struct,
    to_json,
)

from earshot.llm.joins import broadcast_if_bounded
from earshot.sources.scratch import materialize


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null ID are dropped because results cannot reference them. Among duplicates, the row whose text sorts
    last is kept. Only IDs are shuffled to detect duplicates, and only duplicate rows are shuffled in full.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.select("doc_id").groupBy("doc_id").count().filter(col("count") > 1)
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    bitmap, is_duplicate = _build_id_bitmap(duplicate_ids, valid_docs)
    row = struct("*")
    duplicates = valid_docs.join(bitmap, is_duplicate, "left_semi").select(
        "doc_id", "text", row.alias("row")
    )
    deduplicated = duplicates.groupBy("doc_id").agg(
        max_by("row", struct("text", to_json("row"))).alias("row")
    )
    return valid_docs.join(bitmap, is_duplicate, "left_anti").union(
        deduplicated.select("row.*")
    )


def select_texts(docs: DataFrame, *extra_cols) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols`` once per document, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_id(docs).select(
        col("doc_id").cast("bigint"), text.alias("text"), *extra_cols
    )


def select_utf8_texts(docs: DataFrame, *extra_cols) -> DataFrame:
    """Apply :func:`select_texts` and replace invalid UTF-8, which Spark accepts but Python rejects, with U+FFFD."""
    return select_texts(docs, *extra_cols).withColumn("text", make_valid_utf8("text"))


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, with their columns unchanged."""
    unique_docs = deduplicate_by_id(docs)
    return unique_docs.join(*_build_id_bitmap(excluded, unique_docs), "left_anti")


def _build_id_bitmap(ids: DataFrame, docs: DataFrame) -> tuple[DataFrame, Column]:
    """Return a materialized bitmap of ``ids`` and the join condition that matches ``docs`` against it.

    At 64 IDs per row, any subset of about 30 million consecutive IDs can be broadcast, which avoids shuffling text.
    """
    block, bit_mask = _bitmap_position(col("doc_id"))
    packed = (
        ids.select("doc_id")
        .groupBy(block.alias("block"))
        .agg(bit_or(bit_mask).alias("bits"))
    )
    bitmap = broadcast_if_bounded(materialize(packed, "ids"))
    block, bit_mask = _bitmap_position(docs["doc_id"])
    return bitmap, (block == bitmap["block"]) & (
        bitmap["bits"].bitwiseAND(bit_mask) != 0
    )


def _bitmap_position(doc_id: Column) -> tuple[Column, Column]:
    numeric_id = doc_id.cast("bigint")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), numeric_id.bitwiseAND(63).cast("int")
    )
    return shiftright(numeric_id, 6), bit_mask
