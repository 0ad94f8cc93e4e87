"""Benchmark contamination detection using size-partitioned MinHash containment search and exact verification.

Jaccard similarity is unsuitable because it is low even when a long document fully contains a short item. Containment
can instead be estimated from bottom-k MinHash sketches, since an item's smallest hashes are about as likely to occur in
a document as any of its shingles. Items are partitioned by size in powers of two. Each partition's sketch size exceeds
the number of missing shingles allowed for its largest item, so there are no false negatives. A document's sketch holds
all its hashes up to the maximum hash in any item sketch, so it grows with the document. Shingles shared by several
items, such as an instruction, are added to sketches last. Otherwise, every document containing them would be paired
with all of those items.

The implementation uses only DataFrame operations and never shuffles document text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    count,
    least,
    lit,
    log2,
    lower,
    row_number,
    split,
    xxhash64,
)

from earshot.llm.corpus import select_texts
from earshot.llm.joins import salted_join, with_group_min
from earshot.llm.shingles import explode_shingles
from earshot.operators.joins import bloom_prefilter
from earshot.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Sketch values in addition to the allowed misses, so a single common phrase does not produce a candidate pair.
EXTRA_SKETCH_VALUES = 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose ``containment`` is at least ``threshold``.

    Containment is the fraction of an item's distinct word shingles that occur anywhere in the document. Words are
    case-insensitive runs of letters and digits. Text that is null or has no words matches nothing, and text shorter
    than one shingle matches only text with exactly the same words. Duplicate benchmark rows are counted once. Different
    texts with the same item ID, including null, are searched separately.

    Documents are deduplicated by ID and null IDs are dropped. Extra columns are ignored, and empty input returns an
    empty DataFrame.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    texts = select_texts(docs)
    index = materialize(
        build_benchmark_index(benchmark, threshold, shingle_words), "benchmark"
    )
    candidates = materialize(
        _candidates(texts, index.filter("in_sketch"), shingle_words), "candidates"
    )

    doc_shingles = bloom_prefilter(
        _build_shingles(bloom_prefilter(texts, candidates, "doc_id"), shingle_words),
        index,
        "shingle",
    )
    item_shingles = index.select("item", "item_id", "size", "may_lack", "shingle")
    candidate_shingles = salted_join(
        candidates, item_shingles, ["item"], "doc_id", "inner"
    )
    matched_shingles = candidate_shingles.join(
        doc_shingles, ["doc_id", "shingle"], "left_semi"
    )
    match_counts = matched_shingles.groupBy(
        "doc_id", "item", "item_id", "size", "may_lack"
    ).count()
    return match_counts.filter("count >= size - may_lack").selectExpr(
        "doc_id", "item_id", "count / size AS containment"
    )


def build_benchmark_index(
    benchmark: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return each item's distinct shingles with the item's size partition and an ``in_sketch`` flag."""

    def get_max_misses(size: Column) -> Column:
        return size - ceil(size * lit(str(threshold)).cast("decimal(10, 9)")).cast(
            "bigint"
        )

    items = benchmark.select(
        xxhash64("item_id", "text").alias("item"), "item_id", col("text").cast("string")
    )
    shingles = (
        _build_shingles(items, shingle_words).filter(col("shingle") != "").distinct()
    )
    item_window = Window.partitionBy("item")
    shingle_rank = row_number().over(
        item_window.orderBy("group_size", "hash", "shingle")
    )
    return (
        with_group_min(materialize(shingles, "benchmark"), ["shingle"], "item")
        .withColumns(
            {"hash": xxhash64("shingle"), "size": count("*").over(item_window)}
        )
        .withColumn("partition_size", F.pow(2, ceil(log2("size"))).cast("bigint"))
        .withColumn(
            "sketch_size",
            least("size", get_max_misses(col("partition_size")) + EXTRA_SKETCH_VALUES),
        )
        .withColumns(
            {
                "may_lack": get_max_misses(col("size")),
                "in_sketch": shingle_rank <= col("sketch_size"),
            }
        )
    )


def _candidates(texts: DataFrame, sketches: DataFrame, shingle_words: int) -> DataFrame:
    """Return the document-item pairs whose number of missing sketch hashes is within the item's allowed misses."""
    max_hash = sketches.agg(F.max("hash")).first()[0]
    doc_hashes = _build_shingles(texts, shingle_words).select(
        "doc_id", xxhash64("shingle").alias("hash")
    )
    hits = materialize(
        bloom_prefilter(
            doc_hashes.filter(col("hash") <= max_hash), sketches, "hash"
        ).distinct(),
        "hits",
    )
    sketch_hashes = sketches.select(
        "hash", "item", (col("sketch_size") - col("may_lack")).alias("needed")
    )
    match_counts = (
        salted_join(hits, sketch_hashes, ["hash"], "doc_id", "inner")
        .groupBy("doc_id", "item", "needed")
        .count()
    )
    return match_counts.filter("count >= needed").select("doc_id", "item")


def _build_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    return explode_shingles(
        texts,
        array_remove(split(lower("text"), r"[^\p{L}\p{M}\p{N}]+"), ""),
        shingle_words,
    )
