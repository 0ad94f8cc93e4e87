"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002), bucketed by Golay-code fuzzy keys."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    split,
    when,
    xxhash64,
)

from earshot.functions.text import ascii_lower
from earshot.llm import golay
from earshot.llm.batches import rebatch_by_key
from earshot.llm.components import connected_components
from earshot.llm.corpus import select_texts
from earshot.llm.joins import broadcast_if_bounded, salted_join, with_group_min
from earshot.llm.shingles import explode_shingles
from earshot.sources.scratch import materialize

SHINGLE_WORDS = 4
TILE_SIZE = 4096

# Each 64-bit sum packs the counters for two hash bits, one in its lower half and one in its upper half.
_HALF_BITS = 32


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the minimum ``doc_id`` in its connected component.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``; no such pair is missed.
    Fingerprints are deduplicated before the search. ``tile_size`` bounds how many a task compares at a time and does
    not affect the result. Null, empty and blank texts have fingerprint zero and are matched like any other text.
    Texts are not truncated. Rows with a null id are skipped, duplicate ids count once, other columns are ignored,
    and empty input produces empty output.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"The keys find fingerprints at distances from 0 to {golay.MAX_DISTANCE}"
        )
    simhashes = materialize(fingerprints(docs, shingle_words), "fingerprints")
    grouped = materialize(
        with_group_min(simhashes, ["fingerprint"], "doc_id"), "fingerprints"
    )
    distinct = grouped.filter(col("doc_id") == col("leader")).select(
        "doc_id", "fingerprint"
    )
    roots = connected_components(
        build_spanning_edges(distinct, max_distance, tile_size)
    ).withColumnRenamed("node", "leader")
    return salted_join(grouped, roots, ["leader"], "doc_id").select(
        "doc_id", "fingerprint", coalesce("root", "leader").alias("component_id")
    )


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Compute each document's 64-bit ``fingerprint``: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    words = array_remove(split(ascii_lower("text"), r"[\x20\x09-\x0D]"), "")
    shingles = explode_shingles(select_texts(docs), words, shingle_words)
    hashes = shingles.select(
        "doc_id",
        when(col("shingle") != "", xxhash64("shingle")).otherwise(0).alias("hash"),
    )
    bit_sums = (
        expr(f"sum(shiftright(hash, {bit}) & {1 << _HALF_BITS | 1}) AS ones{bit}")
        for bit in range(_HALF_BITS)
    )
    majority_bits = (
        f"shiftleft(bigint((shiftright(ones{bit}, {shift}) & {(1 << _HALF_BITS) - 1}) * 2 > shingles), {bit + shift})"
        for shift in (0, _HALF_BITS)
        for bit in range(_HALF_BITS)
    )
    bit_counts = hashes.groupBy("doc_id").agg(count("*").alias("shingles"), *bit_sums)
    return bit_counts.select(
        "doc_id", expr(" | ".join(majority_bits)).alias("fingerprint")
    )


def build_spanning_edges(
    simhashes: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges from a ``node`` to a smaller ``root`` that yield the same components as all near-duplicate pairs."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            columns = (
                batch[name].to_numpy() for name in ("tile", "doc_id", "fingerprint")
            )
            yield pa.record_batch(
                list(_build_spanning_forest(*columns, max_distance)), ["node", "root"]
            )

    bucketed = _explode_bucket_keys(simhashes)
    hot_keys = _find_hot_keys(bucketed, tile_size)
    if not hot_keys.isEmpty():
        bucketed = _split_hot_keys(bucketed, hot_keys, max_distance)
        hot_keys = _find_hot_keys(bucketed, tile_size)
    tiled = _assign_tiles(bucketed, hot_keys)
    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, "node bigint, root bigint")
    )


def _explode_bucket_keys(simhashes: DataFrame) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, keys = golay.fuzzy_keys(batch["fingerprint"].to_numpy())
            yield batch.take(row_indices).append_column("key", pa.array(keys))

    return simhashes.mapInArrow(
        process_partition, "doc_id bigint, fingerprint bigint, key bigint"
    )


def _find_hot_keys(bucketed: DataFrame, tile_size: int) -> DataFrame:
    """Return keys with more than ``tile_size`` fingerprints, and the number of half-tile ``blocks`` each needs."""
    hot_keys = bucketed.groupBy("key").count().filter(col("count") > tile_size)
    return materialize(
        hot_keys.select("key", ceil(2 * col("count") / tile_size).alias("blocks")),
        "crowded",
    )


def _split_hot_keys(
    bucketed: DataFrame, hot_keys: DataFrame, max_distance: int
) -> DataFrame:
    """Split each hot key into one subkey per bit mask, using enough masks that near duplicates share a subkey.

    With billions of fingerprints, chance collisions make every key hot. This shrinks buckets a few hundredfold.
    """
    num_masks = max_distance + 1
    masks = (
        sum(1 << bit for bit in range(offset, 63, num_masks))
        for offset in range(num_masks)
    )
    subkeys = array(
        *(
            xxhash64("key", lit(mask), col("fingerprint").bitwiseAND(mask))
            for mask in masks
        )
    )
    keys = when(isnull("blocks"), array("key")).otherwise(subkeys)
    flagged = bucketed.join(broadcast_if_bounded(hot_keys), "key", "left")
    return flagged.select("doc_id", "fingerprint", explode(keys).alias("key"))


def _assign_tiles(bucketed: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Assign one tile per key. A hot key's rows are hash-partitioned into blocks, with one tile per pair of blocks."""
    block, other_block = col("own"), col("other")
    return (
        bucketed.join(broadcast_if_bounded(hot_keys), "key", "left")
        .withColumn("own", pmod(xxhash64("fingerprint"), "blocks"))
        .withColumn(
            "other",
            explode_outer(array_remove(sequence(lit(0), col("blocks") - 1), block)),
        )
        .select(
            xxhash64(
                "key", least(block, other_block), greatest(block, other_block)
            ).alias("tile"),
            "doc_id",
            "fingerprint",
        )
    )


def _build_spanning_forest(
    tiles: np.ndarray, doc_ids: np.ndarray, simhashes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Check Hamming distances within sorted tiles, merging matches with union-find to avoid materializing all pairs."""
    ids, nodes = np.unique(doc_ids, return_inverse=True)
    roots = np.arange(len(ids))
    simhashes = simhashes.view(np.uint64)
    remaining_in_tile = (
        np.searchsorted(tiles, tiles, side="right") - np.arange(len(tiles)) - 1
    )
    rows = np.flatnonzero(remaining_in_tile)
    for offset in range(1, remaining_in_tile.max() + 1):
        matches = rows[
            np.bitwise_count(simhashes[rows] ^ simhashes[rows + offset]) <= max_distance
        ]
        _union_roots(roots, nodes[matches], nodes[matches + offset])
        rows = rows[remaining_in_tile[rows] > offset]
    has_parent = roots != np.arange(len(ids))
    return ids[has_parent], ids[roots[has_parent]]


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
