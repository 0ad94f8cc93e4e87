"""Exact deduplication using content-defined chunking.

Each text is split at content-defined boundaries, and its signature (the ``recipe`` column) is the ordered list of its
chunk hashes. Documents are grouped by signature to avoid shuffling full texts. To guard against hash collisions, the
distinct chunks of documents that share a signature are compared byte by byte, and different chunks with the same hash
are distinguished by a variant number.
"""

import hashlib
import re
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    row_number,
    sort_array,
)
from xxhash import xxh3_64_digest

from earshot.llm.batches import map_rows
from earshot.llm.corpus import select_texts
from earshot.llm.joins import salted_join, with_group_min
from earshot.operators.joins import bloom_prefilter
from earshot.sources.scratch import materialize

ChunkHash = Callable[[bytes], bytes]

MIN_CHUNK_BYTES = 256
MEAN_CUT_BYTES = 1024
MAX_CHUNK_BYTES = 8192

_WINDOW_BYTES = 8
_SCAN_BYTES = 1024**2
# 2 ** 64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_SPACES = re.compile(b"  +")


def find_exact_duplicates(
    docs: DataFrame, chunk_hash: ChunkHash = xxh3_64_digest
) -> DataFrame:
    """Group exact duplicates and return each document's ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared in full after collapsing each run of ASCII whitespace to one space, and the smallest ``doc_id``
    in each group is kept. Null text equals empty text, but not whitespace-only text. ``chunk_hash`` must return a
    fixed-length digest. A weak hash hurts performance but does not affect the result.

    Documents are deduplicated by ID and null IDs are dropped. Extra columns are ignored, and empty input returns an
    empty DataFrame.
    """
    texts = select_texts(docs).withColumn("text", col("text").cast("binary"))
    signatures = map_rows(
        texts,
        ["text"],
        "recipe binary, text_sha256 string",
        partial(_compute_chunk_signature, chunk_hash=chunk_hash),
    )
    grouped = materialize(
        with_group_min(materialize(signatures, "recipes"), ["recipe"], "doc_id"),
        "recipes",
    )

    candidates = bloom_prefilter(texts, grouped.filter(col("group_size") > 1), "doc_id")
    chunks = _explode_chunks(candidates, chunk_hash)
    collisions = materialize(_find_hash_collisions(chunks), "collisions")
    if not collisions.isEmpty():
        resolved = _resolve_hash_collisions(
            grouped, materialize(bloom_prefilter(chunks, collisions, "hash"), "chunks")
        )
        grouped = with_group_min(resolved, ["recipe", "variants"], "doc_id")
    is_canonical = col("doc_id") == col("leader")
    return grouped.select(
        "doc_id",
        col("leader").alias("keep_id"),
        "group_size",
        is_canonical.alias("kept"),
        "text_sha256",
    )


def normalized(text: bytes) -> bytes:
    return _SPACES.sub(b" ", text.translate(_TO_SPACE))


def split_into_chunks(text: bytes) -> list[bytes]:
    """Split text where a sliding-window hash falls below a threshold, so an edit affects only nearby chunks."""
    windows = np.ndarray(max(0, len(text) - _WINDOW_BYTES), "<u8", text, strides=1)
    candidates = []
    for start in range(0, len(windows), _SCAN_BYTES):
        is_candidate = (
            windows[start : start + _SCAN_BYTES] * _MULTIPLIER < 2**64 // MEAN_CUT_BYTES
        )
        candidates += (np.flatnonzero(is_candidate) + start + _WINDOW_BYTES).tolist()
    boundaries = [0]
    for candidate in [*candidates, len(text)]:
        boundaries += range(
            boundaries[-1] + MAX_CHUNK_BYTES, candidate, MAX_CHUNK_BYTES
        )
        if candidate - boundaries[-1] >= MIN_CHUNK_BYTES or candidate == len(text):
            boundaries.append(candidate)
    return [text[start:end] for start, end in pairwise(boundaries)]


def _compute_chunk_signature(text: bytes, chunk_hash: ChunkHash) -> tuple[bytes, str]:
    text = normalized(text)
    return (
        b"".join(map(chunk_hash, split_into_chunks(text))),
        hashlib.sha256(text).hexdigest(),
    )


def _explode_chunks(texts: DataFrame, chunk_hash: ChunkHash) -> DataFrame:
    def chunk_text(text: bytes) -> tuple[list]:
        return (
            [
                (index, chunk_hash(chunk), chunk)
                for index, chunk in enumerate(split_into_chunks(normalized(text)))
            ],
        )

    chunked_docs = map_rows(
        texts,
        ["text"],
        "chunks array<struct<place int, hash binary, chunk binary>>",
        chunk_text,
    )
    return chunked_docs.select("doc_id", inline("chunks"))


def _find_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Return the hashes shared by different chunks. Each task deduplicates its chunks before the shuffle."""
    return (
        chunks.select("hash", "chunk")
        .distinct()
        .groupBy("hash")
        .count()
        .filter(col("count") > 1)
    )


def _resolve_hash_collisions(grouped: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add ``variants`` to each signature: the position and variant of each chunk that is not its hash's minimum."""
    variant = row_number().over(Window.partitionBy("hash").orderBy("chunk"))
    variants = (
        chunks.select("hash", "chunk")
        .distinct()
        .withColumn("variant", variant)
        .filter(col("variant") > 1)
    )
    variant_chunks = salted_join(chunks, variants, ["hash", "chunk"], "doc_id", "inner")
    doc_variants = variant_chunks.groupBy("doc_id").agg(
        sort_array(collect_list(array("place", "variant"))).alias("variants")
    )
    joined = grouped.drop("leader", "group_size").join(doc_variants, "doc_id", "left")
    return materialize(
        joined.withColumn("variants", coalesce("variants", array())), "recipes"
    )
