"""Bin packing of documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

At most two pieces longer than a third of the capacity fit in a sequence, so these are paired greedily. The smaller
pieces are then placed by best-fit decreasing. Pieces of equal length are interchangeable, so the plan is computed from
a length histogram, whose size is bounded by the capacity. The result is equivalent to packing the whole corpus at
once, regardless of partitioning.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from earshot.llm.batches import map_rows
from earshot.llm.corpus import select_texts
from earshot.llm.tokens import ID_BYTES, TextEncoder, pack_ids
from earshot.operators.ranking import with_row_number
from earshot.sources.scratch import materialize

CAPACITY = 4096
END_ID = 1

_PIECES_SCHEMA = (
    "pieces array<struct<piece int, start bigint, length bigint, ids binary>>"
)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``capacity`` tokens. The last may be shorter.

    Each row has ``doc_id``, a zero-based ``piece`` index, its ``start`` token offset, its ``length``, and its ``ids``
    as little-endian unsigned 32-bit integers. A null or empty text gives one piece containing only ``end_id``.
    Drops null ids, deduplicates by id and ignores other columns. Empty input gives empty output.
    """
    encode = TextEncoder(tokenizer_path)
    end_bytes = pack_ids([end_id])

    def tokenize_and_split(text: bytes) -> tuple[list]:
        ids = encode(text) + end_bytes
        step = capacity * ID_BYTES
        chunks = (ids[start : start + step] for start in range(0, len(ids), step))
        return (
            [
                (index, index * capacity, len(chunk) // ID_BYTES, chunk)
                for index, chunk in enumerate(chunks)
            ],
        )

    texts = select_texts(docs).withColumn("text", col("text").cast("binary"))
    return map_rows(texts, ["text"], _PIECES_SCHEMA, tokenize_and_split).select(
        "doc_id", inline("pieces")
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Pieces are contiguous within a sequence.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises. Other columns pass
    through, and existing assignments are overwritten. Pieces of equal length are assigned in id order.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = plan_packing(histogram, capacity)
    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    plan = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist([row._asdict() for row in placements], schema)
    )

    wrapped = materialized.select("length", "doc_id", "piece", struct("*").alias("row"))
    numbered = with_row_number(wrapped, ["length"], ["doc_id", "piece"]).join(
        broadcast(plan), "length"
    )
    assigned = numbered.withColumn("nth", expr("place - 1 - earlier")).filter(
        "nth >= 0 AND nth < sequences * each"
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + nth div each AS sequence_id",
        "first_offset + nth % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its concatenated ``ids``, and each piece's doc id and offset for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            expr("pieces.doc_id AS doc_ids"),
            expr("pieces.offset AS offsets"),
        )
    )


class Placement(NamedTuple):
    """Assigns pieces of one length to consecutive sequences, ``each`` per sequence, skipping the first ``earlier``."""

    length: int
    earlier: int
    first_sequence: int
    sequences: int
    each: int
    first_offset: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    sequences: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from piece counts by length. The plan's size depends on the capacity, not on the counts."""
    packer = _Packer(histogram, capacity)
    packer.match_large(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        packer.best_fit(length)
    return packer.placements


class _Packer:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._left = Counter(histogram)
        self._capacity = capacity
        self._runs: list[_SequenceRange] = []
        self._opened = 0

    def match_large(self, lengths: list[int]) -> None:
        """Greedily pair the longest remaining piece with the longest one that fits with it, until all are placed."""
        while lengths:
            length = lengths[-1]
            index = bisect_left(lengths, self._capacity - length + 1) - 1
            if index == len(lengths) - 1 and self._left[length] == 1:
                index -= 1
            pair = Counter([length, lengths[index]] if index >= 0 else [length])
            seq_range = self._open(
                min(
                    self._left[piece_length] // per_seq
                    for piece_length, per_seq in pair.items()
                )
            )
            for piece_length, per_seq in pair.items():
                seq_range = self._fill(seq_range, piece_length, per_seq)
                if not self._left[piece_length]:
                    lengths.remove(piece_length)
            insort(self._runs, seq_range)

    def best_fit(self, length: int) -> None:
        """Place all pieces of one length in bulk: a chosen sequence stays the best fit while another piece fits."""
        while remaining := self._left[length]:
            index = bisect_left(self._runs, (length,))
            if index < len(self._runs):
                seq_range = self._runs.pop(index)
            else:
                seq_range = self._open(max(1, remaining // (self._capacity // length)))
            per_seq = min(seq_range.gap // length, remaining)
            num_used = min(seq_range.sequences, remaining // per_seq)
            if num_used < seq_range.sequences:
                insort(
                    self._runs,
                    _SequenceRange(
                        seq_range.gap,
                        seq_range.first + num_used,
                        seq_range.sequences - num_used,
                    ),
                )
            insort(
                self._runs,
                self._fill(seq_range._replace(sequences=num_used), length, per_seq),
            )

    def _open(self, num_sequences: int) -> _SequenceRange:
        self._opened += num_sequences
        return _SequenceRange(
            self._capacity, self._opened - num_sequences, num_sequences
        )

    def _fill(
        self, seq_range: _SequenceRange, length: int, per_seq: int
    ) -> _SequenceRange:
        num_placed = self._histogram[length] - self._left[length]
        self.placements.append(
            Placement(
                length,
                num_placed,
                seq_range.first,
                seq_range.sequences,
                per_seq,
                self._capacity - seq_range.gap,
            )
        )
        self._left[length] -= per_seq * seq_range.sequences
        return seq_range._replace(gap=seq_range.gap - per_seq * length)
