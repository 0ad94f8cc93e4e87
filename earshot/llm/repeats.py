"""Substring deduplication by hashing units of text: the first occurrence of a unit is kept and the rest are removed.

Units are lines or paragraphs. A passage pasted into the middle of a line changes that line's hash, so word n-grams
("runs") are units too. They are selected by winnowing (Schleimer et al., 2003), which picks the same runs in every copy
of a passage regardless of its offset. The runs may not reach the passage boundaries, so each removed span is then
extended outwards for as long as the words match those around the first occurrence.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    inline,
    lead,
    lit,
    nanvl,
    row_number,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from earshot.functions.columns import ColumnOrName, as_column
from earshot.llm.batches import arrow_schema, map_rows, slice_batches
from earshot.llm.corpus import select_utf8_texts
from earshot.llm.joins import salted_join
from earshot.sources.scratch import materialize

LINE_END = r"\n"
PARAGRAPH_END = r"\n(?:[^\S\n]*\n)+"

MAX_CACHED_UNITS = 200_000

_UNITS_SCHEMA = "digest binary, rank double, doc_id bigint, start int, end int, is_passage boolean, is_beaten boolean"
_SPANS_TYPE = "array<struct<start int, end int>>"
_PASSAGES_SCHEMA = f"passages {_SPANS_TYPE}, edges array<struct<digest binary, is_start boolean, offset int>>"
_NEIGHBOURS_SCHEMA = (
    "neighbours array<struct<digest binary, is_start boolean, words array<int>>>"
)
_CLEANED_SCHEMA = (
    f"text string, removed {_SPANS_TYPE}, removed_chars bigint, passage_chars bigint"
)
# The ideographic space (U+3000) is the highest whitespace code point, so the last entry covers all higher ones.
_IS_NON_WHITESPACE = np.array(
    [not chr(code_point).isspace() for code_point in range(0x3002)]
)

Span = tuple[int, int]


class _TokenizedText:
    """The case-insensitive hash and the start and end offsets of each word in a text."""

    def __init__(self, text: str) -> None:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        bounds = np.flatnonzero(
            np.diff(
                _IS_NON_WHITESPACE.take(code_points, mode="clip"),
                prepend=False,
                append=False,
            )
        )
        self.starts = bounds[::2].copy()
        self.ends = bounds[1::2]
        self.hashes = np.fromiter(
            map(xxh3_64_intdigest, map(str.encode, text.casefold().split())), "<u8"
        )

    def beyond(self, edge: dict, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and 32-bit hashes of up to ``reach`` words outside a run's edge, nearest first."""
        next_index = int(np.searchsorted(self.starts, edge["offset"]))
        indices = (
            next_index - 1 - np.arange(reach)
            if edge["is_start"]
            else next_index + np.arange(reach)
        )
        indices = indices[(indices >= 0) & (indices < len(self.hashes))]
        return indices, self.hashes[indices].astype(np.int32)


@dataclass(frozen=True)
class UnitConfig:
    """Settings for splitting a text into units, which are compared by their words, ignoring case and whitespace.

    Lines end with ``separator``; those under ``min_words`` are skipped because they repeat by chance. Any duplicate
    passage of at least ``passage_words`` is detected through runs of ``run_words``, which cover all but at most
    ``reach`` words at either end. With ``passage_words=None``, only whole lines are compared.
    """

    separator: str = LINE_END
    min_words: int = 3
    passage_words: int | None = 50
    run_words: int = 32

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 2 <= self.run_words <= (
            self.passage_words or self.run_words
        ):
            raise ValueError(
                "A line needs a word, and a run from two words up to the length of a passage"
            )

    @property
    def reach(self) -> int:
        return (self.passage_words or self.run_words) - self.run_words

    def of(self, text: str) -> Iterator[tuple[bytes, int, int, bool]]:
        """Yield each unit's digest, its start and end offsets, and whether it is a passage run."""
        words = _TokenizedText(text)
        bounds = [
            0,
            *(match.end() for match in re.finditer(self.separator, text)),
            len(text),
        ]
        for (start, end), (first, stop) in zip(
            pairwise(bounds), pairwise(np.searchsorted(words.starts, bounds).tolist())
        ):
            if stop - first >= self.min_words:
                yield xxh3_128_digest(words.hashes[first:stop]), start, end, False
        # In repetitive text, skip a run that overlaps its own earlier occurrence, so that occurrence stays intact.
        next_allowed_start: dict[bytes, int] = {}
        for first in self._winnowed(words.hashes):
            stop = first + self.run_words
            digest = xxh3_128_digest(words.hashes[first:stop], seed=1)
            if first >= next_allowed_start.get(digest, 0):
                next_allowed_start[digest] = stop
                yield digest, int(words.starts[first]), int(words.ends[stop - 1]), True

    def _winnowed(self, word_hashes: np.ndarray) -> list[int]:
        """Return the start index of the minimum-hash run in each sliding window of ``passage_words`` words."""
        if self.passage_words is None or len(word_hashes) < self.passage_words:
            return []
        num_runs = len(word_hashes) - self.run_words + 1
        run_hashes = (
            word_hashes[:num_runs]
            + word_hashes[1 : num_runs + 1] * np.uint64(3)
            + word_hashes[-num_runs:] * np.uint64(5)
        )
        min_offsets = sliding_window_view(run_hashes, self.reach + 1).argmin(axis=1)
        return np.unique(min_offsets + np.arange(len(min_offsets))).tolist()


def remove_duplicate_spans(
    docs: DataFrame, config: UnitConfig = UnitConfig(), rank: ColumnOrName | None = None
) -> DataFrame:
    """Remove from each document's ``text`` the units that occur earlier in the same or another document.

    Occurrences are ordered by the numeric ``rank`` (nulls last), then ``doc_id``, then position. ``removed`` lists the
    removed spans as half-open code point offsets into the original text; ``removed_chars`` is their total length, of
    which ``passage_chars`` came from long passages. Texts are not truncated. Null text becomes empty, and invalid UTF-8
    becomes U+FFFD. Drops null ids, deduplicates by id and ignores other columns. Empty input gives empty output.
    """
    sort_key = lit(0.0) if rank is None else as_column(rank).cast("double")
    max_rank = lit(float("inf"))
    texts = select_utf8_texts(
        docs, coalesce(nanvl(sort_key, max_rank), max_rank).alias("rank")
    )
    duplicates = materialize(
        map_rows(
            _find_duplicate_units(texts, config),
            ["runs"],
            _PASSAGES_SCHEMA,
            _merge_runs_into_passages,
        ),
        "repeats",
    )
    texts = texts.drop("rank")
    removals = duplicates.select("doc_id", "lines", "passages").join(
        _attach_edge_context(duplicates, texts, config.reach), "doc_id", "left"
    )
    return map_rows(
        texts.join(removals, "doc_id", "left"),
        ["text", "lines", "passages", "edges"],
        _CLEANED_SCHEMA,
        _remove_spans,
    )


def _find_duplicate_units(texts: DataFrame, config: UnitConfig) -> DataFrame:
    """Return each document's duplicate ``lines`` and ``runs``, and the ``originals`` of runs that recur later."""
    # Units already flagged as duplicates within their task need no ranking, so partition them by doc_id to avoid skew.
    digest_window = Window.partitionBy("digest", when(col("is_beaten"), col("doc_id")))
    ordered_window = digest_window.orderBy("rank", "doc_id", "start")
    duplicate_flags = {
        "is_copy": col("is_beaten") | (row_number().over(ordered_window) > 1),
        "is_copied": lead("doc_id").over(ordered_window).isNotNull(),
    }
    repeated = (
        _explode_units(texts, config)
        .withColumns(duplicate_flags)
        .filter("is_copy OR is_copied AND is_passage")
    )
    is_copy = col("is_copy")
    is_run = col("is_passage")
    run = struct("start", "end", "digest")
    return repeated.groupBy("doc_id").agg(
        collect_list(when(is_copy & ~is_run, struct("start", "end"))).alias("lines"),
        collect_list(when(is_copy & is_run, run)).alias("runs"),
        collect_list(when(~is_copy, run)).alias("originals"),
    )


def _explode_units(texts: DataFrame, config: UnitConfig) -> DataFrame:
    """Emit one row per unit, flagging duplicates within each sorted partition so that few need global ranking.

    The first two occurrences stay unflagged, because the second is needed to detect that the first has a duplicate.
    """
    schema = arrow_schema(_UNITS_SCHEMA)

    def extract_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        has_repeated: dict[bytes, bool] = {}
        for batch in slice_batches(batches):
            rows = []
            for doc_id, text, rank in zip(*batch.to_pydict().values()):
                for digest, start, end, is_passage in config.of(text):
                    rows.append(
                        (
                            digest,
                            rank,
                            doc_id,
                            start,
                            end,
                            is_passage,
                            has_repeated.get(digest, False),
                        )
                    )
                    has_repeated[digest] = digest in has_repeated
            if len(has_repeated) > MAX_CACHED_UNITS:
                has_repeated.clear()
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=schema)

    return texts.sortWithinPartitions("rank", "doc_id").mapInArrow(
        extract_units, _UNITS_SCHEMA
    )


def _merge_runs_into_passages(
    runs: list[dict],
) -> tuple[list[Span], list[tuple[bytes, bool, int]]]:
    """Merge overlapping runs into passages, and record the digest of the run at each passage edge."""
    passages = _merge_spans(_to_spans(runs))
    by_start, by_end = (
        {run[key]: run["digest"] for run in runs} for key in ("start", "end")
    )
    edges = [
        edge
        for start, end in passages
        for edge in ((by_start[start], True, start), (by_end[end], False, end))
    ]
    return passages, edges


def _attach_edge_context(
    duplicates: DataFrame, texts: DataFrame, reach: int
) -> DataFrame:
    """Return each document's ``edges``, with the context ``words`` at the same edge of the run's first occurrence."""
    edges = duplicates.select("doc_id", inline("edges"))
    original_edges = duplicates.select("doc_id", inline("originals")).join(
        edges.select("digest", "is_start").distinct(), "digest"
    )
    edge_list = collect_list(
        struct("digest", "is_start", expr("if(is_start, start, end) AS offset"))
    )
    # This join and the span-removal join are in the same query plan, so they share a single shuffle of the texts.
    source_texts = texts.join(
        original_edges.groupBy("doc_id").agg(edge_list.alias("edges")), "doc_id"
    )
    contexts = map_rows(
        source_texts,
        ["text", "edges"],
        _NEIGHBOURS_SCHEMA,
        partial(_extract_edge_context, reach=reach),
    )
    joined = salted_join(
        edges,
        contexts.select(inline("neighbours")),
        ["digest", "is_start"],
        "doc_id",
        "inner",
    )
    return joined.groupBy("doc_id").agg(
        collect_list(struct("is_start", "offset", "words")).alias("edges")
    )


def _extract_edge_context(text: str, edges: list[dict], reach: int) -> tuple[list]:
    words = _TokenizedText(text)
    contexts = ((edge, words.beyond(edge, reach)[1].tolist()) for edge in edges)
    return (
        [
            (edge["digest"], edge["is_start"], hashes)
            for edge, hashes in contexts
            if hashes
        ],
    )


def _remove_spans(
    text: str,
    lines: list[dict] | None,
    passages: list[dict] | None,
    edges: list[dict] | None,
) -> tuple[str, list[Span], int, int]:
    extended = _merge_spans(
        [
            *_to_spans(passages),
            *(_find_edge_extensions(_TokenizedText(text), edges) if edges else ()),
        ]
    )
    removed = _merge_spans([*_to_spans(lines), *extended])
    bounds = [0, *(bound for span in removed for bound in span), len(text)]
    cleaned_text = "".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return (
        cleaned_text,
        removed,
        len(text) - len(cleaned_text),
        sum(end - start for start, end in extended),
    )


def _find_edge_extensions(words: _TokenizedText, edges: list[dict]) -> Iterator[Span]:
    """Yield the span outside each edge where the text still matches the first occurrence."""
    for edge in edges:
        indices, hashes = words.beyond(edge, len(edge["words"]))
        matched = indices[
            np.logical_and.accumulate(hashes == edge["words"][: len(hashes)])
        ]
        if len(matched):
            yield min(edge["offset"], int(words.starts[matched[-1]])), max(
                edge["offset"], int(words.ends[matched[-1]])
            )


def _to_spans(units: list[dict] | None) -> list[Span]:
    return [(unit["start"], unit["end"]) for unit in units or ()]


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
