"""Format conversations as training text with loss masks and attachment placeholders."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
)

from earshot.functions.columns import ColumnOrName, as_column
from earshot.llm.batches import arrow_schema, map_rows, records
from earshot.llm.chat_template import ChatTemplate, PartVisitor, TokenCosts
from earshot.llm.joins import broadcast_if_bounded
from earshot.operators.ranking import with_row_number
from earshot.sources.files import to_record_batches
from earshot.sources.scratch import materialize

SEGMENT_TURNS = 1024

_PART_STRINGS = ("type", "text", "uri")
_PART_SIZES = ("width", "height", "seconds", "pages")
_FORMATTED_SCHEMA = """n_turns bigint, text string, loss_spans array<struct<start bigint, end bigint>>,
    attachments array<struct<type string, uri string, offset bigint, tokens bigint>>, attachment_tokens bigint"""
_DIGESTS_SCHEMA = """n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint,
    attachment_tokens bigint"""


def format_conversations(
    turns: DataFrame,
    parts_col: ColumnOrName | None = None,
    template: ChatTemplate = ChatTemplate(),
    costs: TokenCosts = TokenCosts(),
    loss_on_closing: bool = False,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Return each conversation's formatted ``text``, ``loss_spans`` and ``attachments`` with token counts.

    Each input row is a turn with ``conv_id``, ``turn``, ``role`` and either ``text`` or the array ``parts_col``. A part
    is a struct with a ``type`` (text, image, audio or document) and any of ``text``, ``uri``, ``width``, ``height``,
    ``seconds`` and ``pages``. A null type defaults to text, and unknown types use a separate placeholder. Loss spans
    cover assistant text and, if ``loss_on_closing`` is set, the assistant's end-of-turn delimiter.

    Each conversation produces one row with ``segment`` 0. Conversations longer than ``segment_turns`` are flagged
    ``is_split`` and span multiple rows, whose texts concatenate to the full conversation. Turns are ordered by ``turn``
    (nulls last), then by role and content. Duplicate rows are preserved.

    Null roles and texts are treated as empty, null parts are skipped, and rows with a null ID form one conversation.
    Invalid UTF-8 is replaced with U+FFFD, and non-numeric sizes are treated as unknown. Extra columns and part fields
    are ignored, and empty input returns an empty DataFrame.
    """

    def format_segment(entries: list[dict]) -> tuple:
        visitor = PartVisitor(template, costs, loss_on_closing)
        for entry in entries:
            visitor.visit_turn(entry["role"], entry["parts"] or ())
        attachment_tokens = sum(tokens for *_, tokens in visitor.attachments)
        return (
            len(entries),
            visitor.text(),
            visitor.loss_spans,
            visitor.attachments,
            attachment_tokens,
        )

    content = (
        array(struct(_to_valid_utf8("text").alias("text")))
        if parts_col is None
        else _prune_part_fields(turns, parts_col)
    )
    role = coalesce(_to_valid_utf8("role"), lit(""))
    entry = struct(
        isnull("turn").alias("is_last"),
        "turn",
        role.alias("role"),
        content.alias("parts"),
    )
    segmented = _assign_segments(
        turns.select(col("conv_id").cast("bigint"), entry.alias("entry")), segment_turns
    )
    sorted_entries = sort_array(collect_list("entry")).alias("entries")
    grouped = segmented.groupBy("conv_id", "segment", "is_split").agg(sorted_entries)
    return map_rows(grouped, ["entries"], _FORMATTED_SCHEMA, format_segment)


def _to_valid_utf8(text: ColumnOrName) -> Column:
    return make_valid_utf8(as_column(text).cast("string"))


def _prune_part_fields(turns: DataFrame, parts_col: ColumnOrName) -> Column:
    """Select only the part fields the visitor needs, to avoid reading or shuffling inline media."""
    available_fields = turns.select(inline(parts_col)).columns
    string_fields, size_fields = (
        [name for name in names if name in available_fields]
        for names in (_PART_STRINGS, _PART_SIZES)
    )
    if not string_fields:
        raise ValueError(
            f"Parts need one of the fields {_PART_STRINGS}, but have {available_fields}"
        )

    def normalize_part(part: Column) -> Column:
        size_cols = (part[name].try_cast("double").alias(name) for name in size_fields)
        return struct(
            *(_to_valid_utf8(part[name]).alias(name) for name in string_fields),
            *size_cols,
        )

    # Nested schema pruning applies to fields selected directly from an array, but not to those accessed in a lambda.
    pruned_parts = arrays_zip(
        *(
            as_column(parts_col)[name].alias(name)
            for name in string_fields + size_fields
        )
    )
    return transform(pruned_parts, normalize_part)


def _assign_segments(entries: DataFrame, segment_turns: int) -> DataFrame:
    """Assign a segment number to each turn. Only long conversations require a distributed sort."""
    turn_counts = entries.groupBy("conv_id").count()
    long_ids = materialize(
        turn_counts.filter(col("count") > segment_turns).select(
            col("conv_id").alias("long_id")
        ),
        "long",
    )
    unsplit = entries.selectExpr("*", "0L AS segment", "false AS is_split")
    if long_ids.isEmpty():
        return unsplit
    long_ids = broadcast_if_bounded(long_ids)
    is_long = col("conv_id").eqNullSafe(col("long_id"))
    numbered = with_row_number(
        entries.join(long_ids, is_long, "left_semi"), ["conv_id"], ["entry"]
    )
    split = numbered.selectExpr(
        "conv_id",
        "entry",
        f"(place - 1) div {segment_turns} AS segment",
        "true AS is_split",
    )
    return unsplit.join(long_ids, is_long, "left_anti").unionByName(split)


def digest_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and hash each one's turns and loss-span text, for auditing an export.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. Hashing is order-dependent, so the
    segments of a split conversation are streamed sequentially through a single task. No other text is shuffled.
    """
    output_ddl = f"conv_id bigint, {_DIGESTS_SCHEMA}"
    schema = arrow_schema(output_ddl)

    def compute_digests(segments: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = attachment_tokens = 0
        for segment in segments:
            for role, text in template.parse(segment["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in segment["loss_spans"]:
                text = template.unescape(segment["text"][span["start"] : span["end"]])
                loss_hash.update(text.encode())
                loss_chars += len(text)
            formatted_chars += len(segment["text"])
            attachment_tokens += segment["attachment_tokens"]
        return dict(
            zip(
                schema.names[1:],
                (
                    n_turns,
                    turns_hash.hexdigest(),
                    loss_chars,
                    loss_hash.hexdigest(),
                    formatted_chars,
                    attachment_tokens,
                ),
            )
        )

    def digest_if_unsplit(is_split: bool, content: dict) -> tuple:
        return (None, content) if is_split else (compute_digests([content]), None)

    def finalize_digests(conv_id: int | None, rows: Iterator[dict]) -> dict:
        first_row = next(rows)
        return {
            "conv_id": conv_id,
            **(
                first_row["digests"]
                or compute_digests(row["content"] for row in chain([first_row], rows))
            ),
        }

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from to_record_batches(
            (
                finalize_digests(*group)
                for group in groupby(records(batches), itemgetter("conv_id"))
            ),
            schema,
        )

    content = struct(*arrow_schema(_FORMATTED_SCHEMA).names).alias("content")
    partial_ddl = (
        f"digests struct<{_DIGESTS_SCHEMA}>, content struct<{_FORMATTED_SCHEMA}>"
    )
    segments = formatted.select("conv_id", "segment", "is_split", content)
    partial_results = map_rows(
        segments, ["is_split", "content"], partial_ddl, digest_if_unsplit
    )
    return (
        partial_results.repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .mapInArrow(digest_partition, output_ddl)
    )
