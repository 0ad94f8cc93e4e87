import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earshot.llm import packing, queries, tokens
from earshot.llm.tokens import TextEncoder, pack_ids
from tests.llm.support import documents, generate_text
from tests.support import create_df, collect_rows

FRAGMENTS = [
    "'s",
    "'",
    "It",
    "ÀÉ",
    "ß",
    "ÿ",
    "İ",
    "ΟΣ",
    "e\u0301",
    "\u0301",
    "7",
    ".",
    "!?",
    "<|endoftext|>",
    "×",
    "µ",
]
SEPARATORS = [" ", "\n", "\v", "\x1c", "\x85", "\u00a0", "\u3000", "\0"]


def get_vocabulary_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_reference_packing(lengths: list[int], capacity: int) -> list[int]:
    """Pack pieces one at a time and return the sorted sequence lengths."""
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    sequence_lengths = []
    while large_lengths:
        longest = large_lengths.pop()
        paired_length = max(
            (length for length in large_lengths if longest + length <= capacity),
            default=0,
        )
        if paired_length:
            large_lengths.remove(paired_length)
        sequence_lengths.append(longest + paired_length)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        best_fit = max(
            (used for used in sequence_lengths if used + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def get_contiguous_sequence_lengths(
    placements: list[tuple[int, int, int]],
) -> list[int]:
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    return sorted(end_offsets.values())


@settings(max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=80), st.sampled_from([30, 31, 64]))
def test_packing_plan_matches_reference(lengths, capacity):
    placements = [
        (
            placement.first_sequence + sequence_index,
            placement.first_offset + slot * placement.length,
            placement.length,
        )
        for placement in packing.plan_packing(Counter(lengths), capacity)
        for sequence_index in range(placement.sequences)
        for slot in range(placement.each)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert get_contiguous_sequence_lengths(placements) == compute_reference_packing(
        lengths, capacity
    )


def test_packing_plan_for_trillion_pieces_is_compact_with_high_utilization():
    counts = np.random.default_rng(1).integers(1, 10**12, 4096) // np.arange(1, 4097)
    histogram = dict(enumerate(counts.tolist(), 1))
    plan = packing.plan_packing(histogram, 4096)
    num_sequences = max(
        placement.first_sequence + placement.sequences for placement in plan
    )
    assert (
        len(plan) < 30_000
        and sum(length * count for length, count in histogram.items())
        > 0.999 * 4096 * num_sequences
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", 50)
    encoder = TextEncoder(get_vocabulary_path(name))
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))

    @settings(max_examples=1000)
    @given(
        st.lists(
            st.sampled_from(FRAGMENTS + SEPARATORS) | st.text(max_size=3), max_size=12
        ).map("".join)
    )
    def assert_token_ids_match(text):
        assert encoder(text.encode()) == pack_ids(
            tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_token_ids_match()


def test_document_tokens_round_trip_through_packed_sequences(spark):
    texts = [
        None,
        "",
        "a " * 31,
        "a " * 32,
        "x" * 3000,
        generate_text("long", 5000),
        *(generate_text(n, n % 9) for n in range(60)),
    ]
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(
            documents(spark, texts), get_vocabulary_path(), 32
        ),
        32,
    )
    sequences = dict(
        collect_rows(packing.assemble_sequences(packed_df), "sequence_id", "ids")
    )
    pieces = collect_rows(
        packed_df, "doc_id", "piece", "start", "sequence_id", "offset", "length"
    )
    token_ids_by_doc = defaultdict(list)
    for doc_id, piece, start, sequence_id, offset, length in pieces:
        assert start == 32 * piece == len(token_ids_by_doc[doc_id])
        token_ids_by_doc[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[
            offset : offset + length
        ].tolist()
    encodings = Tokenizer.from_file(get_vocabulary_path()).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert token_ids_by_doc == {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in enumerate(encodings)
    }
    assert get_contiguous_sequence_lengths(
        [piece[3:] for piece in pieces]
    ) == compute_reference_packing([piece[5] for piece in pieces], 32)


def test_packs_entire_corpus_with_high_utilization(spark, data_dir):
    texts = dict(
        collect_rows(queries.read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    encodings = Tokenizer.from_file(get_vocabulary_path()).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    token_ids_by_doc = {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in zip(texts, encodings)
    }
    expected = [
        (doc_id, start, zlib.crc32(pack_ids(token_ids[start : start + 4096])))
        for doc_id, token_ids in token_ids_by_doc.items()
        for start in range(0, len(token_ids), 4096)
    ]
    packed_df = queries.packed_documents(spark, data_dir)
    assert collect_rows(packed_df, "doc_id", "start", "ids_crc32") == expected
    sequence_lengths = get_contiguous_sequence_lengths(
        collect_rows(packed_df, "sequence_id", "offset", "length")
    )
    assert (
        max(sequence_lengths) <= 4096
        and len(sequence_lengths) <= sum(sequence_lengths) / 4096 + 2
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = create_df(
        spark,
        {"doc_id": "bigint", "piece": "int", "length": "bigint"},
        [(0, 0, 9), (1, 0, None)],
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(pieces_df, 8)
