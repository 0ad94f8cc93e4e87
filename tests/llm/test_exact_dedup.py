import hashlib
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh3_64_digest

from earshot.llm.exact_dedup import (
    MAX_CHUNK_BYTES,
    MIN_CHUNK_BYTES,
    split_into_chunks,
    find_exact_duplicates,
)
from tests.llm.support import documents, generate_text
from tests.support import collect_rows

LONG_TEXT = generate_text("long", 20_000)
TEXTS = [
    *(None, "", " ", "\t\r\n"),
    *("a b", "a\n\v\f b", " a b", "a b ", "A b", "a\u00a0b", "b a"),
    *(
        LONG_TEXT,
        LONG_TEXT.replace(" ", "\n "),
        LONG_TEXT[:-1] + "!",
        "!" + LONG_TEXT[1:],
        LONG_TEXT + LONG_TEXT,
    ),
    *["many copies"] * 40,
]


def deduplicate_brute_force(texts) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return sorted(
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


@pytest.mark.parametrize(
    "chunk_hash",
    [xxh3_64_digest, lambda chunk: b"?"],
    ids=["strong", "all chunks collide"],
)
def test_groups_documents_by_normalized_text(spark, chunk_hash):
    assert collect_rows(
        find_exact_duplicates(documents(spark, TEXTS), chunk_hash)
    ) == deduplicate_brute_force(TEXTS)


@settings(max_examples=50)
@given(st.binary(max_size=40), st.integers(0, 3000))
def test_chunks_reconstruct_input_and_respect_size_limits(pattern, repeats):
    *leading_chunks, last_chunk = split_into_chunks(pattern * repeats)
    assert (
        b"".join([*leading_chunks, last_chunk]) == pattern * repeats
        and len(last_chunk) <= MAX_CHUNK_BYTES
    )
    assert all(
        MIN_CHUNK_BYTES <= len(chunk) <= MAX_CHUNK_BYTES for chunk in leading_chunks
    )


def test_insertion_changes_only_nearby_chunks():
    before = split_into_chunks(LONG_TEXT.encode())
    after = split_into_chunks(b"inserted " + LONG_TEXT.encode())
    assert len(before) > 50 and len(set(after) - set(before)) <= 2
