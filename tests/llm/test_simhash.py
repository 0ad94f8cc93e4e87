import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from earshot.llm import golay
from earshot.llm.simhash import find_near_duplicates, build_spanning_edges
from tests.llm.support import (
    documents,
    compute_reference_components,
    generate_text,
    words,
)
from tests.support import create_df, collect_rows


def signed(number: int) -> int:
    return number - (number >> 63 << 64)


def fingerprint(text: str | None, shingle_size: int) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = (
        [
            tokens[start : start + shingle_size]
            for start in range(max(1, len(tokens) - shingle_size + 1))
        ]
        if tokens
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_simhash_components(
    fingerprints: list[int], max_distance: int
) -> dict[int, int]:
    ids = range(len(fingerprints))
    edges = (
        (a, b)
        for a, b in combinations(ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return compute_reference_components(ids, edges)


def flip_random_bits(rng: random.Random, number: int, num_bits: int) -> int:
    return number ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


@pytest.mark.parametrize(("width", "distance"), [(4, 4), (2, 1)])
def test_fingerprints_and_groups_match_brute_force(spark, width, distance):
    base_words = words("base", 300)
    near_duplicates = [
        " ".join(base_words[num_edits:] + words("new", num_edits))
        for num_edits in range(0, 60, 2)
    ]
    edge_cases = [
        None,
        "",
        " \n",
        "One",
        "one",
        "ÉA b",
        "éa b",
        "a\u00a0b",
        "a\vb  c\fd",
        "a b c d e",
        "x " * 70_000,
    ]
    texts = [
        *edge_cases,
        *near_duplicates,
        *(generate_text(seed, 50) for seed in range(20)),
        *[generate_text("copy", 30)] * 20,
    ]
    fingerprints = [fingerprint(text, width) for text in texts]
    expected = [
        (doc_id, signed(fingerprints[doc_id]), root)
        for doc_id, root in compute_simhash_components(fingerprints, distance).items()
    ]
    assert (
        collect_rows(find_near_duplicates(documents(spark, texts), width, distance))
        == expected
    )
    assert len({root for *_, root in expected}) < len(set(fingerprints))


def test_tiling_hot_keys_preserves_connectivity(spark):
    rng = random.Random(1)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = sorted(
        {flip_random_bits(rng, base_fingerprint, rng.randint(2, 7)) for _ in range(250)}
    )
    fingerprints_df = create_df(
        spark,
        {"doc_id": "bigint", "fingerprint": "bigint"},
        enumerate(map(signed, fingerprints)),
    )
    expected = compute_simhash_components(fingerprints, 4)
    assert (
        compute_reference_components(
            expected,
            collect_rows(build_spanning_edges(fingerprints_df, 4, tile_size=8)),
        )
        == expected
    )
    assert 1 < len(set(expected.values())) < len(fingerprints)


def test_fingerprints_within_hamming_distance_four_share_a_key():
    rng = random.Random(2)
    left = [rng.getrandbits(64) for _ in range(20_000)]
    right = [
        flip_random_bits(rng, number, rng.choice([1, 2, 3, 4, 4, 4])) for number in left
    ]
    keys = [
        set(zip(*map(list, golay.fuzzy_keys(np.array(list(map(signed, side)))))))
        for side in (left, right)
    ]
    assert len({position for position, _ in keys[0] & keys[1]}) == len(left)


def test_near_codewords_are_exactly_those_within_hamming_distance_four():
    codewords = np.zeros(1, np.int64)
    for shift in range(golay.INDEX_BITS):
        codewords = np.concatenate([codewords, codewords ^ golay.GENERATOR << shift])
    assert np.bitwise_count(codewords[1:]).min() == 7
    sample_words = np.random.default_rng(3).integers(1 << golay.WORD_BITS, size=500)
    for word, neighbors in zip(sample_words, golay.near_codewords(sample_words)):
        distances = np.bitwise_count(codewords ^ word)
        assert set(neighbors) == set(codewords[distances <= 4] >> golay.CHECK_BITS)
        assert neighbors[0] == codewords[distances.argmin()] >> golay.CHECK_BITS


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="from 0 to 4"):
        find_near_duplicates(documents(spark, []), max_distance=5)
