"""Blocking keys from the binary Golay code: 64-bit fingerprints within Hamming distance 4 always share a key.

The Golay code is perfect: every 23-bit word is within distance 3 of exactly one of the 4,096 codewords, its nearest
codeword. At most five others are at distance 4. If two words differ by one bit, each word's nearest codeword is
therefore within distance 4 of the other word.

Each fingerprint is split into three segments. With at most four differing bits, either one segment is identical or two
segments differ by one bit each. The keys are therefore the raw segments plus, for each pair of segments, the nearest
codeword of one combined with every codeword within distance 4 of the other.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12
MAX_NEAR = 6
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
# The bit offset and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (GENERATOR << bit - CHECK_BITS)
    return words


def _build_error_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits, sorted by weight and padded with the first."""
    errors = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(WORD_BITS), weight)
    ]
    errors_by_syndrome: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for error, syndrome in zip(errors, _compute_syndromes(np.array(errors))):
        errors_by_syndrome[syndrome].append(error)
    return np.array(
        [
            patterns + patterns[:1] * (MAX_NEAR - len(patterns))
            for patterns in errors_by_syndrome
        ],
        np.int32,
    )


_ERROR_TABLE = _build_error_table()


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Return the indices of codewords within distance 4 of each word, nearest first and padded with the nearest."""
    return (words[:, None] ^ _ERROR_TABLE[_compute_syndromes(words)]) >> CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of input indices and keys, with up to 36 distinct keys per signed 64-bit fingerprint."""
    segments = [fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
    key_groups = [segment[:, None] for segment in segments]
    for left, right in combinations(map(near_codewords, segments), 2):
        key_groups.append(
            np.hstack(
                [
                    left[:, :1] << INDEX_BITS | right,
                    left[:, 1:] << INDEX_BITS | right[:, :1],
                ]
            )
        )
    keys = np.sort(
        np.hstack(
            [
                group_id << 2 * INDEX_BITS | group_keys
                for group_id, group_keys in enumerate(key_groups)
            ]
        )
    )
    is_first_occurrence = np.diff(keys, prepend=-1) != 0
    return np.nonzero(is_first_occurrence)[0], keys[is_first_occurrence]
