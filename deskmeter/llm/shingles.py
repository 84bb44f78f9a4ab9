"""64-bit hashing, MinHash signatures and exact Jaccard similarity for sets of word shingles."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

NUM_MINHASHES = 128

_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.array(
    [xxh3_64_intdigest(b"", seed) for seed in range(NUM_MINHASHES)], np.uint64
)
_FACTORS = (_SEEDS >> 32).astype(np.uint32) | 1
_SHIFTS = _SEEDS.astype(np.uint32)
_SHINGLES_PER_BATCH = 2048


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all `width`-word shingles, after ASCII lowercasing.

    A non-empty text with fewer than `width` words produces a single shingle.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = max(1, min(width, len(words)))
    shingles = word_hashes[: len(words) - width + 1].copy()
    for offset in range(1, width):
        shingles *= _ROLLING_HASH_MULTIPLIER
        shingles += word_hashes[offset : offset + len(shingles)]
    shingles.sort()
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def compute_minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return a set's MinHash signature. Two sets match at each position with probability equal to their Jaccard index."""
    values = (shingles >> 32).astype(np.uint32)[:, None]
    signature = np.full(NUM_MINHASHES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLES_PER_BATCH):
        permuted = values[start : start + _SHINGLES_PER_BATCH] * _FACTORS
        permuted += _SHIFTS
        np.minimum(signature, permuted.min(axis=0), out=signature)
    return signature


def find_similar_sets(
    sets: Sequence[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs (i, j), i < j, of the non-empty sets whose Jaccard similarity is at least `threshold`."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_duplicate = shingles[order[1:]] == shingles[order[:-1]]
    equals_previous = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_previous | equals_next
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    # The incidence matrix has a row per set and a column per shared shingle, so row dot products are intersection sizes.
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_BATCH]))
        incidence = np.zeros((len(sets), columns[batch][-1] - start + 1), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    unions = sizes[:, None] + sizes - intersections
    return np.nonzero(
        np.triu(
            intersections * threshold.denominator >= unions * threshold.numerator, 1
        )
    )
