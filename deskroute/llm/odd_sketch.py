"""Shingle sets, their MinHash signatures, and the LSH band keys and odd sketches derived from those signatures.

An odd sketch is a bitmap in which every MinHash value flips one bit. Values that two sets share cancel in the XOR of
their sketches, so its population count measures only where they differ, which is most precise for similar sets.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskroute.llm.batches import (
    GOLDEN_RATIO_64,
    hash_words,
    is_whitespace,
    mix64,
    position_multipliers,
    get_space_terminated_bytes,
    hash_windows,
)

NUM_MINHASHES = 1024
SKETCH_BITS = 2048

# For a pair exactly at the threshold, the bands and the sketch each have a false negative rate of about 1e-5 or less.
_BAND_MISS_RATE = 1e-5
_SKETCH_DEVIATIONS = 4.3
_MAX_BANDS = 48

_EMPTY_BIN = np.iinfo(np.uint64).max
_DRAWS_PER_TRY = 4 * NUM_MINHASHES
_ROUND_BITS = 20


class Banding(NamedTuple):
    """LSH parameters: two sets are candidates if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int


def choose_banding(similarity: float) -> Banding:
    """Choose the most selective banding that finds pairs of this similarity with high probability."""
    options = (
        Banding(
            math.ceil(
                math.log(_BAND_MISS_RATE) / math.log1p(-min(similarity, 0.99) ** rows)
            ),
            rows,
        )
        for rows in range(16, 0, -1)
    )
    if banding := next(
        (option for option in options if option.bands <= _MAX_BANDS), None
    ):
        return banding
    raise ValueError(
        f"A similarity of {similarity} is too low to be found by {_MAX_BANDS} bands."
    )


def max_hamming_distance(similarity: float) -> int:
    """Return a high-probability upper bound on the sketch Hamming distance of sets with at least this similarity."""
    expected_flips = 2 * NUM_MINHASHES * (1 - similarity)
    parity_bias = math.exp(-2 * expected_flips / SKETCH_BITS)
    sampling_variance = (
        4 * NUM_MINHASHES * similarity * (1 - similarity) * parity_bias**2
    )
    parity_variance = (
        SKETCH_BITS / 4 * (1 - parity_bias**2) - expected_flips * parity_bias**2
    )
    stddev = math.sqrt(sampling_variance + max(0.0, parity_variance))
    return math.ceil(SKETCH_BITS / 2 * (1 - parity_bias) + _SKETCH_DEVIATIONS * stddev)


def iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text. A text shorter than a shingle is one shingle."""
    data, offsets = get_space_terminated_bytes(pc.ascii_lower(texts))
    word_hashes, bounds = hash_words(data, offsets, is_whitespace(data))
    shingles = hash_windows(word_hashes, range(shingle_words))
    for start, end in pairwise(bounds.tolist()):
        if end - start < shingle_words:
            yield hash_windows(word_hashes[start:end], range(max(1, end - start)))
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_words + 1])
            yield sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]


def minhash(shingles: np.ndarray) -> np.ndarray:
    """Compute ``NUM_MINHASHES`` values; each matches for two sets with probability equal to their Jaccard similarity.

    Each round hashes every shingle into one bin, and a bin keeps the smallest hash from its earliest round. Runtime
    scales with the set size, not with set size times signature length (Dahlgaard, Knudsen and Thorup, 2017).
    """
    minhashes = np.full(NUM_MINHASHES, _EMPTY_BIN, np.uint64)
    n_rounds = 0
    while len(shingles) and minhashes.max() == _EMPTY_BIN:
        rounds = np.arange(
            n_rounds,
            n_rounds := n_rounds + -(-_DRAWS_PER_TRY // len(shingles)),
            dtype=np.uint64,
        )[:, None]
        hashes = mix64(shingles + rounds * GOLDEN_RATIO_64)
        bins = hashes.view(np.int64) & (NUM_MINHASHES - 1)
        hashes >>= np.uint64(_ROUND_BITS)
        hashes |= rounds << np.uint64(64 - _ROUND_BITS)
        np.minimum.at(minhashes, bins.ravel(), hashes.ravel())
    return minhashes


def compute_band_keys(minhashes: np.ndarray, banding: Banding) -> np.ndarray:
    """Compute one key per band for each signature. Different bands use different values, so their keys do not collide."""
    bands = minhashes[:, : banding.bands * banding.rows].reshape(
        len(minhashes), *banding
    )
    return bands @ position_multipliers(banding.rows)


def compute_odd_sketches(rows: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the parity bitmap of each row of hashes, packed into 64-bit words."""
    row_offsets = np.repeat(
        SKETCH_BITS * np.arange(len(rows)), [len(row) for row in rows]
    )
    bit_indices = row_offsets + (
        np.concatenate(rows).view(np.int64) & (SKETCH_BITS - 1)
    )
    parities = (
        np.bincount(bit_indices, minlength=len(rows) * SKETCH_BITS).astype(np.uint8) & 1
    )
    return np.packbits(parities).view(np.uint64).reshape(len(rows), -1)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits in each pair of bitmaps."""
    return np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=-1, dtype=np.int64)
