"""Word shingle sets and their MinHash signatures (Broder, 1997)."""

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from macrotide.llm.batches import Words, find_run_starts

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Each signature entry stores its coordinate index in this many low bits, and the minimum hash in the rest.
COORDINATE_BITS = 8

SHINGLES_PER_BATCH = 512


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    padding = width - 1
    padded_hashes = np.zeros(len(words.codes) + padding * (len(texts) + 1), np.uint64)
    padded_hashes[np.arange(len(words.codes)) + padding * words.owners] = (
        words.hashes()[words.codes]
    )
    hashes = np.zeros(len(padded_hashes) - padding, np.uint64)
    for offset in range(width):
        hashes = (hashes ^ hashes >> 32) * MULTIPLIER + padded_hashes[
            offset : offset + len(hashes)
        ]
    starts = np.cumsum(words.counts + padding) - words.counts - padding
    stops = starts + np.maximum(words.counts - padding, words.counts > 0)
    sorted_shingles = (
        np.sort(hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    )
    return [shingles[find_run_starts(shingles)] for shingles in sorted_shingles]


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Compute a MinHash signature: one int64 per coordinate, packing its index and its minimum permuted hash."""
    min_hashes = np.full(coordinates, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), SHINGLES_PER_BATCH):
        permuted = (
            _multipliers(coordinates) * shingles[start : start + SHINGLES_PER_BATCH]
        )
        np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
    return (min_hashes << COORDINATE_BITS).view(np.int64) | np.arange(coordinates)


@functools.cache
def _multipliers(coordinates: int) -> np.ndarray:
    return np.array(
        [[xxhash.xxh3_64_intdigest(bytes([i])) | 1] for i in range(coordinates)],
        np.uint64,
    )
