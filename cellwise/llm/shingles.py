"""Word shingles of a text as sets of 64-bit hashes, and their min-max signatures."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

PERMUTATIONS = 126
BAND_PERMUTATIONS = 3      # a band holds the minimum and the maximum of each: six values
BANDS = PERMUTATIONS // BAND_PERMUTATIONS
_STEP = 4096               # shingles hashed at a time, so that long texts need little memory

_random = np.random.default_rng(20240229)
_MULTIPLIERS = (_random.integers(0, 1 << 31, PERMUTATIONS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_BAND_MIX = _random.integers(0, 1 << 63, (BANDS, 2 * BAND_PERMUTATIONS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_MIX = _random.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def scramble(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A-Z count as a-z; words end at ASCII white space only. A text with fewer
    words gives one hash for all of them, a text without words none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    run = min(size, len(words))
    total = np.full(len(words) - run + 1, run, dtype=np.uint64)
    for place in range(run):
        total += hashes[place:len(hashes) - run + place + 1] * _PLACE_MIX[place]
    return np.unique(scramble(total))


def fingerprint(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that agree for equal sets."""
    first = int(scramble(shingles).sum(dtype=np.uint64))
    second = int(scramble(shingles ^ np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64))
    return first - (1 << 63), second - (1 << 63)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of the min-max signature.

    Each permutation gives two signature values, its minimum and its maximum
    over the set, so half as many hash evaluations are needed as values.
    """
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(PERMUTATIONS, 0xFFFFFFFF, dtype=np.uint32)
    high = np.zeros(PERMUTATIONS, dtype=np.uint32)
    for start in range(0, len(short), _STEP):
        permuted = short[start:start + _STEP] * _MULTIPLIERS
        np.minimum(low, permuted.min(axis=1), out=low)
        np.maximum(high, permuted.max(axis=1), out=high)
    values = np.concatenate((low.reshape(BANDS, -1), high.reshape(BANDS, -1)), axis=1).astype(np.uint64)
    keys = scramble((values * _BAND_MIX).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
    return keys.view(np.int64)


def similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    """Whether the sets share at least ``percent`` of their union, exactly."""
    small, large = sorted((len(one), len(other)))
    if not small or 100 * small < percent * large:
        return False
    common = small + large - len(np.union1d(one, other))
    return 100 * common >= percent * (small + large - common)
