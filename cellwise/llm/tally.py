"""Counts of 64-bit keys, gathered inside a task in little memory."""

from __future__ import annotations

import numpy as np

MERGE_AT = 2_000_000


class Tally:
    """Adds up key arrays; equal keys are merged whenever many have gathered."""

    def __init__(self):
        self._parts: list[tuple[np.ndarray, np.ndarray]] = []
        self._size, self._merged = 0, 0

    def add(self, keys: np.ndarray) -> None:
        self._parts.append(np.unique(keys, return_counts=True))
        self._size += len(self._parts[-1][0])
        if self._size > 2 * self._merged + MERGE_AT:
            self._merge()

    def _merge(self) -> None:
        keys, where = np.unique(np.concatenate([p[0] for p in self._parts]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([p[1] for p in self._parts]), len(keys)).astype(np.int64)
        self._parts = [(keys, counts)]
        self._size = self._merged = len(keys)

    @property
    def size(self) -> int:
        """Distinct keys at the last merge; a task passes its counts on when this grows too large."""
        return self._merged

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys with their counts; the tally starts anew."""
        if len(self._parts) > 1:
            self._merge()
        keys, counts = self._parts[0] if self._parts else (np.empty(0, np.int64), np.empty(0, np.int64))
        self.__init__()
        return keys, counts
