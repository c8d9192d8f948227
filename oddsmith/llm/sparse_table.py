"""Vectorized constant-time range minimum queries, and binary searches built on them."""

from __future__ import annotations

import numpy as np


class SparseTable:
    """Precomputed minima of every range whose length is a power of two (Bender and Farach-Colton 2000)."""

    def __init__(self, values: np.ndarray):
        # Out-of-bounds ranges hold the minimum int64 as a sentinel, which stops every search.
        self._minima = np.full(
            (len(values).bit_length(), len(values) + 1), np.iinfo(np.int64).min
        )
        self._minima[:1, :-1] = values
        for level in range(1, len(self._minima)):
            prev_minima = self._minima[level - 1]
            half_width = 1 << level - 1
            self._minima[level, :-half_width] = np.minimum(
                prev_minima[:-half_width], prev_minima[half_width:]
            )

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the minimum of each inclusive range ``[first, last]``."""
        level = np.log2(last - first + 1).astype(np.int64)
        return np.minimum(
            self._minima[level, first], self._minima[level, last + 1 - (1 << level)]
        )

    def reach_right(self, start: np.ndarray, lower_bound: np.ndarray) -> np.ndarray:
        """Binary search for the largest ``end`` such that all values in ``[start, end)`` are at least ``lower_bound``."""
        for level in reversed(range(len(self._minima))):
            start = start + ((self._minima[level, start] >= lower_bound) << level)
        return start

    def reach_left(self, end: np.ndarray, lower_bound: np.ndarray) -> np.ndarray:
        """Binary search for the smallest ``start`` such that all values in ``[start, end)`` are at least ``lower_bound``."""
        for level in reversed(range(len(self._minima))):
            end = end - (
                (self._minima[level, np.maximum(end - (1 << level), -1)] >= lower_bound)
                << level
            )
        return end
