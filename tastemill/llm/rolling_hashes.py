"""Sliding-window hashes and minima, computed in O(log width) passes over an array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Odd, with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def rolling_hash(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 32-bit hash of each ``width``-byte window. Equal windows hash equally; different ones may collide."""
    hashes = data.astype(np.uint32)
    for level, shift in enumerate(_doubling_shifts(width)):
        mixed = hashes[:-shift] * np.uint32((HASH_MULTIPLIER >> level) & 0xFFFFFFFF | 1)
        mixed += hashes[shift:]
        hashes = mixed
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for shift in _doubling_shifts(width):
        values = np.minimum(values[:-shift], values[shift:])
    return values


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to ``width`` by repeatedly combining it with a shifted copy."""
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        yield shift
        current_width += shift
