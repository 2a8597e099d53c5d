"""Seeded hashes that make sampling and fold assignment independent of row order and partitioning."""

from __future__ import annotations

import math

from tastemill.axes import PAIR_COLUMNS
from tastemill.defaults import SEED, TRAINING_FRACTION

HASH_RANGE = 2**32


def seeded_digest(*columns: str, seed: int = SEED) -> str:
    """Return SQL for the hex MD5 digest of the seed and the columns, joined by ``|``."""
    return f"md5(concat_ws('|', '{seed:d}', {', '.join(f'string({column})' for column in columns)}))"


def seeded_hash(*columns: str, seed: int = SEED) -> str:
    """Return SQL for the first eight hex digits of the digest as a bigint below ``HASH_RANGE``."""
    return f"bigint(conv(substr({seeded_digest(*columns, seed=seed)}, 1, 8), 16, 10))"


def in_sample(fraction: float = TRAINING_FRACTION, seed: int = SEED) -> str:
    """Return a predicate matching about ``fraction`` of user-song pairs. Smaller samples are subsets of larger ones."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, got {fraction}")
    return f"({seeded_hash(*PAIR_COLUMNS, seed=seed)} < {math.floor(fraction * HASH_RANGE)})"
