"""Partition vectors by direction and norm so that a query can prune most partitions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Weight of the log norm relative to the direction when choosing a split dimension.
LOG_NORM_WEIGHT = 3.0
MIN_NORM = 1e-150
# Tolerance for floating-point error and score rounding.
BOUND_MARGIN = 1e-8


def to_region_coordinates(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's unit direction with its weighted log norm appended."""
    norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), MIN_NORM)
    return np.hstack([vectors / norms, LOG_NORM_WEIGHT * np.log(norms)])


@dataclass(frozen=True)
class MedianSplitTree:
    """A k-d tree of median splits; level ``i`` holds the split dimensions and thresholds of its ``2 ** i`` regions."""

    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def from_sample(cls, points: np.ndarray, depth: int) -> MedianSplitTree:
        levels, groups = [], [points]
        for _ in range(depth):
            split_dims = np.zeros(len(groups), int)
            thresholds = np.zeros(len(groups))
            child_groups = []
            for region, group in enumerate(groups):
                if len(group):
                    median = np.median(group, axis=0)
                    split_dims[region] = (
                        np.minimum(np.abs(group - median), 2).mean(axis=0).argmax()
                    )
                    thresholds[region] = median[split_dims[region]]
                is_right = group[:, split_dims[region]] >= thresholds[region]
                child_groups += [group[~is_right], group[is_right]]
            levels.append((split_dims, thresholds))
            groups = child_groups
        return cls(levels)

    def region_of(self, points: np.ndarray) -> np.ndarray:
        regions = np.zeros(len(points), np.int32)
        for split_dims, thresholds in self.levels:
            regions = 2 * regions + (
                points[np.arange(len(points)), split_dims[regions]]
                >= thresholds[regions]
            )
        return regions

    def home_of(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's home region: the one with the highest-norm vectors in its direction."""
        points = to_region_coordinates(queries)
        points[:, -1] = np.inf
        return self.region_of(points)


@dataclass(frozen=True)
class BoundingBoxes:
    """The minimum and maximum coordinates of each region, at every level of the split tree."""

    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def from_regions(
        cls, regions: np.ndarray, lows: np.ndarray, highs: np.ndarray, depth: int
    ) -> BoundingBoxes:
        low, high = (
            np.full((2**depth, lows.shape[1]), fill_value)
            for fill_value in (np.inf, -np.inf)
        )
        low[regions], high[regions] = lows, highs
        levels = []
        for _ in range(depth):
            levels.insert(0, (low, high))
            low = np.minimum(low[::2], low[1::2])
            high = np.maximum(high[::2], high[1::2])
        return cls(levels)

    def within_reach(
        self, queries: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ascending query indices and the regions that may meet their minimum score. Queries must be non-zero."""
        norms = np.linalg.norm(queries, axis=1)
        directions = queries / norms[:, None]
        thresholds = min_scores / norms
        query_indices = np.arange(len(queries))
        regions = np.zeros(len(queries), np.int32)
        for low, high in self.levels:
            query_indices = np.repeat(query_indices, 2)
            regions = np.stack([2 * regions, 2 * regions + 1], axis=1).ravel()
            non_empty = np.isfinite(low[regions, 0])
            query_indices = query_indices[non_empty]
            regions = regions[non_empty]
            deltas = directions[query_indices] - np.clip(
                directions[query_indices], low[regions, :-1], high[regions, :-1]
            )
            cosines = 1 - np.einsum("ij,ij->i", deltas, deltas) / 2 + BOUND_MARGIN
            upper_bounds = cosines * np.exp(
                np.where(cosines > 0, high[regions, -1], low[regions, -1])
                / LOG_NORM_WEIGHT
            )
            # A zero vector scores exactly 0, although it was indexed with its norm clamped to MIN_NORM.
            is_candidate = upper_bounds + 4 * MIN_NORM >= thresholds[query_indices]
            query_indices = query_indices[is_candidate]
            regions = regions[is_candidate]
        return query_indices, regions
