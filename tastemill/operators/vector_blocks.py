"""Executor-side vector search: scores batches of queries against one bounded-size block of targets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.functions.vectors import to_matrix

QUERIES_PER_PRODUCT = 256
TARGETS_PER_PRODUCT = 2048
# Conservative bound on the relative error of a floating-point dot product.
RELATIVE_ERROR = 1e-12

MATCH_SCHEMA = pa.schema(
    {
        "query": pa.string(),
        "depth": pa.int32(),
        "target": pa.string(),
        "score": pa.float64(),
        "rank": pa.int32(),
    }
)


class VectorBlock:
    """A block of ``id, vector`` targets, scanned by descending norm until none can reach a query's score floor.

    If ``resolution`` is set, scores are rounded half-up to multiples of ``1 / resolution`` before ranking.
    Query-target pairs are stored as two-row arrays: query indices, and target indices in scan order.
    If targets have a ``key`` column, queries exclude them by key instead of by id.
    """

    def __init__(self, targets: pa.Table, size: int, resolution: int | None) -> None:
        targets = targets.sort_by("id")
        vectors = to_matrix(targets["vector"], size)
        norms = np.linalg.norm(vectors, axis=1)
        self.size, self.resolution = size, resolution
        self.id_order = np.lexsort((*vectors.T, -norms))
        self.slots_by_id = np.argsort(self.id_order)
        self.ids = targets["id"].combine_chunks().take(self.id_order)
        self.keys = (
            targets["key"].combine_chunks().take(self.id_order)
            if "key" in targets.column_names
            else self.ids
        )
        self.vectors, self.lengths = vectors[self.id_order], norms[self.id_order]
        target_idx = np.arange(len(vectors))
        is_run_start = np.diff(self.vectors, axis=0, prepend=np.nan).any(axis=1)
        self.earlier_copies = target_idx - np.maximum.accumulate(
            target_idx * is_run_start
        )

    def search(self, queries: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield this block's top matches as ``MATCH_SCHEMA`` batches for queries ``query, vector, depth, floor, banned``."""
        if not len(self.ids):
            return
        queries = queries.sort_by("depth")
        vectors = to_matrix(queries["vector"], self.size)
        exclusions = self._locate(queries["banned"])
        depths = queries["depth"].to_numpy()
        floors = queries["floor"].to_numpy().copy()
        for batch in self._parts(depths):
            batch_exclusions = exclusions[
                :, slice(*np.searchsorted(exclusions[0], [batch.start, batch.stop]))
            ] - [[batch.start], [0]]
            candidates = self._scan(
                vectors[batch], depths[batch], floors[batch], batch_exclusions
            )
            (query_idx, target_idx), scores, ranks = self._rank(
                vectors[batch], depths[batch], candidates
            )
            query_ids = queries["query"][batch].combine_chunks().take(query_idx)
            yield pa.record_batch(
                [
                    query_ids,
                    depths[batch][query_idx],
                    self.ids.take(target_idx),
                    scores,
                    ranks,
                ],
                schema=MATCH_SCHEMA,
            )

    def _parts(self, depths: np.ndarray) -> list[slice]:
        """Split queries into batches, using smaller batches for larger depths to bound memory usage."""
        costs = np.maximum(np.minimum(depths, len(self.ids)) / TARGETS_PER_PRODUCT, 1)
        starts = np.flatnonzero(
            np.diff(np.cumsum(costs) // QUERIES_PER_PRODUCT, prepend=-1)
        )
        return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(depths)])]

    def _locate(self, id_lists: pa.ChunkedArray) -> np.ndarray:
        """Convert per-query lists of target ids or keys to query-target index pairs."""
        ids = pc.list_flatten(id_lists)
        if not len(ids):
            return np.empty((2, 0), int)
        return np.stack(
            [
                pc.list_parent_indices(id_lists).to_numpy(),
                pc.index_in(ids, self.keys).to_numpy(),
            ]
        )

    def _scan(
        self,
        queries: np.ndarray,
        depths: np.ndarray,
        floors: np.ndarray,
        exclusions: np.ndarray,
    ) -> np.ndarray:
        """Return a small candidate set that includes every query's top matches. Tightens ``floors`` in place."""
        norms = np.linalg.norm(queries, axis=1)
        tie_tolerance = 2 / self.resolution if self.resolution else np.finfo(float).tiny
        margins = norms * self.lengths[0] * RELATIVE_ERROR + tie_tolerance
        # Ties are broken by the smallest id, so only this many tied targets can appear in a query's results.
        max_ties = depths + np.bincount(exclusions[0], minlength=len(queries))
        candidates = [exclusions[:, :0]]
        for zero_query in np.flatnonzero(norms == 0):
            target_idx = np.setdiff1d(
                self.slots_by_id[: max_ties[zero_query]],
                exclusions[1, exclusions[0] == zero_query],
            )
            candidates.append(
                np.stack([np.full_like(target_idx, zero_query), target_idx])
            )

        for start in range(0, len(self.vectors), TARGETS_PER_PRODUCT):
            chunk = slice(start, start + TARGETS_PER_PRODUCT)
            is_active = (norms > 0) & (norms * self.lengths[start] >= floors - margins)
            active_idx = np.flatnonzero(is_active)
            if not len(active_idx):
                break
            scores = queries[active_idx] @ self.vectors[chunk].T
            query_idx, target_idx = exclusions[
                :,
                is_active[exclusions[0]]
                & (exclusions[1] >= chunk.start)
                & (exclusions[1] < chunk.stop),
            ]
            scores[np.searchsorted(active_idx, query_idx), target_idx - start] = -np.inf
            if self.earlier_copies[chunk].max() >= max_ties.min():
                scores[self.earlier_copies[chunk] >= max_ties[active_idx, None]] = (
                    -np.inf
                )
            max_depth = depths[active_idx].max()
            if np.isinf(floors[active_idx]).any() and max_depth <= scores.shape[1]:
                floors[active_idx] = np.maximum(
                    floors[active_idx], np.partition(scores, -max_depth)[:, -max_depth]
                )

            query_idx, target_idx = np.divmod(
                np.flatnonzero(scores > (floors - margins)[active_idx, None]),
                scores.shape[1],
            )
            candidates.append(np.stack([active_idx[query_idx], target_idx + start]))
            if sum(pairs.shape[1] for pairs in candidates) > 3 * depths.sum():
                top_pairs, exact_scores, ranks = self._rank(
                    queries, depths, np.hstack(candidates)
                )
                is_kth = ranks == depths[top_pairs[0]]
                np.maximum.at(floors, top_pairs[0, is_kth], exact_scores[is_kth])
                candidates = [top_pairs]
        return np.hstack(candidates)

    def _rank(
        self, queries: np.ndarray, depths: np.ndarray, pairs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each query's top pairs, scores and ranks. Scores are summed sequentially so that equal vectors tie."""
        query_idx, target_idx = pairs
        scores = np.cumsum(queries[query_idx] * self.vectors[target_idx], axis=1)[:, -1]
        if self.resolution:
            scores = (
                np.sign(scores)
                * np.floor(np.abs(scores) * self.resolution + 0.5)
                / self.resolution
            )
        order = np.lexsort((self.id_order[target_idx], -scores, query_idx))
        ranks = np.arange(1, len(order) + 1) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        in_top_k = ranks <= depths[query_idx[order]]
        return pairs[:, order[in_top_k]], scores[order[in_top_k]] + 0.0, ranks[in_top_k]
