"""Sparse dot products, aggregated per block so that individual products are never shuffled or spilled.

Cells are partitioned into *shards* by feature, and nodes into *blocks*. Each shard sends each block one
compressed payload (``parcel``) with the posting lists of the features that the block's nodes have. Blocks are
sized by product count, which also bounds their input, and return only the pairs that survive pruning.
Nodes in the same locality group (``home``) share a block, so each posting list is replicated to only a few
blocks regardless of the total block count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tastemill.functions.numbers import TIE_TOLERANCE, FIXED_POINT_SCALE
from tastemill.operators.homes import HOME_CELLS
from tastemill.plans.parallel import estimate_partition_count

CELLS_PER_SHARD = 2**19
PRODUCTS_PER_BLOCK = 2**24
PRODUCTS_PER_PASS = 2**17
# Locality groups are split until this many fit in a block, which keeps blocks balanced for a dense matrix.
LOCALITY_GROUPS_PER_BLOCK = 4

ColumnArrays = dict[str, np.ndarray]


@dataclass(frozen=True)
class BlockProducts:
    """Computes ``node, other, block, dot, scale`` for pairs that can meet their node's threshold and top ``k``.

    The output ``floor`` is a lower bound on the node's ``k``-th highest cosine, or 0. If nodes also have hot
    features, ``own_bits`` and ``whole_weights`` come from ``HotFeatures``, and pairs include its ``pair_facts``.
    """

    k: int | None
    weight_type: pa.DataType | None
    own_bits: int | None = None
    whole_weights: bool = True

    def pairs(
        self, cells: DataFrame, cell_count: int, product_count: float
    ) -> DataFrame:
        """Compute the candidate pairs.

        ``cells`` has ``feature, node, weight``, the node's statistics, ``home`` and ``floor``. ``floor`` is the
        similarity threshold of a query node and null for all other nodes.
        """
        spark = cells.sparkSession
        parallelism = min(
            estimate_partition_count(spark, product_count),
            spark.sparkContext.defaultParallelism,
        )
        n_shards, n_blocks = (
            parallelism * max(1, math.ceil(n_tasks / parallelism))
            for n_tasks in (
                cell_count / CELLS_PER_SHARD,
                product_count / PRODUCTS_PER_BLOCK,
            )
        )
        payload_cols = [
            "feature",
            "node",
            "floor",
            *self._facts,
            *(["weight"] if self.weight_type else []),
        ]
        n_salts = 1 + int(
            LOCALITY_GROUPS_PER_BLOCK
            * HOME_CELLS
            * product_count
            / max(cell_count, 1)
            / PRODUCTS_PER_BLOCK
        )
        block_expr = (
            f"pmod(hash(home, pmod(hash(node), {n_salts})), {n_blocks}) AS block"
        )
        keyed_df = cells.selectExpr(
            *payload_cols, f"pmod(hash(feature), {n_shards}) AS shard", block_expr
        )
        by_shard = keyed_df.repartitionById(n_shards, "shard").groupBy("shard")
        payloads = by_shard.applyInArrow(
            _build_block_payloads, "block int, parcel binary"
        ).repartitionById(n_blocks, "block")
        return payloads.groupBy("block").applyInArrow(
            lambda table: self._multiply(table), from_arrow_schema(self._schema)
        )

    @property
    def _facts(self) -> list[str]:
        return (
            ["energy"]
            if self.own_bits is None
            else ["energy", "crowded_energy", "mask"]
        )

    @property
    def _schema(self) -> pa.Schema:
        long, double = pa.int64(), pa.float64()
        fields = {
            "node": long,
            "other": long,
            "block": pa.int32(),
            "dot": self.weight_type or long,
            "scale": double,
        }
        if self.own_bits is not None:
            fields |= {
                "assured": long,
                "possible": long if self.whole_weights else double,
                "shorter": long,
            }
        return pa.schema(fields | {"floor": double})

    def _multiply(self, payloads: pa.Table) -> pa.Table:
        """Compute the pairs of one block, processing its query nodes in small batches."""
        files = [
            pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
            for payload in payloads["parcel"]
        ]

        def read_column(name: str) -> pa.Array:
            return pa.concat_tables(
                file.read([name], use_threads=False) for file in files
            )[name].combine_chunks()

        encoded = read_column("node").dictionary_encode()
        node_idx = encoded.indices.to_numpy()
        nodes = {"node": encoded.dictionary.to_numpy()}
        row_by_node = np.empty(len(nodes["node"]), np.int32)
        row_by_node[node_idx] = np.arange(len(node_idx), dtype=np.int32)
        nodes |= {
            name: read_column(name).take(row_by_node).to_numpy(zero_copy_only=False)
            for name in ("floor", *self._facts)
        }
        weights = (
            read_column("weight").cast(self.weight_type).to_numpy()
            if self.weight_type
            else None
        )

        feature_offsets = _find_run_boundaries(read_column("feature").to_numpy())
        query_rows = np.flatnonzero(~np.isnan(nodes["floor"])[node_idx])
        query_rows = query_rows[np.argsort(node_idx[query_rows])]
        feature_idx = np.searchsorted(feature_offsets, query_rows, "right") - 1
        starts = feature_offsets[feature_idx]
        sizes = np.diff(feature_offsets)[feature_idx]
        node_starts = _find_run_boundaries(node_idx[query_rows])[:-1]
        batch_starts = node_starts[
            _find_run_boundaries(
                (np.cumsum(sizes) - sizes)[node_starts] // PRODUCTS_PER_PASS
            )[:-1]
        ]

        results, schema = [], self._schema
        for batch in (
            slice(*bounds) for bounds in pairwise([*batch_starts, len(query_rows)])
        ):
            left_rows = query_rows[batch]
            right_rows = _expand_ranges(starts[batch], sizes[batch])
            keys = (
                np.repeat(node_idx[left_rows].astype(np.int64) << 32, sizes[batch])
                | node_idx[right_rows]
            )
            products = (
                None
                if weights is None
                else np.repeat(weights[left_rows], sizes[batch]) * weights[right_rows]
            )
            keys, dots = _sum_by_key(keys, products)
            pairs = self._contenders(nodes, keys >> 32, keys & 0xFFFFFFFF, dots)
            results.append(
                pa.table(
                    pairs
                    | {
                        "block": np.full(
                            len(pairs["node"]), payloads["block"][0].as_py()
                        )
                    },
                    schema,
                )
            )
        return pa.concat_tables(results)

    def _contenders(
        self, nodes: ColumnArrays, left: np.ndarray, right: np.ndarray, dots: np.ndarray
    ) -> ColumnArrays:
        """Prune the pairs that cannot meet their node's threshold or top ``k``.

        ``left`` and ``right`` are indices into ``nodes``. They list all pairs of some query nodes, sorted by ``left``.
        """
        scale = np.sqrt(nodes["energy"][left].astype(float) * nodes["energy"][right])
        pairs, lower_bound, upper_bound = {"dot": dots, "scale": scale}, dots, dots
        if self.own_bits is not None:
            pairs |= self._crowded_bounds(nodes, left, right)
            lower_bound = dots + pairs["assured"]
            upper_bound = dots + pairs["possible"]
        pairs["floor"] = (
            _kth_highest_per_group(left, lower_bound / scale, self.k)
            if self.k
            else np.zeros(len(dots))
        )
        keep_idx = np.flatnonzero(
            upper_bound / scale
            >= np.maximum(pairs["floor"], nodes["floor"][left]) - TIE_TOLERANCE
        )
        if self.k:
            # Ties are broken by smaller id, so a pair ranked below the top k cannot enter it if its score is final.
            fixed_point = np.floor(
                lower_bound[keep_idx] * float(FIXED_POINT_SCALE) / scale[keep_idx] + 0.5
            ).astype(np.int64)
            keep_idx = keep_idx[
                np.lexsort(
                    (
                        nodes["node"][right[keep_idx]],
                        (left[keep_idx] << 32) - fixed_point,
                    )
                )
            ]
            ranks = np.arange(len(keep_idx)) - np.searchsorted(
                left[keep_idx], left[keep_idx]
            )
            keep_idx = keep_idx[
                (ranks < self.k) | (upper_bound[keep_idx] > lower_bound[keep_idx])
            ]
        left, right = left[keep_idx], right[keep_idx]
        pairs = {name: values[keep_idx] for name, values in pairs.items()}
        pairs |= {"node": nodes["node"][left], "other": nodes["node"][right]}
        if self.own_bits is not None:
            is_shorter = nodes["crowded_energy"][left] <= nodes["crowded_energy"][right]
            pairs["shorter"] = np.where(is_shorter, pairs["node"], pairs["other"])
        return pairs

    def _crowded_bounds(
        self, nodes: ColumnArrays, left: np.ndarray, right: np.ndarray
    ) -> ColumnArrays:
        """Return lower (``assured``) and upper (``possible``) hot-feature bounds, as in ``HotFeatures.pair_facts``."""
        masks = [nodes["mask"].view(np.uint64)[side] for side in (left, right)]
        common_bits = masks[0] & masks[1]
        left_sq_norm, right_sq_norm = (
            nodes["crowded_energy"][side] - np.bitwise_count(mask ^ common_bits)
            for side, mask in zip((left, right), masks)
        )
        upper_bound = np.sqrt(left_sq_norm.astype(float) * right_sq_norm) * (
            common_bits != 0
        )
        return {
            "assured": np.bitwise_count(
                common_bits & np.uint64(2**self.own_bits - 1)
            ).astype(np.int64),
            "possible": (
                (upper_bound + 1e-3).astype(np.int64)
                if self.whole_weights
                else upper_bound * (1 + 1e-9)
            ),
        }


def _build_block_payloads(cells: pa.Table) -> pa.Table:
    """Serialize one payload per ``block`` that needs this shard. ``floor`` is nulled for nodes of other blocks."""
    cells = cells.sort_by(
        [("feature", "ascending"), ("node", "ascending")]
    ).combine_chunks()
    feature_offsets = _find_run_boundaries(cells["feature"].to_numpy())
    sizes = np.diff(feature_offsets)
    blocks = cells["block"].to_numpy()
    thresholds = cells["floor"].to_numpy()
    is_query = ~np.isnan(thresholds)
    block_feature_keys, _ = _sum_by_key(
        (blocks.astype(np.int64) << 32 | np.repeat(np.arange(len(sizes)), sizes))[
            is_query
        ]
    )
    attributes = cells.drop_columns(["shard", "block", "feature", "floor"])
    target_blocks = []
    payloads = []
    for start, end in pairwise(_find_run_boundaries(block_feature_keys >> 32)):
        block = int(block_feature_keys[start] >> 32)
        feature_idx = (block_feature_keys[start:end] & 0xFFFFFFFF).astype(np.int32)
        rows = _expand_ranges(feature_offsets[feature_idx], sizes[feature_idx])
        payload = attributes.take(rows).append_column(
            "feature", cells["feature"].take(rows)
        )
        payload = payload.append_column(
            "floor", pa.array(thresholds[rows], mask=blocks[rows] != block)
        )
        sink = pa.BufferOutputStream()
        encodings = dict.fromkeys(attributes.column_names, "BYTE_STREAM_SPLIT")
        pq.write_table(
            payload,
            sink,
            compression="zstd",
            use_dictionary=False,
            column_encoding=encodings,
            write_statistics=False,
        )
        target_blocks.append(block)
        payloads.append(sink.getvalue().to_pybytes())
    return pa.table(
        {
            "block": pa.array(target_blocks, pa.int32()),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def _sum_by_key(
    keys: np.ndarray, values: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of ``values`` per key, or the count if ``values`` is None."""
    if values is None:
        keys = np.sort(keys)
        offsets = _find_run_boundaries(keys)
        return keys[offsets[:-1]], np.diff(offsets)
    order = np.argsort(keys)
    starts = _find_run_boundaries(keys[order])[:-1]
    return keys[order[starts]], np.add.reduceat(values[order], starts)


def _kth_highest_per_group(
    groups: np.ndarray, cosines: np.ndarray, k: int
) -> np.ndarray:
    """Return the ``k``-th highest cosine in each row's group, rounded down, or 0 if it has fewer than ``k`` rows.

    ``groups`` must be sorted in ascending order.
    """
    offsets = _find_run_boundaries(groups)
    has_k_rows = np.diff(offsets) >= k
    starts = offsets[:-1][has_k_rows]
    sorted_keys = np.sort(
        (groups << 32) - (cosines * FIXED_POINT_SCALE).astype(np.int64)
    )
    thresholds = np.zeros(len(has_k_rows))
    thresholds[has_k_rows] = (
        (groups[starts] << 32) - sorted_keys[starts + k - 1]
    ) / FIXED_POINT_SCALE
    return np.repeat(thresholds, np.diff(offsets))


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1], [len(values) > 0]])
    )


def _expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ``[start, start + size)`` ranges."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
