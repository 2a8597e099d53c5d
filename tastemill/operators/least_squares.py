"""One half-step of implicit-feedback ALS: solve for one axis's factor vectors with the other's held fixed.

For an ID with ``n`` pairs, weights ``w`` and fixed vectors ``y``, the factor vector ``x`` solves
``(G + sum(w y y') + regularization n I) x = sum((1 + w) y)``, where ``G`` is the Gram matrix of all
fixed vectors (Hu, Koren and Volinsky, ICDM 2008, with the penalty scaled by ``n`` as in MLlib).
MLlib solves a hot song in a single task and does not support warm starts, so all fits use this module instead.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from tastemill.axes import AXES, Axis
from tastemill.functions.vectors import from_matrix, to_matrix
from tastemill.operators.homes import LocalityKeys
from tastemill.plans.parallel import map_concurrently, estimate_partition_count
from tastemill.plans.staging import materialize
from tastemill.sources.workspace import Workspace

# IDs with more pairs than this are split into slices that are summed in separate tasks.
SLICE_SIZE = 32768
# Each block needs its own copy of the vectors it references, so fill blocks to this size before adding more.
BLOCK_SIZE = 2**21
CELLS_PER_PASS = 2**14
# Compressed CSR arrays for a block: each node's start offset, and each cell's feature index and weight.
CSR_DTYPES = {"starts": "<i4", "slots": "<i4", "weights": "<f8"}


def compute_gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Sum ``y y'`` over the ``vector`` column, collecting only one small matrix per core."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rank, rank))
        for batch in batches:
            matrix = to_matrix(batch["vector"], rank)
            total += matrix.T @ matrix
        yield pa.record_batch({"total": from_matrix(total.reshape(1, -1))})

    num_cores = vectors.sparkSession.sparkContext.defaultParallelism
    partials = (
        vectors.select("vector")
        .coalesce(num_cores)
        .mapInArrow(sum_partition, "total array<double>")
        .toArrow()
    )
    return to_matrix(partials["total"], rank * rank).sum(axis=0).reshape(rank, rank)


@dataclass(frozen=True)
class AlsHalfStep:
    """Matrix cells ``node, degree, feature, weight``, partitioned to solve for the node vectors.

    Cells are partitioned into blocks of bounded size, and each block receives one copy of every fixed
    vector it references. An ordinary node is solved within a single block. A hot node is sliced across
    multiple blocks, and Spark aggregates their partial sums.
    """

    ordinary: _PackedBlocks
    sliced: _PackedBlocks | None

    @classmethod
    def of_cells(
        cls,
        cells: DataFrame,
        num_cells: int,
        max_degree: int,
        slice_size: int = SLICE_SIZE,
    ) -> AlsHalfStep:
        num_blocks = _block_count(cells.sparkSession, num_cells)
        block_expr = _block_id_expr(
            "node", "feature", "node", f"ceil(degree / {slice_size})", num_blocks
        )
        assigned_cells = cells.selectExpr(
            "node", "feature", "weight", f"{block_expr} AS block"
        )
        return cls._of_dealt(assigned_cells, num_blocks, max_degree > slice_size)

    @classmethod
    def of_pairs(
        cls,
        weighted_pairs: DataFrame,
        axis: Axis,
        fixed_vectors: DataFrame,
        slice_size: int = SLICE_SIZE,
    ) -> AlsHalfStep:
        """Build the half-step for ``axis`` from the pairs whose opposite ID is in ``fixed_vectors``."""
        cells = weighted_pairs.selectExpr(
            f"{axis.id_column} AS node",
            f"{axis.opposite.id_column} AS feature",
            "weight",
        )
        cells = materialize(
            cells.join(
                fixed_vectors.selectExpr("id AS feature"), "feature", "left_semi"
            )
        )
        return cls.of_nodes(cells, slice_size=slice_size)

    @classmethod
    def of_nodes(
        cls,
        cells: DataFrame,
        nodes: DataFrame | None = None,
        slice_size: int = SLICE_SIZE,
    ) -> AlsHalfStep:
        """Build the half-step from materialized ``node, feature, weight`` rows, optionally only for ``nodes``.

        Duplicate cells keep the maximum weight.
        """
        degrees = cells.groupBy("node").agg(F.expr("count(*) AS degree"))
        degrees = materialize(
            degrees if nodes is None else degrees.join(nodes, "node", "left_semi")
        )
        num_cells, max_degree = degrees.selectExpr(
            "coalesce(sum(degree), 0)", "coalesce(max(degree), 0)"
        ).first()
        return cls.of_cells(
            cells.join(degrees, "node"), num_cells, max_degree, slice_size
        )

    @classmethod
    def alternating(
        cls, cells: DataFrame, slice_size: int = SLICE_SIZE
    ) -> dict[Axis, AlsHalfStep]:
        """Build both half-steps from materialized cells with a ``weight`` and each axis's index and degree.

        Nodes with the same locality key (``home``) share a block. Each solved vector lists the opposite-axis
        blocks that need it in ``recipients``, so the next half-step avoids a join.
        """
        spark = cells.sparkSession
        num_cells, *max_degrees = cells.selectExpr(
            "count(*)", *(f"nvl(max({axis.name}_degree), 0)" for axis in AXES)
        ).first()
        num_blocks = _block_count(spark, num_cells)
        id_exprs = {
            axis: (
                f"{axis.index_column} AS node",
                f"{axis.opposite.index_column} AS feature",
            )
            for axis in AXES
        }
        cells_by_axis = {
            axis: cells.selectExpr(
                *id_exprs[axis], f"{axis.opposite.name}_degree AS crowd"
            )
            for axis in AXES
        }
        locality_keys = LocalityKeys.find(
            cells_by_axis, num_cells, Workspace.scratch(spark)
        )
        for axis in reversed(AXES):
            node_col = axis.index_column
            feature_col = axis.opposite.index_column
            degree_col = f"{axis.name}_degree"
            block_id = F.expr(
                _block_id_expr(
                    node_col,
                    feature_col,
                    "home",
                    f"ceil({degree_col} / {slice_size})",
                    num_blocks,
                )
            )
            cells = (
                locality_keys.attach(cells, axis, node_col)
                .withColumn(f"{axis.name}_block", block_id)
                .drop("home", degree_col)
            )
        assigned_cells = materialize(cells) if locality_keys.tables else cells

        def build_half_step(axis: Axis) -> AlsHalfStep:
            block_exprs = (
                f"{axis.name}_block AS block",
                f"{axis.opposite.name}_block AS recipient",
            )
            has_hot_nodes = max_degrees[AXES.index(axis)] > slice_size
            return cls._of_dealt(
                assigned_cells.selectExpr(*id_exprs[axis], "weight", *block_exprs),
                num_blocks,
                has_hot_nodes,
            )

        return map_concurrently(spark, AXES, build_half_step)

    @classmethod
    def _of_dealt(
        cls, cells: DataFrame, num_blocks: int, has_hot_nodes: bool
    ) -> AlsHalfStep:
        return cls(
            _PackedBlocks.of(cells, 0, num_blocks),
            _PackedBlocks.of(cells, num_blocks, num_blocks) if has_hot_nodes else None,
        )

    def solve(
        self,
        fixed_vectors: DataFrame,
        rank: int,
        regularization: float,
        gram: np.ndarray | None = None,
    ) -> DataFrame:
        """Return ``id, degree, vector`` for the nodes, given ``id, vector`` for the entire opposite axis.

        If that axis's ``gram`` matrix is supplied, only the vectors referenced by the cells are required. Cells
        whose feature has no vector are ignored, and nodes with only such cells are omitted from the result.
        """
        gram = compute_gram_matrix(fixed_vectors, rank) if gram is None else gram
        has_recipients = "recipients" in self.ordinary.packed.columns
        node_schema = f"id {self.ordinary.type_of('nodes')}, degree bigint" + (
            ", recipients array<int>" if has_recipients else ""
        )

        def iter_sum_batches(
            block: pa.Table, vector_chunks: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            """Yield each node's ``sums``: the rows of ``sum(w y y')``, followed by ``sum((1 + w) y)``."""
            starts, feature_indices, weights = (
                np.frombuffer(zlib.decompress(block[name][0].as_py()), dtype)
                for name, dtype in CSR_DTYPES.items()
            )
            ids = vector_chunks["ids"].combine_chunks().flatten()
            fixed_matrix = np.vstack(
                [
                    to_matrix(vector_chunks["numbers"].combine_chunks(), rank),
                    np.zeros(rank),
                ]
            )
            row_indices = (
                pc.index_in(block["features"][0].values, ids)
                .fill_null(len(ids))
                .to_numpy()[feature_indices]
            )
            node_columns = {
                "id": block["nodes"][0].values,
                "degree": np.add.reduceat(
                    row_indices < len(ids), starts, dtype=np.int64
                ),
            }
            if has_recipients:
                node_columns["recipients"] = block["recipients"][0].values
            indptr = np.append(starts, len(row_indices))
            batch_starts = np.unique(starts // CELLS_PER_PASS, return_index=True)[1]
            for start, stop in pairwise([*batch_starts, len(starts)]):
                node_slice = slice(start, stop)
                cell_slice = slice(indptr[start], indptr[stop])
                ys, offsets = (
                    np.ascontiguousarray(fixed_matrix[row_indices[cell_slice]].T),
                    starts[node_slice] - starts[start],
                )
                scales = (*(weights[cell_slice] * ys), 1 + weights[cell_slice])
                sums = np.vstack(
                    [np.add.reduceat(ys * scale, offsets, axis=1) for scale in scales]
                )
                yield pa.record_batch(node_columns)[node_slice].append_column(
                    "sums", from_matrix(sums.T)
                )

        def compute_partial_sums(block: pa.Table, vector_chunks: pa.Table) -> pa.Table:
            return pa.Table.from_batches(iter_sum_batches(block, vector_chunks))

        def solve_normal_equations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.filter(pc.greater(batch["degree"], 0))
                sums = to_matrix(batch["sums"], rank).reshape(-1, rank + 1, rank)
                penalties = (
                    regularization
                    * batch["degree"].to_numpy()[:, None, None]
                    * np.eye(rank)
                )
                vectors = np.linalg.solve(
                    gram + sums[:, :rank] + penalties, sums[:, rank, :, None]
                )
                yield batch.drop_columns("sums").append_column(
                    "vector", from_matrix(vectors[..., 0])
                )

        def solve_block(block: pa.Table, vector_chunks: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                solve_normal_equations(iter_sum_batches(block, vector_chunks))
            )

        output_schema = f"{node_schema}, vector array<double>"
        vectors = self.ordinary.with_vectors(fixed_vectors, rank).applyInArrow(
            solve_block, output_schema
        )
        if self.sliced is None:
            return vectors
        partial_sums = self.sliced.with_vectors(fixed_vectors, rank).applyInArrow(
            compute_partial_sums, f"{node_schema}, sums array<double>"
        )
        totals = partial_sums.groupBy("id").agg(
            F.expr("sum(degree) AS degree"),
            *(
                [
                    F.expr(
                        "array_distinct(flatten(collect_list(recipients))) AS recipients"
                    )
                ]
                if has_recipients
                else []
            ),
            F.expr(
                f"array({', '.join(f'sum(sums[{i}])' for i in range(rank * (rank + 1)))}) AS sums"
            ),
        )
        return vectors.unionByName(
            totals.mapInArrow(solve_normal_equations, output_schema)
        )


def _block_count(spark: SparkSession, cells: int) -> int:
    num_tasks = min(
        estimate_partition_count(spark, cells), spark.sparkContext.defaultParallelism
    )
    return num_tasks * max(1, math.ceil(cells / num_tasks / BLOCK_SIZE))


def _block_id_expr(
    node_col: str,
    feature_col: str,
    locality_col: str,
    num_slices_expr: str,
    num_blocks: int,
) -> str:
    """Return the SQL expression for a cell's block ID. Blocks of sliced nodes are numbered after the ordinary ones."""
    sliced_block_expr = f"{num_blocks} + pmod(xxhash64({node_col}, pmod(hash({feature_col}), {num_slices_expr})), {num_blocks})"
    return f"int(if({num_slices_expr} > 1, {sliced_block_expr}, pmod(xxhash64({locality_col}), {num_blocks})))"


@dataclass(frozen=True)
class _PackedBlocks:
    """A range of ``count`` blocks numbered from ``first``, materialized in ``packed`` as one row per block.

    Cells are sorted and packed once, so a half-step moves whole blocks instead of shuffling and sorting the log.
    """

    packed: DataFrame
    first: int
    count: int

    @classmethod
    def of(cls, cells: DataFrame, first_block: int, num_blocks: int) -> _PackedBlocks:
        node_type, feature_type = (
            cells.schema[column].dataType.simpleString()
            for column in ("node", "feature")
        )
        id_fields = (
            f"block int, nodes array<{node_type}>, features array<{feature_type}>"
        )
        routing_fields = (
            ["recipients array<array<int>>"] if "recipient" in cells.columns else []
        )
        schema = ", ".join(
            [id_fields, *routing_fields, *(f"{name} binary" for name in CSR_DTYPES)]
        )
        block_cells = cells.where(
            F.col("block").between(first_block, first_block + num_blocks - 1)
        ).repartitionById(num_blocks, "block")
        return cls(
            materialize(block_cells.groupBy("block").applyInArrow(_pack_block, schema)),
            first_block,
            num_blocks,
        )

    def type_of(self, column: str) -> str:
        return self.packed.schema[column].dataType.elementType.simpleString()

    def with_vectors(self, fixed_vectors: DataFrame, rank: int) -> PandasCogroupedOps:
        """Cogroup each block with chunks of the vectors it needs, as ``ids`` and flattened values (``numbers``)."""
        first_block, num_blocks = self.first, self.count

        def route_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                recipients = batch["recipients"].flatten().to_numpy()
                indices = np.flatnonzero(
                    (recipients >= first_block)
                    & (recipients < first_block + num_blocks)
                )
                indices = indices[np.argsort(recipients[indices], kind="stable")]
                replicated = batch.select(["id", "vector"]).take(
                    pc.list_parent_indices(batch["recipients"]).take(indices)
                )
                block_ids, starts = np.unique(recipients[indices], return_index=True)
                offsets = np.append(starts, len(indices))
                ids = pa.ListArray.from_arrays(offsets, replicated["id"])
                values = pa.ListArray.from_arrays(
                    offsets * rank, replicated["vector"].flatten()
                )
                yield pa.record_batch(
                    {"recipient": block_ids, "ids": ids, "numbers": values}
                )

        if "recipients" not in fixed_vectors.columns:
            feature_blocks = self.packed.selectExpr("explode(features) AS id", "block")
            fixed_vectors = fixed_vectors.join(
                materialize(
                    feature_blocks.groupBy("id").agg(
                        F.expr("collect_list(block) AS recipients")
                    )
                ),
                "id",
            )
        schema = f"recipient int, ids array<{self.type_of('features')}>, numbers array<double>"
        vector_chunks = fixed_vectors.select("id", "vector", "recipients").mapInArrow(
            route_vectors, schema
        )
        blocks = self.packed.repartitionById(num_blocks, "block").groupBy("block")
        return blocks.cogroup(
            vector_chunks.repartitionById(num_blocks, "recipient").groupBy("recipient")
        )


def _pack_block(cells: pa.Table) -> pa.Table:
    """Pack a block's cells into a single CSR row, deduplicating cells by keeping the maximum weight."""
    cells = cells.sort_by(
        [("node", "ascending"), ("feature", "ascending"), ("weight", "descending")]
    )
    nodes, features = (
        cells[column].combine_chunks().dictionary_encode()
        for column in ("node", "feature")
    )
    node_indices = nodes.indices.to_numpy().astype(np.int64)
    feature_indices = features.indices.to_numpy()
    unique_indices = np.flatnonzero(
        np.diff(node_indices << 32 | feature_indices, prepend=-1)
    )
    list_columns = {"nodes": nodes.dictionary, "features": features.dictionary}
    if "recipient" in cells.column_names:
        routes = np.sort(
            pc.unique(
                pa.array(node_indices << 32 | cells["recipient"].to_numpy())
            ).to_numpy()
        )
        offsets = np.searchsorted(routes >> 32, np.arange(len(nodes.dictionary) + 1))
        list_columns["recipients"] = pa.ListArray.from_arrays(
            offsets, (routes & 0xFFFFFFFF).astype(np.int32)
        )
    starts = np.flatnonzero(np.diff(node_indices[unique_indices], prepend=-1))
    csr_arrays = {
        "starts": starts,
        "slots": feature_indices[unique_indices],
        "weights": cells["weight"].to_numpy()[unique_indices],
    }
    return pa.table(
        {"block": cells["block"][:1]}
        | {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_columns.items()
        }
        | {
            name: [zlib.compress(csr_arrays[name].astype(dtype).tobytes(), 1)]
            for name, dtype in CSR_DTYPES.items()
        }
    )
