"""Approximate maximum inner product search (MIPS) using learned partitions.

Each vector is stored in its most probable partition, as predicted by a router. A query probes its top
few partitions and ranks their vectors exactly. The number of probes is calibrated against brute-force
search, so poorly clustered data increases run time rather than reducing recall.

Input DataFrames have the columns ``vec_id, embedding``. A row is dropped if its id is null, or if its vector
is null, is all zeros, does not have the most common dimension, or has a null or non-finite component.
Rows are deduplicated by id, keeping the lexicographically smallest vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm.partition_router import Router
from tastemill.plans.joins import lookup_join, build_tiles
from tastemill.plans.ranking import hash_sample, top_k
from tastemill.plans.staging import materialize
from tastemill.sources.tables import create_local_dataframe

SAMPLE_SIZE = 16_384
SAMPLE_ROWS_PER_PARTITION = 128
MIN_PARTITIONS = 16
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.96
TILE_QUERIES, TILE_VECTORS = 1024, 4096
# Cost of scoring one query-vector pair, relative to the cost of producing a row.
PAIR_COST = 0.02
MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
ROUTER_SCHEMA = (
    "direct array<array<float>>, hidden array<array<float>>, output array<array<float>>"
)


@dataclass(frozen=True)
class LearnedIndex:
    """The indexed ``vectors`` (``id, vector, partition``) and the router that assigned their partitions."""

    vectors: DataFrame
    router: Router
    dimension: int

    @classmethod
    def build(
        cls,
        embeddings_df: DataFrame,
        partitions: int | None = None,
        sample_size: int = SAMPLE_SIZE,
        seed: int = 42,
    ) -> LearnedIndex:
        """Train the router on up to ``sample_size`` vectors, sampled by id hash, then index all vectors."""
        dimension_counts_df = (
            _filter_valid_vectors(embeddings_df)
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        dimension, _ = dimension_counts_df.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        vectors_df = materialize(
            _deduplicate_vectors_of_dimension(embeddings_df, dimension)
        )
        sample = _to_matrix(
            hash_sample(vectors_df, "id", sample_size)
            .toArrow()
            .sort_by("id")["vector"],
            dimension,
        )
        partitions = partitions or max(
            MIN_PARTITIONS, len(sample) // SAMPLE_ROWS_PER_PARTITION
        )
        router = Router.fit(
            sample if len(sample) else np.ones((1, dimension)), partitions, seed
        )
        return cls(
            _route_to_partitions(vectors_df, router, dimension, 1).drop("choice"),
            router,
            dimension,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LearnedIndex:
        router = Router(
            *(
                np.array(layer, np.float32)
                for layer in spark.read.parquet(f"{path}/router").first()
            )
        )
        return cls(spark.read.parquet(f"{path}/vectors"), router, router.dimension)

    def save(self, path: str) -> None:
        """Write the index to a new directory. The router is written last, so a partial write cannot be loaded."""
        self.vectors.write.parquet(f"{path}/vectors")
        layers = [layer.tolist() for layer in astuple(self.router)]
        create_local_dataframe(
            self.vectors.sparkSession, [layers], ROUTER_SCHEMA
        ).write.parquet(f"{path}/router")

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target: float = TARGET_RECALL,
        sample_size: int = CALIBRATION_QUERIES,
    ) -> tuple[int, float]:
        """Return the minimum probe count that meets the target recall on a query sample, and the recall achieved.

        Ground-truth neighbors come from a brute-force search of the sampled queries against all vectors.
        """
        sample_df = hash_sample(
            _deduplicate_vectors_of_dimension(queries, self.dimension),
            "id",
            sample_size,
        )
        routes_df = _route_to_partitions(
            sample_df, self.router, self.dimension, self.router.partitions
        )
        neighbors_df = self._best(routes_df, k).join(
            self.vectors.selectExpr("id AS vec_id", "partition"), "vec_id"
        )
        hits_df = neighbors_df.join(
            routes_df.selectExpr("id AS query_id", "partition", "choice"),
            ["query_id", "partition"],
        )
        hits_per_probe = np.zeros(self.router.partitions)
        for probe_idx, count in hits_df.groupBy("choice").count().collect():
            hits_per_probe[probe_idx] = count
        recalls = (
            np.cumsum(hits_per_probe) / hits_per_probe.sum()
            if hits_per_probe.any()
            else np.ones(1)
        )
        probes = int(np.argmax(recalls >= min(target, 1))) + 1
        return probes, float(recalls[probes - 1])

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return each query's top ``k`` vectors in its top ``probes`` partitions as ``query_id, rank, vec_id, score``.

        The vector with the same id as the query is excluded. Scores are double-precision inner products,
        and ties are broken by ascending id.
        """
        routes_df = _route_to_partitions(
            _deduplicate_vectors_of_dimension(queries, self.dimension),
            self.router,
            self.dimension,
            probes,
        )
        return self._best(routes_df, k).select("query_id", "rank", "vec_id", "score")

    def _best(self, routes_df: DataFrame, k: int) -> DataFrame:
        """Search each query's first partition, then use its k-th best score to prune candidates in the others."""
        order_by = [F.desc("score"), "vec_id"]
        first_pass_df = self._scan(
            routes_df.filter("choice = 0").withColumn("floor", F.lit(-np.inf)), k
        )
        first_pass_df = materialize(top_k(first_pass_df, ["query_id"], order_by, k))
        thresholds_df = first_pass_df.filter(f"rank = {k}").selectExpr(
            "query_id AS id", "score AS floor"
        )
        remaining_df = lookup_join(
            routes_df.filter("choice > 0"), thresholds_df, "id", "left"
        ).fillna(-np.inf, "floor")
        return top_k(
            first_pass_df.drop("rank").unionByName(self._scan(remaining_df, k)),
            ["query_id"],
            order_by,
            k,
        )

    def _scan(self, routes_df: DataFrame, k: int) -> DataFrame:
        """Score routed queries in tiles whose size is bounded, even if a partition has many vectors or queries."""
        tile_options = {
            "left_rows": TILE_QUERIES,
            "right_rows": TILE_VECTORS,
            "match_cost": PAIR_COST,
        }
        tiles = build_tiles(routes_df, self.vectors, ["partition"], **tile_options)
        query_groups, vector_groups = (
            tiles.spread(side).groupBy(*tiles.keys)
            for side in (tiles.left, tiles.right)
        )
        score_fn = partial(_score_tile, self.dimension, k)
        return query_groups.cogroup(vector_groups).applyInArrow(
            lambda queries, vectors: score_fn(queries, vectors), MATCH_SCHEMA
        )


def nearest_neighbors(
    embeddings_df: DataFrame, queries: DataFrame, k: int, target: float = TARGET_RECALL
) -> DataFrame:
    """Build, calibrate and search an index, adding columns for the fraction of partitions probed and sample recall."""
    index = LearnedIndex.build(embeddings_df)
    probes, recall = index.calibrate(queries, k, target)
    metric_columns = {
        "probed_share": F.lit(probes / index.router.partitions),
        "sample_recall": F.lit(recall),
    }
    return index.search(queries, k, probes).withColumns(metric_columns)


def _filter_valid_vectors(embeddings_df: DataFrame) -> DataFrame:
    vectors_df = embeddings_df.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return vectors_df.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )


def _deduplicate_vectors_of_dimension(
    embeddings_df: DataFrame, dimension: int
) -> DataFrame:
    return (
        _filter_valid_vectors(embeddings_df)
        .filter(F.size("vector") == dimension)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(-1, dimension)


def _route_to_partitions(
    vectors: DataFrame, router: Router, dimension: int, num_probes: int
) -> DataFrame:
    """Return one row for each of a vector's top ``num_probes`` partitions, with its 0-based rank in ``choice``."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top_partitions = router.route(
                _to_matrix(batch["vector"], dimension), num_probes
            ).astype(np.int32)
            offsets = (
                np.arange(len(top_partitions) + 1, dtype=np.int32)
                * top_partitions.shape[1]
            )
            yield batch.append_column(
                "route", pa.ListArray.from_arrays(offsets, top_partitions.ravel())
            )

    routed_df = materialize(
        vectors.mapInArrow(
            route_batches, "id bigint, vector array<double>, route array<int>"
        )
    )
    return routed_df.selectExpr(
        "id", "vector", "posexplode(route) AS (choice, partition)"
    )


def _score_tile(
    dimension: int, k: int, queries: pa.Table, vectors: pa.Table
) -> pa.Table:
    """Return each query's top ``k`` vectors in a tile, pruning those below its ``floor`` score threshold.

    Candidates are selected with a matrix product. Its rounding error depends on the tile shape, so candidates
    are rescored one dimension at a time to give identical vectors identical scores in every tile.
    """
    query_matrix = _to_matrix(queries["vector"], dimension)
    vec_matrix = _to_matrix(vectors["vector"], dimension)
    query_ids = queries["id"].to_numpy()
    vec_ids = vectors["id"].to_numpy()
    thresholds = queries["floor"].to_numpy()
    approx_scores = query_matrix @ vec_matrix.T
    if len(vec_matrix) > k:
        thresholds = np.maximum(
            thresholds, np.partition(approx_scores, -k - 1, axis=1)[:, -k - 1]
        )
    tolerance = (
        4
        * dimension
        * np.finfo(float).eps
        * np.abs(query_matrix).sum(axis=1)
        * np.abs(vec_matrix).max(initial=0)
    )
    query_idx, vec_idx = np.nonzero(
        (approx_scores >= (thresholds - tolerance)[:, None])
        & (query_ids[:, None] != vec_ids)
    )

    scores = np.zeros(len(query_idx))
    for query_col, vec_col in zip(query_matrix.T, vec_matrix.T):
        scores += query_col[query_idx] * vec_col[vec_idx]
    order = np.lexsort((vec_ids[vec_idx], -scores, query_idx))
    top = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top]],
            "vec_id": vec_ids[vec_idx[top]],
            "score": scores[top],
        }
    )
