"""Top-k maximum inner product search without a cross join.

Targets are broadcast if their measured size is small. Otherwise only the highest-norm targets are, which resolves
every query whose top k cannot include a lower-norm target. For the remaining queries, Spark partitions the targets
into regions of similar direction and norm. Each query first probes its home region to tighten the lower bound on
its k-th best score (``floor``), and is then shuffled only to the regions whose bounding boxes allow a score that
meets this bound. All strategies are exact, with ties broken by the smaller id.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastemill.functions.vectors import dot, from_matrix, is_zero_vector, to_matrix
from tastemill.operators.popularity import first_unheld
from tastemill.operators.vector_blocks import (
    MATCH_SCHEMA,
    QUERIES_PER_PRODUCT,
    VectorBlock,
)
from tastemill.operators.vector_regions import (
    BOUND_MARGIN,
    MIN_NORM,
    BoundingBoxes,
    MedianSplitTree,
    to_region_coordinates,
)
from tastemill.plans.joins import lookup_join, apply_bloom_filter, build_tiles
from tastemill.plans.parallel import (
    repartition_across_cores,
    run_concurrently,
    union_all,
)
from tastemill.plans.ranking import top_k
from tastemill.plans.staging import materialize

BROADCAST_BYTES = 64 * 2**20
# The highest-norm targets fill only this fraction of the broadcast limit, because the norm quantile is approximate.
BROADCAST_FILL_RATIO = 0.9
REGION_SIZE = 4096
# A query that norm pruning cannot resolve may be replicated to every region, so beyond this many regions
# their size grows first, up to MAX_REGION_SIZE.
FALLBACK_REGIONS = 16
MAX_REGION_SIZE = 2**18
# At most 2 ** 14 regions, which limits the sample, split tree and bounding boxes to a few tens of megabytes.
MAX_TREE_DEPTH = 14
SAMPLE_PER_REGION = 32
QUERIES_PER_TILE = 8192
# The cost of one dot product in a matrix multiplication, relative to producing a row.
PRODUCT_COST = 0.005

IS_ZERO = is_zero_vector("vector")
NO_MIN_SCORE = "double('-inf')"
NO_EXCLUSIONS = "CAST(NULL AS array<string>) AS banned"


def build_vector_index(
    targets: DataFrame,
    size: int,
    *,
    resolution: int | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
    region_size: int = REGION_SIZE,
) -> BroadcastIndex | NormPrunedIndex | PartitionedIndex:
    """Build a reusable search index over ``targets`` (``id`` and a ``vector`` of ``size`` doubles).

    If ``resolution`` is set, scores are rounded to multiples of ``1 / resolution``.
    """
    total_bytes_expr = f"coalesce(sum(octet_length(id) + {8 * size}), 0)"
    target_count, total_bytes = targets.selectExpr("count(*)", total_bytes_expr).first()
    if total_bytes <= broadcast_bytes:
        return BroadcastIndex.build(targets, size, resolution)
    if broadcast_bytes:
        region_size = max(
            region_size,
            min(math.ceil(target_count / FALLBACK_REGIONS), MAX_REGION_SIZE),
        )
    tree_depth = min(
        max(math.ceil(math.log2(target_count / region_size)), 1), MAX_TREE_DEPTH
    )
    partitioned_index = PartitionedIndex.build(
        targets, target_count, tree_depth, size, resolution, region_size
    )
    if not broadcast_bytes:
        return partitioned_index
    with_norms = targets.selectExpr(
        "id", "vector", f"sqrt({dot('vector', 'vector', size)}) AS length"
    )
    high_norm_targets, cutoff = with_norms, 0.0
    while total_bytes > broadcast_bytes:
        (cutoff,) = high_norm_targets.approxQuantile(
            "length", [1 - BROADCAST_FILL_RATIO * broadcast_bytes / total_bytes], 1e-4
        )
        high_norm_targets = with_norms.where(F.col("length") > cutoff)
        (total_bytes,) = high_norm_targets.selectExpr(total_bytes_expr).first()
    return NormPrunedIndex(
        BroadcastIndex.build(high_norm_targets, size, resolution, cutoff),
        partitioned_index,
    )


@dataclass(frozen=True)
class BroadcastIndex:
    """An index that broadcasts its targets. If ``cutoff`` is set, targets with a norm up to it are omitted.

    A query whose top k might include an omitted target is unresolved. It returns only its k-th match, if it
    has one, with rank 0.
    """

    targets: DataFrame
    shared: Broadcast
    size: int
    resolution: int | None
    cutoff: float | None

    @classmethod
    def build(
        cls,
        targets: DataFrame,
        size: int,
        resolution: int | None,
        cutoff: float | None = None,
    ) -> BroadcastIndex:
        """Broadcast the targets, giving each id a compact, collision-free hash ``key`` for shuffling exclusions."""
        for seed in itertools.count():
            keyed_targets = targets.select(
                "id", "vector", _target_key(seed).alias("key")
            )
            table = keyed_targets.toArrow()
            if len(table["key"].unique()) == len(table["id"].unique()):
                return cls(
                    keyed_targets,
                    targets.sparkSession.sparkContext.broadcast(table),
                    size,
                    resolution,
                    cutoff,
                )

    def search(self, queries: DataFrame, exclude: DataFrame | None = None) -> DataFrame:
        """Return the top ``depth`` targets for each query (``id, vector, depth``) as ``query, target, score, rank``.

        ``exclude`` holds ``query, target`` pairs to omit from the results.
        """
        broadcast_targets = self.shared
        size = self.size
        resolution = self.resolution
        cutoff = self.cutoff

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block = VectorBlock(broadcast_targets.value, size, resolution)
            for batch in batches:
                for matches in block.search(pa.table(batch)):
                    yield (
                        matches
                        if cutoff is None
                        else _finalize_matches(matches, batch, size, resolution, cutoff)
                    )

        query_df = queries.selectExpr(
            "id AS query", "vector", "depth", f"{NO_MIN_SCORE} AS floor"
        )
        if exclude is None:
            query_df = query_df.selectExpr("*", NO_EXCLUSIONS)
        else:
            # A query's exclusion list holds only broadcast targets, so the broadcast limit also bounds its size.
            target_keys = F.broadcast(self.targets.selectExpr("id AS target", "key"))
            exclusions = exclude.select("query", "target").join(target_keys, "target")
            query_df = query_df.join(
                exclusions.groupBy("query").agg(F.expr("collect_set(key) AS banned")),
                "query",
                "left",
            )
        return (
            repartition_across_cores(query_df, "query")
            .mapInArrow(search_batches, from_arrow_schema(MATCH_SCHEMA))
            .drop("depth")
        )


def _target_key(seed: int) -> Column:
    return _short_key("id", seed)


def _short_key(column: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), column)


def _finalize_matches(
    matches: pa.RecordBatch,
    queries: pa.RecordBatch,
    size: int,
    resolution: int | None,
    cutoff: float,
) -> pa.RecordBatch:
    """Return all matches of resolved queries, and the k-th match of unresolved queries with rank 0.

    A query is resolved if it has k matches and no target with a norm up to ``cutoff`` can displace any of them.
    """
    kth_matches = matches.filter(pc.equal(matches["rank"], matches["depth"]))
    vectors = to_matrix(
        queries["vector"].take(pc.index_in(kth_matches["query"], queries["query"])),
        size,
    )
    upper_bounds = (
        (np.linalg.norm(vectors, axis=1) + MIN_NORM)
        * (cutoff + MIN_NORM)
        * (1 + BOUND_MARGIN)
    )
    exceeds_bound = kth_matches["score"].to_numpy() > upper_bounds + (
        1 / resolution if resolution else 0
    )
    is_resolved = pc.is_in(matches["query"], kth_matches["query"].filter(exceeds_bound))
    ranks = pc.if_else(is_resolved, matches["rank"], pa.scalar(0, pa.int32()))
    keep_mask = pc.or_(is_resolved, pc.equal(matches["rank"], matches["depth"]))
    return matches.drop_columns("rank").append_column("rank", ranks).filter(keep_mask)


@dataclass(frozen=True)
class NormPrunedIndex:
    longest: BroadcastIndex
    whole: PartitionedIndex

    def search(self, queries: DataFrame, exclude: DataFrame | None = None) -> DataFrame:
        """Like ``BroadcastIndex.search``, falling back to the partitioned index for unresolved queries."""
        matches = materialize(self.longest.search(queries, exclude))
        status_aggs = (F.expr("max(rank) AS settled"), F.expr("min(score) AS floor"))
        query_status = (
            matches.where("rank <= 1")
            .groupBy(F.col("query").alias("id"))
            .agg(*status_aggs)
        )
        unresolved = queries.join(query_status, "id", "left").where(
            "coalesce(settled, 0) = 0"
        )
        fallback_queries = materialize(
            unresolved.selectExpr(
                "id", "vector", "depth", f"coalesce(floor, {NO_MIN_SCORE}) AS floor"
            )
        )
        resolved_matches = matches.where("rank > 0")
        if fallback_queries.isEmpty():
            return resolved_matches
        if exclude is not None:
            exclude = apply_bloom_filter(
                exclude, fallback_queries.selectExpr("id AS query"), "query"
            )
        return resolved_matches.unionByName(
            self.whole.search(fallback_queries, exclude)
        )


@dataclass(frozen=True)
class _Exclusions:
    """Deduplicated exclusion ``pairs``, hashed to ``query_key, key`` with a collision-free ``seed``."""

    pairs: DataFrame
    seed: int

    @classmethod
    def of(
        cls, exclude: DataFrame, queries: DataFrame, targets: DataFrame
    ) -> _Exclusions:
        exclusion_ids = exclude.selectExpr("explode(array(query, target)) AS id")
        ids = union_all(
            [exclusion_ids, queries.selectExpr("query AS id"), targets.select("id")]
        )
        ids = materialize(
            ids.coalesce(ids.sparkSession.sparkContext.defaultParallelism).distinct()
        )
        for seed in itertools.count():
            if ids.groupBy(_target_key(seed)).count().where("count > 1").isEmpty():
                hashed_pairs = exclude.select(
                    _short_key("query", seed), _short_key("target", seed)
                )
                return cls(
                    materialize(hashed_pairs.toDF("query_key", "key").distinct()), seed
                )


@dataclass(frozen=True)
class PartitionedIndex:
    placed: DataFrame
    cuts: MedianSplitTree
    boxes: BoundingBoxes
    most_copies: int
    size: int
    resolution: int | None
    region_size: int

    @classmethod
    def build(
        cls,
        targets: DataFrame,
        target_count: int,
        tree_depth: int,
        size: int,
        resolution: int | None,
        region_size: int,
    ) -> PartitionedIndex:
        """Partition the targets into regions.

        Splits are fitted on a bounded sample and affect only balance; bounding boxes are computed from all targets.
        """
        sample_size = SAMPLE_PER_REGION * 2**tree_depth
        sample = (
            targets.select("vector")
            .where(f"pmod(xxhash64(vector), {target_count}) < {sample_size}")
            .distinct()
        )
        tree = MedianSplitTree.from_sample(
            to_region_coordinates(
                to_matrix(sample.limit(2 * sample_size).toArrow()["vector"], size)
            ),
            tree_depth,
        )

        def assign_regions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = to_region_coordinates(to_matrix(batch["vector"], size))
                regions = pa.array(tree.region_of(points))
                yield batch.append_column("point", from_matrix(points)).append_column(
                    "region", regions
                )

        schema = "id string, vector array<double>, point array<double>, region int"
        indexed_targets = materialize(
            targets.select("id", "vector").mapInArrow(assign_regions, schema)
        )
        bound_aggs = (
            F.array(*(F.expr(f"{agg}(point[{dim}])") for dim in range(size + 1)))
            for agg in ("min", "max")
        )
        region_bounds, (max_duplicates,) = run_concurrently(
            targets.sparkSession,
            indexed_targets.groupBy("region").agg(*bound_aggs).toArrow,
            indexed_targets.groupBy(F.xxhash64("vector"))
            .count()
            .selectExpr("max(count)")
            .first,
        )
        regions, lows, highs = region_bounds.columns
        boxes = BoundingBoxes.from_regions(
            regions.to_numpy(),
            to_matrix(lows, size + 1),
            to_matrix(highs, size + 1),
            tree_depth,
        )
        return cls(
            indexed_targets.drop("point"),
            tree,
            boxes,
            max_duplicates,
            size,
            resolution,
            region_size,
        )

    def search(self, queries: DataFrame, exclude: DataFrame | None = None) -> DataFrame:
        """Like ``BroadcastIndex.search``. An optional ``floor`` column is a lower bound on each query's k-th best score."""
        floor_expr = (
            "floor" if "floor" in queries.columns else f"{NO_MIN_SCORE} AS floor"
        )
        queries = queries.selectExpr("id AS query", "vector", "depth", floor_expr)
        max_k, zero_query_count = queries.selectExpr(
            "coalesce(max(depth), 1)", f"count_if({IS_ZERO})"
        ).first()
        exclusions = None
        if exclude is not None:
            exclude = exclude.selectExpr("string(query)", "string(target)").dropna()
            exclusions = _Exclusions.of(exclude, queries, self.placed)
        targets = self._listable_targets(max_k, exclusions)

        home_probes = materialize(self._route_home(queries.where(f"NOT {IS_ZERO}")))
        home_matches = materialize(self._visit(home_probes, targets, exclusions))
        kth_scores = (
            home_matches.where("rank = depth")
            .groupBy("query")
            .agg(F.expr("max(score) AS best"))
        )
        bounded_queries = (
            home_probes.join(kth_scores, "query", "left")
            .withColumn("floor", F.greatest("floor", "best"))
            .drop("best")
        )
        other_probes = materialize(self._route_away(bounded_queries)).selectExpr(
            "* EXCEPT (regions)", "explode(regions) AS region"
        )

        match_dfs = [home_matches, self._visit(other_probes, targets, exclusions)]
        if zero_query_count:
            match_dfs.append(self._first_by_id(queries.where(IS_ZERO), exclude, max_k))
        ranked = top_k(
            union_all(match_dfs).drop("rank"),
            ["query"],
            [F.desc("score"), "target"],
            max_k,
        )
        return ranked.where("rank <= depth").drop("depth")

    def _listable_targets(
        self, max_k: int, exclusions: _Exclusions | None
    ) -> DataFrame:
        """Drop duplicate vectors that cannot appear in any result.

        Duplicates tie for every query, so only the first ``max_k`` by id are needed, plus as many as a query excludes.
        """
        if self.most_copies <= max_k:
            return self.placed
        if exclusions is not None:
            fingerprints = self.placed.select(
                _target_key(exclusions.seed).alias("key"),
                F.expr("xxhash64(vector) AS fingerprint"),
            )
            frequent_fingerprints = (
                fingerprints.groupBy("fingerprint").count().where(f"count > {max_k}")
            )
            duplicates = materialize(
                lookup_join(
                    fingerprints, frequent_fingerprints, "fingerprint", "left_semi"
                )
            )
            excluded_duplicates = apply_bloom_filter(
                exclusions.pairs, duplicates, "key"
            ).join(duplicates, "key")
            excluded_duplicates = excluded_duplicates.groupBy(
                "query_key", "fingerprint"
            ).count()
            max_k += excluded_duplicates.selectExpr("coalesce(max(count), 0)").first()[
                0
            ]
        return materialize(top_k(self.placed, ["vector"], ["id"], max_k).drop("rank"))

    def _route_home(self, queries: DataFrame) -> DataFrame:
        tree, size = self.cuts, self.size

        def assign_home_regions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "region", pa.array(tree.home_of(to_matrix(batch["vector"], size)))
                )

        return queries.mapInArrow(
            assign_home_regions,
            "query string, vector array<double>, depth int, floor double, region int",
        )

    def _route_away(self, queries: DataFrame) -> DataFrame:
        boxes, size = self.boxes, self.size

        def assign_candidate_regions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for input_batch in batches:
                for batch in pa.table(input_batch).to_batches(QUERIES_PER_PRODUCT):
                    vectors = to_matrix(batch["vector"], size)
                    query_indices, regions = boxes.within_reach(
                        vectors, batch["floor"].to_numpy()
                    )
                    is_unprobed = regions != batch["region"].to_numpy()[query_indices]
                    offsets = np.searchsorted(
                        query_indices[is_unprobed], np.arange(len(batch) + 1)
                    )
                    region_lists = pa.ListArray.from_arrays(
                        offsets, regions[is_unprobed]
                    )
                    yield batch.drop_columns("region").append_column(
                        "regions", region_lists
                    )

        schema = "query string, vector array<double>, depth int, floor double, regions array<int>"
        return repartition_across_cores(queries, "query").mapInArrow(
            assign_candidate_regions, schema
        )

    def _visit(
        self, probes: DataFrame, targets: DataFrame, exclusions: _Exclusions | None
    ) -> DataFrame:
        """Score the queries routed to each region against its targets, in tiles of bounded size on both sides."""
        size, resolution = self.size, self.resolution

        def search_tile(query_table: pa.Table, target_table: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                VectorBlock(target_table, size, resolution).search(query_table),
                MATCH_SCHEMA,
            )

        tiles = build_tiles(
            probes,
            targets,
            ["region"],
            left_rows=max(QUERIES_PER_TILE, self.region_size // 4),
            right_rows=2 * self.region_size,
            match_cost=PRODUCT_COST,
        )
        if exclusions is None:
            query_side, target_side = (
                tiles.left.selectExpr("*", NO_EXCLUSIONS),
                tiles.right,
            )
        else:
            target_side = tiles.right.withColumn("key", _target_key(exclusions.seed))
            target_blocks = target_side.where("lane = 0").select(
                "key", "region", "part"
            )
            join_keys = ["query_key", "region", "part"]
            excluded_keys = (
                exclusions.pairs.join(target_blocks, "key")
                .groupBy(*join_keys)
                .agg(F.expr("collect_list(key) AS banned"))
            )
            query_side = tiles.left.withColumn(
                "query_key", _short_key("query", exclusions.seed)
            ).join(excluded_keys, join_keys, "left")
        query_side, target_side = (
            tiles.spread(side).groupBy(*tiles.keys)
            for side in (query_side.drop("query_key"), target_side)
        )
        return query_side.cogroup(target_side).applyInArrow(
            search_tile, from_arrow_schema(MATCH_SCHEMA)
        )

    def _first_by_id(
        self, zero_queries: DataFrame, exclude: DataFrame | None, max_k: int
    ) -> DataFrame:
        """Return the first non-excluded targets by id for zero-vector queries, which tie on every target."""
        excluded_pairs = zero_queries.selectExpr("query", "query AS target").limit(0)
        if exclude is not None:
            excluded_pairs = materialize(
                apply_bloom_filter(exclude, zero_queries, "query").distinct()
            )
        query_limits = zero_queries.selectExpr("query", "depth AS n")
        target_ids = self.placed.selectExpr("id AS target")
        matches = first_unheld(
            query_limits, target_ids, ["target"], excluded_pairs, max_k
        )
        return matches.selectExpr(
            "query", "n AS depth", "target", "0D AS score", "rank"
        )
