"""Exact user-user or song-song cosine similarity over an interaction matrix.

The ids being compared are *nodes*, and the ids on the opposite axis are their *features*. A cold (``quiet``)
feature has a bounded number of members. ``block_products`` sends them once to each block of nodes that contains
one of them, so a node's dot products are summed and pruned to its top k in a single task. Hot (``crowded``)
features are never expanded this way: ``crowds`` searches them using score bounds and adds their contribution
only to the few pairs whose result it can affect.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.axes import Axis
from tastemill.functions.numbers import TIE_TOLERANCE, from_fixed_point, to_fixed_point
from tastemill.operators.block_products import BlockProducts
from tastemill.operators.crowds import (
    MASK_BITS,
    NODE_STAT_COLUMNS,
    NORM_PRODUCT,
    HotFeatures,
)
from tastemill.operators.hit_bands import refine
from tastemill.operators.matrix import DegreeProfile, InteractionMatrix
from tastemill.plans.joins import lookup_join
from tastemill.plans.parallel import (
    PackedRowAggregator,
    estimate_partition_count,
    union_all,
)
from tastemill.plans.ranking import top_k
from tastemill.plans.staging import materialize

# A feature is hot if its member count exceeds the threshold selected from these candidates.
HOT_FEATURE_THRESHOLDS = (256, 512, 1024, 2048)
HOT_FEATURES_PER_NODE = 2
# If hot features add fewer products than this in total, expanding them is cheaper than searching them.
PRODUCT_BUDGET = 2**23
# If hot features hold more than this fraction of all cells, pruning is only effective with high score floors.
# The exact search then first scores a shortlist from each hot feature, solely to establish those floors.
DOMINANT_SHARE = 0.2
INITIAL_SHORTLIST_SIZE = 64
# A node with more cells than this is split across several tasks.
HEAVY_DEGREE = 2048


def nearest_neighbors(
    matrix: InteractionMatrix,
    axis: Axis,
    k: int,
    *,
    nodes: DataFrame | None = None,
    at_least: float = 0.0,
    crowd_size: int | None = None,
    heavy_degree: int = HEAVY_DEGREE,
) -> DataFrame:
    """Find each node's ``k`` most similar nodes among those sharing a feature with it, including itself.

    Returns the encoded ids ``node, other`` with their ``dot`` product, the cosine in fixed-point ``units``
    and a ``rank``; ties are broken by the smaller id. ``nodes``, which must be distinct, restricts the query
    nodes, and ``at_least`` sets the minimum similarity.

    ``crowd_size`` and ``heavy_degree`` affect the query plan but not the result.
    """
    search = _SimilaritySearch(
        matrix,
        axis,
        crowd_size or _choose_hot_threshold(matrix, axis),
        heavy_degree,
        nodes,
    )

    if not search.crowded.cells:
        return search.quiet_pairs(
            lambda pairs, is_pruned: _best(pairs, k, at_least), k=k, floor=at_least
        )

    def prune_candidates(pairs: DataFrame, is_pruned: bool) -> DataFrame:
        """Drop pairs that cannot reach the top ``k`` even with the maximum contribution from hot features."""
        if is_pruned:
            return pairs
        partition_keys = f"node, pmod(hash(other), {search.heavy_slices})"
        kth_lower_bound = f"nth_value(least, {k}) OVER (PARTITION BY {partition_keys} ORDER BY least DESC ROWS UNBOUNDED PRECEDING)"
        with_lower_bound = pairs.selectExpr(
            "* EXCEPT (floor)", "(dot + assured) / scale AS least"
        )
        with_floor = with_lower_bound.selectExpr(
            "*", f"coalesce({kth_lower_bound}, 0D) AS floor"
        )
        return with_floor.filter(
            f"(dot + possible) / scale >= floor - {TIE_TOLERANCE}"
        ).drop("least")

    hot_features = HotFeatures.of(matrix, axis, search.crowd_size, at_least, k)
    if search.crowded.cells > DOMINANT_SHARE * search.features.cells:
        shortlist_size = max(INITIAL_SHORTLIST_SIZE, k)
        aggregator = search.gather(search.crowded.cells * shortlist_size)
        hot_features = hot_features.raised_by(
            hot_features.shortlisted(
                search.sought(hot_features.nodes), k, shortlist_size, aggregator
            ),
            k,
        )
    cold_pairs = materialize(
        search.quiet_pairs(prune_candidates, crowds=hot_features, k=k, floor=at_least)
    )
    score_floors = cold_pairs.groupBy("node").agg(F.expr("max(floor) AS quiet_floor"))
    query_nodes = search.sought(hot_features.nodes).join(score_floors, "node", "left")
    hot_only_pairs = hot_features.nearest(
        query_nodes.selectExpr("node", "twin", "greatest(floor, quiet_floor) AS floor"),
        k,
    )
    return _best(
        _complete_dot_products(cold_pairs, hot_features, hot_only_pairs), k, at_least
    )


def approximate_neighbors(
    matrix: InteractionMatrix,
    axis: Axis,
    k: int,
    *,
    crowd_size: int = HOT_FEATURE_THRESHOLDS[0],
) -> DataFrame:
    """Approximate ``nearest_neighbors`` on an unweighted matrix, with high recall and exact cosines.

    Each neighbor list is seeded with the top ``k`` candidates that share a cold feature. ``hit_bands`` then finds
    better ones through the hot features until the recall measured on a sample is high enough. Heavy nodes fit
    no band and use exact search. All nodes fall back to exact search if recall plateaus below the target.
    """
    search = _SimilaritySearch(matrix, axis, crowd_size)
    if not search.crowded.cells:
        return nearest_neighbors(matrix, axis, k, crowd_size=crowd_size)

    def select_top_candidates(pairs: DataFrame, is_pruned: bool) -> DataFrame:
        estimated_score = F.expr("(2 * dot + assured + possible) / scale")
        return top_k(
            pairs.filter("block >= 0"),
            ["node", "block"],
            [estimated_score.desc(), "other"],
            k,
        )

    hot_features = HotFeatures.of(matrix, axis, crowd_size, 0.0, k)
    cold_pairs = materialize(
        search.quiet_pairs(select_top_candidates, crowds=hot_features, k=k)
    )
    light_cells = matrix.seen_from(axis).filter(f"degree <= {HEAVY_DEGREE}")
    initial_neighbors = _best(
        _complete_dot_products(cold_pairs, hot_features, cold_pairs.limit(0)), k
    )
    neighbors = refine(
        initial_neighbors,
        light_cells,
        crowd_size,
        k,
        lambda sample: nearest_neighbors(matrix, axis, k, nodes=sample),
    )
    if neighbors is None:
        return nearest_neighbors(matrix, axis, k)
    if search.heavy_slices <= 1:
        return neighbors
    heavy_nodes = (
        matrix.ids[axis].filter(f"degree > {HEAVY_DEGREE}").selectExpr("code AS node")
    )
    return neighbors.unionByName(nearest_neighbors(matrix, axis, k, nodes=heavy_nodes))


def exclude_self_neighbors(neighbors: DataFrame, k: int) -> DataFrame:
    """Drop self-pairs and return each node's top ``k`` remaining neighbors, re-ranked from 1."""
    return top_k(
        neighbors.filter("node != other").drop("rank"),
        ["node"],
        [F.desc("units"), "other"],
        k,
    )


def find_similar_pairs(
    matrix: InteractionMatrix,
    axis: Axis,
    threshold: float,
    *,
    crowd_size: int | None = None,
) -> DataFrame:
    """Find all pairs of encoded ids ``node < other`` with a cosine similarity of at least ``threshold``.

    Also returns ``dot`` and the squared norms ``energy`` and ``other_energy``. The comparison uses these
    integers, so pairs exactly at the threshold are kept.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, got {threshold}")
    search = _SimilaritySearch(
        matrix, axis, crowd_size or _choose_hot_threshold(matrix, axis)
    )
    hot_features = (
        HotFeatures.of(matrix, axis, search.crowd_size, threshold)
        if search.crowded.cells
        else None
    )
    pairs = search.quiet_pairs(
        lambda candidates, is_pruned: candidates.filter("node < other"),
        crowds=hot_features,
        floor=threshold,
    )
    if hot_features is not None:
        pairs = _complete_dot_products(
            materialize(pairs), hot_features, hot_features.above_floor()
        )
    squared_threshold = Fraction(threshold).limit_denominator(10**6) ** 2
    ids = matrix.ids[axis]
    return (
        materialize(pairs)
        .join(ids.selectExpr("code AS node", "energy"), "node")
        .join(ids.selectExpr("code AS other", "energy AS other_energy"), "other")
        .filter(
            f"{squared_threshold.denominator}BD * dot * dot >= {squared_threshold.numerator}BD * energy * other_energy"
        )
        .select("node", "other", "dot", "energy", "other_energy")
    )


def decode_pair_ids(
    matrix: InteractionMatrix, axis: Axis, pairs: DataFrame
) -> DataFrame:
    """Decode ``node, other`` to their original ids, named ``user1, user2`` or ``song1, song2``.

    ``node`` is decoded last so that its rows stay contiguous and the repeated id compresses well.
    """
    node_column = f"{axis.name}1"
    other_column = f"{axis.name}2"
    decoded = matrix.decode(
        matrix.decode(pairs, axis, "other", other_column), axis, "node", node_column
    )
    return decoded.select(
        *pairs.drop("node", "other").columns, node_column, other_column
    )


def build_neighbor_table(
    matrix: InteractionMatrix, axis: Axis, neighbors: DataFrame
) -> DataFrame:
    """Decode neighbors for use outside their matrix: both ids, ``shared``, ``similarity`` and ``rank``."""
    return decode_pair_ids(matrix, axis, neighbors).selectExpr(
        f"{axis.name}1",
        f"{axis.name}2",
        "dot AS shared",
        f"{from_fixed_point('units')} AS similarity",
        "rank",
    )


def _best(pairs: DataFrame, k: int, at_least: float = 0.0) -> DataFrame:
    """Score pairs by cosine similarity and keep the top ``k`` per node."""
    scored = pairs.selectExpr(
        "node", "other", "dot", f"{to_fixed_point('dot', 'scale')} AS units"
    )
    if at_least:
        scored = scored.filter(f"{from_fixed_point('units')} >= {at_least}D")
    return top_k(scored, ["node"], [F.desc("units"), "other"], k)


def _choose_hot_threshold(matrix: InteractionMatrix, axis: Axis) -> int:
    """Choose the smallest of ``HOT_FEATURE_THRESHOLDS`` that keeps bitmasks selective: few hot features overall or per node."""
    feature_profile = matrix.profiles[axis.opposite]
    for threshold in HOT_FEATURE_THRESHOLDS:
        hot_profile = feature_profile.above(threshold)
        if hot_profile.products <= PRODUCT_BUDGET:
            return max(threshold, hot_profile.largest)
        if (
            hot_profile.ids < MASK_BITS
            or hot_profile.cells <= HOT_FEATURES_PER_NODE * matrix.profiles[axis].ids
        ):
            return threshold
    return HOT_FEATURE_THRESHOLDS[-1]


def _complete_dot_products(
    cold_pairs: DataFrame, crowds: HotFeatures, hot_only_pairs: DataFrame
) -> DataFrame:
    """Add the hot-feature contribution to ``cold_pairs`` and merge in the pairs found through hot features alone.

    Cold pairs that cannot share a hot feature already have their full dot product and skip the shuffle.
    """
    columns = ("node", "other", "scale")
    incomplete_pairs = cold_pairs.filter("possible > 0")
    partial_sums = incomplete_pairs.select(*columns, "dot").unionByName(
        crowds.products(incomplete_pairs)
    )
    parts = [
        partial_sums.selectExpr(*columns, "dot AS summand", "0L AS found"),
        hot_only_pairs.selectExpr(*columns, "0L AS summand", "dot AS found"),
    ]
    dot_products = (
        union_all(parts)
        .groupBy(*columns)
        .agg(F.expr("greatest(sum(summand), max(found)) AS dot"))
    )
    return dot_products.unionByName(
        cold_pairs.filter("possible = 0").select(*columns, "dot")
    )


@dataclass(frozen=True)
class _SimilaritySearch:
    """Similarity search along one axis of a matrix, with its features split into cold and hot."""

    matrix: InteractionMatrix
    axis: Axis
    crowd_size: int
    heavy_degree: int = HEAVY_DEGREE
    nodes: DataFrame | None = None

    @property
    def features(self) -> DegreeProfile:
        return self.matrix.profiles[self.axis.opposite]

    @property
    def crowded(self) -> DegreeProfile:
        return self.features.above(self.crowd_size)

    @property
    def heavy_slices(self) -> int:
        return math.ceil(self.matrix.profiles[self.axis].largest / self.heavy_degree)

    def gather(self, num_products: float) -> PackedRowAggregator:
        return PackedRowAggregator(
            "node",
            num_products,
            self.matrix.profiles[self.axis].heavier_than(self.heavy_degree),
        )

    def sought(self, df: DataFrame) -> DataFrame:
        return self.mark_sought(df).filter("sought")

    def mark_sought(self, df: DataFrame) -> DataFrame:
        if self.nodes is None:
            return df.selectExpr("*", "true AS sought")
        return lookup_join(
            df, self.nodes.selectExpr("node", "true AS sought"), "node", "left"
        )

    def quiet_pairs(
        self,
        select_pairs: Callable[[DataFrame, bool], DataFrame],
        *,
        crowds: HotFeatures | None = None,
        k: int | None = None,
        floor: float = 0.0,
    ) -> DataFrame:
        """Compute dot products over cold features as ``node, other, scale, dot`` and apply ``select_pairs``.

        If ``crowds`` is given, pairs also include its ``pair_facts`` columns. Pairs that cannot reach ``floor`` are
        dropped before ``select_pairs`` is called. Its second argument is true if pairs that cannot reach the top ``k``
        were dropped too, which applies to all but the heavy nodes, whose ``block`` is -1.
        """
        num_products = self.features.products - self.crowded.products
        cells = self.mark_sought(
            self.matrix.seen_from(self.axis).filter(f"crowd <= {self.crowd_size}")
        )
        is_weighted = self.features.weighted
        if crowds is None:
            payload_columns, pair_exprs = ["energy"], {"scale": NORM_PRODUCT}
            cells = cells.selectExpr("*", f"{floor}D AS floor")
        else:
            payload_columns, pair_exprs = list(NODE_STAT_COLUMNS), crowds.pair_facts
            cells = cells.join(crowds.nodes, "node", "left").fillna(
                {"crowded_energy": 0, "mask": 0, "floor": floor}
            )
        if is_weighted:
            payload_columns.append("weight")

        weight_type = (
            (pa.int64() if self.matrix.has_whole_weights else pa.float64())
            if is_weighted
            else None
        )
        mask_args = () if crowds is None else (crowds.own_bits, crowds.whole_weights)
        block_cells = cells.withColumn(
            "floor",
            F.expr(f"if(sought AND degree <= {self.heavy_degree}, floor, NULL)"),
        )
        block_cells = self.matrix.homes.attach(block_cells, self.axis, "node")
        dot_products = BlockProducts(k, weight_type, *mask_args).pairs(
            block_cells, self.features.cells - self.crowded.cells, num_products
        )
        light_pairs = select_pairs(dot_products, True)
        if self.heavy_slices <= 1:
            return light_pairs

        # Heavy nodes would skew a block, so they stay distributed and are shuffled by the finer (node, other) key.
        is_heavy = f"sought AND degree > {self.heavy_degree}"
        member_fields = ", ".join(
            f"{column} AS other_{column}" for column in payload_columns
        )
        heavy_pairs = (
            cells.repartition(
                estimate_partition_count(cells.sparkSession, 4 * self.features.cells),
                "feature",
            )
            .groupBy("feature")
            .agg(
                F.expr(
                    f"collect_list(struct(node, floor, {', '.join(payload_columns)})) FILTER (WHERE {is_heavy}) AS heavy"
                ),
                F.expr(
                    f"collect_list(struct(node AS other, {member_fields})) AS members"
                ),
            )
            .selectExpr("members", "inline(heavy)")
            .selectExpr("* EXCEPT (members)", "inline(members)")
            .groupBy("node", "other")
            .agg(
                F.expr(
                    "sum(1L * weight * other_weight) AS dot"
                    if is_weighted
                    else "count(*) AS dot"
                ),
                F.expr("max(floor) AS floor"),
                *(
                    F.expr(f"max({expr}) AS {column}")
                    for column, expr in pair_exprs.items()
                ),
            )
            .withColumn("block", F.lit(-1))
        )
        upper_bound = "dot" if crowds is None else "(dot + possible)"
        return light_pairs.unionByName(
            select_pairs(
                heavy_pairs.filter(f"{upper_bound} / scale >= floor - {TIE_TOLERANCE}"),
                False,
            )
        )
