"""Cosine similarity search over hot features, such as a hit song, without a full self-join of their nodes.

Three exact pruning techniques are used:

* Nodes with identical hot cells and the same squared norm (``energy``) are equivalent with respect to
  hot features and share a ``twin`` key. One representative is queried per group, and only the group's
  first ``k`` nodes are candidates.
* With features ordered from rare to common, the cosine of two nodes is at most the product of their
  normalized suffix norms at the first feature they have in common (Anastasiu and Karypis, *L2AP*,
  ICDE 2014). A node is therefore joined only to candidates whose suffix norm is large enough.
* A 64-bit mask of each node's hot features gives lower and upper bounds on any overlap (Sandes,
  Teodoro and Melo, *Bitmap filter*, Information Systems 2020). The most frequent features have a
  dedicated bit, so the bounds are often equal and the overlap need not be computed.

Pairs are ``node, other, scale``, where ``scale`` is the product of the two norms, so that the
cosine is ``dot / scale``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.axes import Axis
from tastemill.functions.numbers import TIE_TOLERANCE, to_fixed_point
from tastemill.operators.matrix import InteractionMatrix
from tastemill.plans.joins import lookup_join, tiled_join
from tastemill.plans.parallel import PackedRowAggregator
from tastemill.plans.ranking import top_k
from tastemill.plans.staging import materialize, materialize_all

MASK_BITS = 64
BANDS_PER_HALVING = 2
MIN_BANDED_SHARE = 2.0**-20

SLOT_KEYS = ["node", "tier", "bit"]
NODE_STAT_COLUMNS = ("energy", "crowded_energy", "mask")
# A cell's weight divided by the L2 norm of its node's vector.
NORMALIZED_WEIGHT = "weight / sqrt(energy)"
NORM_PRODUCT = "sqrt(double(energy) * other_energy)"


@dataclass(frozen=True)
class HotFeatures:
    """The matrix cells of hot (high-degree) features, with a materialized per-node summary.

    A feature's *slot* is its popularity tier and its mask bit. ``slots`` has one row per node and slot
    used, so the number of rows per node is bounded. ``share`` is the fraction of the node's squared norm
    in this and all more common slots; ``crowded_energy``, ``mask`` and ``twin`` describe the whole node,
    and ``floor`` is the minimum cosine similarity for the node's neighbors.

    The lowest ``own_bits`` bits of a mask are each dedicated to a single feature.
    """

    cells: DataFrame
    slots: DataFrame
    own_bits: int
    masks_tell_all: bool
    whole_weights: bool

    @classmethod
    def of(
        cls,
        matrix: InteractionMatrix,
        axis: Axis,
        hot_threshold: int,
        min_similarity: float,
        k: int | None = None,
    ) -> HotFeatures:
        """Summarize the hot features. With ``k``, use each feature's k-th largest normalized weight to raise ``floor``."""
        hot_profile = matrix.profiles[axis.opposite].above(hot_threshold)
        dedicated_bits = (
            hot_profile.ids if hot_profile.ids < MASK_BITS else MASK_BITS // 2
        )
        features = matrix.ids[axis.opposite].filter(f"degree > {hot_threshold}")
        top_codes = [
            row.code
            for row in features.select("code", "degree")
            .orderBy(F.desc("degree"))
            .take(dedicated_bits)
        ]
        bit_expr = f"""coalesce(int(nullif(array_position(array({", ".join(map(str, top_codes))}), feature), 0)) - 1,
                           {dedicated_bits} + pmod(hash(feature), {MASK_BITS - dedicated_bits})) AS bit"""
        cells = (
            matrix.seen_from(axis)
            .filter(f"crowd > {hot_threshold}")
            .selectExpr("*", "int(log2(crowd)) AS tier", bit_expr)
        )

        with_threshold = cells.selectExpr("*", f"{min_similarity}D AS floor")
        if k is not None:
            top_weights = top_k(
                cells.selectExpr("feature", f"{NORMALIZED_WEIGHT} AS kth_pull"),
                ["feature"],
                [F.desc("kth_pull")],
                k,
            )
            with_threshold = lookup_join(
                with_threshold, top_weights.filter(f"rank = {k}"), "feature", "left"
            )
            with_threshold = with_threshold.withColumn(
                "floor", F.expr(f"greatest(floor, {NORMALIZED_WEIGHT} * kth_pull)")
            )
        masks_are_exact = dedicated_bits == hot_profile.ids and not hot_profile.weighted
        has_integer_weights = matrix.has_whole_weights or not hot_profile.weighted
        return cls(
            cells,
            materialize(_summarize_nodes(with_threshold)),
            dedicated_bits,
            masks_are_exact,
            has_integer_weights,
        )

    @property
    def nodes(self) -> DataFrame:
        return self.slots.filter("is_first").select(
            "node", "crowded_energy", "mask", "twin", "floor"
        )

    @property
    def pair_facts(self) -> dict[str, str]:
        """SQL expressions for the pair statistics derived from two nodes' ``NODE_STAT_COLUMNS``.

        ``assured`` and ``possible`` are the lower and upper bounds of the hot-feature dot product: a mask
        bit set in only one node accounts for at least one unit of unshared squared norm. ``shorter`` is
        the node that is cheaper to scan.
        """
        max_shared_squares = (
            "double(crowded_energy - bit_count(mask & ~other_mask))",
            "double(other_crowded_energy - bit_count(other_mask & ~mask))",
        )
        upper_bound = f"sqrt({' * '.join(max_shared_squares)})"
        upper_bound = (
            f"floor({upper_bound} + 1e-3)"
            if self.whole_weights
            else f"{upper_bound} * (1 + 1e-9)"
        )
        return {
            "scale": NORM_PRODUCT,
            "assured": f"bigint(bit_count(mask & other_mask & {2**self.own_bits - 1}))",
            "possible": f"if((mask & other_mask) = 0, 0L, {upper_bound})",
            "shorter": "if(crowded_energy <= other_crowded_energy, node, other)",
        }

    def products(self, pairs: DataFrame) -> DataFrame:
        """Return partial hot-feature dot products ``node, other, scale, dot`` for pairs with ``pair_facts`` columns."""
        exact_dots = pairs.filter("assured = possible").selectExpr(
            "node", "other", "scale", "assured AS dot"
        )
        if self.masks_tell_all:
            return exact_dots
        shorter_cells = self.cells.selectExpr("node AS shorter", "feature", "weight")
        longer_cells = self.cells.selectExpr(
            "node AS longer", "feature", "weight AS other_weight"
        )
        return exact_dots.unionByName(
            pairs.filter("assured < possible")
            .selectExpr(
                "node",
                "other",
                "scale",
                "shorter",
                "if(shorter = node, other, node) AS longer",
            )
            .join(shorter_cells, "shorter")
            .join(longer_cells, ["longer", "feature"])
            .selectExpr("node", "other", "scale", "1L * weight * other_weight AS dot")
        )

    def above_floor(self) -> DataFrame:
        """Return a superset of the pairs ``node < other`` that reach ``floor`` on hot features alone, with that ``dot``."""
        postings = materialize(self.cells.join(self.slots, SLOT_KEYS))
        return self._count(
            self._within_reach(postings, postings).filter("node < other")
        )

    def nearest(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` neighbors by hot features alone for each query ``node, twin, floor``, down to ``floor``."""
        representatives = queries.groupBy("twin").agg(
            F.expr("min(node) AS node"), F.expr("min(floor) AS floor")
        )
        candidate_nodes = top_k(self.nodes, ["twin"], ["node"], k)
        probes, postings = materialize_all(
            self.cells.join(
                self.slots.drop("floor").join(representatives.drop("twin"), "node"),
                SLOT_KEYS,
            ),
            self.cells.join(
                self.slots.join(candidate_nodes, "node", "left_semi"), SLOT_KEYS
            ),
        )
        dot_products = self._count(self._within_reach(probes, postings))
        group_neighbors = (
            top_k(
                dot_products,
                ["node"],
                [F.expr(to_fixed_point("dot", "scale")).desc(), "other"],
                k,
            )
            .groupBy("node")
            .agg(F.expr("collect_list(struct(other, scale, dot)) AS partners"))
            .join(self.nodes.select("node", "twin"), "node")
            .drop("node")
        )
        return (
            lookup_join(queries, group_neighbors, "twin")
            .selectExpr("node", "floor", "inline(partners)")
            .filter(f"dot / scale >= floor - {TIE_TOLERANCE}")
            .drop("floor")
        )

    def shortlisted(
        self,
        queries: DataFrame,
        k: int,
        shortlist_size: int,
        aggregator: PackedRowAggregator,
    ) -> DataFrame:
        """Return ``k`` candidate neighbors, with their hot-feature ``dot``, for each of the distinct ``queries``.

        Candidates are ranked by a lower bound on their similarity and come from the ``shortlist_size``
        nodes with the largest normalized weight in each of the query's features, so the cost is linear.
        """
        cells_with_stats = self.cells.join(self.nodes, "node")
        candidate_fields = ", ".join(
            f"{name} AS other_{name}" for name in (*NODE_STAT_COLUMNS, "weight")
        )
        shortlists = (
            top_k(
                cells_with_stats,
                ["feature"],
                [F.expr(NORMALIZED_WEIGHT).desc(), F.desc("crowded_energy"), "node"],
                shortlist_size,
            )
            .groupBy("feature")
            .agg(
                F.expr(
                    f"collect_list(struct(node AS other, {candidate_fields})) AS members"
                )
            )
        )

        def select_top_candidates(df: DataFrame, gathered: bool) -> DataFrame:
            pair_stats = (
                F.expr(f"max({expr}) AS {name}")
                for name, expr in self.pair_facts.items()
            )
            partial_dot = F.expr("sum(weight * other_weight) AS seen")
            pairs = (
                df.selectExpr("*", "inline(members)")
                .groupBy("node", "other")
                .agg(partial_dot, *pair_stats)
            )
            return top_k(
                pairs,
                ["node"],
                [F.expr("greatest(seen, assured) / scale").desc(), "other"],
                k,
            )

        query_cells = cells_with_stats.join(queries.select("node"), "node", "left_semi")
        return self._count(
            aggregator.apply(
                lookup_join(query_cells, shortlists, "feature"), select_top_candidates
            )
        )

    def raised_by(self, neighbors: DataFrame, k: int) -> HotFeatures:
        """Raise ``floor`` to the lowest neighbor similarity for each node with at least ``k`` ``neighbors``."""
        thresholds = neighbors.groupBy("node").agg(
            F.expr(f"if(count(*) >= {k}, min(dot / scale), NULL) AS reached")
        )
        updated_slots = lookup_join(self.slots, thresholds, "node", "left").withColumn(
            "floor", F.greatest("floor", "reached")
        )
        return replace(self, slots=materialize(updated_slots.drop("reached")))

    def _count(self, pairs: DataFrame) -> DataFrame:
        if self.masks_tell_all:
            return self.products(pairs)
        return (
            self.products(materialize(pairs))
            .groupBy("node", "other", "scale")
            .agg(F.expr("sum(dot) AS dot"))
        )

    def _within_reach(self, probes: DataFrame, postings: DataFrame) -> DataFrame:
        """Return the candidate pairs whose similarity upper bounds reach the probe's ``floor``."""
        threshold = f"greatest(floor - {TIE_TOLERANCE}, 0D)"
        threshold_exprs = (
            f"{threshold} AS lowest",
            f"pow({threshold}, 2) / share AS needed",
        )
        posting_exprs = (
            f"{name} AS other_{name}" for name in (*NODE_STAT_COLUMNS, "share")
        )
        matches = join_on_share_bands(
            probes.selectExpr(
                "feature", "bit", "node", *NODE_STAT_COLUMNS, *threshold_exprs
            ),
            postings.selectExpr("feature", "node AS other", *posting_exprs),
        ).filter(f"{self.pair_facts['possible']} >= lowest * {NORM_PRODUCT}")
        columns = (
            "node",
            "other",
            *(f"{expr} AS {name}" for name, expr in self.pair_facts.items()),
        )
        if self.masks_tell_all:
            # Deduplicate by keeping the match on the rarest common feature. Shares are largest there, so no pair is lost.
            return matches.filter(
                "shiftrightunsigned(mask & other_mask, bit) = 1"
            ).selectExpr(*columns)
        return matches.selectExpr(*columns).distinct()


def join_on_share_bands(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Join probes to the postings of their ``feature`` whose ``other_share`` is at least ``needed``.

    Postings are bucketed into bands of similar share and a probe joins only the bands that can
    satisfy the condition, so the feature's remaining postings are never compared with it.
    """

    def band_expr(share_column: str) -> str:
        return f"int(-{BANDS_PER_HALVING} * log2(greatest({share_column}, {MIN_BANDED_SHARE})))"

    banded_probes = probes.filter("needed <= 1").selectExpr(
        "*", f"explode(sequence(0, {band_expr('needed')})) AS band"
    )
    banded_postings = postings.selectExpr("*", f"{band_expr('other_share')} AS band")
    return tiled_join(banded_probes, banded_postings, ["feature", "band"]).filter(
        "other_share >= needed"
    )


def _summarize_nodes(cells: DataFrame) -> DataFrame:
    """Pre-aggregate cells by slot, then compute per-node window aggregates. ``twin`` uses a 128-bit hash of the cells."""
    slot_totals = cells.groupBy(*SLOT_KEYS, "energy").agg(
        F.expr("sum(1L * weight * weight) AS squares"),
        F.expr("bit_xor(xxhash64(0, feature, weight)) AS high"),
        F.expr("bit_xor(xxhash64(1, feature, weight)) AS low"),
        F.expr("max(floor) AS floor"),
    )
    window_spec = "PARTITION BY node ORDER BY tier DESC, bit"
    over_all_slots = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    return slot_totals.selectExpr(
        *SLOT_KEYS,
        f"row_number() OVER ({window_spec}) = 1 AS is_first",
        f"sum(squares) OVER ({window_spec}) / energy AS share",
        f"sum(squares) {over_all_slots} AS crowded_energy",
        f"bit_or(shiftleft(1L, bit)) {over_all_slots} AS mask",
        f"struct(bit_xor(high) {over_all_slots} AS high, bit_xor(low) {over_all_slots} AS low, energy) AS twin",
        f"max(floor) {over_all_slots} AS floor",
    )
