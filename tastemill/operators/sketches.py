"""Cardinality and similarity estimates from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.axes import Axis
from tastemill.operators.crowds import join_on_share_bands
from tastemill.operators.interactions import HAS_IDS
from tastemill.operators.matrix import InteractionMatrix
from tastemill.operators.similarity import decode_pair_ids
from tastemill.plans.joins import tiled_join
from tastemill.plans.ranking import top_k
from tastemill.plans.staging import materialize

# HyperLogLog with 2 ** 14 registers has a relative standard error of 0.8%.
REGISTER_BITS = 14
# A cosine estimated from this many sampled features has a standard error of about 0.03.
SAMPLE_SIZE = 512
# Estimates up to this far below the threshold are still verified, to limit false negatives from sampling noise.
ESTIMATE_MARGIN = 0.08


def build_listener_sketches(listens: DataFrame) -> DataFrame:
    """Return each song's exact ``plays`` and a mergeable HyperLogLog ``sketch`` of its distinct listeners."""
    sketch = F.expr(f"hll_sketch_agg(msno, {REGISTER_BITS}) AS sketch")
    return (
        listens.filter(HAS_IDS)
        .groupBy("song_id")
        .agg(F.expr("count(*) AS plays"), sketch)
    )


def merge_listener_sketches(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("song_id").agg(
        F.expr("sum(plays) AS plays"), F.expr("hll_union_agg(sketch) AS sketch")
    )


def estimate_similar_pairs(
    matrix: InteractionMatrix,
    axis: Axis,
    threshold: float,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Find nearly all id pairs, smaller id first, whose exact cosine ``similarity`` is at least ``threshold``.

    Candidates come from bottom-k samples: each id's ``sample_size`` features with the smallest hashes. Samples
    are sorted from rare to common for prefix filtering, so two ids are paired only if they share a feature early
    enough in both. Pairs with a high enough estimate are then verified by counting their overlap on all cells.
    """
    cells = matrix.seen_from(axis)
    hashed_cells = cells.selectExpr(
        "node", "degree", "crowd", "xxhash64(feature) AS feature"
    )
    samples = materialize(
        top_k(hashed_cells, ["node"], ["feature"], sample_size)
        .groupBy("node", "degree")
        .agg(
            F.expr("sort_array(collect_list(struct(crowd, feature))).feature AS sample")
        )
        .selectExpr(
            "*", f"if(degree > {sample_size}, array_max(sample), NULL) AS horizon"
        )
    )
    candidates = materialize(
        _find_candidate_pairs(samples, max(threshold - ESTIMATE_MARGIN, 0))
    )
    similarities = (
        tiled_join(candidates, cells.select("node", "feature"), ["node"])
        .join(
            cells.selectExpr("node AS other", "feature"),
            ["other", "feature"],
            "left_semi",
        )
        .groupBy("node", "other")
        .agg(F.expr("count(*) / max(scale) AS similarity"))
    )
    id_columns = f"{axis.name}1, {axis.name}2"
    return decode_pair_ids(
        matrix, axis, similarities.filter(f"similarity >= {threshold}D")
    ).selectExpr(
        f"least({id_columns}) AS {axis.name}1",
        f"greatest({id_columns}) AS {axis.name}2",
        "similarity",
    )


def _find_candidate_pairs(samples: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``node, other, scale`` where the cosine over the hash range both samples cover is at least ``min_similarity``.

    The self-join carries encoded ids without their samples, which are joined back once per distinct pair.
    """
    squared_threshold = f"{min_similarity**2}D"
    cells = samples.selectExpr(
        "node",
        "degree",
        "size(sample) AS sampled",
        "posexplode(sample) AS (slot, feature)",
    )
    cells = cells.selectExpr("feature", "node", "degree", "1 - slot / sampled AS share")
    # The lower-degree node is the probe side: the fraction of its features that overlap must reach the threshold.
    probes = cells.filter(f"share * share >= {squared_threshold}").selectExpr(
        "*", f"{squared_threshold} / share AS needed"
    )
    members = cells.filter(f"share >= {squared_threshold}").toDF(
        "feature", "other", "other_degree", "other_share"
    )

    def count_in_range_expr(sample_column: str) -> str:
        return f"if(horizon IS NULL, size({sample_column}), size(filter({sample_column}, sampled -> sampled <= horizon)))"

    overlap_expr = "size(array_intersect(sample, other_sample))"
    return (
        join_on_share_bands(probes, members)
        .filter("(degree, node) < (other_degree, other)")
        .filter(
            f"pow(least(share * degree, other_share * other_degree), 2) >= {squared_threshold} * degree * other_degree"
        )
        .select("node", "other")
        .distinct()
        .join(samples, "node")
        .join(
            samples.toDF("other", "other_degree", "other_sample", "other_horizon"),
            "other",
        )
        .withColumn("horizon", F.expr("least(horizon, other_horizon)"))
        .filter(
            f"pow({overlap_expr}, 2) >= {squared_threshold} * {count_in_range_expr('sample')} * {count_in_range_expr('other_sample')}"
        )
        .selectExpr("node", "other", "sqrt(double(degree) * other_degree) AS scale")
    )
