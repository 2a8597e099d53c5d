"""Refinement of neighbor lists with nodes that share hot features, found by MinHash banding.

Each band sorts nodes by the smallest hashes of their hot features, so similar nodes end up adjacent,
and compares all pairs within each bounded run of consecutive nodes. The cost per node and band is
independent of feature degree. Bands are added until recall on a sample of nodes, measured against an
exact search, reaches the target.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.numbers import FIXED_POINT_SCALE
from tastemill.plans.joins import lookup_join
from tastemill.plans.parallel import estimate_partition_count
from tastemill.plans.staging import materialize

RUN_LENGTH = 1024
SIGNATURE_LENGTH = 4
BANDS_PER_ROUND = 4
SAMPLE_NODES = 512
# Lists are accepted once the sample's recall exceeds the target by this many standard errors.
TARGET_RECALL = 0.95
STANDARD_ERRORS = 3
# Refinement has stalled when a round finds at most this fraction of the sample's missing neighbors.
STALL_THRESHOLD = 0.02
FEATURES_PER_PRODUCT = 2048
# The cost of comparing two nodes in a run, relative to producing a row.
COMPARISON_COST = 0.1


def refine(
    neighbors: DataFrame,
    cells: DataFrame,
    crowd_size: int,
    k: int,
    exact_lists: Callable[[DataFrame], DataFrame],
    run_length: int = RUN_LENGTH,
) -> DataFrame | None:
    """Return refined neighbor lists ``node, other, dot, units, rank`` for unweighted ``cells`` of bounded node degree.

    Recall is measured against the ``exact_lists`` of a hash-based sample of the nodes that have hot features.
    Returns ``None`` if refinement stalls before the lower confidence bound on recall reaches ``TARGET_RECALL``.
    """
    hot_features_agg = F.expr(
        f"collect_list(feature) FILTER (WHERE crowd > {crowd_size}) AS hits"
    )
    node_features = cells.groupBy("node").agg(
        F.collect_list("feature").alias("features"), hot_features_agg
    )
    node_features = materialize(node_features.filter("size(hits) > 0"))
    num_partitions = estimate_partition_count(
        cells.sparkSession,
        node_features.count() * BANDS_PER_ROUND * run_length * COMPARISON_COST,
    )
    sample = materialize(
        node_features.select("node")
        .orderBy(F.xxhash64("node"), "node")
        .limit(SAMPLE_NODES)
    )
    truth_aggs = F.expr("min(units) AS lowest"), F.expr(
        "count_if(other != node) AS wanted"
    )
    truth = materialize(exact_lists(sample).groupBy("node").agg(*truth_aggs))

    # Negate the fixed-point similarity (units) so that an ascending sort puts the most similar entry first.
    entries_agg = F.expr(
        "sort_array(collect_list(struct(-units AS minus_units, other, dot))) AS entries"
    )
    neighbor_lists = materialize(neighbors.groupBy("node").agg(entries_agg))
    num_bands = 0
    target_met = False
    missing, _ = _evaluate_sample_recall(neighbor_lists, truth)
    while not target_met:
        min_hashes = f"slice(sort_array(transform(hits, hit -> hash(band, hit))), 1, {SIGNATURE_LENGTH})"
        thresholds = neighbor_lists.selectExpr(
            "node", f"nvl(-get(entries, {k - 1}).minus_units, 0) AS floor"
        )
        candidates = (
            lookup_join(node_features, thresholds, "node", "left")
            .selectExpr(
                "*",
                f"explode(sequence({num_bands}, {num_bands + BANDS_PER_ROUND - 1})) AS band",
            )
            .withColumn(
                "signature",
                F.expr(f"concat(array(band), {min_hashes}, array(hash(node, band)))"),
            )
            .repartitionByRange(num_partitions, "signature")
            .sortWithinPartitions("signature")
            .selectExpr("node", "features", "nvl(floor, 0) AS floor")
            .mapInArrow(
                partial(_compare_runs, k, run_length),
                neighbor_lists.select("node", "entries").schema,
            )
        )
        top_entries_agg = F.expr(
            f"slice(sort_array(array_distinct(flatten(collect_list(entries)))), 1, {k}) AS entries"
        )
        neighbor_lists = materialize(
            candidates.unionByName(neighbor_lists).groupBy("node").agg(top_entries_agg)
        )
        num_bands = num_bands + BANDS_PER_ROUND
        previous_missing = missing
        missing, target_met = _evaluate_sample_recall(neighbor_lists, truth)
        if (
            not target_met
            and previous_missing - missing <= STALL_THRESHOLD * previous_missing
        ):
            return None
    exploded = neighbor_lists.selectExpr(
        "node", "posexplode(entries) AS (place, entry)"
    )
    return exploded.selectExpr(
        "node",
        "entry.other",
        "entry.dot",
        "-entry.minus_units AS units",
        "place + 1 AS rank",
    )


def _evaluate_sample_recall(
    neighbor_lists: DataFrame, truth: DataFrame
) -> tuple[int, bool]:
    """Return the sample's number of missing neighbors and whether the lower confidence bound on recall meets the target.

    An entry is correct if it is not a self-match and its similarity is at least the ``lowest`` of the exact list.
    Misses within one list are correlated, so the standard error is estimated over nodes.
    """
    correct_count = "size(filter(nvl(entries, array()), entry -> entry.other != node AND -entry.minus_units >= lowest))"
    sampled_lists = neighbor_lists.join(F.broadcast(truth), "node", "left_semi")
    counts = (
        truth.join(sampled_lists, "node", "left")
        .selectExpr("wanted", f"greatest(wanted - {correct_count}, 0)")
        .collect()
    )
    expected, missing = np.array(counts, np.int64).reshape(-1, 2).T
    if not missing.any():
        return 0, True
    miss_rate = missing.sum() / expected.sum()
    standard_error = np.linalg.norm(missing - miss_rate * expected) / expected.sum()
    return int(missing.sum()), bool(
        1 - miss_rate - STANDARD_ERRORS * standard_error >= TARGET_RECALL
    )


def _compare_runs(
    k: int, run_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each node's top ``k`` entries within its run whose cosine similarity over all features exceeds ``floor``."""
    for run in (
        run for batch in batches for run in pa.table(batch).to_batches(run_length)
    ):
        dots = _count_shared_features(run["features"])
        degrees = pc.list_value_length(run["features"]).to_numpy().astype(float)
        scores = np.floor(
            dots * float(FIXED_POINT_SCALE) / np.sqrt(np.outer(degrees, degrees)) + 0.5
        ).astype(np.int64)
        kth_score = np.partition(scores, -k, axis=1)[:, -k] if len(run) > k else 0
        node_idx, other_idx = np.nonzero(
            scores >= np.maximum(kth_score, run["floor"].to_numpy() + 1)[:, None]
        )
        order = np.lexsort(
            (run["node"].to_numpy()[other_idx], -scores[node_idx, other_idx], node_idx)
        )
        top_idx = order[
            np.arange(len(node_idx)) - np.searchsorted(node_idx, node_idx) < k
        ]
        node_idx = node_idx[top_idx]
        other_idx = other_idx[top_idx]
        fields = [
            -scores[node_idx, other_idx],
            run["node"].take(other_idx),
            dots[node_idx, other_idx].astype(np.int64),
        ]
        entries = pa.StructArray.from_arrays(fields, ["minus_units", "other", "dot"])
        matched_idx, offsets = np.unique(node_idx, return_index=True)
        neighbor_lists = pa.ListArray.from_arrays([*offsets, len(node_idx)], entries)
        yield pa.record_batch(
            {"node": run["node"].take(matched_idx), "entries": neighbor_lists}
        )


def _count_shared_features(features: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes of the feature lists."""
    rows = pc.list_parent_indices(features).to_numpy()
    columns = features.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(columns) > 1
    rows = rows[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
    dots = np.zeros((len(features), len(features)))
    for block_start in range(0, is_shared.sum(), FEATURES_PER_PRODUCT):
        in_block = (columns >= block_start) & (
            columns < block_start + FEATURES_PER_PRODUCT
        )
        dense = np.zeros(
            (len(features), min(FEATURES_PER_PRODUCT, is_shared.sum() - block_start)),
            np.float32,
        )
        dense[rows[in_block], columns[in_block] - block_start] = 1
        dots += dense @ dense.T
    np.fill_diagonal(dots, pc.list_value_length(features))
    return dots
