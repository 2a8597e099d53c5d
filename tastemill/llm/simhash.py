"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints that differ in at most ``d`` bits match on all but at most ``d`` of their blocks. Joining on
blocks therefore finds every candidate pair, and candidates are verified by Hamming distance. Fingerprints
are deduplicated before the join, so a group of exact duplicates costs the same as one document, and the
work per fingerprint is bounded no matter how many near duplicates share its buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tastemill.llm.batches import map_column
from tastemill.llm.documents import doc_key, text_bytes, row_struct
from tastemill.operators.neighbor_graph import (
    connected_components,
    local_connected_components,
)
from tastemill.plans.joins import salted_lookup_join
from tastemill.plans.parallel import estimate_partition_count
from tastemill.plans.staging import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASHES_PER_STEP = 0xFFFF
CELL_SIZE = 1024
MAX_HASH_TABLES = 256
# Cost model: comparing a fingerprint with one cell costs about as much as replicating it to this many midpoints.
MIDPOINTS_PER_CELL = 8
REMAINDER_EDGES = 10_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, group_size`` for every row, including duplicate rows.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. ``component_id``
    is the smallest id in the connected component, or null if all of its ids are null. Null texts and texts
    without words get fingerprint 0, which is matched like any other fingerprint.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    group_stats = members.groupBy("component").agg(
        F.min("doc.doc_id").alias("component_id"), F.count("*").alias("group_size")
    )
    joined = salted_lookup_join(members, group_stats, "component", "doc")
    return joined.select("doc.doc_id", "fingerprint", "component_id", "group_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group, preserving all columns."""
    first_doc = F.min_by("doc", F.struct(F.isnull("doc.doc_id"), "doc")).alias("doc")
    canonical_keys = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("component")
        .agg(first_doc)
    )
    canonical_docs = docs.select(doc_key(), row_struct()).join(
        canonical_keys, "doc", "left_semi"
    )
    return canonical_docs.dropDuplicates(["doc"]).select("row.*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of a text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII
    whitespace and A-Z is lowercased. A text with fewer than ``shingle_words`` words is a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def build_block_masks(count: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within ``max_distance`` match under at least one mask.

    Each mask combines all but ``max_distance`` blocks. More blocks mean more masks but longer bucket keys, so
    blocks are added until the expected bucket size for ``count`` unrelated fingerprints is small. The number
    of blocks does not affect which pairs are found.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    masks: list[int] = []
    for n_blocks in range(max_distance + 1, FINGERPRINT_BITS + 1):
        block_masks = [
            sum(1 << bit for bit in range(block, FINGERPRINT_BITS, n_blocks))
            for block in range(n_blocks)
        ]
        candidate_masks = [
            sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
        ]
        if len(candidate_masks) > MAX_HASH_TABLES:
            break
        masks = candidate_masks
        if count >> min(mask.bit_count() for mask in masks) <= CELL_SIZE // 2:
            break
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return ``low, high`` edges with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be distinct and materialized. Each bucket is hash-partitioned into cells of about
    ``cell_size``, and each pair of its cells is compared in one tile. A tile emits only a spanning forest of
    its matches, so a large cluster of near duplicates never produces all of its pairs. Skewed buckets with
    so many cells that ``midpoint_links`` is cheaper are handled by that function instead.
    """
    masks = F.array(
        *(
            F.lit(mask).cast("bigint")
            for mask in build_block_masks(fingerprints.count(), max_distance)
        )
    )
    entries = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("block", "mask")
    )
    entries = entries.selectExpr("fingerprint", "block", "fingerprint & mask AS bits")
    bucket_keys = ["block", "bits"]
    large_buckets = (
        entries.groupBy(*bucket_keys)
        .agg(F.expr(f"ceil(count(*) / {cell_size}) AS cells"))
        .filter("cells > 1")
    )
    large_buckets = materialize(large_buckets)
    sized_entries = entries.join(large_buckets, bucket_keys, "left").fillna(1, "cells")
    n_midpoints = sum(
        math.comb(FINGERPRINT_BITS, n_flips)
        for n_flips in range(math.ceil(max_distance / 2) + 1)
    )
    is_tiled = F.col("cells") <= math.ceil(n_midpoints / MIDPOINTS_PER_CELL)
    cells = materialize(
        sized_entries.filter(is_tiled)
        .groupBy(
            *bucket_keys, "cells", F.expr("pmod(xxhash64(fingerprint), cells) AS cell")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter("cells > 1 OR size(members) > 1")
    )

    left_cells = cells.filter("cell < cells - 1").selectExpr(
        *bucket_keys,
        "cell AS low",
        "explode(sequence(cell + 1, cells - 1)) AS high",
        "members",
    )
    right_cells = cells.filter("cell > 0").selectExpr(
        *bucket_keys,
        "explode(sequence(0L, cell - 1)) AS low",
        "cell AS high",
        "members AS others",
    )
    cell_pairs = left_cells.join(
        right_cells.hint("merge"), [*bucket_keys, "low", "high"]
    ).select("members", "others")
    tiles = cells.selectExpr("members", "members AS others").unionByName(cell_pairs)
    edges = tiles.mapInArrow(
        partial(_verify_tiles, max_distance), "low bigint, high bigint"
    )
    if not large_buckets.filter(~is_tiled).isEmpty():
        skewed_fingerprints = materialize(
            sized_entries.filter(~is_tiled).select("fingerprint").distinct()
        )
        edges = edges.unionByName(midpoint_links(skewed_fingerprints, max_distance))
    return edges.distinct()


def midpoint_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``low, high`` edges like ``find_spanning_edges``, at a fixed cost per fingerprint.

    Two fingerprints within ``max_distance`` share a midpoint within half that distance (rounded up) of each.
    Every fingerprint is replicated to all values in that radius, so the group size per midpoint is bounded by
    the replication factor. In each group, a hub within ``max_distance`` of the other members connects them
    as a star graph. The result may contain duplicate edges.
    """
    flip_counts = range(math.ceil(max_distance / 2) + 1)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for n_flips in flip_counts
        for bits in combinations(range(FINGERPRINT_BITS), n_flips)
    ]
    mask_literals = ", ".join(
        f"{mask}L" for mask in np.array(flip_masks, np.uint64).view(np.int64)
    )
    n_partitions = estimate_partition_count(
        fingerprints.sparkSession, fingerprints.count() * len(flip_masks)
    )
    hub_expr = f"min_by(fingerprint, (bit_count(fingerprint ^ midpoint) > {max_distance // 2}, fingerprint)) AS hub"
    return (
        fingerprints.repartition(n_partitions, "fingerprint")
        .selectExpr("fingerprint", f"explode(array({mask_literals})) AS flip")
        .selectExpr("fingerprint", "fingerprint ^ flip AS midpoint")
        .repartition(n_partitions, "midpoint")
        .groupBy("midpoint")
        .agg(F.expr(hub_expr), F.collect_list("fingerprint").alias("members"))
        .selectExpr("hub", "explode(members) AS member")
        .filter(f"bit_count(hub ^ member) BETWEEN 1 AND {max_distance}")
        .selectExpr("least(hub, member) AS low", "greatest(hub, member) AS high")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``doc, fingerprint, component`` for every row, labeling each component with one of its fingerprints."""

    def compute_fingerprints(texts: pa.Array) -> list:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    fingerprints = materialize(
        map_column(
            docs.select(doc_key(), text_bytes()),
            "text",
            compute_fingerprints,
            "fingerprint bigint",
        )
    )
    edges = find_spanning_edges(
        materialize(fingerprints.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges, REMAINDER_EDGES).toDF(
        "fingerprint", "component"
    )
    labeled = salted_lookup_join(fingerprints, components, "fingerprint", "doc", "left")
    return materialize(
        labeled.withColumn("component", F.coalesce("component", "fingerprint"))
    )


def _verify_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [np.empty((2, 0), np.int64)]
        for tile in zip(batch["members"], batch["others"]):
            left, right = (side.values.to_numpy() for side in tile)
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            rows, columns = np.nonzero((distances <= max_distance) & (distances > 0))
            if len(rows):
                nodes, roots = local_connected_components(left[rows], right[columns])
                forests.append(np.stack([roots, nodes])[:, roots != nodes])
        yield pa.record_batch(list(np.concatenate(forests, axis=1)), ["low", "high"])
