"""Skew-resistant equi-joins that split hot keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.plans.parallel import estimate_partition_count
from tastemill.plans.staging import materialize

TILE_SIDE_ROWS = 512
FIRST_PAGE_BITS = 5
NUM_SALTS = 1024
BROADCAST_BYTES = 32 << 20
# A Bloom filter of this many 64-bit words has a 1% false positive rate at five million keys.
BLOOM_FILTER_WORDS = 1 << 20
BLOOM_BITS_PER_KEY = 4


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Many-to-one join to an aggregated table that has not been materialized.

    Adaptive query execution splits a skewed join only if both sides read directly from their own
    shuffle, which an aggregate on the join key does not. Rebalancing restores that plan shape and gives
    Spark runtime size statistics for choosing a broadcast. Materialized tables can be joined directly.
    """
    return facts.join(dimension.hint("rebalance"), on, how)


def salted_lookup_join(
    facts: DataFrame, dimension: DataFrame, on: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Many-to-one join that salts hot keys explicitly, regardless of the session configuration.

    Facts are salted by a hash of ``spread_by``. A dimension row is replicated only to the salts that occur
    for its key, so a rare key needs one copy and a hot key up to ``NUM_SALTS``. ``facts`` is read twice.
    """
    salted_facts = facts.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS))
    )
    replicated_dimension = lookup_join(
        salted_facts.select(on, "salt").distinct(), dimension, on
    )
    return salted_facts.join(replicated_dimension, [on, "salt"], how).drop("salt")


def sized_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str,
    spread_by: str,
    how: str = "inner",
    *,
    measured_bytes: float,
) -> DataFrame:
    """Join to a materialized table of known size, using a broadcast join if it is small and a salted join otherwise.

    Before a salted inner join, a Bloom filter drops most unmatched facts so that they are not shuffled.
    """
    if measured_bytes <= BROADCAST_BYTES:
        return facts.join(F.broadcast(dimension), on, how)
    if how == "inner":
        facts = apply_bloom_filter(facts, dimension, on)
    return salted_lookup_join(materialize(facts), dimension, on, spread_by, how)


def grouped_lookup_join(
    facts: DataFrame, group_col: str, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Inner-join materialized ``facts`` to two or more dimensions, each on its own key, shuffling the facts once.

    Facts are shuffled without the dimension columns, which are sent once to each ``group_col`` group that needs
    them. Each group must fit in one task. Within a group, output rows are clustered by the last join key.
    """
    combined = facts
    for key, dimension in dimensions.items():
        entries = dimension.select(
            key, F.struct(*dimension.drop(key).columns).alias(f"{key}_entry")
        )
        combined = combined.unionByName(
            facts.select(group_col, key).distinct().join(entries, key),
            allowMissingColumns=True,
        )
    combined = combined.repartition(
        estimate_partition_count(facts.sparkSession, len(dimensions) * facts.count()),
        group_col,
    )
    for key in dimensions:
        combined = combined.withColumn(
            f"{key}_entry",
            F.expr(f"first({key}_entry, true) OVER (PARTITION BY {group_col}, {key})"),
        )
    matched = combined.filter(
        " AND ".join(f"{key}_entry IS NOT NULL" for key in dimensions)
    )
    return matched.select(*facts.columns, *(f"{key}_entry.*" for key in dimensions))


def apply_bloom_filter(
    facts: DataFrame, keys: DataFrame, on: str, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return the facts whose ``on`` value occurs in ``keys``, plus some false positives, without shuffling them.

    Each key sets a few bits in one word of a Bloom filter. The filter is a table of at most ``words`` rows
    regardless of the key count, so it is safe to broadcast. More keys only raise the false positive rate.
    """
    hash_expr = f"xxhash64({on})"
    word_expr = f"pmod(shiftright({hash_expr}, {6 * BLOOM_BITS_PER_KEY}), {words})"
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
        for i in range(BLOOM_BITS_PER_KEY)
    )
    bloom_filter = keys.groupBy(F.expr(f"{word_expr} AS filter_word")).agg(
        F.expr(f"bit_or({mask_expr}) AS filter_bits")
    )
    return facts.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_expr} = filter_word AND ({mask_expr}) & ~filter_bits = 0"),
        "left_semi",
    )


@dataclass(frozen=True)
class JoinTiles:
    """Two salted join inputs in which each pair of rows with equal join keys shares exactly one tile."""

    left: DataFrame
    right: DataFrame
    keys: list[str]
    partitions: int

    def spread(self, side: DataFrame) -> DataFrame:
        """Repartition one side by tile, with a partition count based on the number of matches."""
        return side.repartition(self.partitions, *self.keys)

    def apply(
        self, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Call ``func`` with the left and right rows of each tile; either table may be empty."""
        left, right = (
            self.spread(side).groupBy(*self.keys) for side in (self.left, self.right)
        )
        return left.cogroup(right).applyInArrow(
            lambda left_table, right_table: func(left_table, right_table), schema
        )


def build_tiles(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    *,
    left_rows: int = TILE_SIDE_ROWS,
    right_rows: int = TILE_SIDE_ROWS,
    match_cost: float = 1.0,
) -> JoinTiles:
    """Salt both sides of a many-to-many join in proportion to each key's row counts.

    A key's left rows are hashed into ``lane`` buckets of about ``left_rows`` and its right rows into ``part``
    buckets of about ``right_rows``; each pair of buckets forms a tile. ``match_cost`` is the cost per match,
    relative to producing one row. Both inputs are read twice, so they should be materialized.
    """
    tagged_keys = left.selectExpr(*on, "true AS is_left").unionByName(
        right.selectExpr(*on, "false AS is_left")
    )
    key_counts = materialize(
        tagged_keys.groupBy(*on)
        .agg(
            F.expr("count_if(is_left) AS lefts"),
            F.expr("count_if(NOT is_left) AS rights"),
        )
        .filter("lefts > 0 AND rights > 0")
    )
    match_count = key_counts.selectExpr("sum(double(lefts) * rights)").first()[0] or 0
    num_partitions = estimate_partition_count(
        left.sparkSession, match_count * match_cost
    )
    salt_counts = key_counts.selectExpr(
        *on,
        f"ceil(lefts / {left_rows}) AS lanes",
        f"ceil(rights / {right_rows}) AS parts",
    )

    def salt_and_replicate(
        side: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        salt_expr = (
            f"pmod(xxhash64({', '.join(side.columns)}), {salt_col}s) AS {salt_col}"
        )
        replica_expr = f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}"
        return side.join(salt_counts, list(on)).selectExpr(
            *side.columns, salt_expr, replica_expr
        )

    return JoinTiles(
        salt_and_replicate(left, "lane", "part"),
        salt_and_replicate(right, "part", "lane"),
        [*on, "lane", "part"],
        num_partitions,
    )


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner many-to-many join that balances its output, not just its input, across tasks."""
    tiles = build_tiles(left, right, on)
    return (
        tiles.spread(tiles.left)
        .join(tiles.spread(tiles.right).hint("merge"), tiles.keys)
        .drop("lane", "part")
    )


def join_top_ranked(
    requests: DataFrame, ranking: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join each request to the matching ``ranking`` rows whose ``rank`` is at most the request's ``depth``.

    Ranks are bucketed into pages of doubling size and each request is equi-joined to the pages it needs,
    so the cost scales with the output size rather than the length of the ranking.
    """

    def page_expr(rank_col: str) -> str:
        return f"greatest(length(bin({rank_col} - 1)) - {FIRST_PAGE_BITS}, 0)"

    requested_pages = requests.filter("depth > 0").selectExpr(
        "*", f"explode(sequence(0, {page_expr('depth')})) AS page"
    )
    paged_ranking = ranking.selectExpr("*", f"{page_expr('rank')} AS page")
    return (
        tiled_join(requested_pages, paged_ranking, [*on, "page"])
        .filter("rank <= depth")
        .drop("page", "depth")
    )
