"""Ranking helpers that never sort a large group or a whole table in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemill.plans.joins import lookup_join
from tastemill.plans.staging import materialize

# monotonically_increasing_id stores the row's position in the lower 33 bits and the partition id in the upper bits.
POSITION_BITS = 33

SortOrder = Sequence[Column | str]


def get_window_group_limit(spark: SparkSession) -> int:
    """Return the largest ``k`` for which Spark limits each group to ``k`` rows per task before the shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def top_k(df: DataFrame, keys: Sequence[str], order: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based int ``rank``.

    For ``k`` up to ``get_window_group_limit``, a window is safe for groups of any size. Above it, rows are
    numbered across tasks.
    """
    if k <= get_window_group_limit(df.sparkSession):
        ranked = df.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        return ranked.filter(f"rank <= {k}")
    numbered = with_group_row_number(df, keys, order, "place").filter(f"place < {k}")
    return numbered.withColumn("rank", F.expr("int(place + 1)")).drop("place")


def with_sort_key(df: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Add a unique, non-consecutive bigint that increases with ``order``. Materialize the result before using it."""
    return df.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())


def with_row_number(
    df: DataFrame, order: SortOrder, output_col: str, start: int = 0
) -> DataFrame:
    """Add a consecutive bigint row number that follows ``order`` and begins at ``start``.

    Rows are range-partitioned and numbered within each partition; only the partition sizes are
    collected, to convert local positions into global row numbers.
    """
    sorted_df = materialize(with_sort_key(df, order, output_col))
    partition_expr = f"int(shiftright({output_col}, {POSITION_BITS}))"
    partition_sizes = dict(sorted_df.groupBy(F.expr(partition_expr)).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
    )
    return sorted_df.withColumn(
        output_col, F.expr(f"{offset_expr} + ({output_col} & {2**POSITION_BITS - 1})")
    )


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Like ``with_row_number``, but restart the numbering in each group. Groups may span many tasks."""
    numbered = with_row_number(df, [*keys, *order], output_col)
    group_starts = numbered.groupBy(*keys).agg(F.min(output_col).alias("group_start"))
    group_row_number = F.expr(f"{output_col} - group_start + {start}")
    return (
        lookup_join(numbered, group_starts, list(keys))
        .withColumn(output_col, group_row_number)
        .select(*numbered.columns)
    )


def hash_sample(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest hash of the unique ``key``, or all rows if there are fewer.

    Rows with high hashes are filtered out before the shuffle, so only about twice ``sample_size`` are merged.
    """
    normalized_hash = f"shiftrightunsigned(xxhash64({key}), 11) / {2**53}D"
    return (
        df.filter(f"{normalized_hash} * {df.count()} < {2 * sample_size + 64}")
        .orderBy(F.expr(normalized_hash))
        .limit(sample_size)
    )
