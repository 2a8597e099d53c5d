"""Partition sizing and concurrency helpers for work whose cost Spark cannot estimate from input size."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial, reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Before a join, Spark would reshuffle a single partition into the default number of shuffle partitions.
MIN_TASKS = 2
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 1_000_000
MAX_TASK_WAVES = 64
MAX_CONCURRENT_ACTIONS = 6

Item = TypeVar("Item")
Result = TypeVar("Result")


def estimate_partition_count(spark: SparkSession, row_count: float) -> int:
    """Return the partition count for a stage that expands its input to about ``row_count`` rows."""
    cores = spark.sparkContext.defaultParallelism
    if row_count <= cores * MIN_ROWS_PER_TASK:
        return max(MIN_TASKS, math.ceil(row_count / MIN_ROWS_PER_TASK))
    waves = math.ceil(row_count / (cores * MAX_ROWS_PER_TASK))
    return min(
        waves * cores,
        MAX_TASK_WAVES
        * max(cores, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy rows into one partition per core or per input file, whichever is more."""
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, len(df.inputFiles())
    )
    return df.repartition(num_partitions, F.xxhash64(*keys))


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, items: Collection[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Apply ``action`` to all items concurrently and return the results keyed by item."""
    return dict(
        zip(items, run_concurrently(spark, *(partial(action, item) for item in items)))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


@dataclass(frozen=True)
class PackedRowAggregator:
    """Explodes, aggregates and ranks array-packed rows per ``owner`` key with a single shuffle.

    Regular keys are repartitioned before their arrays are exploded, so the aggregations and windows
    that follow need no further exchange. Hot keys, which match the ``heavy`` predicate, would overload
    one task; they skip this repartition and are shuffled by the finer-grained grouping keys instead.
    """

    owner: str
    expanded_rows: float
    heavy: str | None

    def apply(
        self, df: DataFrame, aggregate: Callable[[DataFrame, bool], DataFrame]
    ) -> DataFrame:
        """Run ``aggregate`` on regular and hot keys; its second argument is whether rows are co-located by ``owner``."""
        num_partitions = estimate_partition_count(df.sparkSession, self.expanded_rows)
        if self.heavy is None:
            return aggregate(df.repartition(num_partitions, self.owner), True)
        regular_df = df.filter(f"NOT ({self.heavy})").repartition(
            num_partitions, self.owner
        )
        return aggregate(regular_df, True).unionByName(
            aggregate(df.filter(self.heavy), False)
        )
