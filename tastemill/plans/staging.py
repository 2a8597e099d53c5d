"""Materialize intermediate tables in the cluster's shared directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tastemill.plans.parallel import Item, Result, run_concurrently
from tastemill.sources.files import resolve_hadoop_path

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tastemill-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for temporary data that lasts until the application or current ``scratch_scope`` ends."""
    return f"{_scope.get() or _create_scratch_dir(spark.sparkContext, get_shared_dir(spark))}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store a block's scratch data in a new directory that is deleted on exit, so streaming jobs do not accumulate it."""
    scratch_dir = new_scratch_path(spark)
    filesystem, path = resolve_hadoop_path(spark.sparkContext, scratch_dir)
    filesystem.mkdirs(path)
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        filesystem.delete(path, True)


def map_sequentially(
    spark: SparkSession, items: Collection[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Like ``map_concurrently``, but sequential, so that only one item's intermediate data is on disk at a time.

    A result must not depend on scratch tables created by its action, because they are deleted after each item.
    """
    results = {}
    for item in items:
        with scratch_scope(spark):
            results[item] = action(item)
        release_shuffles(spark)
    return results


def release_shuffles(spark: SparkSession) -> None:
    """Free the shuffle files of finished writes, which Spark keeps until their plans are garbage collected."""
    spark.sparkContext._jvm.System.gc()


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to Parquet and read it back to truncate its lineage and give Spark accurate size statistics."""
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )


@cache
def _create_scratch_dir(context: SparkContext, parent: str) -> str:
    """Create this application's scratch directory, which is deleted when the application exits."""
    scratch_dir = f"{parent}/tastemill-scratch-{uuid.uuid4().hex}"
    filesystem, path = resolve_hadoop_path(context, scratch_dir)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return scratch_dir
