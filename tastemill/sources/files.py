"""Path utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession

# Spark writes this marker after all of a table's files are committed.
SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(sc: SparkContext, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = resolve_hadoop_path(spark.sparkContext, path)
    return filesystem.exists(hadoop_path)


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """Return whether a write to ``path`` completed successfully."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def write_success_marker(spark: SparkSession, path: str) -> None:
    filesystem, marker_path = resolve_hadoop_path(
        spark.sparkContext, f"{path}/{SUCCESS_MARKER}"
    )
    filesystem.create(marker_path).close()


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names in a directory, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve_hadoop_path(spark.sparkContext, path)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
