"""Exactly-once processing for streams that write their results to tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastemill.plans.staging import materialize, scratch_scope
from tastemill.sources.changing_tables import AppendLog, UpsertLog, format_version_name
from tastemill.sources.workspace import Workspace

NUM_BUCKETS = 1024


class MicroBatchConsumer(ABC):
    """Base class for consumers that write a stream's micro-batches to the tables of a workspace.

    After a restart, Spark replays the incomplete batch with the same rows and batch id. Consumers
    name their log entries after that id, which makes writes idempotent. Logs are compacted between
    batches, so each batch reads a bounded number of directories however long the stream has run.
    """

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace
        self.ledgers: list[AppendLog] = []

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_name: str) -> None:
        """Process one micro-batch and write its output. Batch names sort in processing order."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the streaming query, with a trigger such as ``processingTime="10 minutes"``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.workspace.spark):
                self.process(batch_df, format_version_name(batch_id))
            for log in self.ledgers:
                log.compact()

        return (
            stream.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", self.workspace.path("checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def ledger(
        self, name: str, schema: str, revised_by: str | None = None
    ) -> AppendLog:
        """Register a log with one entry per batch: upserted on the ``revised_by`` key if given, else append-only."""
        entries = self.workspace.child(name)
        self.ledgers.append(
            UpsertLog(entries, schema, revised_by)
            if revised_by
            else AppendLog(entries, schema)
        )
        return self.ledgers[-1]


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a filter on the min/max range of ``column`` in ``df``, so Parquet statistics can skip old entries."""
    min_value, max_value = df.selectExpr(
        f"string(min({column}))", f"string(max({column}))"
    ).first()
    return F.col(column).between(
        *(
            F.lit(bound).cast(df.schema[column].dataType)
            for bound in (min_value, max_value)
        )
    )


def deduplicate_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of ``df`` whose ``keys`` are not in ``existing_df``.

    The scan of ``existing_df`` is limited to the range of the first key in ``df``.
    """
    df = materialize(df.distinct())
    return df.join(
        existing_df.filter(build_range_filter(df, keys[0])), list(keys), "left_anti"
    ).select(*df.columns)


def sort_by_bucket(df: DataFrame, key: str, secondary_key: str) -> DataFrame:
    """Add a hash ``bucket`` of ``key`` and sort by it for writing. ``secondary_key`` spreads hot buckets over files."""
    return df.withColumn("bucket", _bucket_id(key)).orderBy("bucket", secondary_key)


def build_bucket_filter(df: DataFrame, key: str) -> Column:
    """Build a filter on the buckets of the keys in ``df``, so Parquet statistics can skip all other buckets."""
    return F.col("bucket").isin(
        [bucket for (bucket,) in df.select(_bucket_id(key)).distinct().collect()]
    )


def _bucket_id(key: str) -> Column:
    return F.pmod(F.hash(key), F.lit(NUM_BUCKETS))
