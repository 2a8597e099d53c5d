"""Replay a stored table as a stream, for backfills and dry runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastemill.plans.parallel import estimate_partition_count
from tastemill.sources.changing_tables import format_version_name
from tastemill.sources.tables import read_table
from tastemill.sources.workspace import Workspace

REPLAY_BATCHES = 3
ARRIVAL_COLUMNS = {
    "listens": "loaded_on",
    "new_listens": "loaded_on",
    "rec_requests": "requested_at",
}


def replay_table(
    workspace: Workspace,
    data_dir: str,
    table_name: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay an input table as a file stream, using a landing directory in ``workspace``."""
    df = read_table(workspace.spark, data_dir, table_name)
    return replay_as_stream(
        df,
        ARRIVAL_COLUMNS[table_name],
        workspace.child(f"inbox/{table_name}"),
        num_batches,
    )


def replay_as_stream(
    df: DataFrame,
    arrival_col: str,
    landing: Workspace,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream ``df`` in equal time intervals of ``arrival_col``, one per micro-batch; null timestamps come first.

    Each interval is written as files to ``landing``. Completed batches are not rewritten, so a
    restarted stream reads the same files.
    """
    epoch_expr = f"unix_seconds(timestamp({arrival_col}))"
    stats_df = df.selectExpr(
        "count(*)", f"coalesce(min({epoch_expr}), 0)", f"coalesce(max({epoch_expr}), 0)"
    )
    row_count, min_epoch, max_epoch = stats_df.first()
    batch_expr = f"coalesce(({epoch_expr} - ({min_epoch})) * {num_batches} DIV {max_epoch - min_epoch + 1}, 0)"
    num_files = estimate_partition_count(landing.spark, row_count / num_batches)
    for batch_id in range(num_batches):
        landing.store_once(
            format_version_name(batch_id),
            df.filter(f"{batch_expr} = {batch_id}").repartition(num_files),
        )
    return (
        landing.spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", num_files)
        .parquet(landing.path("*"))
    )
