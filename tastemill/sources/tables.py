"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LISTEN_SCHEMA = "msno string, song_id string, source_type string, target int, played_at timestamp_ntz, loaded_on date"
LINE_SCHEMA = "file_id bigint, line_no bigint, line string"
REQUEST_SCHEMA = "request_id bigint, msno string, model string, n int, k int, requested_at timestamp_ntz"

SCHEMAS = {
    "listens": LISTEN_SCHEMA,
    "new_listens": LISTEN_SCHEMA,
    "song_catalog": "song_id string, name string",
    "listen_lines": LINE_SCHEMA,
    "catalog_lines": LINE_SCHEMA,
    "staged_cells": "user_index string, song_index string, obs string",
    "model_users": "user_index bigint, msno string, features array<float>",
    "model_songs": "song_index bigint, song_id string, features array<float>",
    "model_settings": "factors int, regularization double, iterations int, seed bigint",
    "rec_requests": REQUEST_SCHEMA,
    "eval_panel": "draw bigint, msno string",
}


def table_file_name(table: str) -> str:
    return f"{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if the table is not in ``SCHEMAS``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{table_file_name(name)}")


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that reading it needs no Python worker."""
    fields = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(fields.names, row)) for row in rows], to_arrow_schema(fields)
    )
    return spark.createDataFrame(arrow_table, fields)


def content_digest(table: DataFrame) -> str:
    """Return a checksum of the table's rows that is independent of row order and file layout."""
    row_hashes = table.select(
        F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)").alias("hash")
    )
    row_count, hash_sum = row_hashes.selectExpr("count(*)", "nvl(sum(hash), 0)").first()
    return f"{row_count}-{int(hash_sum) % 2**64:016x}"
