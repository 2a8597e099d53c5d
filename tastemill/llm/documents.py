"""Column expressions for document tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def doc_key() -> Column:
    """Return a null-safe join key that distinguishes different texts with the same id."""
    return F.struct(doc_id(), F.xxhash64("text").alias("text_hash")).alias("doc")


def row_struct() -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's internal columns."""
    return F.struct("*").alias("row")


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
