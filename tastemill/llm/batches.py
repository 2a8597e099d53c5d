"""Utilities for processing Arrow batches of large values in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20

Tool = TypeVar("Tool")


def to_values_and_offsets(
    array: pa.Array, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat, zero-copy ``dtype`` view of a binary array and the offsets of its elements in that view."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element per pair of consecutive offsets. Inverse of ``to_values_and_offsets``."""
    offsets_buffer = pa.py_buffer(
        offsets.astype(np.int64, copy=False) * values.itemsize
    )
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values)],
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert value lengths to start offsets, followed by the end offset of the last value."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated positions of all ranges and the range index of each position."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
        range_indices,
    )


def split_by_size(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Split consecutive values into ``[start, end)`` index ranges that exceed ``size`` by at most one value."""
    starts = np.unique((offsets[:-1] - offsets[0]) // size, return_index=True)[1]
    return pairwise([*starts.tolist(), len(offsets) - 1])


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each slice holds about ``size`` bytes of the binary ``column``."""
    for batch in batches:
        for start, end in split_by_size(to_values_and_offsets(batch[column])[1], size):
            yield batch.slice(start, end - start)


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    *,
    keep: bool = False,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of a binary column and append the results as the columns in ``schema``.

    The input column is dropped unless ``keep`` is set.
    """
    passthrough_fields = [field for field in df.schema if keep or field.name != column]
    new_fields = StructType.fromDDL(schema).fields
    arrow_types = [to_arrow_type(field.dataType) for field in new_fields]
    output_schema = StructType(passthrough_fields + new_fields)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, size):
            columns = [
                to_arrow_array(values, dtype)
                for values, dtype in zip(func(batch[column]), arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [batch[field.name] for field in passthrough_fields] + columns,
                output_schema.names,
            )

    return df.mapInArrow(map_batches, output_schema)


def to_arrow_array(values: Sequence | pa.Array, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Broadcast a factory of bounded size. Each Python worker calls it once and caches the result across tasks."""
    broadcast = spark.sparkContext.broadcast({"builder": cloudpickle.dumps(factory)})

    def get_resource() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = cloudpickle.loads(cache["builder"])()
        return cache["tool"]

    return get_resource
