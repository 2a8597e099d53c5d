"""Helpers for fixed-length vectors, represented as array columns in Spark and as NumPy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def is_valid_vector(column: str, size: int) -> str:
    """Check that the array has exactly ``size`` finite floats. Nulls, NaNs and infinities propagate to the sum."""
    total = " + ".join(f"double(get({column}, {dim}))" for dim in range(size))
    return f"coalesce(size({column}) = {size} AND abs({total}) < double('inf'), false)"


def is_zero_vector(column: str) -> str:
    return f"(array_min({column}) = 0 AND array_max({column}) = 0)"


def dot(left: str, right: str, size: int) -> str:
    """Return SQL for the dot product, unrolled so that it stays within whole-stage codegen."""
    return (
        "("
        + " + ".join(f"get({left}, {dim}) * get({right}, {dim})" for dim in range(size))
        + " + 0D)"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Convert an Arrow column of vectors to a NumPy matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(-1, size)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
