"""Helpers for dense vectors, represented as array columns in Spark and numpy matrices inside tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_repeat,
    lit,
    size,
    sqrt,
    zip_with,
)

from reelrank.functions.numbers import COMPARISON_SCALE, is_finite


def is_vector(features: Column | str, dim: Column | int) -> Column:
    """Return true where the array consists of exactly ``dim`` finite numbers."""
    # array_contains(NaN) is false only if the array contains neither NaN nor null.
    is_complete = ~array_contains(features, lit(float("nan")).cast("float"))
    is_bounded = is_finite(array_min(features)) & is_finite(array_max(features))
    return (size(features) == dim) & is_complete & is_bounded


def is_nonzero(features: Column | str) -> Column:
    """Return true where the vector has at least one non-zero element."""
    return (array_min(features) != 0) | (array_max(features) != 0)


def norm(features: Column | str) -> Column:
    """Compute the L2 norm of a vector in double precision."""
    return sqrt(
        aggregate(features, lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def unit_vector(features: Column | str) -> Column:
    """Normalize a non-zero vector to unit length."""
    return zip_with(
        features,
        array_repeat(norm(features), size(features)),
        lambda x, l2_norm: x / l2_norm,
    )


def dot_products(
    left: pa.Array,
    right: pa.Array,
    lengths: Sequence[int] = (),
    dtype: type = np.float64,
) -> pa.Array:
    """Return a list of dot products per row, computed in ``dtype``, or null if either side is null.

    Each row holds either one vector or several concatenated vectors of the given ``lengths``.
    """
    valid = np.asarray(left.is_valid()) & np.asarray(right.is_valid())
    if not valid.any():
        return pa.nulls(len(valid), pa.list_(pa.float64()))
    a, b = (
        to_matrix(side if valid.all() else side.filter(valid), dtype)
        for side in (left, right)
    )
    products = np.add.reduceat(a * b, np.cumsum([0, *lengths[:-1]]), axis=1).astype(
        np.float64
    )
    return to_lists(products).take(pa.array(np.cumsum(valid) - 1, mask=~valid))


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists, or the output of ``to_bytes``, to a matrix."""
    if pa.types.is_nested(vectors.type):
        return (
            pc.list_flatten(vectors)
            .to_numpy()
            .reshape(len(vectors), -1)
            .astype(dtype, copy=False)
        )
    return from_bytes(vectors, dtype).reshape(len(vectors), -1)


def to_bytes(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each matrix row to raw bytes, which avoids per-element processing in Spark."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def from_bytes(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> np.ndarray:
    """Deserialize a binary Arrow column into a flat numpy array."""
    combined = pa.concat_arrays(
        column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    )
    return np.frombuffer(combined.buffers()[2][: combined.total_values_length], dtype)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Normalize each row to unit length. Rows must be non-zero."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return split_into_lists(
        pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1])
    )


def split_into_lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat Arrow array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores for comparison, matching ``nine_decimals`` exactly."""
    rounded = (
        np.trunc(scores * COMPARISON_SCALE + np.sign(scores) / 2) / COMPARISON_SCALE
    )
    return np.where(np.abs(scores) < COMPARISON_SCALE, rounded, scores)
