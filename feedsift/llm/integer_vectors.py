"""Quantize embeddings to integers so that sums and ties are deterministic regardless of partitioning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.schemas import quoted


def is_finite_vector(column: str) -> Column:
    """Check that the vector is non-null and has no null, NaN or infinite components."""
    return F.forall(quoted(column), lambda component: F.abs(component) < float("inf"))


def get_max_dimension(df: DataFrame, column: str) -> int:
    return df.agg(F.max(F.size(quoted(column)))).first()[0] or 0


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dim: int, dtype: type
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``dim`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if lengths.max(initial=0) > dim:
        raise ValueError(
            f"a vector has {lengths.max()} components, and {dim} are expected at most"
        )
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix


def quantize_vectors(
    vectors: pa.Array | pa.ChunkedArray, dim: int, scale: int
) -> np.ndarray:
    """Pad the vectors with ``to_padded_matrix`` and quantize each component x to floor(``scale`` * x).

    Raises ``ValueError`` if a distance computation could overflow 64 bits.
    """
    quantized = np.floor(to_padded_matrix(vectors, dim, np.float64) * scale)
    if np.abs(quantized).max(initial=0) * dim**0.5 >= 2**30:
        raise ValueError(
            f"components of up to {np.abs(quantized).max() / scale:g} need a smaller scale than {scale}"
        )
    return quantized.astype(np.int64)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
