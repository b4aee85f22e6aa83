"""Helpers for vectorized Arrow UDFs and for converting between Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: DataType
) -> Callable[..., Column]:
    """Create a vectorized Arrow UDF that Spark evaluates only once per row.

    The function is deterministic but marked nondeterministic to block predicate pushdown. Otherwise every filter
    on its result, including filters that Spark infers, would evaluate it again.
    """
    return F.arrow_udf(func, return_type).asNondeterministic()


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated code points and each string's offset and length. Nulls are treated as ''."""
    strings = strings.fill_null("")
    lengths = pc.utf8_length(strings).to_numpy().astype(np.int64)
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings),
        pa.scalar("", strings.type),
    )
    code_points = np.frombuffer(joined[0].as_py().encode("utf-32-le"), dtype="<i4")
    return code_points, np.cumsum(lengths) - lengths, lengths


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )
