"""Row counts and uncompressed size estimates, computed in a single stage for small tables.

Sizes are not collected as observed metrics during writes: once a Spark 4.1 session has used an ``Observation``, fitted
Spark ML models can no longer be serialized to its tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
)

from feedsift.limits import input_bytes
from feedsift.schemas import quoted

# Up to this input size, scanning in a single task is faster than scheduling a second stage.
_SINGLE_TASK_BYTES = 4 << 20


def totals(df: DataFrame, *aggregates: str) -> Row:
    """Evaluate SQL aggregates over ``df``, which should be materialized or cheap to compute from stored tables."""
    input_df = df.coalesce(1) if input_bytes(df) <= _SINGLE_TASK_BYTES else df
    return input_df.selectExpr(*aggregates).first()


def row_count(df: DataFrame) -> int:
    return totals(df, "count(*)")[0]


def fits_within_bytes(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the estimated size is at most ``max_bytes``, including 16 bytes of overhead per value."""
    row_size_expr = " + ".join(
        f"16 + coalesce({_value_size_expr(field)}, 0)" for field in df.schema
    )
    return (totals(df, f"sum({row_size_expr})")[0] or 0) <= max_bytes


def _value_size_expr(field: StructField) -> str:
    name, dtype = quoted(field.name), field.dataType
    if isinstance(dtype, (StringType, BinaryType)):
        return f"bigint(octet_length({name}))"
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        return f"8L * size({name})"
    return (
        "8L" if isinstance(dtype, AtomicType) else f"2L * octet_length(to_json({name}))"
    )
