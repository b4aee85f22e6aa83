"""Required-column validation and DataFrame unions that handle schema drift."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, NullType, NumericType, StructType

log = logging.getLogger(__name__)


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns required for a correct result."""


def quoted(name: str) -> str:
    """Backtick-quote a column name for Spark's parser, since feed headers contain dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame | None, columns: Iterable[str], label: str) -> None:
    """Raise if ``df`` is None or is missing any of ``columns``. ``label`` names the input in the error message."""
    if df is None:
        raise MissingColumnsError(f"{label} is missing")
    existing_columns = set(df.columns)
    if missing := [
        column for column in dict.fromkeys(columns) if column not in existing_columns
    ]:
        raise MissingColumnsError(f"{label} lacks the columns {missing}")


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    fields = StructType.fromDDL(schema)
    null_exprs = (
        f"cast(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in fields
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def union_evolving(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping all rows and columns.

    Missing columns are filled with nulls. Type conflicts are logged as warnings. Numeric types are
    widened, and any other combination is cast to string so that no value fails to convert.
    """
    types_by_column: dict[str, dict[str, DataType]] = {}
    for field in (field for df in dfs for field in df.schema):
        if not isinstance(field.dataType, NullType):
            types_by_column.setdefault(field.name, {})[
                field.dataType.simpleString()
            ] = field.dataType

    columns_to_cast = set()
    for name, column_types in types_by_column.items():
        if len(column_types) > 1:
            log.warning(
                "Column %s has conflicting types: %s", name, ", ".join(column_types)
            )
            if not all(
                isinstance(data_type, NumericType)
                for data_type in column_types.values()
            ):
                columns_to_cast.add(name)

    aligned_dfs = [
        df.withColumns(
            {
                c: df[quoted(c)].cast("string")
                for c in columns_to_cast.intersection(df.columns)
            }
        )
        for df in dfs
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        aligned_dfs,
    )


def union_relaxed(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames that must have the same columns, in any order, widening types as in ``union_evolving``."""
    columns = [column for df in dfs for column in df.columns]
    for position, df in enumerate(dfs, 1):
        require_columns(df, columns, f"table {position} of the union")
    return union_evolving(*dfs)
