"""Column expressions and row-level helpers shared by the corpus operators. Everything here runs in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from feedsift.schemas import quoted

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(quoted(column)).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a column, replacing any column of the same name.

    The struct is evaluated once per row, regardless of downstream filters.
    """
    fields = F.inline(F.array(struct))
    added_columns = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in added_columns),
        fields,
    )


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct so that their names cannot collide with an operator's internal columns."""
    return F.struct(*map(quoted, df.columns))


def row_digest(df: DataFrame) -> Column:
    """Return a 128-bit hash of all columns that identifies a row by its content, independent of partitioning."""
    values = [F.col(quoted(name)).cast("string") for name in df.columns]
    # Casting a nested value to a string makes element boundaries ambiguous, so hash its JSON as well.
    nested_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]
    inputs = [
        *values,
        *(value.isNull() for value in values),
        *(F.to_json(quoted(name)) for name in nested_columns),
    ]
    return F.struct(
        F.xxhash64(*inputs).alias("high"), F.xxhash64(F.lit(1), *inputs).alias("low")
    )


def deduplicate_by_key(df: DataFrame, key: Column) -> DataFrame:
    """Deterministically keep one row per key, returned as ``key`` and ``row`` (see ``row_as_struct``).

    Spark also applies the window group limit before the shuffle, so a hot key does not cause skew.
    """
    keyed_df = df.select(
        key.alias("key"), row_digest(df).alias("digest"), row_as_struct(df).alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("digest"))
    return (
        keyed_df.withColumn("place", row_number)
        .filter("place = 1")
        .select("key", "row")
    )
