"""Deduplication within a batch, keeping the last row for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsift.operators.joins import split_by_keys
from feedsift.operators.packing import with_row_values
from feedsift.storage.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str | Column],
    order_cols: Sequence[str | Column],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit within each map task before the shuffle, so even a very large group sends at most
    ``n`` rows per map task to its reducer.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def keep_last(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, with all columns. Like ``top_n_per_group``, this is safe for hot keys."""
    row_number = F.row_number().over(
        Window.partitionBy(*key_cols).orderBy(*map(F.desc, order_cols))
    )
    return (
        df.withColumn("_from_end", row_number).filter("_from_end = 1").drop("_from_end")
    )


def flag_duplicates(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``is_last`` (the row that ``keep_last`` keeps) and ``is_repeated`` (its key has multiple rows).

    Each key's count is joined only to its last row, since any other row is a duplicate by definition. The join
    key is therefore unique, which avoids skew from hot keys. ``key_cols`` and ``order_cols`` must be non-null,
    and ``order_cols`` must be unique within a key.
    """
    if len(order_cols) == 1:
        counts = df.groupBy(*key_cols).agg(
            F.max(order_cols[0]).alias(order_cols[0]), F.count("*").alias("_copies")
        )
    else:
        counts = df.groupBy(*key_cols).agg(
            F.max(F.struct(*order_cols)).alias("_last"), F.count("*").alias("_copies")
        )
        counts = counts.select(*key_cols, "_last.*", "_copies")
    flags = {
        "is_last": F.expr("_copies IS NOT NULL"),
        "is_repeated": F.expr("NOT _copies <=> 1"),
    }
    return (
        df.join(counts.hint("merge"), [*key_cols, *order_cols], "left")
        .withColumns(flags)
        .drop("_copies")
    )


def flag_sparse_duplicates(
    df: DataFrame,
    batch_cols: Sequence[str],
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Apply ``flag_duplicates`` per batch to wide, stored rows. Most have a unique key and are not shuffled.

    Key hashes are counted to find candidate duplicates, which are then checked against the actual keys.
    ``order_cols`` must be unique within a batch.
    """
    key_cols = [*batch_cols, *key_cols]
    hashed = df.withColumn("_key_hash", F.xxhash64(*key_cols))
    duplicate_hashes = materialize(
        hashed.groupBy("_key_hash").count().filter("count > 1").drop("count")
    )
    candidates, unique_df = (
        part.drop("_key_hash")
        for part in split_by_keys(hashed, duplicate_hashes, ["_key_hash"])
    )
    unique_df = unique_df.withColumns(
        {"is_last": F.lit(True), "is_repeated": F.lit(False)}
    )
    flags = flag_duplicates(
        candidates.select(*key_cols, *order_cols), key_cols, order_cols
    ).select(*batch_cols, *order_cols, "is_last", "is_repeated")
    return unique_df.unionByName(
        with_row_values(candidates, flags, batch_cols, order_cols)
    )


def find_duplicate_rows(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return all rows with a duplicated key, including the last row for each key."""
    return (
        flag_duplicates(df, key_cols, order_cols)
        .filter("is_repeated")
        .drop("is_last", "is_repeated")
    )
