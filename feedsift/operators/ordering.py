"""Distributed row numbering for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsift.limits import estimate_num_partitions
from feedsift.operators.joins import lookup_join
from feedsift.storage.scratch import materialize


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``, without shuffling a whole group to one task.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the group's row count in
    earlier partitions. ``group_cols`` must be non-null, and ``order_cols`` must be unique within a group.
    """
    partitioned = materialize(
        df.repartitionByRange(estimate_num_partitions(df), *group_cols, *order_cols)
        .sortWithinPartitions(*group_cols, *order_cols)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(F.count("*").alias("_size"), F.max(output_col).alias("_last"))
        .select(
            *group_cols, "_range", (cumulative_count - F.col("_last")).alias("_shift")
        )
    )
    joined = lookup_join(
        partitioned, materialize(offsets), [*group_cols, "_range"], "inner", order_cols
    )
    return joined.withColumn(output_col, F.expr(f"{output_col} + _shift")).drop(
        "_range", "_shift"
    )


def with_part_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    rows_per_part: int,
    output_col: str,
) -> DataFrame:
    """Split each group, in order, into parts of ``rows_per_part`` rows, numbered from 1.

    Every group usually fits in one part, so a count checks for that first to avoid the far more expensive sort.
    """
    if df.groupBy(*group_cols).count().filter(F.col("count") > rows_per_part).isEmpty():
        return df.withColumn(output_col, F.lit(1))
    numbered = with_row_number(df, group_cols, order_cols, output_col)
    return numbered.withColumn(
        output_col, F.expr(f"cast(({output_col} - 1) div {rows_per_part} + 1 AS int)")
    )
