"""Repartitioning for stages that are more expensive than their input size suggests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.limits import ROWS_PER_TASK, input_bytes, estimate_num_partitions
from feedsift.schemas import quoted
from feedsift.storage.partitions import cluster_by
from feedsift.storage.sizes import totals

_SPLIT_BYTES = 64 << 20
_SLICES_PER_TASK = 4


def repartition_fixed(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition by the given columns, using an explicit partition count so that Spark will not coalesce."""
    return df.repartition(estimate_num_partitions(df), *partition_cols)


def repartition_small_scan(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Apply ``repartition_fixed`` to a scan, unless it is already large enough to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if input_bytes(df) >= num_cores * _SPLIT_BYTES
        else repartition_fixed(df, *partition_cols)
    )


def cluster_evenly(
    df: DataFrame,
    group_cols: Sequence[str],
    spread_by: Sequence[str],
    group_sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply ``cluster_by``, salting oversized groups into slices to avoid skew.

    Spark splits a group by compressed size, which underestimates groups with many duplicate rows.

    Args:
        spread_by: columns that distinguish rows within a group, hashed to compute the salt.
        group_sizes: each group's ``count``, if already computed.
    """
    group_sizes = (
        df.groupBy(*group_cols).count() if group_sizes is None else group_sizes
    )
    total_rows, max_group_size = totals(
        group_sizes, "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    )
    slice_size = max(
        total_rows // (_SLICES_PER_TASK * estimate_num_partitions(df)),
        ROWS_PER_TASK.of(df.sparkSession),
    )
    if max_group_size <= slice_size:
        return cluster_by(df, group_cols)
    hot_groups = group_sizes.filter(F.col("count") > slice_size).select(
        *group_cols, F.ceil(F.col("count") / slice_size).alias("_slices")
    )
    salt = F.pmod(F.xxhash64(*map(quoted, spread_by)), "_slices")
    # At most a few groups per task can exceed the slice size, which bounds this broadcast.
    salted = df.join(F.broadcast(hot_groups), list(group_cols), "left").withColumn(
        "_slice", salt
    )
    return cluster_by(salted, [*group_cols, "_slice"]).select(*map(quoted, df.columns))
