"""Writing and reading folders that are partitioned by column values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_by(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Arrange rows so that a partitioned write gives a small partition one file and shares out a large one."""
    return rows.hint("rebalance", *columns)


def restore_empty_strings(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Undo the way folder names turn '' into null, for partition columns that are never null."""
    text_columns = [
        name for name, kind in rows.dtypes if name in partition_by and kind == "string"
    ]
    return rows.withColumns(
        {name: F.coalesce(name, F.lit("")) for name in text_columns}
    )
