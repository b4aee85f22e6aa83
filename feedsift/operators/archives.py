"""Incremental loading, compaction and profiling of the raw and deduplicated archives."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsift.layout import BATCH_KEYS, DATE, RUN, SYSTEM
from feedsift.operators.joins import prefilter_by_keys
from feedsift.schemas import quoted, require_columns, union_evolving
from feedsift.storage.filesystem import literal_path

MAX_NAMED_BATCHES = 2_000


def prune_to_batches(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter a stored table to the batches in ``incoming`` using partition pruning.

    A backfill with too many batches to inline in the query plan scans the whole table, but still filters out
    nearly all other batches before the shuffle.
    """
    batches = incoming.select(*BATCH_KEYS).distinct()
    batch_rows = batches.take(MAX_NAMED_BATCHES + 1)
    if len(batch_rows) > MAX_NAMED_BATCHES:
        return prefilter_by_keys(stored, batches, BATCH_KEYS)
    systems, dates = (
        [*{batch[column] for batch in batch_rows}] for column in BATCH_KEYS
    )
    batch_filter = F.concat_ws("/", *BATCH_KEYS).isin(
        [f"{system}/{date}" for system, date in batch_rows]
    )
    return stored.filter(
        F.col(SYSTEM).isin(systems) & F.col(DATE).isin(dates) & batch_filter
    )


def find_unarchived_rows(archive: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the distinct incoming rows that are not yet in the archive, with the columns of both inputs.

    Entire rows are compared with null-safe equality after the two schemas are merged.
    """
    combined = union_evolving(
        incoming.withColumn("_archived", F.lit(False)),
        prune_to_batches(archive, incoming).withColumn("_archived", F.lit(True)),
    )
    return (
        combined.groupBy(
            *(quoted(column) for column in combined.columns if column != "_archived")
        )
        .agg(F.bool_or("_archived").alias("_archived"))
        .filter("NOT _archived")
        .drop("_archived")
    )


def compact_sorted(
    archive: DataFrame,
    target_path: str,
    sort_by: Sequence[str] = (DATE, RUN),
    ranges: int | None = None,
) -> DataFrame:
    """Write a compacted copy of an archive, with each system's rows sorted across files in file name order.

    Each file covers a narrow range of the sort columns, so readers can skip files using Parquet statistics.
    ``archive`` must be a plain scan so that row IDs are deterministic across task retries. The IDs let the rows
    of one very large run, even duplicates, be split across range partitions. If the partition count ``ranges``
    is omitted, Spark sizes the partitions itself.

    Returns:
        The compacted copy, read back from ``target_path``.
    """
    require_columns(archive, sort_by, "the archive")
    (
        archive.withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(*([ranges] if ranges else []), SYSTEM, *sort_by, "_row")
        .drop("_row")
        .sortWithinPartitions(SYSTEM, *sort_by)
        .write.partitionBy(SYSTEM)
        .parquet(target_path, compression="snappy")
    )
    return archive.sparkSession.read.schema(archive.schema).parquet(
        literal_path(target_path)
    )


def get_stored_positions(
    file_scan: DataFrame, group_cols: Sequence[str] = (DATE, RUN)
) -> DataFrame:
    """Return each group's first and last row position (1-based) within its system, with files in name order."""
    file_ranges = file_scan.groupBy(
        SYSTEM, F.col("_metadata.file_name").alias("file"), *group_cols
    ).agg(
        F.count("*").alias("rows"),
        F.min("_metadata.row_index").alias("first_index"),
        F.max("_metadata.row_index").alias("last_index"),
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy(SYSTEM).orderBy("file"))
    file_rows = F.sum("rows").over(Window.partitionBy(SYSTEM, "file"))
    return (
        file_ranges.withColumn("file_start", cumulative_rows - file_rows + 1)
        .groupBy(SYSTEM, *group_cols)
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("min(file_start + first_index) AS first_position"),
            F.expr("max(file_start + last_index) AS last_position"),
        )
    )


def profile_archives(
    systems: DataFrame, archives: Mapping[str, DataFrame]
) -> DataFrame:
    """Report presence, row count, columns, date range and storage size per system and archive.

    Each archive must be a file scan. The size of a file shared by several systems is prorated by row count.
    """

    def profile_archive(name: str, archive: DataFrame) -> DataFrame:
        file_counts = archive.groupBy(
            SYSTEM, DATE, "_metadata.file_path", "_metadata.file_size"
        ).count()
        row_fraction = F.col("count") / F.sum("count").over(
            Window.partitionBy("file_path")
        )
        stats = (
            file_counts.withColumn("bytes", row_fraction * F.col("file_size"))
            .groupBy(SYSTEM)
            .agg(
                F.sum("count").alias("row_count"),
                F.lit(len(archive.columns)).alias("column_count"),
                F.lit(archive.columns).alias("column_names"),
                F.min(DATE).alias("min_date"),
                F.max(DATE).alias("max_date"),
                F.ceil(F.sum("bytes")).alias("size_bytes"),
            )
        )
        is_present = F.isnotnull("row_count").alias("is_present")
        return (
            systems.select(SYSTEM)
            .join(stats, SYSTEM, "left")
            .select(
                SYSTEM,
                F.lit(name).alias("archive_name"),
                is_present,
                *stats.columns[1:],
            )
        )

    return reduce(
        DataFrame.union,
        (profile_archive(name, archive) for name, archive in archives.items()),
    )
