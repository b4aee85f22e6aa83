"""Queries on zip drops, pending workbooks and lookup files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.layout import BATCH_KEYS, CONTRACT_FEED, EXTRA_CELLS, FINGERPRINT, SYSTEM
from feedsift.operators.spreading import repartition_small_scan
from feedsift.plans.state import REJECTED_DROPS, REJECTED_FILES
from feedsift.plans.typed_cells import read_with_inferred_convention
from feedsift.queries import inputs
from feedsift.sources import workbooks, zips
from feedsift.sources.lookups import SPEND_HEADERS, scan_lookups
from feedsift.sources.tables import read_table
from feedsift.storage.scratch import materialize
from feedsift.storage.store import Table

log = logging.getLogger(__name__)

_ROUTED_WORKBOOKS = Table("routed_workbooks", "system_id bigint")
_REJECT_COLUMNS = ("file_id", SYSTEM, "file_name", "status", "reason")
_SHEET_ROW_COLUMNS = ("file_id", "sheet_row", *BATCH_KEYS, *CONTRACT_FEED.columns)


def zip_route_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the zip drops, store each contract workbook under its target systems, and return the routing."""
    unpacked_df = materialize(
        zips.unpack_drops(read_table(spark, data_dir, "zip_drops"))
    )
    routed_df = zips.route_members(unpacked_df, inputs.systems(spark, data_dir))
    transaction = inputs.empty_store(spark).begin()
    transaction.write_all(
        {
            _ROUTED_WORKBOOKS: routed_df.dropna(subset=SYSTEM),
            REJECTED_DROPS: zips.unreadable_drops(unpacked_df),
        }
    )
    transaction.commit("route zip drops")
    return routed_df.selectExpr(
        "drop_id",
        "member_no",
        SYSTEM,
        "member_name",
        "bigint(length(file_bytes)) AS size_bytes",
        "md5(file_bytes) AS content_md5",
    )


def dated_file_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each system's pending workbooks by the date in their file names. Undated files are recorded as rejects."""
    inbox_df = read_table(spark, data_dir, "inbox_files")
    _record_rejects(workbooks.undated_workbooks(inbox_df))
    return workbooks.file_batches(workbooks.dated_workbooks(inbox_df))


DATED_FILE_BATCHES_SQL = r"""
    SELECT system_id, regexp_extract(file_name, '\p{Nd}{8}') AS processing_date, count(*) AS file_count,
           sum(octet_length(file_bytes))::BIGINT AS total_bytes, list(file_name ORDER BY file_name) AS file_names
    FROM inbox_files WHERE file_name LIKE '%.xlsx' AND file_name NOT LIKE '%/%' AND processing_date <> ''
    GROUP BY ALL"""


def workbook_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each pending file is a readable, non-empty workbook with all required columns."""
    validation_df = materialize(
        workbooks.validate_workbooks(_read_inbox(spark, data_dir))
    )
    _record_rejects(validation_df.filter("status != 'ok'"))
    return validation_df.select(
        "file_id", SYSTEM, "status", "data_rows", "missing_headers"
    )


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid, dated workbooks into one DataFrame with cells as strings. The rest are recorded as rejects."""
    inbox_df = _read_inbox(spark, data_dir)
    parsed_df = materialize(
        workbooks.parse_workbooks(workbooks.dated_workbooks(inbox_df))
    )
    invalid_df = (
        workbooks.verdicts(parsed_df).filter("status != 'ok'").select(*_REJECT_COLUMNS)
    )
    _record_rejects(
        invalid_df.union(workbooks.undated_workbooks(inbox_df).select(*_REJECT_COLUMNS))
    )
    extra_values_expr = f"sort_array(transform({EXTRA_CELLS}, cell -> cell.header || '=' || cell.value)) AS extra_values"
    return workbooks.sheet_rows(parsed_df).selectExpr(
        *_SHEET_ROW_COLUMNS, extra_values_expr
    )


def workbook_typed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read workbook rows with numbers, dates and booleans formatted to match each system's ledger."""
    plain_df, typed_df = (
        _read_inbox(spark, data_dir, name).withColumn("inbox", F.lit(name))
        for name in ("inbox_files", "typed_workbooks")
    )
    files_df = workbooks.dated_workbooks(plain_df.union(typed_df))
    df = read_with_inferred_convention(
        files_df,
        inputs.ledger(spark, data_dir),
        inputs.setup_without_spend(spark, data_dir),
    )
    return df.select(
        "inbox", *_SHEET_ROW_COLUMNS, "cell_text", FINGERPRINT, "in_ledger"
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added, removed, reordered and misspelt workbook headers for each system."""
    return workbooks.header_drift(
        workbooks.validate_workbooks(
            workbooks.dated_workbooks(_read_inbox(spark, data_dir))
        )
    )


def lookup_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the part numbers in each spend lookup file, or an error status if the file is unusable."""
    files_df = repartition_small_scan(
        read_table(spark, data_dir, "lookup_files"), "lookup_id"
    )
    return scan_lookups(files_df, SPEND_HEADERS).select(
        "lookup_id", "row_no", "status", "vpn"
    )


def _read_inbox(
    spark: SparkSession, data_dir: str, table_name: str = "inbox_files"
) -> DataFrame:
    files_df = read_table(spark, data_dir, table_name).select(
        "file_id", SYSTEM, "file_name", "file_bytes"
    )
    return repartition_small_scan(files_df, "file_id")


def _record_rejects(rejected_df: DataFrame) -> None:
    store = inputs.empty_store(rejected_df.sparkSession)
    transaction = store.begin()
    transaction.write(REJECTED_FILES, rejected_df.select(*_REJECT_COLUMNS))
    transaction.commit("reject files")
    for status, count in (
        store.read(REJECTED_FILES).groupBy("status").agg(F.count("*")).collect()
    ):
        log.warning(
            "%d files are skipped as %s; see %s/%s",
            count,
            status,
            store.root,
            REJECTED_FILES.name,
        )
