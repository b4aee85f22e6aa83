"""State tables maintained by the daily jobs, and helpers for importing existing state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.concurrency import run_concurrently
from feedsift.layout import BATCH_KEYS, BUSINESS_KEY, FINGERPRINT, RUN, SYSTEM
from feedsift.operators.archives import find_unarchived_rows
from feedsift.operators.ledger import ENTRY_DATES, ENTRY_KEY
from feedsift.operators.runs import archived_runs
from feedsift.plans.ledger_log import Ledger
from feedsift.schemas import empty_table, require_columns
from feedsift.storage.filesystem import SharedPath, literal_path
from feedsift.storage.store import Store, Table

_RUN_PARTITION_COLUMNS = (*BATCH_KEYS, RUN)
_RUN_SCHEMA = "system_id bigint, processing_date string, run_id int"

# The raw archive holds rows as ingested; the deduped archive holds those that were new at ingestion.
RAW_ARCHIVE = Table(
    "raw_archive", _RUN_SCHEMA, _RUN_PARTITION_COLUMNS, merged=False, compression="zstd"
)
DEDUPED_ARCHIVE = Table(
    "deduped_archive",
    f"{_RUN_SCHEMA}, {BUSINESS_KEY} string, {FINGERPRINT} string",
    _RUN_PARTITION_COLUMNS,
    merged=False,
    compression="zstd",
)
# One row per committed run of a batch, with the digest of its rows and its summary metrics.
RUNS = Table("runs", f"{_RUN_SCHEMA}, digest string")
# A run writes its outputs either to these four tables or to zip files tracked in the bundles table.
OUTPUTS = {
    kind: Table(kind, _RUN_SCHEMA, BATCH_KEYS, merged=False, compression="zstd")
    for kind in (
        "daily_deduped",
        "daily_duplicates",
        "historical_deduped",
        "historical_duplicates",
    )
}
BUNDLES = Table("bundles", _RUN_SCHEMA)
# Input files are marked as processed here, in the same commit as their rows. They are never moved or deleted.
CONSUMED_FILES = Table("consumed_files", "system_id bigint, source string")
REJECTED_FILES = Table(
    "rejected_files", "system_id bigint, file_name string, status string, reason string"
)
REJECTED_DROPS = Table(
    "rejected_drops", "zip_name string, reason string", partition_by=()
)


def import_state(
    store: Store,
    ledger_df: DataFrame,
    raw_archive_path: str | None = None,
    deduped_archive_path: str | None = None,
) -> None:
    """Initialise an empty store from an existing ledger and Parquet archives. Archives are registered in place."""
    require_columns(ledger_df, ENTRY_KEY + ENTRY_DATES, "the ledger")
    transaction = store.begin()
    if transaction.base.version:
        raise ValueError(f"{store.root} already holds state")
    write_tasks = [lambda: Ledger(transaction).add_base(ledger_df)]
    if raw_archive_path:
        transaction.adopt(RAW_ARCHIVE, raw_archive_path)
        write_tasks.append(
            lambda: transaction.write(
                RUNS, archived_runs(transaction.read(RAW_ARCHIVE))
            )
        )
    if deduped_archive_path:
        transaction.adopt(DEDUPED_ARCHIVE, deduped_archive_path)
    run_concurrently(store.spark, *write_tasks)
    transaction.commit("import existing state")


def load_archive(spark: SparkSession, path: str, archive: Table) -> DataFrame:
    """Read an external Parquet archive with schema merging.

    A missing archive means no history. An unreadable one raises, so it is never mistaken for an empty one.
    """
    if not SharedPath(spark, path).exists():
        return empty_table(spark, archive.empty_schema)
    return spark.read.parquet(literal_path(path), mergeSchema=True)


def merge_into_archive(store: Store, archive: Table, df: DataFrame) -> None:
    """Insert the distinct rows that are not yet in the archive. The merge is idempotent."""
    transaction = store.begin()
    transaction.write(archive, find_unarchived_rows(transaction.read(archive), df))
    transaction.commit(f"merge into {archive.name}")


def append_once(store: Store, archive: Table, df: DataFrame, append_id: str) -> None:
    """Append all rows, including duplicates, skipping systems that have already committed this ``append_id``."""
    transaction = store.begin()
    idempotency_key = f"{archive.name}/{append_id}"
    appended_systems = transaction.write(
        archive,
        df.filter(~F.col(SYSTEM).isin(list(transaction.marks(idempotency_key)))),
    )
    transaction.mark(idempotency_key, dict.fromkeys(appended_systems, 0))
    transaction.commit(f"append {append_id} to {archive.name}")
