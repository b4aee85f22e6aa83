"""Migrate legacy state from systems that previously ran on a single machine.

A legacy system stores its ledger in a SQLite file and each archive in one Parquet file, with the workbook headers as
column names. These files are never modified.

A SQLite file must be read whole by a single task, and Spark rejects files over 2 GB. A ledger can therefore be replaced
by a table dump with the same stem and a ``.parquet`` or ``.csv`` (with header) extension, which is splittable at any size.
"""

from __future__ import annotations

import sqlite3
from collections.abc import Iterator, Mapping
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.config import SourceSystem, get_system_ids
from feedsift.layout import CONTRACT_FEED, FINGERPRINT, RUN, SYSTEM, FeedLayout
from feedsift.operators.ledger import ENTRY_DATES
from feedsift.operators.runs import archived_runs
from feedsift.plans.ledger_log import ENTRY_SCHEMA, Ledger
from feedsift.plans.state import DEDUPED_ARCHIVE, RAW_ARCHIVE, RUNS, load_archive
from feedsift.schemas import empty_table, union_evolving
from feedsift.sinks.bundles import ENRICHMENT_HEADERS, SPEND_HEADERS
from feedsift.sources.decoding import decode_files
from feedsift.storage.filesystem import SharedPath, literal_path
from feedsift.storage.store import Store

# Names of a system's legacy state files and of its SQLite ledger table.
LEDGER_FILE = "{keyword}_historical_hash"
LEDGER_FORMATS = ("parquet", "csv", "db")
LEDGER_TABLE = "hash_keys"
ARCHIVE_FILES = {
    RAW_ARCHIVE: "{name}_all_raw_data.parquet",
    DEDUPED_ARCHIVE: "{name}_all_deduped.parquet",
}

_ENTRY_ARROW_SCHEMA = pa.schema(dict.fromkeys((FINGERPRINT, *ENTRY_DATES), pa.string()))
_ENTRY_BATCH_SIZE = 100_000


def import_legacy_state(
    store: Store,
    state_dirs: Mapping[SourceSystem, str],
    layout: FeedLayout = CONTRACT_FEED,
) -> int:
    """Copy each system's legacy state into the store in a single commit and return the new version.

    A missing file means no history. Raises ``ValueError`` if a system already has a ledger or runs in the store.
    """
    transaction = store.begin()
    existing_systems_df = (
        Ledger(transaction)
        .keys()
        .select(SYSTEM)
        .union(transaction.read(RUNS).select(SYSTEM))
    )
    if conflict := existing_systems_df.filter(
        F.col(SYSTEM).isin(get_system_ids(list(state_dirs)))
    ).first():
        raise ValueError(f"system {conflict[SYSTEM]} has state in {store.root} already")
    header_to_column = {
        header: name
        for name, header in {
            **layout.headers,
            **ENRICHMENT_HEADERS,
            **SPEND_HEADERS,
        }.items()
    }

    ledger_dfs = []
    archive_dfs = {table: [] for table in ARCHIVE_FILES}
    for system, state_dir in state_dirs.items():
        system_id_col = F.lit(system.system_id).cast("bigint").alias(SYSTEM)
        entries_df = _read_ledger_entries(
            store.spark, f"{state_dir}/{LEDGER_FILE.format(keyword=system.keyword)}"
        )
        ledger_dfs.append(entries_df.select(system_id_col, *_ENTRY_ARROW_SCHEMA.names))
        for table, file_template in ARCHIVE_FILES.items():
            df = load_archive(
                store.spark,
                f"{state_dir}/{file_template.format(name=system.name)}",
                table,
            )
            archive_dfs[table].append(
                df.withColumnsRenamed(header_to_column).withColumns(
                    {SYSTEM: system_id_col, RUN: df[RUN].cast("int")}
                )
            )

    Ledger(transaction).add_base(union_evolving(*ledger_dfs))
    writes = {table: union_evolving(*dfs) for table, dfs in archive_dfs.items()}
    writes[RUNS] = archived_runs(writes[RAW_ARCHIVE])
    # Skip empty archives: one that is missing for every system may have only partition columns, which Spark cannot write.
    empty_archives = [table for table in ARCHIVE_FILES if writes[table].isEmpty()]
    transaction.write_all(
        {table: df for table, df in writes.items() if table not in empty_archives}
    )
    return transaction.commit(f"take over {', '.join(map(str, state_dirs))}")


def _read_ledger_entries(spark: SparkSession, stem: str) -> DataFrame:
    db_path = f"{stem}.db"
    if SharedPath(spark, f"{db_path}-wal").exists():
        raise ValueError(
            f"{db_path} is in use or was not closed; its latest entries are still in its write-ahead log"
        )
    formats = [
        extension
        for extension in LEDGER_FORMATS
        if SharedPath(spark, f"{stem}.{extension}").exists()
    ]
    if not formats:
        return empty_table(spark, ENTRY_SCHEMA)
    if len(formats) > 1:
        raise ValueError(
            f"{stem} exists as {' and '.join(formats)}; leave only the current ledger in its folder"
        )
    if formats != ["db"]:
        dump_df = spark.read.load(
            literal_path(f"{stem}.{formats[0]}"),
            formats[0],
            header=True,
            mode="FAILFAST",
        )
        return dump_df.select(
            *(F.col(name).cast("string") for name in _ENTRY_ARROW_SCHEMA.names)
        )
    file_df = (
        spark.read.format("binaryFile")
        .load(literal_path(db_path))
        .selectExpr("content AS file_bytes")
    )
    return decode_files(file_df, _decode_ledger, _ENTRY_ARROW_SCHEMA)


def _decode_ledger(file: dict) -> Iterator[pa.Table]:
    db_bytes = bytearray(file["file_bytes"])
    # Disable WAL mode in the file header; otherwise SQLite cannot open the database in memory.
    db_bytes[18:20] = b"\x01\x01"
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.deserialize(db_bytes)
        cursor = connection.execute(
            f"SELECT {', '.join(_ENTRY_ARROW_SCHEMA.names)} FROM {LEDGER_TABLE}"
        )
        while entries := cursor.fetchmany(_ENTRY_BATCH_SIZE):
            yield pa.table(list(map(list, zip(*entries))), schema=_ENTRY_ARROW_SCHEMA)
