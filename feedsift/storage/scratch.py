"""Intermediate tables in the cluster's shared checkpoint directory.

A DataFrame that several steps read is materialized here once. This truncates its lineage, makes it resilient to
executor loss, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedsift.concurrency import run_concurrently
from feedsift.storage.filesystem import TemporaryFolder

# Spark packs files into tasks by size and count. Capping rows per file keeps a task from reading too many wide rows.
_COMPACT_FILE_ROWS = 50_000

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. Its contents are deleted when the application or scratch scope ends."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and read them back, using ``spark`` if given."""
    spark = spark or rows.sparkSession
    return _write_and_reload(rows, spark, scratch_path(spark, "table"))


def materialize_compact(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but with stronger compression for large tables of wide rows."""
    spark = rows.sparkSession
    return _write_and_reload(
        rows,
        spark,
        scratch_path(spark, "table"),
        compression="zstd",
        maxRecordsPerFile=_COMPACT_FILE_ROWS,
    )


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit. Long-running streams need this."""
    scope_dir = TemporaryFolder(spark, f"{_get_application_folder(spark)}/scope")
    token = _scope_folder.set(str(scope_dir))
    try:
        yield
    finally:
        _scope_folder.reset(token)
        scope_dir.discard()


def run_in_scratch_scope(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Run a job, materialize its result, and delete the intermediate tables it created."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write_and_reload(job(), spark, path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local mode falls back to the temp directory."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", context.master):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def _write_and_reload(
    rows: DataFrame, spark: SparkSession, path: str, **options: str | int
) -> DataFrame:
    rows.write.options(**options).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> str:
    key = (spark.sparkContext.applicationId, get_checkpoint_dir(spark))
    with _lock:
        if key not in _application_folders:
            _application_folders[key] = str(
                TemporaryFolder(spark, f"{key[1]}/feedsift")
            )
        return _application_folders[key]
