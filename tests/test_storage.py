"""Tests for commits, restores and scratch storage."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from feedsift.plans.state import (
    DEDUPED_ARCHIVE,
    RAW_ARCHIVE,
    append_once,
    load_archive,
    merge_into_archive,
)
from feedsift.storage import store as store_module
from feedsift.storage.filesystem import sanitize_path_component
from feedsift.storage.scratch import (
    run_in_scratch_scope,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from feedsift.storage.sizes import fits_within_bytes, row_count
from feedsift.storage.store import ConcurrentCommitError, Table
from tests.building import table
from tests.comparing import assert_same_rows, collect_rows

TABLE_SCHEMA = "system_id bigint, key string, value int"
LOG_TABLE = Table("log", TABLE_SCHEMA)
KEYED_TABLE = Table("keyed", TABLE_SCHEMA, key=("system_id", "key"))
RUN_SCHEMA = "system_id bigint, processing_date string, run_id int"


def commit(store, *rows):
    transaction = store.begin()
    transaction.write_all(
        dict.fromkeys([LOG_TABLE, KEYED_TABLE], table(store.spark, TABLE_SCHEMA, rows))
    )
    return transaction.commit("test")


def test_writes_are_invisible_until_committed(spark, store):
    commit(store, (1, "a", 1))
    pending_transaction = store.begin()
    pending_transaction.write(
        KEYED_TABLE, table(spark, TABLE_SCHEMA, [(1, "a", 9), (1, "z", 9)])
    )
    assert_same_rows(pending_transaction.read(KEYED_TABLE), [(1, "a", 9), (1, "z", 9)])
    assert collect_rows(store.read(KEYED_TABLE)) == [(1, "a", 1)]

    commit(store, (1, "a", 2))
    assert collect_rows(store.read(KEYED_TABLE)) == [(1, "a", 2)]
    assert_same_rows(store.read(LOG_TABLE), [(1, "a", 1), (1, "a", 2)])
    with pytest.raises(ConcurrentCommitError):
        pending_transaction.commit("too late")


def test_segment_compaction_preserves_table_contents(store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_SEGMENTS", 2)
    for value in range(4):
        commit(store, (1, "same", value), (2, str(value), value))
    assert (
        len(store.commit_at().tables["log"]) == 2 and store.read(LOG_TABLE).count() == 8
    )
    assert_same_rows(
        store.read(KEYED_TABLE),
        [(1, "same", 3), *((2, str(value), value) for value in range(4))],
    )


def test_upsert_is_incremental_and_last_write_wins(spark, store):
    commit(store, *((1, str(key), 0) for key in range(2_000)), (2, "other", 0))
    files_before = set(store.read(KEYED_TABLE).inputFiles())
    transaction = store.begin()
    for value in (3, 1, 2):
        transaction.write(
            KEYED_TABLE,
            table(spark, TABLE_SCHEMA, [(1, "7", value), (1, f"new {value}", value)]),
        )
    transaction.commit("three upserts")
    assert (
        files_before < set(store.read(KEYED_TABLE).inputFiles())
        and store.read(KEYED_TABLE).count() == 2_004
    )
    assert store.read(replace(KEYED_TABLE, key=())).count() == 2_007
    assert collect_rows(
        store.begin().read(KEYED_TABLE, lambda df: df.filter("key = '7'"))
    ) == [(1, "7", 2)]


def test_restore_can_target_single_system(store):
    good_version = commit(store, (1, "a", 1), (2, "a", 1))
    bad_version = commit(store, (1, "a", 2), (1, "b", 2), (2, "a", 2))
    assert (
        store.restore(good_version, systems=[1])
        == store.restore(good_version, systems=[1])
        == bad_version + 1
    )
    assert_same_rows(store.read(KEYED_TABLE), [(1, "a", 1), (2, "a", 2)])
    assert_same_rows(store.read(LOG_TABLE), [(1, "a", 1), (2, "a", 1), (2, "a", 2)])
    commit(store, (1, "a", 3))
    assert_same_rows(store.read(KEYED_TABLE), [(1, "a", 3), (2, "a", 2)])
    store.restore(bad_version)
    assert_same_rows(store.read(KEYED_TABLE), [(1, "a", 2), (1, "b", 2), (2, "a", 2)])


def test_replaced_data_expires_only_after_the_retention_period(spark, store):
    commit(store, (1, "a", 1))
    transaction = store.begin()
    transaction.replace(KEYED_TABLE, table(spark, TABLE_SCHEMA, [(1, "b", 2)]))
    transaction.commit("replace")
    now = datetime.now(timezone.utc)
    assert store.expired_folders(5, now + timedelta(days=4)) == []
    (expired_folder,) = store.expired_folders(5, now + timedelta(days=6))
    assert "/keyed/store_segment=00000001" in expired_folder


def test_merge_into_archive_is_idempotent(spark, store):
    merge_into_archive(
        store,
        RAW_ARCHIVE,
        table(
            spark, f"{RUN_SCHEMA}, qty int", [(1, "03052025", 0, 7), (1, "", 0, None)]
        ),
    )
    incoming_rows = [
        (1, "03052025", 0, "7", None),
        (1, "03052025", 1, "7", "CAD"),
        (1, "", 0, None, None),
    ]
    for _ in range(2):
        merge_into_archive(
            store,
            RAW_ARCHIVE,
            table(
                spark, f"{RUN_SCHEMA}, qty string, currency string", incoming_rows * 2
            ),
        )
    assert_same_rows(store.read(RAW_ARCHIVE), incoming_rows)
    assert store.versions() == [1, 2]


def test_retried_append_does_not_duplicate_rows(spark, store):
    df = table(spark, f"{RUN_SCHEMA}, qty int", [(1, "20250401", 0, 7)] * 2)
    for append_id in ("monday", "monday", "tuesday"):
        append_once(store, DEDUPED_ARCHIVE, df, append_id)
    assert store.read(DEDUPED_ARCHIVE).count() == 4


def test_append_can_be_replayed_after_single_system_restore(spark, store):
    df = table(
        spark, f"{RUN_SCHEMA}, qty int", [(1, "20250401", 0, 7), (2, "20250401", 0, 7)]
    )
    for append_id in ("monday", "tuesday"):
        append_once(store, DEDUPED_ARCHIVE, df, append_id)
    store.restore(1, systems=[1])
    append_once(store, DEDUPED_ARCHIVE, df, "tuesday")
    assert_same_rows(
        store.read(DEDUPED_ARCHIVE).groupBy("system_id").count(), [(1, 2), (2, 2)]
    )


def test_load_archive_returns_empty_if_missing_and_raises_if_corrupt(spark, tmp_path):
    path = tmp_path / "archive.parquet"
    assert load_archive(spark, str(path), RAW_ARCHIVE).isEmpty()
    # Deliberately invalid Parquet.
    path.write_bytes(b"made up for the test")
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_archive(spark, str(path), RAW_ARCHIVE)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        file = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()
    assert outer_df.count() == 3


def test_run_in_scratch_scope_keeps_result_and_deletes_intermediates(spark):
    intermediate_dfs = []

    def job():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert run_in_scratch_scope(spark, job).count() == 2
    assert not Path(
        intermediate_dfs[0].inputFiles()[0].removeprefix("file://")
    ).exists()


def test_small_table_size_checks_run_one_job_each(spark):
    materialized_df = materialize(
        spark.range(100).selectExpr("id", "repeat('x', 1000) AS `long.text`")
    )
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    last_job_id = max(get_job_ids())
    assert (
        row_count(materialized_df) == 100
        and fits_within_bytes(materialized_df.select("id"), 2_400)
        and not fits_within_bytes(materialized_df, 100_000)
    )
    assert max(get_job_ids()) <= last_job_id + 3


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_sanitize_path_component_prevents_path_traversal():
    assert [
        sanitize_path_component(name) for name in ("..", "a/b", "", "%2F", "é 1.x")
    ] == ["%2E.", "a%2Fb", "%", "%252F", "é 1.x"]
