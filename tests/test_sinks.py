"""Tests that exports and bundles contain exactly the data written to them."""

from __future__ import annotations

import csv
import io
import zipfile

import pyarrow as pa
import pyarrow.parquet as parquet
import pytest
from hypothesis import strategies as st
from feedsift.limits import ROWS_PER_TASK
from feedsift.operators.archives import compact_sorted
from feedsift.storage.filesystem import create_in_task
from tests.building import table
from tests.comparing import assert_same_rows, records

BATCH_ROW_SCHEMA = (
    "system_id bigint, processing_date string, row_id bigint, note string"
)
TEXT_FRAGMENTS = st.sampled_from(
    [
        "_x0041",
        "_",
        "\r",
        "\n",
        "\x00",
        "\x1f",
        "￿",
        "<",
        "&amp;",
        "]]>",
        " ",
        "😀",
        "0",
    ]
)


def test_compaction_sorts_across_files_and_splits_duplicate_keys(spark, tmp_path):
    archive_df = spark.range(900).selectExpr(
        "1L AS system_id", "string(least(id, 300)) AS processing_date", "0 AS run_id"
    )
    assert_same_rows(
        compact_sorted(archive_df, str(tmp_path / "out"), ranges=8).select(
            *archive_df.columns
        ),
        archive_df,
    )
    files = [
        parquet.ParquetFile(path)
        for path in sorted(tmp_path.glob("out/system_id=1/*.parquet"))
    ]
    dates = [
        day for file in files for day in file.read()["processing_date"].to_pylist()
    ]
    assert (
        dates == sorted(dates) and max(file.metadata.num_rows for file in files) < 300
    )
    column = files[0].metadata.row_group(0).column(0)
    assert column.compression == "SNAPPY" and column.statistics.min == "0"


def test_failed_task_attempt_leaves_no_file(tmp_path):
    with pytest.raises(RuntimeError), create_in_task(
        f"file:{tmp_path}/a.zip", f"file:{tmp_path}"
    ) as stream:
        stream.write(b"half")
        raise RuntimeError("the task is lost")
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_task_writes_nothing_when_shared_directory_is_missing(tmp_path):
    with pytest.raises(FileNotFoundError, match="share"), create_in_task(
        f"file:{tmp_path}/a", f"file:{tmp_path}/b"
    ):
        pass
    assert not any(tmp_path.iterdir())
