"""Tests for reading workbook folders as a table, with file pruning for any filter on date or file name."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedsift.sources.workbook_table import read_workbook_table
from tests.building import make_feed_workbook, line
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def folders(tmp_path):
    # The corrupt workbook contains dummy bytes.
    files = {
        "1/a 20250401.xlsx": make_feed_workbook(line("A"), line("")),
        "1/_Ü [x]:%20 20250402.xlsx": make_feed_workbook(line("B")),
        "1/.empty 20250402.xlsx": b"",
        "2/broken 20250402.xlsx": b"no workbook",
        "2/c 20250403.xlsx": make_feed_workbook(line(None)),
        **dict.fromkeys(
            ["2/undated.xlsx", "2/old/d 20250402.xlsx", "2/e 20250402.csv"],
            make_feed_workbook(line("D")),
        ),
    }
    for name, data in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(data)
    return {system_id: str(tmp_path / str(system_id)) for system_id in (1, 2, 3)}


def test_table_is_reusable_with_different_filters(spark, folders):
    df = read_workbook_table(spark, folders)[
        "system_id", "processing_date", "file_name", "status", "sheet_row", "item_id"
    ]
    expected = [
        (1, "20250401", "a 20250401.xlsx", "ok", 2, "A"),
        (1, "20250401", "a 20250401.xlsx", "ok", 3, ""),
        (1, "20250402", "_Ü [x]:%20 20250402.xlsx", "ok", 2, "B"),
        (1, "20250402", ".empty 20250402.xlsx", "empty", 0, None),
        (2, "20250402", "broken 20250402.xlsx", "corrupt", 0, None),
        (2, "20250403", "c 20250403.xlsx", "ok", 2, None),
    ]
    earlier_df = df.filter("processing_date < '20250402'")
    later_df = df.filter("processing_date > '20250402'")
    assert_same_rows(earlier_df.union(later_df), expected[:2] + expected[5:])
    assert_same_rows(df, expected)
    assert read_workbook_table(spark, {}).isEmpty()


def test_date_filter_prunes_files(spark, folders, tmp_path):
    df = read_workbook_table(spark, folders)
    for name in ("1/a 20250401.xlsx", "2/c 20250403.xlsx"):
        (tmp_path / name).unlink()
    assert df.filter("processing_date = '20250402'").count() == 3
    assert (
        df.filter(
            "to_date(processing_date, 'yyyyMMdd') = '2025-04-02' AND item_id = 'B'"
        ).count()
        == 1
    )
    with pytest.raises(Exception, match="No such file"):
        df.count()


def test_files_for_one_date_are_distributed_across_partitions(spark, tmp_path):
    for number in range(24):
        (tmp_path / f"{number} 20250401.xlsx").write_bytes(make_feed_workbook(line()))
    daily_df = read_workbook_table(spark, {1: str(tmp_path)}).filter(
        "processing_date = '20250401'"
    )
    assert len(set(collect_rows(daily_df.select(F.spark_partition_id())))) > 2
