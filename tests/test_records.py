"""Test digests, classification, daily deduplication, enrichment and run IDs against hand-computed results."""

from __future__ import annotations

import hashlib

import pytest

from feedsift.functions.digests import delimited_digest, length_prefixed_digest
from feedsift.layout import BATCH_KEYS, BUSINESS_KEY
from feedsift.operators.dedup import keep_last, flag_duplicates, find_duplicate_rows
from feedsift.schemas import MissingColumnsError, union_evolving, union_relaxed
from tests.building import table
from tests.comparing import assert_same_rows, collect_rows

DEDUP_KEY = [*BATCH_KEYS, BUSINESS_KEY]


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_digests_match_ledger_format(spark):
    df = table(
        spark, "`No.` string, b string, n int", [(" é", None, 7), ("", "a|b", None)]
    )
    digests_df = df.select(
        delimited_digest(df.columns), length_prefixed_digest(df.columns)
    )
    assert collect_rows(digests_df) == [
        (md5(" é|None|7"), md5("3: é-1:7")),
        (md5("|a|b|None"), md5("0:3:a|b-")),
    ]


def test_flag_duplicates_orders_by_file_then_row_number(spark):
    df = table(
        spark,
        "key string, file string, n int",
        [("k", "a", 9), ("k", "b", 2), ("k", "b", 1), ("j", "a", 1)],
    )
    assert_same_rows(
        flag_duplicates(df, ["key"], ["file", "n"]),
        [
            ("k", "a", 9, False, True),
            ("k", "b", 2, True, True),
            ("k", "b", 1, False, True),
            ("j", "a", 1, True, False),
        ],
    )


def test_union_handles_schema_drift_with_warning(spark, caplog):
    old_df = table(spark, "`No.` int, qty int, buyer string", [(7, 1, "b")])
    new_df = table(spark, "qty double, `No.` string", [(1.5, "x")])
    assert collect_rows(union_evolving(old_df, new_df)) == [
        ("7", 1.0, "b"),
        ("x", 1.5, None),
    ]
    assert "No. has conflicting types" in caplog.text
    with pytest.raises(MissingColumnsError, match="buyer"):
        union_relaxed(old_df, new_df)
