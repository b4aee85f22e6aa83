"""Test that ledger migration keeps archive digests on the executors instead of broadcasting them."""

from __future__ import annotations

from feedsift.layout import CONTRACT_FEED
from feedsift.operators.ledger import ENTRY_DATES, rekey
from feedsift.storage.scratch import materialize
from tests.test_skew import get_executed_plan


def test_rekey_does_not_broadcast_digests_of_highly_compressed_archive(spark):
    column_exprs = (f"string(id) AS {column}" for column in CONTRACT_FEED.columns)
    archive_df = materialize(
        spark.range(100).selectExpr("1L AS system_id", *column_exprs)
    )
    date_exprs = (f"'20250301' AS {column}" for column in ENTRY_DATES)
    ledger_df = spark.range(100).selectExpr(
        "1L AS system_id", "md5(string(id)) AS hash_key_historical", *date_exprs
    )
    migrated_df = rekey(ledger_df, archive_df)
    assert len(migrated_df.collect()) == 100 and "Broadcast" not in get_executed_plan(
        migrated_df
    )
