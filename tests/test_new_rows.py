"""Test selecting new feed rows when the set of new fingerprints is too large to broadcast."""

from __future__ import annotations

from feedsift.operators.ledger import get_new_rows
from tests.comparing import collect_rows
from tests.test_skew import get_shuffle_write_rows


def test_previously_seen_rows_are_filtered_before_shuffle(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    key_exprs = (
        "id % 3 AS system_id",
        "'20250301' AS processing_date",
        "string(id % 30000) AS hash_key_historical",
    )
    feed_df = session.range(60_000).selectExpr("id AS row_id", *key_exprs)
    trace_df = session.range(30_000).selectExpr(*key_exprs, "id % 100 = 0 AS is_new")
    last_stage = max(get_shuffle_write_rows(spark), default=-1)
    actual = collect_rows(get_new_rows(feed_df, trace_df).select("row_id"))
    assert (
        sum(
            count
            for stage, count in get_shuffle_write_rows(spark).items()
            if stage > last_stage
        )
        < 6_000
    )
    assert sorted(actual) == [(row_id,) for row_id in range(0, 60_000, 100)]
