"""Test the ledger deduplication rule (step by step and in a single pass) and the sketches that summarise a ledger."""

from __future__ import annotations

import itertools
from dataclasses import replace

import pytest
from feedsift.operators.ledger import trace_occurrences
from feedsift.queries import history
from feedsift.queries import sql_parts as sql
from tests.building import table
from tests.comparing import connect, collect_rows

OBSERVATION_SCHEMA = (
    "system_id bigint, hash_key_historical string, processing_date string"
)


def make_ledger_entries(spark, start, end, system_id_expr="id % 2"):
    entries_df = spark.range(start, end).selectExpr(
        f"bigint({system_id_expr})", "md5(string(id))"
    )
    return entries_df.toDF("system_id", "hash_key_historical")


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    with connect(data_dir) as conn:
        feed_keys, ledger_keys = (
            set(
                conn.sql(
                    f"SELECT system_id, hash_key_historical FROM {source}"
                ).fetchall()
            )
            for source in (sql.HASHED_FEED, "hash_ledger")
        )
    maybe_in_ledger = {
        row[:2]: row[2]
        for row in collect_rows(history.ledger_prefilter(spark, data_dir))
    }
    assert set(maybe_in_ledger) == feed_keys
    assert all(maybe_in_ledger[key] for key in feed_keys & ledger_keys)
    assert sum(maybe_in_ledger[key] for key in feed_keys - ledger_keys) <= 0.01 * len(
        feed_keys - ledger_keys
    )


def test_resent_file_pairs_approximate_exact_jaccard_similarity(spark, data_dir):
    with connect(data_dir) as conn:
        files = conn.sql(
            f"SELECT system_id, file_name, list(hash_key_historical) FROM {sql.HASHED_FEED} GROUP BY ALL"
        )
        file_hashes = sorted(
            (system, name, set(hashes)) for system, name, hashes in files.fetchall()
        )
    exact_jaccard = {
        (a[0], a[1], b[1]): len(a[2] & b[2]) / len(a[2] | b[2])
        for a, b in itertools.combinations(file_hashes, 2)
        if a[0] == b[0]
    }
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(history.resent_file_pairs(spark, data_dir))
    }
    assert estimates and {
        pair for pair, similarity in exact_jaccard.items() if similarity >= 0.9
    } <= set(estimates)
    assert all(
        abs(exact_jaccard[pair] - estimate) < 0.05
        for pair, estimate in estimates.items()
    )
