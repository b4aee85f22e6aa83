"""Test that large length classes use subsequence join keys only if segment keys would yield too many candidate pairs."""

from __future__ import annotations

from feedsift.limits import BUCKET_TILE_ROWS
from feedsift.matching import exact, similarity_join
from tests import brute_force
from tests.building import make_matcher_inputs
from tests.comparing import assert_same_rows, collect_rows
from tests.test_skew import get_shuffle_write_rows


def test_many_unrelated_strings_use_segment_join_keys(spark):
    texts_df = spark.range(12_000).selectExpr("left(md5(string(id)), 13) AS text")
    queries_df = texts_df.selectExpr("text AS clean_query")
    candidates_df = texts_df.selectExpr(
        "left(text, 4) || 'x' || substr(text, 5) || 'y' AS clean_candidate"
    )
    last_stage = max(get_shuffle_write_rows(spark), default=-1)
    actual = collect_rows(
        exact.find_similar_forms(queries_df, candidates_df)[
            "clean_query", "clean_candidate"
        ]
    )
    # Subsequence keys would exceed this bound: each candidate has 105 query-length subsequences.
    assert (
        sum(
            rows
            for stage, rows in get_shuffle_write_rows(spark).items()
            if stage > last_stage
        )
        < 20 * 12_000
    )
    assert sorted(actual) == sorted(
        (text, f"{text[:4]}x{text[4:]}y") for (text,) in collect_rows(texts_df)
    )


def test_finds_all_pairs_when_sample_misses_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "_SAMPLE_STRINGS", 1)
    session = spark.newSession()
    session.conf.set(BUCKET_TILE_ROWS.key, 10)
    texts = brute_force.generate_text_variants(3, [9, 10, 14, 22], 60)
    result_df = exact.find_similar_forms(
        *make_matcher_inputs(session, texts[::2], texts[::3])
    )
    assert_same_rows(result_df, brute_force.find_similar_pairs(texts[::2], texts[::3]))
