"""Test the similarity join when subsequence keys are generated once and shared across length classes."""

from __future__ import annotations

import pytest

from feedsift.matching import exact, similarity_join
from tests import brute_force
from tests.building import make_matcher_inputs
from tests.comparing import assert_same_rows


@pytest.fixture(autouse=True)
def always_listed(monkeypatch):
    monkeypatch.setattr(similarity_join, "PAIRS_PER_SUBSEQUENCE", 0)


def test_shared_subsequence_keys_respect_length_tolerance(spark):
    texts_df = spark.range(9, 11).selectExpr("left('abcdefghij', id) AS text")
    inputs = texts_df.toDF("clean_query"), texts_df.toDF("clean_candidate")
    prefixed_inputs = [
        df.selectExpr(f"'0123456789' || {df.columns[0]} AS {df.columns[0]}")
        for df in inputs
    ]
    assert exact.find_similar_forms(*prefixed_inputs, 95, tolerance=0).count() == 2
    assert exact.find_similar_forms(*inputs).count() == 4


def test_finds_all_pairs_with_shared_subsequence_keys(spark):
    texts = brute_force.generate_text_variants(5, [6, 9, 10, 11, 14, 15], 40)
    result_df = exact.find_similar_forms(
        *make_matcher_inputs(spark, texts[::2], texts[::3])
    )
    assert_same_rows(result_df, brute_force.find_similar_pairs(texts[::2], texts[::3]))
