"""Tests for vector search against a brute-force baseline, and for stored indexes and IVF cells."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from feedsift.functions.vectors import vectorize
from feedsift.matching.cells import find_ivf_neighbours
from feedsift.matching.neighbours import (
    find_nearest_neighbours,
    explode_neighbours,
    build_vector_index,
)
from tests import brute_force
from tests.building import make_matcher_inputs
from tests.comparing import assert_same_rows


def vectorize_texts(texts, dim=32):
    return vectorize(pa.array(map(brute_force.clean, texts)), dim)


def exact_nearest_neighbours(queries, candidates, top_k):
    queries = sorted(set(queries))
    candidates = sorted(set(candidates))
    for query, similarities in zip(
        queries, (vectorize_texts(queries) @ vectorize_texts(candidates).T).round(9)
    ):
        for rank, candidate_id in enumerate(
            np.argsort(-similarities, kind="stable")[:top_k], 1
        ):
            yield query, rank, candidates[candidate_id], float(
                similarities[candidate_id]
            )


def test_vectorize_matches_hand_computed_vector():
    # 'a' is code point 97 and 'b' is 98. Each occurs once at an end (weight 1) and once next to an end (weight 1/2).
    counts = np.array([0, 1, 1, 0] + [0, 0, 0, 1] + [0, 0, 0, 0] + [0, 1.5, 1.5, 0])
    assert vectorize_texts(["A-b", "--"], dim=16) == pytest.approx(
        np.array([counts / np.linalg.norm(counts), np.zeros(16)])
    )


def test_exact_search_handles_multiple_tiles_and_ties(spark, any_limits):
    texts = brute_force.generate_text_variants(5, [0, 1, 4, 9, 10, 11, 12], 40) + [
        "." * dots + "ab01" for dots in range(30)
    ]
    queries, candidates = make_matcher_inputs(spark, texts[::2], texts)
    result_df = explode_neighbours(
        find_nearest_neighbours(queries, build_vector_index(candidates, 32), 7)
    )
    assert_same_rows(result_df, list(exact_nearest_neighbours(texts[::2], texts, 7)))


def test_exact_search_handles_many_near_duplicate_candidates(spark):
    texts = [f"AB{number:05d}" for number in range(7_001)]
    queries, candidates = make_matcher_inputs(spark, texts[::23] + ["-"], texts)
    result_df = explode_neighbours(
        find_nearest_neighbours(queries, build_vector_index(candidates, 32), 20)
    )
    assert_same_rows(
        result_df, list(exact_nearest_neighbours(texts[::23] + ["-"], texts, 20))
    )


def test_ivf_search_is_exact_at_full_reach(spark, any_limits):
    texts = brute_force.generate_text_variants(5, [0, 1, 4, 9, 12], 60) + [
        "." * dots + "ab01" for dots in range(30)
    ]
    queries, candidates = make_matcher_inputs(spark, texts[::2], texts)
    result_df = explode_neighbours(find_ivf_neighbours(queries, candidates, 4, reach=1))
    assert_same_rows(result_df, list(exact_nearest_neighbours(texts[::2], texts, 4)))


def test_ivf_search_returns_k_neighbours_per_query_with_small_cells(spark):
    queries, candidates = make_matcher_inputs(
        spark, ["", "aaaa", "9"], ["-", "aaaa", "AAAA", *map(str, range(100, 109))]
    )
    result_df = explode_neighbours(
        find_ivf_neighbours(queries, candidates, 10, reach=0)
    )
    assert [
        row["count"] for row in result_df.groupBy("original_string").count().collect()
    ] == [10, 10, 10]
