"""Tests for exact vector search: shuffle volume, and unchanged results across blocks and stripes."""

from __future__ import annotations

import pytest

from feedsift.limits import CANDIDATE_BLOCK_ROWS, QUERY_BLOCK_ROWS
from feedsift.matching.neighbours import (
    find_nearest_neighbours,
    explode_neighbours,
    build_vector_index,
)
from feedsift.storage.scratch import materialize_all
from tests.building import make_matcher_inputs
from tests.comparing import assert_same_rows, collect_rows
from tests.test_skew import get_shuffle_write_rows
from tests.test_vectors import exact_nearest_neighbours

TEXTS = [f"AB{number * 7919 % 10_007:05d}" for number in range(1_000)] + [
    "." * dots + "ab01" for dots in range(30)
]


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set(QUERY_BLOCK_ROWS.key, 100)
    session.conf.set(CANDIDATE_BLOCK_ROWS.key, 150)
    return session


def test_exact_search_shuffles_each_string_once(session):
    query_texts = [*TEXTS[::2], "-"]
    queries, candidates = make_matcher_inputs(session, query_texts, TEXTS)
    queries, index = materialize_all(queries, build_vector_index(candidates, 32))
    last_stage_id = max(get_shuffle_write_rows(session))
    actual = collect_rows(
        explode_neighbours(find_nearest_neighbours(queries, index, 12))
    )
    assert sum(
        num_rows
        for stage_id, num_rows in get_shuffle_write_rows(session).items()
        if stage_id > last_stage_id
    ) == len(query_texts) + len(TEXTS)
    assert sorted(actual) == sorted(exact_nearest_neighbours(query_texts, TEXTS, 12))


@pytest.mark.parametrize("count", [1, 200, 2_000])
def test_small_query_set_matches_brute_force_across_stripes(session, count):
    query_texts = ["", "ab01", "AB00017", "zzz"]
    queries, candidates = make_matcher_inputs(session, query_texts, TEXTS)
    result_df = explode_neighbours(
        find_nearest_neighbours(queries, build_vector_index(candidates, 32), count)
    )
    assert_same_rows(
        result_df, list(exact_nearest_neighbours(query_texts, TEXTS, count))
    )
