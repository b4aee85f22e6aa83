"""Test shuffle volume and the distribution of tiles across tasks in the IVF neighbour search."""

from __future__ import annotations

import pytest

from feedsift.limits import CANDIDATE_BLOCK_ROWS, QUERY_BLOCK_ROWS
from feedsift.matching.cells import find_ivf_neighbours
from feedsift.matching.neighbours import explode_neighbours
from feedsift.storage.scratch import materialize_all
from tests.building import make_matcher_inputs
from tests.comparing import assert_same_rows, collect_rows
from tests.test_skew import get_shuffle_write_rows
from tests.test_vectors import exact_nearest_neighbours

TEXTS = [f"AB{number * 7919 % 10_007:05d}" for number in range(1_000)]


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set(QUERY_BLOCK_ROWS.key, 20)
    session.conf.set(CANDIDATE_BLOCK_ROWS.key, 200)
    return session


def test_candidates_are_shuffled_only_for_search(session):
    queries = TEXTS[::200]
    queries_df, candidates_df = materialize_all(
        *make_matcher_inputs(session, queries, TEXTS)
    )
    last_stage = max(get_shuffle_write_rows(session))
    actual = collect_rows(
        explode_neighbours(find_ivf_neighbours(queries_df, candidates_df, 3, reach=1))
    )
    assert sum(
        rows
        for stage, rows in get_shuffle_write_rows(session).items()
        if stage > last_stage
    ) < 2.5 * len(TEXTS)
    assert sorted(actual) == sorted(exact_nearest_neighbours(queries, TEXTS, 3))


def test_finds_all_neighbours_when_cell_group_spans_multiple_tiles(session):
    spellings = [
        "." * dots + "zz9" + "-" * dashes for dots in range(30) for dashes in range(30)
    ]
    queries = [*TEXTS[::10], "zz9", "ZZ9", "zz", "-"]
    candidates = [*TEXTS[:300], *spellings]
    result_df = find_ivf_neighbours(
        *make_matcher_inputs(session, queries, candidates), 5, reach=1
    )
    assert_same_rows(
        explode_neighbours(result_df),
        list(exact_nearest_neighbours(queries, candidates, 5)),
    )


def test_empty_query_set_returns_no_neighbours(session):
    assert find_ivf_neighbours(*make_matcher_inputs(session, [], TEXTS), 5).isEmpty()
