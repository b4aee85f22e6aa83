"""Test greedy crosswalk matching on connected components far larger than the per-task edge limit."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from feedsift.limits import EDGES_PER_TASK
from feedsift.matching import crosswalk
from tests import brute_force
from tests.building import table
from tests.comparing import assert_same_rows, collect_rows

FORMS = st.sampled_from("abcdef")


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.tuples(FORMS, FORMS), st.sampled_from([90.0, 95.0]), min_size=1),
    st.integers(1, 6),
)
def test_chunks_accept_only_pairs_accepted_by_sequential_greedy(ratios, chunk_size):
    pairs = sorted((-ratio, *edge) for edge, ratio in ratios.items())
    accepted = brute_force.match_greedily(
        (*edge, ratio) for edge, ratio in ratios.items()
    )
    expected = {(-ratio, query, match) for query, (match, ratio) in accepted.items()}
    for start in range(0, len(pairs), chunk_size):
        chunk = pairs[start : start + chunk_size]
        blocked = [
            any(
                pair[1] == earlier[1] or pair[2] == earlier[2]
                for earlier in pairs[:start]
            )
            for pair in chunk
        ]
        chunk_table = pa.table(
            [*map(list, zip(*chunk)), blocked],
            ["loss", "clean_query", "clean_candidate", "waits"],
        )
        actual = {
            tuple(pair.values())
            for pair in crosswalk._accept_in_order(chunk_table).to_pylist()
        }
        assert actual <= expected if start else actual == expected & set(chunk)


def test_large_component_is_matched_in_one_parallel_round(spark, monkeypatch):
    """Match one component made of 40 chains of equal-score pairs, connected by lower-scoring pairs."""
    family_sizes = [(family, size) for family in range(40) for size in range(25)]
    chains = [
        (f"q{f:02d}-{s:02d}", f"c{f:02d}-{s + step:02d}", 95.0)
        for f, s in family_sizes
        for step in (0, 1)
    ]
    bridges = [
        (f"q{family:02d}-12", f"c{family + 1:02d}-12", 90.0) for family in range(39)
    ]
    session = spark.newSession()
    sizes_by_round = []
    original_split = crosswalk._stretches
    session.conf.set(EDGES_PER_TASK.key, 200)

    def record_chunk_sizes(*args):
        chunks_df = original_split(*args)
        sizes_by_round.append(
            [size for _, size in collect_rows(chunks_df.groupBy("share").count())]
        )
        return chunks_df

    monkeypatch.setattr(crosswalk, "_stretches", record_chunk_sizes)
    pairs_df = table(
        session,
        "clean_query string, clean_candidate string, ratio double",
        chains + bridges,
    )
    result_df = crosswalk.select_greedy_pairs(
        pairs_df.selectExpr("-ratio AS loss", "clean_query", "clean_candidate")
    )
    accepted = brute_force.match_greedily(chains + bridges)
    assert_same_rows(
        result_df,
        [(-ratio, query, match) for query, (match, ratio) in accepted.items()],
    )
    assert (
        len(sizes_by_round) == 1
        and len(sizes_by_round[0]) == 10
        and max(sizes_by_round[0]) <= 200
    )
