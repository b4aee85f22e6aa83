"""Test the matchers against brute-force pairwise comparison."""

from __future__ import annotations

import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from feedsift.functions.similarity import lcs_lengths
from feedsift.functions.text import normalize_part_number
from feedsift.limits import BUCKET_TILE_ROWS
from feedsift.matching import acceptance, crosswalk, exact, similarity_join
from feedsift.matching.crosswalk import select_greedy_pairs, match_one_to_one
from feedsift.matching.groups import cluster_spellings
from feedsift.matching.refresh import BEST_MATCHES, refresh_matches, store_matches
from feedsift.matching.spend import attach_spend
from feedsift.queries import matches
from feedsift.sources.tables import read_table
from tests import brute_force
from tests.building import make_matcher_inputs, table
from tests.comparing import assert_same_rows, collect_rows


def collect_matches(matches_df):
    return {
        row.original_string: (row.matched_string, row.similarity_score)
        for row in matches_df.collect()
    }


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            *[
                st.integers(0, 70).flatmap(
                    lambda n: st.text("ab1𝟘", min_size=n, max_size=n)
                )
            ]
            * 2
        )
    )
)
def test_lcs_matches_dynamic_programming_reference(pairs):
    left, right = (
        pa.array(["sliced off"] + [pair[side] for pair in pairs])[1:] for side in (0, 1)
    )
    assert lcs_lengths(left, right).to_pylist() == [
        brute_force.lcs_length(*pair) for pair in pairs
    ]


def test_normalization_keeps_only_ascii_letters_and_decimal_digits(spark):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    )
    assert table(spark, "text string", [(all_chars,)]).select(
        normalize_part_number("text")
    ).first()[0] == brute_force.clean(all_chars)


def test_cutoff_is_inclusive_and_scores_round_half_to_even(spark):
    inputs = make_matcher_inputs(
        spark,
        ["abcdefghij", "k" * 37 + "abc"],
        ["abcdefghiy", "abcdefghix", "k" * 37 + "xyz"],
    )
    assert sorted(collect_matches(exact.best_match(*inputs)).values()) == [
        ("abcdefghix", 0.9),
        ("k" * 37 + "xyz", 0.92),
    ]


@pytest.mark.parametrize(
    ("cutoff", "tolerance", "pairs_per_subsequence"),
    [(90, 0.25, 0), (90, 0.25, 10**9), (80, 0.1, 0), (72.5, 0.6, 10**9), (30, 0.25, 0)],
)
def test_similarity_join_matches_brute_force(
    spark, monkeypatch, cutoff, tolerance, pairs_per_subsequence
):
    monkeypatch.setattr(similarity_join, "PAIRS_PER_SUBSEQUENCE", pairs_per_subsequence)
    monkeypatch.setattr(
        similarity_join, "DENSE_PAIRS_PER_SUBSEQUENCE", pairs_per_subsequence
    )
    texts = brute_force.generate_text_variants(
        1, [0, 2, 5, 9, 10, 11, 12, 13, 20, 21, 30], 30
    ) + brute_force.generate_text_variants(2, [66], 12)
    queries, candidates = texts[::2], texts[1::2]
    result_df = exact.find_similar_forms(
        *make_matcher_inputs(spark, queries, candidates), cutoff, tolerance
    )
    assert_same_rows(
        result_df,
        brute_force.find_similar_pairs(queries, candidates, cutoff, tolerance),
    )


def test_finds_all_pairs_with_shared_prefix_when_buckets_are_tiled(spark, tiny_limits):
    texts = [f"acmemedicalsupplies{number * 37 % 1000:04d}" for number in range(120)]
    result_df = exact.find_similar_forms(
        *make_matcher_inputs(spark, texts[:70], texts[50:])
    )
    assert_same_rows(result_df, brute_force.find_similar_pairs(texts[:70], texts[50:]))


@pytest.mark.parametrize("cutoff", [90, 75])
def test_finds_all_pairs_with_nested_prefixes_and_suffixes(spark, cutoff):
    session = spark.newSession()
    session.conf.set(BUCKET_TILE_ROWS.key, 10)
    templates = [
        "{}",
        "acme{}",
        "acmemedical{}",
        "acmemedical{}x5",
        "acnemedical{}",
        "{}sterile",
        "acme{}sterile",
    ]
    texts = [
        template.format(text)
        for template in templates
        for text in brute_force.generate_text_variants(1, [0, 3, 9], 30)
    ]
    result_df = exact.find_similar_forms(
        *make_matcher_inputs(session, texts[::2], texts[::3]), cutoff
    )
    assert_same_rows(
        result_df, brute_force.find_similar_pairs(texts[::2], texts[::3], cutoff)
    )


@pytest.mark.parametrize(("length", "cutoff"), [(42, 90), (22, 80)])
def test_unrelated_strings_with_shared_prefix_yield_few_candidate_pairs(
    spark, monkeypatch, length, cutoff
):
    monkeypatch.setattr(similarity_join, "_verified", lambda pairs_df: pairs_df)
    rng = random.Random(1)
    alphabet = string.ascii_lowercase + string.digits
    texts = [
        "acmemedical" + "".join(rng.choices(alphabet, k=length - 11))
        for _ in range(5_000)
    ]
    assert (
        exact.find_similar_forms(
            *make_matcher_inputs(spark, texts[:2_500], texts[2_500:]), cutoff
        ).count()
        < 5_000
    )


@pytest.fixture
def family(spark):
    """Return a session with 20-row bucket tiles, and part numbers with a shared prefix plus a few unrelated strings."""
    session = spark.newSession()
    session.conf.set(BUCKET_TILE_ROWS.key, 20)
    part_numbers = [
        f"acmemedicalsupplies{number**3 % 9973:04d}" for number in range(100)
    ]
    return session, sorted(
        set(part_numbers + brute_force.generate_text_variants(8, [10, 30, 60], 6))
    )


def test_stricter_cutoffs_preserve_best_matches(family):
    session, texts = family
    queries_df, candidates_df = make_matcher_inputs(
        session, texts[::2], texts[1::2] + texts[:4]
    )
    assert exact.stricter_cutoffs(queries_df) == [98, 95]
    pairs = sorted(
        brute_force.find_similar_pairs(texts[::2], texts[1::2] + texts[:4]),
        key=lambda p: (-p[2], p[1]),
    )
    best_matches = {
        query: (candidate, score) for query, candidate, score in reversed(pairs)
    }
    assert_same_rows(
        exact.best_match(queries_df, candidates_df)[
            "original_string", "matched_string", "ratio"
        ],
        [(query, *best_matches.get(query, (None, None))) for query in texts[::2]],
    )
    max_scores = {candidate: score for _, candidate, score in reversed(pairs)}
    assert_same_rows(
        exact.find_matched_candidates(queries_df, candidates_df),
        list(max_scores.items()),
    )


def test_stricter_cutoffs_preserve_clusters(family):
    session, texts = family
    texts = texts + [
        f"northsurgicaldevices{number**3 % 9973:04d}" for number in range(60)
    ]
    clusters = {text: {text} for text in texts}
    for a, b, _ in brute_force.find_similar_pairs(texts, texts):
        merged = clusters[a] | clusters[b]
        clusters.update(dict.fromkeys(merged, merged))
    assert_same_rows(
        cluster_spellings(table(session, "vpn string", list(zip(texts)))),
        [
            (text, min(members), len(members), min(members))
            for text, members in clusters.items()
        ],
    )


def test_incremental_refresh_matches_full_recompute(spark, store):
    texts = brute_force.generate_text_variants(3, [10, 12, 20], 12)
    queries_df, candidates_df = make_matcher_inputs(
        spark, texts[::3], texts[1::3] + texts[::2]
    )
    in_initial_load = F.col("candidate").isin(texts[1::3])
    store_matches(store, queries_df, candidates_df.filter(in_initial_load))
    assert not refresh_matches(store, candidates_df.filter(~in_initial_load)).isEmpty()
    assert collect_matches(store.read(BEST_MATCHES)) == collect_matches(
        exact.best_match(queries_df, candidates_df)
    )


@pytest.mark.parametrize("ladder", [[], [98, 95]])
def test_one_to_one_matches_sequential_greedy(spark, monkeypatch, ladder):
    monkeypatch.setattr(crosswalk, "stricter_cutoffs", lambda *_: ladder)
    texts = brute_force.generate_text_variants(
        4, [0, 10, 11, 20, 30], 30, alphabet="a0"
    )
    queries, candidates = texts[::2], texts[1::2]
    accepted = brute_force.match_greedily(
        brute_force.find_similar_pairs(queries, candidates)
    )
    expected = [
        (query, *accepted.get(query, (None, 0.0))) for query in set(queries) if query
    ]
    assert_same_rows(
        match_one_to_one(*make_matcher_inputs(spark, queries, candidates)), expected
    )


def test_selects_greedy_pairs_in_components_exceeding_task_limit(spark, tiny_limits):
    chain = [
        (f"q{n:02d}", f"c{n + step:02d}", 90.0) for n in range(9) for step in (0, 1)
    ]
    clique = [
        (f"r{a}", f"d{b}", 90.0 + (a == b + 1)) for a in range(3) for b in range(3)
    ]
    schema = "clean_query string, clean_candidate string, ratio double"
    pairs_df = table(spark, schema, chain + clique).selectExpr(
        "-ratio AS loss", "clean_query", "clean_candidate"
    )
    accepted = brute_force.match_greedily(chain + clique)
    assert_same_rows(
        select_greedy_pairs(pairs_df),
        [(-score, query, match) for query, (match, score) in accepted.items()],
    )


def roc_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_model_outperforms_similarity_ratio_on_holdout_reviews(spark, data_dir):
    holdout_df = (
        matches.match_accept_model(spark, data_dir)
        .join(matches.indel_pair_scores(spark, data_dir), "review_id")
        .join(
            read_table(spark, data_dir, "match_reviews").dropna(subset="accepted"),
            "review_id",
        )
    )
    probabilities, ratios, labels = zip(
        *collect_rows(holdout_df.select("probability", "ratio", "accepted"))
    )
    assert roc_auc(probabilities, labels) > roc_auc(ratios, labels) + 0.03


def test_saved_model_round_trips_and_single_class_training_returns_none(
    spark, tmp_path
):
    reviews_df = table(
        spark,
        "part_no string, vpn string, accepted boolean",
        [("AB-10", "ab10", True), ("AB-10", "AB-11", False)],
    )
    model = acceptance.train_acceptance(reviews_df)
    model.save(str(tmp_path / "model"))
    scored_df = acceptance.with_acceptance(
        reviews_df, PipelineModel.load(str(tmp_path / "model"))
    )
    assert_same_rows(scored_df, acceptance.with_acceptance(reviews_df, model))
    assert scored_df.filter("predicted != accepted").isEmpty()
    assert acceptance.train_acceptance(reviews_df.filter("accepted")) is None
    assert {
        row.probability
        for row in acceptance.with_acceptance(reviews_df, None).collect()
    } == {0.5}
