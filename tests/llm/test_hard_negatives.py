"""Test hard negative mining against a brute-force Python reference that scores every pair."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedsift.llm.hard_negatives import (
    ANCHOR_BLOCK_ROWS,
    DEFAULT_MINING_OPTIONS,
    MiningOptions,
    mine_hard_negatives,
)
from feedsift.llm.segment_bounds import VectorSummaries, prune_by_bounds
from feedsift.sources.tables import read_table
from tests.building import table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    INVALID_VECTORS,
    EMBEDDING_SCHEMA,
    quantize_vector,
    get_executed_plan,
    with_conflicting_columns,
)


def reference_triplets(rows, anchor_interval, options=DEFAULT_MINING_OPTIONS):
    quantized = [
        (id_, quantize_vector(vector, options.scale), label)
        for id_, vector, label in rows
    ]
    quantized, triplets = [row for row in quantized if None not in row], []
    for anchor_id, anchor, anchor_label in (
        row for row in quantized if row[0] % anchor_interval == 0
    ):
        ranked = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), id_, label)
            for id_, vector, label in quantized
        )
        positives = [
            (id_, -score)
            for score, id_, label in ranked
            if label == anchor_label and id_ != anchor_id
        ]
        negatives = [
            (id_, -score) for score, id_, label in ranked if label != anchor_label
        ]
        for positive_id, pos_score in positives[: options.positives]:
            band = [
                row
                for row in negatives
                if options.least_percent * pos_score
                <= 100 * row[1]
                <= options.most_percent * pos_score
            ]
            for rank, (negative_id, score) in enumerate(band[: options.negatives], 1):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, pos_score, score)
                )
    return triplets


def find_candidate_pairs(anchors, rows, low, high):
    pair_mask = np.ones((len(anchors), len(rows)), bool)
    pairs = prune_by_bounds(
        VectorSummaries.of(anchors), VectorSummaries.of(rows), pair_mask, low, high
    )
    scores = pairs.products(anchors, rows)
    return set(zip(*pairs.listed(np.ones(scores.shape, bool), scores)[:2]))


def test_triplets_match_reference_on_generated_embeddings(spark, data_root):
    embeddings = read_table(spark, str(data_root / "sf0.1"), "embeddings")
    triplets = mine_hard_negatives(embeddings, F.col("vec_id") % 50 == 0)
    assert_same_rows(triplets, reference_triplets(collect_rows(embeddings), 50))
    assert "Cartesian" not in get_executed_plan(
        triplets
    ) and "NestedLoop" not in get_executed_plan(triplets)


@pytest.mark.parametrize("tiled", [False, True])
def test_handles_ties_duplicates_label_skew_and_invalid_rows(
    spark, request, configure, tiled
):
    if tiled:
        request.getfixturevalue("tiny_limits")
        configure(ANCHOR_BLOCK_ROWS.key, 70)
    rng = random.Random(0)
    options = MiningOptions(positives=3, negatives=4)
    vectors = [
        [rng.choice((-0.5, 0.0, 0.25, 0.5)) for _ in range(9)] if n % 3 else [0.25] * 9
        for n in range(600)
    ]
    rows = [
        (n - 20, vector, rng.choice((0, 0, 1, 2, None)))
        for n, vector in enumerate(vectors)
    ]
    rows += [
        *rows[:9],
        (None, [0.5] * 9, 0),
        (700, [], 0),
        (702, [0.5], 1),
        (704, [0.5] * 9, 77),
    ]
    rows += [
        (706, [0.5] * 9, 8),
        (708, [-0.5] * 9, 8),
        *((800, vector, 0) for vector in INVALID_VECTORS),
    ]
    embeddings = table(spark, EMBEDDING_SCHEMA, rows)
    triplets = mine_hard_negatives(
        with_conflicting_columns(embeddings.repartition(5)),
        F.col("vec_id") % 2 == 0,
        options,
    )
    assert_same_rows(triplets, reference_triplets(rows, 2, options))


def test_scores_beyond_double_precision_are_exact(spark):
    vectors = np.random.default_rng(0).uniform(-1, 1, (40, 8)) * np.array(
        [1e6] * 4 + [1] * 4
    )
    embeddings = table(
        spark,
        EMBEDDING_SCHEMA,
        [(n, vector.tolist(), n % 2) for n, vector in enumerate(vectors)],
    )
    assert_same_rows(
        mine_hard_negatives(embeddings, F.lit(True)),
        reference_triplets(collect_rows(embeddings), 1),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [0.5], 0), (3, [0.5], 0)], [(2, [0.5], 0), (4, [0.5], 0)]]
)
def test_returns_empty_without_rows_anchors_or_negatives(spark, rows):
    assert (
        mine_hard_negatives(
            table(spark, EMBEDDING_SCHEMA, rows), F.col("vec_id") % 2 == 0
        ).collect()
        == []
    )


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 300),
    st.sampled_from([1, 200, 2**24]),
    st.sampled_from([1, -1, 0]),
)
def test_bounds_never_exclude_true_score(seed, dim, max_abs, correlation):
    anchor, other = np.random.default_rng(seed).integers(
        -max_abs, max_abs + 1, (2, 1, dim)
    )
    row = correlation * anchor if correlation else other
    score = (anchor * row).sum(axis=1)
    assert find_candidate_pairs(anchor, row, score, score) == {(0, 0)}


def test_bounds_prune_most_pairs_when_adjacent_components_are_similar():
    rng = np.random.default_rng(0)
    rows = rng.integers(-100, 100, (2000, 16)).repeat(4, axis=1) + rng.integers(
        -9, 10, (2000, 64)
    )
    scores = np.sort(rows[:50] @ rows.T, axis=1)
    assert (
        50 * 10
        <= len(find_candidate_pairs(rows[:50], rows, scores[:, -10], scores[:, -1]))
        < 0.01 * scores.size
    )
