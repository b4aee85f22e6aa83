"""Test that the q-gram prefix filter keeps all true matches and prunes pairs that share only a common substring."""

from __future__ import annotations

import itertools
import random
import string

import numpy as np
import pytest

from feedsift.limits import BUCKET_TILE_ROWS
from feedsift.matching import exact, rare_grams, similarity_join
from feedsift.matching.rare_grams import GRAM_SIZES
from tests import brute_force
from tests.building import make_matcher_inputs
from tests.comparing import assert_same_rows

ALPHABET = string.ascii_lowercase + string.digits


def generate_from_template(rng, *parts):
    """Concatenate ``parts``, keeping strings as is and replacing each integer with that many random characters."""
    return "".join(
        part if isinstance(part, str) else "".join(rng.choices(ALPHABET, k=part))
        for part in parts
    )


def add_typos(rng, text, num_deletions, num_insertions):
    characters = list(text)
    for _ in range(num_deletions):
        del characters[rng.randrange(len(characters))]
    for _ in range(num_insertions):
        characters.insert(rng.randrange(len(characters) + 1), rng.choice(ALPHABET))
    return "".join(characters)


# Two shared substrings leave no room for nine trigrams, and the fallback bigrams collide more often by chance.
@pytest.mark.parametrize(
    ("parts", "share"),
    [((15, "acmemedical", 16), 0.01), ((6, "sterile", 14, "latexfree", 6), 0.04)],
)
def test_unrelated_strings_with_shared_infixes_yield_few_candidate_pairs(
    spark, monkeypatch, parts, share
):
    monkeypatch.setattr(similarity_join, "_verified", lambda pairs_df: pairs_df)
    rng = random.Random(1)
    texts = [generate_from_template(rng, *parts) for _ in range(4_000)]
    assert (
        exact.find_similar_forms(
            *make_matcher_inputs(spark, texts[:2_000], texts[2_000:])
        ).count()
        < share * 2_000**2
    )


@pytest.mark.parametrize("tile_rows", [40, 200])
def test_pairs_at_cutoff_boundary_match_brute_force(spark, tile_rows):
    session = spark.newSession()
    rng = random.Random(tile_rows)
    session.conf.set(BUCKET_TILE_ROWS.key, tile_rows)
    queries = [generate_from_template(rng, 9, "acmemedical", 10) for _ in range(110)]
    queries += [
        generate_from_template(rng, 1, "acmemedicalsuppliesandgloves", 1)
        for _ in range(15)
    ]
    candidates = [add_typos(rng, text, 3, 3) for text in queries]
    candidates += [
        add_typos(rng, text, *rng.choices(range(5), k=2)) for text in queries
    ]
    result_df = exact.find_similar_forms(
        *make_matcher_inputs(session, queries, candidates)
    )["clean_query", "clean_candidate", "ratio"]
    assert_same_rows(
        result_df, list(brute_force.find_similar_pairs(queries, candidates))
    )


@pytest.mark.parametrize("wanted", [1, 3, 9])
def test_selects_disjoint_grams_with_minimum_cost(wanted):
    costs = np.random.default_rng(wanted).random((len(GRAM_SIZES), 20, 10))
    for size_idx, size in enumerate(GRAM_SIZES):
        costs[size_idx, :, :size] = np.inf

    def compute_min_cost(gram_costs, start, remaining):
        grams = [
            (size_idx, end)
            for size_idx, size in enumerate(GRAM_SIZES)
            for end in range(start + size, 11 - remaining)
        ]
        return (
            min(
                (
                    gram_costs[gram]
                    + compute_min_cost(gram_costs, gram[1], remaining - 1)
                    for gram in grams
                ),
                default=np.inf,
            )
            if remaining
            else 0
        )

    for text_idx, (starts, sizes) in enumerate(
        zip(*rare_grams._select_cheapest_disjoint_grams(costs, wanted))
    ):
        assert all(
            start + size <= next_start
            for (start, next_start), size in zip(itertools.pairwise(starts), sizes)
        )
        total_cost = costs[
            np.searchsorted(GRAM_SIZES, sizes), text_idx, starts + sizes
        ].sum()
        assert total_cost == pytest.approx(
            compute_min_cost(costs[:, text_idx], 0, wanted)
        )
