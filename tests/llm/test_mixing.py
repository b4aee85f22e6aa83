"""Test that source mixes meet their word targets, interleave evenly and are reproducible."""

from __future__ import annotations

import bisect
import itertools
import math
from collections import Counter

import pytest

from feedsift.llm import queries
from feedsift.llm.mixing import build_cyclic_weights, plan_mix
from tests.building import table
from tests.comparing import assert_same_rows, records, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    uses_python_udf,
    with_conflicting_columns,
    words_of,
)


def redistribute_targets(sizes):
    """Compute per-source targets from cyclic weights 1, 2, 3, redistributing any excess over a three-epoch cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        if not (
            capped := [
                source
                for source, weight in weights.items()
                if scale * weight > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(result, docs):
    rows = collect_rows(result)
    sizes = Counter()
    sampled_words = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(words_of(doc["text"]))
    targets = redistribute_targets(sizes)
    assert Counter(row[:2] for row in rows) == Counter(
        (doc["doc_id"], len(words_of(doc["text"]))) for doc in docs
    )
    for _, size, source_size, target, n_words, source, _ in rows:
        assert (source_size, target) == (
            sizes[source],
            pytest.approx(targets[source]),
        ) and 0 <= n_words <= 3 * size
        sampled_words[source] += n_words
    assert all(
        abs(sampled_words[source] - target) <= max(4, 0.005 * target)
        for source, target in targets.items()
    )


def reference_schedule(targets, block_words=1024):
    """Yield the source for each point in the golden-ratio sequence, skipping sources that need no more blocks."""
    sources = sorted(targets, key=lambda source: (source is not None, source))
    upper_bounds = list(itertools.accumulate(targets[source] for source in sources))
    remaining_blocks = {
        source: math.ceil(math.ceil(target) / block_words)
        for source, target in targets.items()
    }
    for step in range(1, math.ceil(round(upper_bounds[-1]) / block_words) + 1):
        source = sources[
            bisect.bisect_right(
                upper_bounds, step * (5**0.5 - 1) / 2 % 1 * upper_bounds[-1]
            )
        ]
        remaining_blocks[source] -= 1
        if remaining_blocks[source] >= 0:
            yield source


def test_mix_meets_targets_and_follows_golden_ratio_schedule(spark, data_dir):
    result = queries.source_mix(spark, data_dir)
    assert_meets_targets(result, records(data_dir, "documents"))
    assert not uses_python_udf(result)
    rows = collect_rows(result)
    source_by_slot = {
        int(slot): source
        for *_, source, slots in rows
        for slot in slots.split(",")
        if slot
    }
    expected_order = list(
        reference_schedule({source: target for _, _, _, target, _, source, _ in rows})
    )
    actual_order = (source_by_slot[slot] for slot in range(len(source_by_slot)))
    assert all(source in actual_order for source in expected_order) and len(
        expected_order
    ) > 0.9 * len(source_by_slot)


def test_small_sources_hit_epoch_cap_and_mix_is_deterministic(spark, configure):
    rows = [(n, prose(n, 200), "a") for n in range(20)] + [
        (30, prose(30, 7), "b"),
        (31, prose(31, 900), "é"),
    ]
    rows += (
        [(None, text, None) for text in EDGE_CASE_TEXTS]
        + [(40, "twin row", "Z")] * 2
        + [(41, "", "wordless")]
    )
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows))
    mix = plan_mix(docs, build_cyclic_weights(docs))
    assert_meets_targets(mix.taken(), docs.toArrow().to_pylist())
    first_run = collect_rows(mix.taken())
    mixed = mix.documents(docs)
    copies = Counter(row[0] for row in collect_rows(mixed))
    assert mixed.columns == docs.columns and [
        copies[doc_id] for doc_id in (30, 31, 40, 41)
    ] == [3, 3, 6, 0]
    configure("spark.sql.shuffle.partitions", 3)
    assert_same_rows(
        plan_mix(docs.repartition(4), build_cyclic_weights(docs)).taken(), first_run
    )


def test_sliding_windows_of_blocks_match_target_proportions(spark):
    texts = [
        " ".join(f"{'abc'[doc % 3]}{doc}.{word}" for word in range(37))
        for doc in range(90)
    ]
    docs = documents(spark, texts, "abc")
    weights = table(
        spark, "source string, weight double", [("a", 3), ("b", 1), ("absent", 5)]
    )
    blocks = sorted(
        collect_rows(plan_mix(docs, weights, share=0.3, block_words=10).blocks(docs))
    )
    assert [slot for slot, _, _ in blocks] == list(range(100))
    assert all(
        [word[0] for word in text.split()] == [source] * 10
        for _, source, text in blocks
    )
    assert len({word for _, _, text in blocks for word in text.split()}) == 1_000
    sources = "".join(source for _, source, _ in blocks)
    assert "c" not in sources and all(
        abs(sources[start : start + 20].count("b") - 5) <= 1 for start in range(80)
    )


def test_sources_smaller_than_one_block_meet_their_targets(spark):
    tiny_sources = [None, *(f"tiny{n}" for n in range(30))]
    rows = [(n, "word " * 10_000, "ab"[n % 2]) for n in range(60)]
    rows += [
        (100 + n, prose(n, 100 if n % 3 == 1 else 1), source)
        for n, source in enumerate(tiny_sources)
    ]
    docs = table(spark, DOCUMENT_SCHEMA, rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words_of(text))
    mix = plan_mix(docs, build_cyclic_weights(docs), block_words=1024)
    copies = Counter(
        source for (source,) in collect_rows(mix.documents(docs)[["source"]])
    )
    assert [copies[source] for source in tiny_sources] == [3] * len(tiny_sources)

    blocks = sorted(collect_rows(mix.blocks(docs)))
    assert [slot for slot, _, _ in blocks] == list(range(len(blocks)))
    for source, target in redistribute_targets(sizes).items():
        *full_sizes, last_size = [
            len(text.split())
            for _, block_source, text in blocks
            if block_source == source
        ]
        assert (
            set(full_sizes) <= {1024}
            and 0 < last_size <= 1024
            and sum(full_sizes) + last_size == pytest.approx(target, abs=1)
        )
    assert (
        8
        < sum(source in tiny_sources for _, source, _ in blocks[: len(blocks) // 2])
        < 23
    )


def test_row_counts_match_sampled_word_counts(spark, any_limits):
    rows = [(n, prose(n, 10 + n), "aab"[n % 3]) for n in range(30)] + [
        (None, prose(99, 25), None)
    ] * 30
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [*rows, (50, None, "a"), (51, " ", "b"), (52, "left out", "c")],
    )
    weights = table(
        spark, "source string, weight double", [("a", 1), ("b", 3), (None, 5)]
    )
    mix = plan_mix(docs, weights, seed=3)
    expected = Counter()
    for doc_id, size, sampled_words in collect_rows(
        mix.taken()["doc_id", "size", "taken"]
    ):
        expected[doc_id] += (2 * sampled_words + size) // (2 * size) if size else 0
    assert Counter(row[0] for row in collect_rows(mix.documents(docs))) == +expected
    assert 30 < expected[None] < 60 and {0, 1, 2} <= set(expected.values())


def test_empty_corpus_returns_empty_mix(spark):
    docs = documents(spark, [])
    mix = plan_mix(docs, build_cyclic_weights(docs))
    assert mix.taken().isEmpty() and mix.documents(docs).isEmpty()
