"""Tests for the suffix array search against SQL and hand-computed results. All benchmark items are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pyarrow.parquet as parquet
import pytest

from feedsift.llm import decontamination, queries
from feedsift.llm.decontamination import (
    BENCHMARK_BLOCK_BYTES,
    SHARD_BYTES,
    drop_contaminated,
    find_contamination,
)
from feedsift.storage.scratch import materialize
from tests.building import make_arrow_table, table
from tests.comparing import assert_matches_sql, assert_same_rows, records, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"


def test_overlap_matches_sql_without_shuffle(spark, data_dir):
    overlap = queries.benchmark_overlap(spark, data_dir)
    assert_matches_sql(
        overlap.drop("longest_match"), queries.BENCHMARK_OVERLAP_SQL, data_dir
    )
    plan = get_executed_plan(overlap.filter("contaminated"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("block_bytes", [BENCHMARK_BLOCK_BYTES.default, 400])
def test_repetitive_and_edge_case_texts_match_sql_for_any_block_size(
    spark, tmp_path, configure, block_bytes
):
    configure(BENCHMARK_BLOCK_BYTES.key, block_bytes)
    configure(SHARD_BYTES.key, 5_000)
    rng = random.Random(1)

    def make_repetitive_text(n_words):
        return " ".join(rng.choices(["a", "A,", "b"], k=n_words))

    items = [
        *map(make_repetitive_text, [9, 12, 13, 14, 20, 40, 40, 60, 60]),
        None,
        "...",
        "ONE",
        "again and " * 20,
        "İß 😀",
    ]
    tables = {
        "benchmark": make_arrow_table(
            ITEM_SCHEMA, [*enumerate(items), (0, items[0]), (99, items[4])]
        ),
        "documents": documents(
            spark,
            [*map(make_repetitive_text, range(0, 400, 5)), *EDGE_CASE_TEXTS, *items],
        ).toArrow(),
    }
    for name, arrow_table in tables.items():
        parquet.write_table(arrow_table, tmp_path / f"{name}.parquet")
    overlap = queries.benchmark_overlap(spark, str(tmp_path))
    assert_matches_sql(
        overlap.drop("longest_match"), queries.BENCHMARK_OVERLAP_SQL, tmp_path
    )


def test_additional_blocks_materialize_only_matches_for_distinct_texts(
    spark, configure, tiny_limits, monkeypatch
):
    items = [prose(seed, 40) for seed in range(6)]
    texts = [
        *(prose(seed, 200) for seed in range(10, 60)),
        *[" ".join(items)] * 30,
        items[3],
        None,
        "",
    ]
    docs = with_conflicting_columns(documents(spark, texts)).selectExpr(
        "*", "map(1, 2) AS unhashable"
    )
    benchmark = table(spark, ITEM_SCHEMA, list(enumerate(items)))
    materialized = []
    single_block_result = collect_rows(find_contamination(docs, benchmark))

    def materialize_spy(df):
        materialized.append(materialize(df))
        return materialized[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    configure(BENCHMARK_BLOCK_BYTES.key, sum(map(len, items)) // 2)
    assert_same_rows(find_contamination(docs, benchmark), single_block_result)
    assert len(materialized) == 3 and all(
        df.count() <= 2 and "row" not in df.columns for df in materialized
    )


def test_reports_longest_matches_and_offsets(spark):
    item = prose(1, 40).split()
    texts = [
        " ".join(["x", "y", *item[5:30], "z", *item[:13]]),
        " ".join(item[:7]),
        " ".join(item[7:14]),
    ]
    result = find_contamination(
        documents(spark, texts).coalesce(1),
        table(spark, ITEM_SCHEMA, [(8, " ".join(item))]),
    )
    assert collect_rows(result["matches", "longest_match", "n_hit", "item_ids"]) == [
        ([{"start": 2, "length": 25}, {"start": 28, "length": 13}], 25, 38, ["8"]),
        ([], 0, 0, []),
        ([], 0, 0, []),
    ]


def test_handles_edge_case_inputs_and_threshold_boundary(spark):
    item = prose(1, 13)
    rows = [
        (1, f"{item} {prose(2, 247)}", None),
        (2, f"{item} {prose(2, 248)}", None),
        (None, None, None),
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, rows * 2))
    benchmark = table(spark, ITEM_SCHEMA, [(None, item)])
    assert_same_rows(
        drop_contaminated(docs, benchmark), docs.filter("NOT doc_id <=> 1")
    )
    assert find_contamination(docs, benchmark).first()["n_words"] == 260
    assert_same_rows(drop_contaminated(docs, table(spark, ITEM_SCHEMA, [])), docs)
    assert find_contamination(documents(spark, []), benchmark).isEmpty()


def test_overlap_matches_brute_force_ngram_lookup(spark, data_dir):
    def tokenize(row):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(row["text"]))
        )

    items_by_ngram, expected = defaultdict(set), []
    for item in records(data_dir, "benchmark"):
        for start in range(max(len(tokens := tokenize(item)) - 12, bool(tokens))):
            items_by_ngram[tokens[start : start + 13]].add(item["item_id"])
    sizes = set(map(len, items_by_ngram))
    for doc in records(data_dir, "documents"):
        tokens = tokenize(doc)
        hits = [
            (start, size)
            for size in sizes
            for start in range(len(tokens) - size + 1)
            if tokens[start : start + size] in items_by_ngram
        ]
        item_ids = set().union(
            *(items_by_ngram[tokens[start : start + size]] for start, size in hits)
        )
        expected.append(
            (
                doc["doc_id"],
                len(tokens),
                len({start + n for start, size in hits for n in range(size)}),
                len(item_ids),
            )
        )
    assert_same_rows(
        queries.benchmark_overlap(spark, data_dir)[
            "doc_id", "n_words", "n_hit", "n_items"
        ],
        expected,
    )
