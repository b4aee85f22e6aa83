"""Test quality signals against reference SQL and filter decisions against labels. Low-quality texts are synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as parquet
import pytest

from feedsift.llm import queries
from feedsift.llm.quality import QualityRule, drop_low_quality, evaluate_quality
from tests.building import table
from tests.comparing import assert_matches_sql, assert_same_rows, records, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    uses_python_udf,
    with_conflicting_columns,
    words_of,
)


def test_signals_match_sql(spark, data_dir, tmp_path):
    assert_matches_sql(
        queries.quality_report(spark, data_dir).drop("kept", "failed_rules"),
        queries.QUALITY_SIGNALS_SQL,
        data_dir,
    )
    parquet.write_table(
        documents(spark, [*EDGE_CASE_TEXTS, "a\n \na\n \na\r"]).toArrow(),
        tmp_path / "documents.parquet",
    )
    edge_case_report = queries.quality_report(spark, str(tmp_path)).drop(
        "kept", "failed_rules"
    )
    assert_matches_sql(edge_case_report, queries.QUALITY_SIGNALS_SQL, tmp_path)


def test_counts_words_in_repeated_ngrams(spark):
    ngram = "a b c d e f g h"
    texts = [
        ngram,
        "z " * 8,
        "z " * 9,
        f"{ngram} x {ngram}",
        f"{ngram} i x y {ngram} i",
        f"{ngram} {ngram.upper()}",
    ]
    assert collect_rows(
        evaluate_quality(documents(spark, texts))[["n_repeat_words"]]
    ) == [(0,), (0,), (9,), (16,), (18,), (0,)]


def test_each_low_quality_text_fails_expected_rule(spark):
    clean = prose(1, 120)
    text_by_rule = {
        "too_short": prose(1, 19),
        "repeated_passages": f"{clean} {clean}",
        "odd_word_lengths": " ".join(word * 5 for word in clean.split()),
        "many_symbols": clean.replace(" ", " | "),
        "shouting": clean.upper(),
        "few_stop_words": " ".join(word for word in clean.split() if len(word) > 3),
        "repeated_lines": clean + "\nmenu" * 30,
        "bullet_list": "- " + clean.replace("\n", "\n- "),
        "teasers": clean.replace("\n", "...\n"),
    }
    passed, *failed = collect_rows(
        evaluate_quality(documents(spark, [clean, *text_by_rule.values()]))[
            "failed_rules", "kept"
        ]
    )
    assert passed == ([], True)
    assert all(
        name in rules and not kept for name, (rules, kept) in zip(text_by_rule, failed)
    )


def test_filter_decisions_match_labels(spark, data_dir):
    labels = {row["doc_id"]: row["quality"] for row in records(data_dir, "labels")}
    decisions = collect_rows(
        queries.quality_report(spark, data_dir).filter("n_words >= 20")[
            "doc_id", "kept"
        ]
    )
    correct = [kept == labels[doc_id] for doc_id, kept in decisions if doc_id in labels]
    assert sum(correct) >= 0.98 * len(correct)


def test_applies_custom_rules_and_rejects_unknown_signals(spark):
    docs = documents(spark, ["two words", "now three words", None])
    assert collect_rows(
        drop_low_quality(docs, [QualityRule("pair", "n_words", 2, 2)])[["doc_id"]]
    ) == [(0,)]
    assert drop_low_quality(docs, []).count() == 3
    with pytest.raises(ValueError, match="signals"):
        QualityRule("unknown", "charm")


def test_handles_edge_case_inputs(spark):
    docs = with_conflicting_columns(documents(spark, [prose(1, 50), None], [None]))
    assert_same_rows(
        drop_low_quality(docs.union(docs)), collect_rows(docs.filter("doc_id = 0")) * 2
    )
    assert collect_rows(evaluate_quality(docs)["n_words", "kept", "key"]) == [
        (50, True, "theirs"),
        (0, False, "theirs"),
    ]
    assert evaluate_quality(documents(spark, [])).count() == 0


def test_plan_splits_text_once_without_shuffle_or_python_udf(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for result in (
        evaluate_quality(docs).filter("kept AND n_words > 5"),
        drop_low_quality(docs),
    ):
        assert (
            not uses_python_udf(result)
            and "Exchange" not in get_executed_plan(result)
            and get_executed_plan(result).count("split(") == 1
        )


def test_base_signals_match_reference(spark, data_dir):
    expected = []
    for doc in records(data_dir, "documents"):
        words, lines = words_of(doc["text"]), list(
            filter(words_of, (doc["text"] or "").split("\n"))
        )
        ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(ngrams)
        repeated_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
        chars = "".join(words)
        n_repeated_lines = len(lines) - len(set(lines))
        n_symbols = sum(map(chars.count, "#*$%&|<>"))
        expected.append(
            (
                doc["doc_id"],
                len(words),
                len(chars),
                n_symbols,
                n_repeated_lines,
                len(repeated_positions),
            )
        )
    assert_same_rows(
        queries.quality_report(spark, data_dir).drop(
            "base_failed", "kept", "failed_rules"
        ),
        expected,
    )


def test_stop_word_rule_applies_only_to_supported_languages(spark):
    latin = " ".join(word for word in prose(1, 90).split() if len(word) > 3)
    cyrillic = latin.translate(
        str.maketrans("abcdefghijklmnopqrstuvwxyz", "абцдефгхийклмнопярстувшжыз")
    )
    rows = [(cyrillic, None), (latin, "fi"), (latin, "en-GB"), (latin, None)]
    docs = table(spark, "text string, lang string", rows)
    assert collect_rows(evaluate_quality(docs)[["kept"]]) == [
        (True,),
        (True,),
        (False,),
        (False,),
    ]
    assert collect_rows(drop_low_quality(docs.drop("lang"))) == [(cyrillic,)]
