"""Test license matching against a brute-force Python reference. Copyright holders are fictional."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedsift.llm import queries
from feedsift.llm.license_templates import (
    DEFAULT_TEMPLATES,
    LicenseTemplate,
    make_phrase_template,
    plain_words,
)
from feedsift.llm.licenses import (
    LicenseIndex,
    Vocabulary,
    build_license_index,
    drop_denied_licenses,
    get_license_evidence,
    scan_licenses,
)
from tests.building import table
from tests.comparing import assert_matches_sql, assert_same_rows, records, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)


def index_of(templates, seed=0):
    vocabulary = Vocabulary(templates)
    return LicenseIndex(
        templates, vocabulary, np.random.default_rng(seed).random(vocabulary.size)
    )


def scan_texts(index, texts):
    results = index.scan(pa.array(texts, pa.string())).field("licenses").to_pylist()
    fields = ("word", "template", "label", "score")
    return [
        (text_idx, *map(match.get, fields))
        for text_idx, matches in enumerate(results)
        for match in matches
    ]


def word_lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for j, right_word in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_word == right_word
                else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def contains_phrase(words, phrase):
    return any(words[i : i + len(phrase)] == phrase for i in range(len(words)))


def reference_matches(templates, texts):
    for text_idx, words in enumerate(map(plain_words, texts)):
        for template_idx, template in enumerate(templates):
            key_phrase, size = template.key_phrases[0], len(template.words)
            for position in (
                i
                for i in range(len(words))
                if words[i : i + len(key_phrase)] == key_phrase
            ):
                start = position - template.lead
                window = words[
                    max(start - template.slack, 0) : start + size + template.slack
                ]
                score = word_lcs_length(template.words, window) / size
                excluded = any(
                    contains_phrase(window, plain_words(phrase))
                    for phrase in template.unless
                )
                if (
                    score >= template.min_share
                    and all(contains_phrase(window, k) for k in template.key_phrases)
                    and not excluded
                ):
                    yield text_idx, position, template_idx, template.label, score


def test_report_matches_sql_and_labels_additional_notices(spark, data_dir):
    report = queries.license_findings(spark, data_dir)
    assert_matches_sql(
        report.drop("labels", "score"), queries.LICENSE_PHRASES_SQL, data_dir
    )
    texts = {
        doc["doc_id"]: " ".join(plain_words(doc["text"] or ""))
        for doc in records(data_dir, "documents")
    }
    for doc_id, base_labels, labels, score in collect_rows(
        report["doc_id", "base_labels", "labels", "score"]
    ):
        extra_labels = {
            f"gpl-{version}"
            for version in re.findall(
                r"gnu general public license version (\d)", texts[doc_id]
            )
        }
        extra_labels |= (
            {"all-rights-reserved"} if "all rights reserved" in texts[doc_id] else set()
        )
        assert labels == ",".join(
            sorted(extra_labels.union(filter(None, base_labels.split(","))))
        ) and score == bool(labels)


@settings(deadline=None)
@given(
    st.lists(st.text("abcdx", max_size=30).map(" ".join), max_size=4),
    st.integers(0, 99),
)
def test_finds_all_matches_regardless_of_word_frequencies(texts, seed):
    templates = [
        *(
            make_phrase_template("one", "a"),
            make_phrase_template("overlapping", "a a"),
            make_phrase_template("barred", "b c", "c d"),
        ),
        *(
            LicenseTemplate("loose", "a b [c] d a b", 0.5, 2),
            LicenseTemplate("keys", "d [a b] c c [d] b", 0.7, 1, ("x x",)),
        ),
    ]
    assert_same_rows(
        scan_texts(index_of(templates, seed), texts),
        list(reference_matches(templates, texts)),
    )


def test_scan_matches_reference_on_edited_notices():
    rng, texts = random.Random(0), []
    for i, template in enumerate(DEFAULT_TEMPLATES * 4):
        edits = (
            rng.choices([word, "", "other", f"{word} added"], [30, 1, 1, 2])[0]
            for word in template.words
        )
        texts.append(f"{prose(i, i % 20)} {' '.join(edits)} {prose(-i, i % 3)}")
    expected = list(reference_matches(DEFAULT_TEMPLATES, texts))
    assert_same_rows(scan_texts(index_of(DEFAULT_TEMPLATES), texts), expected)
    assert sum(score < 1 for *_, score in expected) > 10


BSD_HEADER = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
 *    following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
 *    following disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_THIRD_CLAUSE = """ * 3. Neither the name of Example Widgets Ltd nor the names of its contributors may be used to endorse
 *    or promote products derived from this software without specific prior written permission."""
LGPL_HEADER = """# Frobnicate is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
# General Public License as published by the Free Software Foundation; either version 2.1 of the License, or later."""


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (BSD_HEADER, {"bsd-2-clause"}),
        (BSD_HEADER + BSD_THIRD_CLAUSE, {"bsd-3-clause"}),
        (LGPL_HEADER, {"lgpl-2.1"}),
        (LGPL_HEADER.replace("Lesser", "").replace("2.1", "3"), {"gpl-3"}),
        (LGPL_HEADER.replace("version 2.1", "version 9"), set()),
        ("// SPDX-License-Identifier: Apache-2.0", {"apache-2"}),
        ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0", {"cc-by-nc-sa"}),
        (
            '<a rel="license" href="https://creativecommons.org/licenses/by/4.0/">',
            {"cc-by"},
        ),
        ("http://creativecommons.org/licenses/by-nc/3.0/de/", {"cc-by-nc"}),
        ("https://creativecommons.org/licenses/by-nc-nd/2.5", {"cc-by-nc-nd"}),
        (
            "See <https://www.gnu.org/licenses/old-licenses/lgpl-2.1.html>.",
            {"lgpl-2.1"},
        ),
        ("@license https://opensource.org/licenses/BSD-3-Clause", {"bsd-3-clause"}),
        (
            "Read about them at creativecommons.org/licenses or gnu.org/licenses/.",
            set(),
        ),
        (
            "Permission is hereby granted, free of charge, to park here without restriction.",
            set(),
        ),
        (
            "She studied at MIT under the license of an Apache elder; cc: by noon.",
            set(),
        ),
    ],
)
def test_distinguishes_related_licenses_and_avoids_false_positives(text, labels):
    assert {
        match[3] for match in scan_texts(index_of(DEFAULT_TEMPLATES), [text])
    } == labels


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["é", "😀", " ", "\n", "-", " A ", " É.b ", "x"])).map(
            "".join
        ),
        max_size=5,
    )
)
def test_spans_are_code_point_offsets_in_original_text(texts):
    results = (
        index_of([make_phrase_template("made-up", "a É b")])
        .scan(pa.array(["ü", *texts])[1:])
        .field("licenses")
        .to_pylist()
    )
    expected = [
        [match.span() for match in re.finditer(r"A[ \n-]+É\.b", text)] for text in texts
    ]
    assert [
        [(match["start"], match["end"]) for match in matches] for matches in results
    ] == expected


def test_evidence_quotes_best_match_per_label(spark):
    texts = [
        "Größe: CC by-NC, cc BY nc. All Rights Reserved",
        f"{LGPL_HEADER.replace('either', '')}\n{LGPL_HEADER}",
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    evidence = get_license_evidence(docs, index_of(DEFAULT_TEMPLATES), margin=8)
    start = texts[1].rindex("GNU")
    end = texts[1].rindex(" as published")
    expected = [
        (0, "all-rights-reserved", 1, 1.0, 27, 46, " BY nc. All Rights Reserved"),
        (0, "cc-by-nc", 2, 1.0, 7, 15, "Größe: CC by-NC, cc BY "),
        (1, "lgpl-2.1", 2, 1.0, start, end, texts[1][start - 8 : end + 8]),
    ]
    assert_same_rows(evidence, expected)
    assert "Exchange" not in get_executed_plan(evidence)
    assert get_license_evidence(
        documents(spark, []), index_of(DEFAULT_TEMPLATES)
    ).isEmpty()


def test_indexes_words_with_lowest_corpus_frequency(spark):
    docs = documents(
        spark,
        ["under the tree", "the MIT campus", "under MIT the", "license " * 9, None],
    )
    index = build_license_index(
        docs, [make_phrase_template("mit", "the license under MIT")]
    )
    indexed = {
        word
        for word, word_id in index.vocabulary.numbers.items()
        if index.n_postings[word_id]
    }
    assert indexed == {"license", "under"}


def test_handles_edge_case_inputs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "under the",
        "MIT license",
        "under the mit licenseé",
        *["(CC_BY-NC) " * 20_000] * 2,
    ]
    docs = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [(None, text, None) for text in texts])
    ).coalesce(1)
    index = build_license_index(docs)
    scanned = scan_licenses(docs, index)
    expected = [
        (len(plain_words(text or "")), 20_000 if "CC_BY" in (text or "") else 0)
        for text in texts
    ]
    assert collect_rows(
        scanned.selectExpr("n_words", "size(licenses)")
    ) == expected and "Exchange" not in get_executed_plan(scanned)
    assert (
        collect_rows(drop_denied_licenses(docs, index, ["cc-by-nc"]))
        == collect_rows(docs)[:-2]
    )
    empty_docs = documents(spark, [])
    assert scan_licenses(empty_docs, build_license_index(empty_docs)).collect() == []
