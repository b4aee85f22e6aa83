"""Test toxicity scoring on held-out documents. The 'insults' are invented words."""

from __future__ import annotations

import base64
import random
import re
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as parquet
import pytest

from feedsift.llm import queries, word_cues
from feedsift.llm.toxicity import WINDOWS_PER_PASSAGE, fit_toxicity, score_toxicity
from feedsift.llm.training import sigmoid
from feedsift.llm.word_cues import NGRAMS, STRIDE, SUFFIXES, WINDOW
from feedsift.llm.words import Words, splitmix64
from tests.building import table
from tests.comparing import assert_same_rows, records, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def insulting(seed, words, insults=("grumbleface", "grumblehead", "snarf")):
    rng = random.Random(seed)
    clean_words = prose(seed, words).split()
    return " ".join(
        rng.choice(insults) if n % 30 == 7 else word
        for n, word in enumerate(clean_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [(prose if n % 5 else insulting)(n, 40 + n % 150) for n in range(300)]
    labels = [(n, int(n % 5 == 0)) for n in range(299)] + [
        (299, None),
        (None, 1),
        (5_000, 1),
    ]
    return fit_toxicity(
        documents(spark, texts), table(spark, LABEL_SCHEMA, labels), steps=80
    )


def test_held_out_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    labels = {row["doc_id"]: row["toxic"] for row in records(data_dir, "labels")}
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    scored = collect_rows(queries.toxicity_scores(spark, data_dir))
    assert {row[0] for row in scored if row[1]} >= held_out and all(
        0 <= row[2] <= 1 for row in scored
    )
    correct = [
        predicted == labels[doc_id]
        for doc_id, _, _, predicted in scored
        if doc_id in held_out
    ]
    assert sum(correct) >= 0.93 * len(correct)

    flipped = [
        1 - toxic if doc_id in held_out else toxic for doc_id, toxic in labels.items()
    ]
    parquet.write_table(
        pa.table({"doc_id": list(labels), "toxic": flipped}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(Path(data_dir) / "documents.parquet")
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scored)


def reference_word_vector(model, log_odds, word):
    def pack_bytes(ngram):
        return int.from_bytes(ngram.rjust(8, b"\0"), "little")

    features = [Words.of(pa.array([word.decode()])).hashes().tolist()]
    features += [
        [pack_bytes(word[i : i + size]) for i in range(max(len(word) - size, 0) + 1)]
        for size in NGRAMS
    ]
    features += [[pack_bytes(word[:size])] for size in NGRAMS] + [
        [pack_bytes(word[-size:])] for size in SUFFIXES
    ]
    hashes_by_kind = (
        splitmix64(np.array(values, np.uint64) + np.uint64(kind)).tolist()
        for kind, values in enumerate(features)
    )
    word_hash, *ngram_hashes = pooled = [
        max(hashes, key=lambda h: log_odds.get(h, 0)) for hashes in hashes_by_kind
    ]
    word_embeddings = model.weights["words"]
    ngram_embeddings = model.weights["grams"]
    mean = np.mean(
        [ngram_embeddings[h % len(ngram_embeddings)] for h in ngram_hashes], axis=0
    )
    return np.array(
        [
            *word_embeddings[word_hash % len(word_embeddings)],
            *mean,
            *(log_odds.get(h, 0) for h in pooled),
            1,
        ]
    )


def reference_window_probability(weights, vectors):
    padded = vectors + [0 * vectors[0]] * (WINDOW - len(vectors))
    states = [[], []]
    for direction, sequence in enumerate((padded, padded[::-1])):
        state = np.zeros(weights["recurrent"].shape[2])
        for vector in sequence:
            input_proj = np.split(weights["input"][direction] @ vector, 3)
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            update_gate = sigmoid(input_proj[0] + hidden_proj[0])
            reset_gate = sigmoid(input_proj[1] + hidden_proj[1])
            state = update_gate * state + (1 - update_gate) * np.tanh(
                input_proj[2] + reset_gate * hidden_proj[2]
            )
            states[direction].append(state)
    outputs = np.hstack([states[0], states[1][::-1]])[: len(vectors)]
    pooled = np.average(outputs, axis=0, weights=np.exp(outputs @ weights["attention"]))
    return sigmoid(pooled @ weights["output"] + weights["bias"][0])


@pytest.mark.parametrize("in_tiny_pieces", [False, True])
def test_scores_match_sliding_window_reference(model, monkeypatch, in_tiny_pieces):
    if in_tiny_pieces:
        monkeypatch.setattr(word_cues, "_CUES_AT_ONCE", 7)
        monkeypatch.setattr(word_cues, "_WINDOWS_AT_ONCE", 3)
    texts = [
        f"{prose(7, 400)} {insulting(8, 70)}",
        "a",
        insulting(9, 65, ["Überallgrumbleköpfe"]),
        prose(10, 64),
    ]
    log_odds = dict(zip(model.cues.tolist(), model.evidence.tolist()))
    expected = []
    for text in texts:
        words = re.findall(rb"[0-9a-z\x80-\xff]+", text.lower().encode())
        vectors = [reference_word_vector(model, log_odds, word) for word in words]
        starts = range(0, max(len(words) - WINDOW + STRIDE, 1), STRIDE)
        probs = [
            reference_window_probability(model.weights, vectors[start : start + WINDOW])
            for start in starts
        ]
        passages = np.lib.stride_tricks.sliding_window_view(
            probs, min(len(probs), WINDOWS_PER_PASSAGE)
        )
        expected.append(
            sigmoid(model.calibration @ [max(probs), passages.mean(axis=1).max(), 1])
        )
    assert model.scores(pa.array(texts)).to_pylist() == pytest.approx(
        expected, abs=1e-4
    )


@pytest.mark.parametrize("encode", [base64.b64encode, base64.b16encode])
def test_memory_is_bounded_for_large_text_without_whitespace(model, encode):
    text = pa.array([encode(random.Random(0).randbytes(2 << 20)).decode()])
    tracemalloc.start()
    model.scores(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20


def test_detects_toxic_passage_anywhere_in_long_text(model):
    clean = prose(900, 8_000)
    passage = insulting(901, 300)
    texts = [
        clean,
        f"{clean} {passage}",
        f"{passage} {clean}",
        f"{clean} {passage.upper()} {clean}",
    ]
    clean_score, *toxic_scores = model.scores(pa.array(texts)).to_pylist()
    assert clean_score < 0.3 < min(toxic_scores)


def test_character_ngrams_generalize_to_unseen_words(model):
    assert (
        model.scores(pa.array([insulting(902, 100, ["grumblebum"])]))[0].as_py() > 0.3
    )


def test_detects_toxic_stem_inside_unseen_word(model):
    # The two synthetic hashtags differ only in the embedded stem.
    texts = [
        insulting(903, 100, [f"#whatatotal{stem}youaretoday"])
        for stem in ("grumble", "darling")
    ]
    toxic_score, clean_score = model.scores(pa.array(texts)).to_pylist()
    assert clean_score < 0.3 < toxic_score


def test_model_learns_word_order(spark):
    def make_text_with_phrase(seed, words):
        clean_words = prose(seed, 50).split()
        position = seed % 45
        return " ".join([*clean_words[:position], words, *clean_words[position:]])

    phrases = ("snarf grumbleface", "grumbleface snarf", "", "")
    docs = documents(
        spark, [make_text_with_phrase(n, phrases[n % 4]) for n in range(800)]
    )
    order_model = fit_toxicity(
        docs, table(spark, LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n in range(800)])
    )
    # Each pair of texts has the same words in one window, so any sum of log-odds gives exactly 50% accuracy.
    toxic_scores, clean_scores = (
        order_model.scores(
            pa.array([make_text_with_phrase(n, phrase) for n in range(1_000, 1_100)])
        )
        for phrase in phrases[:2]
    )
    assert (
        np.mean([*(toxic_scores.to_numpy() >= 0.3), *(clean_scores.to_numpy() < 0.3)])
        >= 0.9
    )


def test_handles_edge_case_inputs(spark, model):
    docs = with_conflicting_columns(
        table(
            spark,
            DOCUMENT_SCHEMA,
            [
                (None, text, None)
                for text in [*EDGE_CASE_TEXTS, *[insulting(1, 50)] * 2]
            ],
        )
    )
    scored = score_toxicity(docs, model)
    assert [score >= 0.3 for (score,) in collect_rows(scored[["score"]])] == [
        False
    ] * len(EDGE_CASE_TEXTS) + [True] * 2
    assert (
        "Exchange" not in get_executed_plan(scored)
        and score_toxicity(documents(spark, []), model).isEmpty()
    )


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 1)]])
def test_scores_are_constant_when_a_class_has_no_training_words(spark, labels):
    docs = documents(spark, ["some words", None])
    model = fit_toxicity(docs, table(spark, LABEL_SCHEMA, labels))
    scores = {
        score for (score,) in collect_rows(score_toxicity(docs, model)[["score"]])
    }
    assert len(scores) == 1 and 0 < scores.pop() < 0.5
