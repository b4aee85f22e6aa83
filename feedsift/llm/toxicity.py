"""Toxicity scoring with a bidirectional attention GRU over every overlapping window of each text, without a shuffle.

A word's input features (cues) are the whole word, its prefixes and suffixes, and its character n-grams at every
position. The n-grams are max-pooled by evidence for each length, so a stem is detected anywhere in a compound. Each cue
has a learned embedding and, to help with few labels, an evidence score computed from the labelled texts.

Labels apply to whole texts, so training uses multiple-instance learning on each text's current highest-scoring window.
The executors select these windows, and no text is collected to the driver. A logistic regression then scores a text
from its most toxic window and passage (consecutive windows), so surrounding clean text does not dilute the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.llm import attention_gru
from feedsift.llm.columns import text_or_empty, with_struct_fields
from feedsift.llm.cue_evidence import (
    CueCounts,
    count_cues,
    count_words,
    iter_labelled_batches,
)
from feedsift.llm.integer_vectors import to_list_array
from feedsift.llm.training import Adam, Weights, sample_rows, sample_texts, sigmoid
from feedsift.llm.word_cues import (
    KINDS,
    WINDOW,
    CueSet,
    EvidenceFunction,
    TokenizedBatch,
)
from feedsift.llm.words import make_text_udf
from feedsift.storage.scratch import materialize

WINDOWS_PER_PASSAGE = 6

_EMBEDDING_ROWS, _EMBEDDING_SIZE = 4096, 4
# Weight decay, set high enough that the embeddings cannot overfit the few toxic texts.
_EMBEDDING_DECAY = 0.5
_WINDOWS_AT_ONCE, _WINDOWS_PER_STEP = 256, 64
_SLICE_BYTES = 2 << 20
_EXAMPLE_FILES = 12


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights, the informative ``cues`` with their ``evidence`` scores, and the calibration coefficients."""

    weights: Weights
    cues: np.ndarray
    evidence: np.ndarray
    calibration: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        batch = TokenizedBatch(texts, per_text=False)
        vocabulary = CueSet(self.cues)
        evidence = np.append(self.evidence, np.float32(0))
        logits = [np.zeros(0)]
        for word_indices, windows, _ in batch.window_runs():
            pooled = batch.pooled(
                word_indices, lambda _, cues: evidence[vocabulary.places(cues)]
            )
            logits.append(_compute_window_logits(self.weights, *pooled, windows))
        features = _compute_text_features(np.concatenate(logits), batch.n_windows)
        return pa.array(sigmoid(features @ self.calibration), pa.float64())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column: the probability that the whole ``text`` would be labelled toxic.

    The score depends only on the text, so duplicate rows are preserved and nulls in other columns have no effect. Null,
    empty and wordless texts score as if the network were certain they are clean. Windows are processed in bounded
    batches regardless of text length. An existing ``score`` column is replaced, and empty input gives empty output.
    """
    score = make_text_udf(model.scores, "double", _SLICE_BYTES)(text_or_empty())
    return with_struct_fields(docs, F.struct(score.alias("score")))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 3000,
    max_bytes: int = 24 << 20,
    hidden_size: int = 12,
    steps: int = 240,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model to the texts in ``docs`` that are labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Samples at most ``max_per_class`` labels per class and ``max_bytes`` of text in total, then reweights the classes to
    their original sizes. Other label values (including null) and labels with no matching document are ignored.
    If either class has no words, the model predicts the smoothed toxic class prior for every text.
    """
    classes = [
        labels.select("doc_id", F.col("toxic").cast("int")).filter(
            F.col("toxic") == label
        )
        for label in (0, 1)
    ]
    class_weights = np.maximum(
        np.array([df.count() for df in classes]) / max_per_class, 1
    )
    sampled_labels = sample_rows(classes[0], max_per_class).union(
        sample_rows(classes[1], max_per_class)
    )
    labelled_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = sample_texts(
        materialize(labelled_df.select("text", "toxic").distinct()),
        2 * max_per_class,
        max_bytes,
    )
    examples = materialize(
        sample.withColumn("key", F.xxhash64("text", "toxic")).repartition(
            _EXAMPLE_FILES, "key"
        )
    )
    return _fit(examples, class_weights / class_weights.min(), hidden_size, steps, seed)


def _embed_words(
    weights: Weights, hash_bits: np.ndarray, evidence: np.ndarray
) -> np.ndarray:
    """Concatenate each word's embedding, mean n-gram embedding, evidence scores and a bias term."""
    buckets = hash_bits & (_EMBEDDING_ROWS - 1)
    ngram_emb = sum(
        weights["grams"].take(buckets[..., kind], axis=0) for kind in range(1, KINDS)
    ) / (KINDS - 1)
    word_emb = weights["words"].take(buckets[..., 0], axis=0)
    return np.concatenate(
        [word_emb, ngram_emb, evidence, np.ones_like(word_emb[..., :1])],
        axis=-1,
        dtype=np.float32,
    )


def _build_network_inputs(
    vectors: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Transpose the windows' word vectors and word mask to the network's layout, and zero out the padding."""
    mask = np.ascontiguousarray(mask.T)
    return np.multiply(vectors.transpose(1, 2, 0), mask[:, None], order="C"), mask


def _compute_window_logits(
    weights: Weights, hash_bits: np.ndarray, evidence: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    vectors = np.ascontiguousarray(_embed_words(weights, hash_bits, evidence))
    logits = np.empty(len(windows))
    for start in range(0, len(windows), _WINDOWS_AT_ONCE):
        batch = windows[start : start + _WINDOWS_AT_ONCE]
        inputs = _build_network_inputs(vectors.take(batch, axis=0), batch >= 0)
        logits[start : start + len(batch)] = attention_gru.compute_logits(
            weights, *inputs
        )
    return logits


def _compute_text_features(logits: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    """Return each text's maximum window probability, maximum mean probability over a passage, and a bias term."""
    probs = sigmoid(logits)
    ends = np.cumsum(n_windows)
    widths = np.repeat(np.minimum(n_windows, WINDOWS_PER_PASSAGE), n_windows)
    starts = np.minimum(np.arange(len(logits)), np.repeat(ends, n_windows) - widths)
    passage_sums = sum(
        probs.take(starts + step, mode="clip") * (step < widths)
        for step in range(WINDOWS_PER_PASSAGE)
    )
    features = np.tile([0.0, 0.0, 1.0], (len(n_windows), 1))
    window_features = np.stack([probs, passage_sums / widths], axis=1)
    features[n_windows > 0, :2] = np.maximum.reduceat(
        window_features, (ends - n_windows)[n_windows > 0]
    )
    return features


@dataclass(frozen=True)
class _MostToxicWindows:
    """Each labelled text's label and ``features``, and the pooled cues of the words in its most toxic window."""

    toxic: np.ndarray
    features: np.ndarray
    present: np.ndarray
    bits: np.ndarray
    evidence: np.ndarray

    @classmethod
    def of(
        cls,
        batch: TokenizedBatch,
        label: int,
        evidence_fn: EvidenceFunction,
        weights: Weights | None,
    ) -> _MostToxicWindows:
        """Select each text's highest-scoring window, ranking by evidence if there are no ``weights`` yet."""
        shape = (len(batch.n_windows), WINDOW, KINDS)
        scores = [np.zeros(0)]
        outputs = (
            np.zeros(shape[:2], bool),
            np.zeros(shape, np.int16),
            np.zeros(shape, np.float32),
        )
        max_scores = np.full(shape[0], -np.inf)
        for word_indices, windows, text_ids in batch.window_runs():
            hash_bits, evidence = batch.pooled(word_indices, evidence_fn)
            if weights:
                scores.append(
                    _compute_window_logits(weights, hash_bits, evidence, windows)
                )
            else:
                scores.append(
                    (np.square(evidence.max(axis=1))[windows] * (windows >= 0)).sum(
                        axis=1
                    )
                )
            top = np.lexsort((scores[-1], text_ids))[np.diff(text_ids, append=-1) != 0]
            top = top[scores[-1][top] >= max_scores[text_ids[top]]]
            max_scores[text_ids[top]] = scores[-1][top]
            for output, values in zip(
                outputs,
                (windows[top] >= 0, hash_bits[windows[top]], evidence[windows[top]]),
            ):
                output[text_ids[top]] = values
        return cls(
            np.full(shape[0], label),
            _compute_text_features(np.concatenate(scores), batch.n_windows),
            *outputs,
        )

    @classmethod
    def collected(
        cls, examples: DataFrame, counts: CueCounts, weights: Weights | None
    ) -> _MostToxicWindows:
        """Collect every example's most toxic window to the driver, in an order independent of partitioning."""
        names = [field.name for field in fields(cls)]

        def select_top_windows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for label, rows, batch in iter_labelled_batches(batches):
                top_windows = cls.of(
                    batch, label, counts.from_other_texts(batch, label), weights
                )
                columns = (
                    to_list_array(getattr(top_windows, name).reshape(len(rows), -1))
                    for name in names
                )
                yield pa.record_batch([rows["key"], *columns], ["key", *names])

        dtypes = ("long", "double", "boolean", "short", "float")
        schema = ", ".join(
            [
                "key long",
                *(f"{name} array<{dtype}>" for name, dtype in zip(names, dtypes)),
            ]
        )
        table = examples.mapInArrow(select_top_windows, schema).toArrow().sort_by("key")
        shapes = (), (3,), (WINDOW,), (WINDOW, KINDS), (WINDOW, KINDS)
        return cls(
            *(
                pc.list_flatten(table[name]).to_numpy().reshape(-1, *shape)
                for name, shape in zip(names, shapes)
            )
        )


def _fit(
    examples: DataFrame,
    class_weights: np.ndarray,
    hidden_size: int,
    steps: int,
    seed: int,
) -> ToxicityModel:
    rng = np.random.default_rng(seed)
    weights = attention_gru.init_weights(
        rng, 2 * _EMBEDDING_SIZE + KINDS + 1, hidden_size
    )
    weights |= {
        name: np.zeros((_EMBEDDING_ROWS, _EMBEDDING_SIZE), np.float32)
        for name in ("words", "grams")
    }
    n_texts, n_words = count_words(examples)
    if not n_words.all():
        clean, toxic = n_texts * class_weights + (0.9, 0.1)
        return ToxicityModel(
            weights,
            np.zeros(0, np.uint64),
            np.zeros(0, np.float32),
            np.log([1, 1, toxic / clean]),
        )

    counts = count_cues(examples, n_words)
    optimizer = Adam(weights, rate=0.02, steps=steps)
    top_windows = _MostToxicWindows.collected(examples, counts, None)
    for _ in range(2):
        by_label = [
            np.flatnonzero((top_windows.toxic == label) & top_windows.present[:, 0])
            for label in (0, 1)
        ]
        for _ in range(steps // 2):
            indices = np.concatenate(
                [rng.choice(text_ids, _WINDOWS_PER_STEP // 2) for text_ids in by_label]
            )
            optimizer.step(_compute_gradients(weights, top_windows, indices))
        top_windows = _MostToxicWindows.collected(examples, counts, weights)
    calibration = _fit_logistic_regression(
        top_windows.features, top_windows.toxic, class_weights[top_windows.toxic]
    )
    evidence = counts.evidence(counts.counts)
    return ToxicityModel(
        weights, counts.cues[evidence > 0], evidence[evidence > 0], calibration
    )


def _compute_gradients(
    weights: Weights, windows: _MostToxicWindows, indices: np.ndarray
) -> Weights:
    hash_bits = windows.bits[indices]
    inputs, mask = _build_network_inputs(
        _embed_words(weights, hash_bits, windows.evidence[indices]),
        windows.present[indices],
    )
    _, gradients, d_inputs = attention_gru.compute_loss_and_gradients(
        weights, inputs, mask, windows.toxic[indices]
    )
    d_vectors = d_inputs.transpose(0, 2, 1)[mask]
    buckets = hash_bits.swapaxes(0, 1)[mask] & (_EMBEDDING_ROWS - 1)
    for i, (name, rows) in enumerate(
        (("words", buckets[:, :1]), ("grams", buckets[:, 1:]))
    ):
        d_embeddings = (
            d_vectors[:, i * _EMBEDDING_SIZE : (i + 1) * _EMBEDDING_SIZE].T
            / rows.shape[1]
        )
        grad_sums = [
            np.bincount(rows.ravel(), grad.repeat(rows.shape[1]), _EMBEDDING_ROWS)
            for grad in d_embeddings
        ]
        gradients[name] = (
            np.stack(grad_sums, axis=1, dtype=np.float32)
            + _EMBEDDING_DECAY * weights[name]
        )
    return gradients


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit by Newton's method, with light L2 regularization to keep the coefficients finite for separable classes."""
    coefficients = np.zeros(features.shape[1])
    penalty = 0.1 * np.eye(features.shape[1])
    for _ in range(25):
        probs = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample_weights * (probs - targets)) + penalty @ coefficients
        )
        hessian = (
            features.T * (sample_weights * probs * (1 - probs)) @ features + penalty
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients
