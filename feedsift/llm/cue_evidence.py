"""Toxicity evidence for each cue, based on its log-odds in the labelled texts. Counting runs on the executors.

See Wang and Manning, "Baselines and Bigrams", 2012. Each word is counted once per text.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.llm.word_cues import CueSet, EvidenceFunction, TokenizedBatch
from feedsift.llm.words import slice_by_bytes

# A cue's evidence is the squared excess of its log-odds over the floor, which down-weights spurious cues.
_LOG_ODDS_FLOOR, _MOST_EVIDENCE = 0.5, 4.0
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class CueCounts:
    """Sorted candidate ``cues``, their clean and toxic ``counts``, and the word ``totals`` per class."""

    cues: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    def evidence(self, counts: np.ndarray) -> np.ndarray:
        """Compute evidence from cue counts, smoothing both rates by the rate of one word in the minority class."""
        rates = counts / self.totals + 1 / self.totals.min()
        log_odds = np.log(rates[:, 1] / rates[:, 0]) * (counts[:, 1] > 1)
        return np.minimum(
            np.maximum(log_odds - _LOG_ODDS_FLOOR, 0) ** 2, _MOST_EVIDENCE
        ).astype(np.float32)

    def from_other_texts(self, batch: TokenizedBatch, label: int) -> EvidenceFunction:
        """Return a leave-one-out evidence function that excludes each text's own counts to avoid target leakage."""
        cue_set, (word_idx, _) = CueSet(self.cues), batch.distinct_words()

        def encode_pairs(
            text_idx: np.ndarray, cues: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            cue_idx = cue_set.places(cues)
            return cue_idx >= 0, (text_idx * len(self.cues) + cue_idx)[cue_idx >= 0]

        pair_keys, pair_counts = _count_distinct_values(
            encode_pairs(batch.owners[word_idx[w]], cues)[1]
            for _, w, cues in batch.cues(word_idx)
        )
        pair_evidence = self.evidence(
            self.counts[pair_keys % max(len(self.cues), 1)]
            - np.outer(pair_counts, np.eye(2)[label])
        )

        def lookup_evidence(text_idx: np.ndarray, cues: np.ndarray) -> np.ndarray:
            values, (is_known, lookup_keys) = np.zeros(
                len(cues), np.float32
            ), encode_pairs(text_idx, cues)
            values[is_known] = pair_evidence[np.searchsorted(pair_keys, lookup_keys)]
            return values

        return lookup_evidence


def iter_labelled_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch, TokenizedBatch]]:
    """Split batches of ``text`` and ``toxic`` into size-limited, single-label slices and tokenize each slice."""
    for batch, label in ((batch, label) for batch in batches for label in (0, 1)):
        label_rows = batch.filter(pc.equal(batch["toxic"], label))
        for row_slice in (
            slice_by_bytes(label_rows["text"], _SLICE_BYTES) if len(label_rows) else ()
        ):
            yield label, label_rows[row_slice], TokenizedBatch(
                label_rows["text"][row_slice], per_text=True
            )


def count_words(examples_df: DataFrame) -> np.ndarray:
    """Count the texts and words in each class (clean and toxic)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, rows, tokenized in iter_labelled_batches(batches):
            yield pa.record_batch(
                {
                    "toxic": [label],
                    "texts": [len(rows)],
                    "words": [len(tokenized.distinct_words()[0])],
                }
            )

    counts_df = examples_df.mapInArrow(
        count_partition, "toxic long, texts long, words long"
    )
    totals = np.zeros((2, 2))
    for label, *sums in counts_df.groupBy("toxic").sum("texts", "words").collect():
        totals[:, label] = sums
    return totals


def count_cues(examples_df: DataFrame, totals: np.ndarray) -> CueCounts:
    """Count cues per class, collecting only those with evidence once their largest clean slice count is excluded."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, _, tokenized in iter_labelled_batches(batches):
            for _, chunks in itertools.groupby(
                tokenized.cues(tokenized.distinct_words()[0]), lambda chunk: chunk[0]
            ):
                cues, counts = _count_distinct_values(cues for *_, cues in chunks)
                yield pa.record_batch(
                    [cues.view(np.int64), counts * (1 - label), counts * label], names
                )

    names, (clean_total, toxic_total), smoothing = (
        ["cue", "clean", "toxic"],
        totals.tolist(),
        float(1 / totals.min()),
    )
    slice_counts_df = examples_df.mapInArrow(
        count_partition, "cue long, clean long, toxic long"
    )
    counts_df = slice_counts_df.groupBy("cue").agg(
        *(F.sum(name).alias(name) for name in names[1:]), F.max("clean").alias("own")
    )
    odds = (F.col("toxic") / toxic_total + smoothing) / (
        (F.col("clean") - F.col("own")) / clean_total + smoothing
    )
    informative_cues = (
        counts_df.filter((F.col("toxic") > 1) & (F.log(odds) > _LOG_ODDS_FLOOR))
        .select(names)
        .toArrow()
    )
    cues, *counts = (column.to_numpy() for column in informative_cues.columns)
    order = np.argsort(cues.view(np.uint64))
    return CueCounts(
        cues.view(np.uint64)[order],
        np.stack(counts, axis=1).astype(np.int32)[order],
        totals,
    )


def _count_distinct_values(
    chunks: Iterable[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values across all chunks and their counts."""
    values, counts = zip(*(np.unique(chunk, return_counts=True) for chunk in chunks))
    if len(values) == 1:
        return values[0], counts[0]
    merged, inverse = np.unique(np.concatenate(values), return_inverse=True)
    return merged, np.bincount(inverse, np.concatenate(counts), len(merged)).astype(
        np.int64
    )
