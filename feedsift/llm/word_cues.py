"""Feature extraction for the toxicity network: overlapping windows of words, and hashed features (cues) per word.

A word's cues are hashes of the whole word, its prefixes and suffixes, and its character n-grams at every position. They
take far more memory than the text, so they are generated in bounded chunks regardless of text or word length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedsift.llm.words import Words, letter_or_digit, splitmix64, concat_ranges

WINDOW, STRIDE = 64, 48

# Lengths in bytes. NGRAMS applies to both prefixes and sliding n-grams.
NGRAMS, SUFFIXES = (3, 4, 5, 6, 7), (3, 5)
KINDS = 1 + 2 * len(NGRAMS) + len(SUFFIXES)

_CUES_AT_ONCE, _WINDOWS_AT_ONCE = 1 << 19, 8192

# Maps (text indices, cues) to an evidence score for each cue.
EvidenceFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


class TokenizedBatch:
    """A batch of texts split into words and windows. Words are deduplicated across texts unless ``per_text`` is set."""

    def __init__(self, texts: pa.Array, per_text: bool):
        self.words = Words.of(pc.utf8_lower(texts), letter_or_digit)
        self.hashes, self.owners = self.words.hashes(), self.words.owners()
        self._identities = (
            splitmix64(self.hashes) + self.owners.view(np.uint64)
            if per_text
            else self.hashes
        )
        counts = self.words.counts()
        self.n_windows = np.maximum(-((WINDOW - STRIDE - counts) // STRIDE), counts > 0)

    def distinct_words(
        self, start: int = 0, end: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate a range of words, returning the index of one occurrence of each and the inverse mapping."""
        encoded = pa.array(self._identities[start:end]).dictionary_encode()
        inverse = encoded.indices.to_numpy()
        word_indices = np.empty(len(encoded.dictionary), np.int64)
        word_indices[inverse] = start + np.arange(len(inverse))
        return word_indices, inverse

    def window_runs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield chunks of (distinct words, windows as indices into them or -1 for padding, text index per window)."""
        text_ids = np.repeat(np.arange(len(self.n_windows)), self.n_windows)
        offsets = self.words.offsets[text_ids] + STRIDE * concat_ranges(
            np.zeros_like(self.n_windows), self.n_windows
        )
        for start in range(0, len(text_ids), _WINDOWS_AT_ONCE):
            chunk = slice(start, start + _WINDOWS_AT_ONCE)
            word_indices, inverse = self.distinct_words(
                offsets[start], offsets[chunk][-1] + WINDOW
            )
            pos = offsets[chunk, None] + np.arange(WINDOW)
            in_text = pos < self.words.offsets[text_ids[chunk, None] + 1]
            yield word_indices, np.where(
                in_text, inverse.take(pos - offsets[start], mode="clip"), -1
            ), text_ids[chunk]

    def cues(
        self, word_indices: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the given words' cues in order, as chunks of (kind, indices into ``word_indices``, cue hashes)."""
        for kind, word_ids, raw_cues in self._spellings(word_indices):
            yield kind, word_ids, splitmix64(raw_cues + np.uint64(kind))

    def pooled(
        self, word_indices: np.ndarray, evidence_fn: EvidenceFunction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Max-pool by evidence per word and cue kind, returning the first top cue's low 16 bits and its evidence."""
        hash_bits = np.zeros((KINDS, len(word_indices)), np.uint16)
        evidence = np.full((KINDS, len(word_indices)), -1, np.float32)
        text_ids = self.owners[word_indices]
        for kind, word_ids, cues in self.cues(word_indices):
            scores = evidence_fn(text_ids[word_ids], cues)
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            max_indices = np.flatnonzero(
                scores == np.maximum.reduceat(scores, starts)[word_ids - word_ids[0]]
            )
            best = max_indices[np.diff(word_ids[max_indices], prepend=-1) > 0]
            best = best[scores[best] > evidence[kind, word_ids[best]]]
            hash_bits[kind, word_ids[best]], evidence[kind, word_ids[best]] = (
                cues[best].astype(np.uint16),
                scores[best],
            )
        return hash_bits.T, evidence.T

    def _spellings(
        self, indices: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        starts = self.words.starts[indices]
        lengths = self.words.lengths[indices]
        all_ids = np.arange(len(indices))
        yield 0, all_ids, self.hashes[indices]
        for kind, size in enumerate(NGRAMS, 1):
            offsets = np.append(0, np.cumsum(np.maximum(lengths - size, 0) + 1))
            for chunk_start in range(0, offsets[-1], _CUES_AT_ONCE):
                word_ids = all_ids.repeat(
                    np.diff(offsets.clip(chunk_start, chunk_start + _CUES_AT_ONCE))
                )
                pos = (starts - offsets[:-1])[word_ids] + np.arange(
                    chunk_start, chunk_start + len(word_ids)
                )
                yield kind, word_ids, self.words.packed(
                    pos, np.minimum(lengths, size)[word_ids]
                )
        for kind, size in enumerate(NGRAMS, 1 + len(NGRAMS)):
            yield kind, all_ids, self.words.packed(starts, np.minimum(lengths, size))
        for kind, size in enumerate(SUFFIXES, 1 + 2 * len(NGRAMS)):
            yield kind, all_ids, self.words.packed(
                starts + np.maximum(lengths - size, 0), np.minimum(lengths, size)
            )


class CueSet:
    """Sorted cues with a bitmap prefilter on their leading bits, which rejects most misses without a binary search."""

    def __init__(self, cues: np.ndarray):
        n_bits = min(len(cues).bit_length() + 4, 24)
        self.cues = cues
        self._shift = np.uint64(64 - n_bits)
        self._occupied = np.zeros(1 << n_bits, bool)
        self._occupied[(cues >> self._shift).view(np.int64)] = True

    def places(self, cues: np.ndarray) -> np.ndarray:
        """Return each cue's index in the set, or -1 if it is absent."""
        candidates = np.flatnonzero(
            self._occupied[(cues >> self._shift).view(np.int64)]
        )
        indices = np.full(len(cues), -1)
        pos = np.searchsorted(self.cues, cues[candidates])
        indices[candidates] = np.where(
            self.cues.take(pos, mode="clip") == cues[candidates], pos, -1
        )
        return indices
