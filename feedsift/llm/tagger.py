"""A character-level span tagger, trained once on a bounded sample of labelled spans and applied on the executors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedsift.llm import lstm_crf
from feedsift.llm.training import Adam, Weights, collect_sample, random_weights
from feedsift.llm.words import to_utf8_bytes

# The network runs on overlapping windows with a margin of context on each side. Each character is scored by the
# window that contains it outside the margins.
WINDOW, MARGIN = 256, 24
STRIDE = WINDOW - 2 * MARGIN

# Characters are encoded as ASCII, with one extra code for all non-ASCII characters and one for padding.
_BEYOND_ASCII, _PADDING = 128, 129
_WINDOWS_AT_ONCE = 256
_WINDOWS_PER_STEP = 24
_FEATURES = 7

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SpanTagger:
    """A BiLSTM-CRF with BIO tags. Span kind k uses tag 2k + 1 (begin) and tag 2k + 2 (inside)."""

    kinds: tuple[str, ...]
    weights: Weights

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans as (kind, start, end), with offsets in code points.

        Emission scores are concatenated across windows, so the result is the best path through the whole text. Viterbi
        decoding only runs on the segments between characters that are guaranteed to be outside any span.
        """
        codes, offsets = _encode_texts(texts)
        positions, scores = self._open_positions(codes, offsets)
        is_segment_start = np.diff(positions, prepend=-2) > 1
        starts = np.flatnonzero(is_segment_start)
        tags = lstm_crf.viterbi(
            scores,
            starts,
            np.diff(starts, append=len(scores)),
            self.weights["transitions"],
        )

        kinds = (tags - 1) // 2
        splits = np.flatnonzero(
            is_segment_start | (tags % 2 == 1) | (np.diff(kinds, prepend=-1) != 0)
        )
        lengths = np.diff(splits, append=len(tags))
        splits, lengths = splits[tags[splits] > 0], lengths[tags[splits] > 0]
        text_ids = np.searchsorted(offsets, positions[splits], side="right") - 1
        spans_by_text: list[list[Span]] = [[] for _ in range(len(texts))]
        for text_id, kind, start, length in zip(
            text_ids, kinds[splits], positions[splits] - offsets[text_ids], lengths
        ):
            spans_by_text[text_id].append(
                (self.kinds[kind], int(start), int(start + length))
            )
        return spans_by_text

    def _open_positions(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        padded = np.pad(codes, MARGIN, constant_values=_PADDING)
        windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[
            ::STRIDE
        ].copy()
        # Mask the margins at text boundaries so that context doesn't leak between texts in a batch.
        windows[offsets[:-1] // STRIDE, :MARGIN] = windows[
            offsets[1:] // STRIDE - 1, -MARGIN:
        ] = _PADDING
        positions, scores = [], []
        for start in range(0, len(windows), _WINDOWS_AT_ONCE):
            batch = windows[start : start + _WINDOWS_AT_ONCE].T
            emissions = lstm_crf.compute_emissions(self.weights, batch)[MARGIN:-MARGIN]
            mask = lstm_crf.may_be_tagged(emissions, self.weights["transitions"]) & (
                batch[MARGIN:-MARGIN] != _PADDING
            )
            window, step = np.divmod(np.flatnonzero(mask.T), STRIDE)
            positions.append((start + window) * STRIDE + step)
            scores.append(emissions[step, :, window])
        return np.concatenate(positions), np.concatenate(scores)


def fit_tagger(
    labelled_df: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 16 << 20,
    hidden_size: int = 8,
    steps: int = 900,
    seed: int = 0,
) -> SpanTagger:
    """Fit a tagger to rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``). Unlabelled text is tagged O.

    Uses at most ``max_examples`` rows and ``max_bytes`` of text. Null texts and null span lists are treated as empty,
    and incomplete or out-of-bounds spans are skipped. Raises ValueError if no valid span remains.
    """
    examples = collect_sample(
        labelled_df.select("text", "spans"), max_examples, max_bytes
    )
    texts = examples["text"].combine_chunks().fill_null("")
    codes, offsets = _encode_texts(texts)
    spans = [
        (span["kind"], offset + span["start"], offset + span["end"])
        for offset, length, text_spans in zip(
            offsets, pc.utf8_length(texts).to_pylist(), examples["spans"].to_pylist()
        )
        for span in text_spans or ()
        if span
        and None not in span.values()
        and 0 <= span["start"] < span["end"] <= length
    ]
    if not spans:
        raise ValueError("the labelled rows hold no span to learn from")
    kinds = tuple(sorted({kind for kind, _, _ in spans}))
    tags = np.zeros(len(codes), np.int16)
    for kind, start, end in spans:
        tags[start:end] = 2 * kinds.index(kind) + 2
        tags[start] -= 1

    rng = np.random.default_rng(seed)
    weights = _init_weights(rng, hidden_size, 2 * len(kinds) + 1)
    optimizer = Adam(weights, rate=0.03, steps=steps)
    span_starts = np.array([start for _, start, _ in spans])
    for _ in range(steps):
        # Oversample spans: two out of three windows contain one, however rare they are.
        anchors = rng.choice(span_starts, _WINDOWS_PER_STEP)
        anchors[::3] = rng.integers(len(codes), size=len(anchors[::3]))
        positions = (
            anchors
            - rng.integers(MARGIN, STRIDE, len(anchors))
            + np.arange(WINDOW)[:, None]
        ) % len(codes)
        optimizer.step(
            lstm_crf.loss_and_gradients(weights, codes[positions], tags[positions])[1]
        )
        # Clip the transition scores so that only a small fraction of characters needs decoding.
        np.clip(weights["transitions"], -1, 1, out=weights["transitions"])
    return SpanTagger(kinds, weights)


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return character codes and text offsets. Each text is padded, by at least one code, to a multiple of STRIDE."""
    data, _ = to_utf8_bytes(texts)
    characters = np.minimum(data[(data & 0xC0) != 0x80], _BEYOND_ASCII)
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy().astype(np.int64)
    offsets = np.append(0, np.cumsum(lengths // STRIDE + 1)) * STRIDE
    codes = np.full(offsets[-1], _PADDING, np.uint8)
    for offset, text in zip(
        offsets[:-1], np.split(characters, np.cumsum(lengths)[:-1])
    ):
        codes[offset : offset + len(text)] = text
    return codes, offsets


def _init_weights(rng: np.random.Generator, hidden_size: int, n_tags: int) -> Weights:
    """Initialize similar embeddings within each character class, and positive biases for the forget gate and O tag."""
    embeddings = rng.standard_normal((_FEATURES, _PADDING + 1)).astype(np.float32)
    for in_class in (str.isdigit, str.islower, str.isupper, str.isspace):
        members = [
            code
            for code in range(_PADDING)
            if in_class(chr(code) if code < _BEYOND_ASCII else "é")
        ]
        embeddings[:, members] = (
            embeddings[:, members[:1]] + 0.1 * embeddings[:, members]
        )
    gates = 0.5 * random_weights(rng, 2, 4 * hidden_size, hidden_size + _FEATURES + 1)
    gates[:, :hidden_size, -1] = 0.75
    return {
        "characters": embeddings,
        "gates": gates,
        "tags": random_weights(rng, 2, n_tags, hidden_size),
        "tag_bias": 3 * np.eye(n_tags, dtype=np.float32)[0],
        "transitions": np.zeros((n_tags, n_tags), np.float32),
    }
