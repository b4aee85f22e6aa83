"""Inner-product search within one tile, pruned using segment summaries (Hwang, Han and Ahn, "A Fast Nearest Neighbor
Search Algorithm by Nonlinear Embedding", 2012).

Over a segment of m components, the inner product of two vectors differs from m times the product of their means by at
most m times the product of their standard deviations. Summing over the segments gives lower and upper bounds on the
score. Each level splits the previous level's segments into four, which tightens the bounds, and only the pairs that
pass all levels are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_BRANCHES = 4
_FIRST_ROWS, _MOST_ROWS = 128, 2048
# Once less than this fraction of a block's pairs remain, gathering them is cheaper than a dense matrix product.
_SPARSE_SHARE = 1 / 32
# Sentinel larger than the absolute value of any score.
UNBOUNDED_SCORE = 1 << 61


def segment_lengths(n_dims: int) -> list[np.ndarray]:
    """Return the segment lengths per level, from the whole vector down to segments of at least two components."""
    counts = [1]
    while 2 * _BRANCHES * counts[-1] <= n_dims:
        counts.append(_BRANCHES * counts[-1])
    return [np.diff(np.arange(count + 1) * n_dims // count) for count in counts]


@dataclass(frozen=True)
class VectorSummaries:
    """Integer ``vectors`` with their per-segment ``means`` and standard ``deviations``, concatenated across levels."""

    vectors: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> VectorSummaries:
        means, deviations = [], []
        for lengths in segment_lengths(vectors.shape[1]):
            starts = np.cumsum(lengths) - lengths
            means.append(np.add.reduceat(vectors, starts, axis=1) / lengths)
            squared_diffs = np.square(vectors - means[-1].repeat(lengths, axis=1))
            deviations.append(
                np.sqrt(np.add.reduceat(squared_diffs, starts, axis=1) / lengths)
            )
        return cls(
            vectors,
            np.hstack(means, dtype=np.float32),
            np.hstack(deviations, dtype=np.float32),
        )

    def __getitem__(self, rows: slice) -> VectorSummaries:
        return VectorSummaries(
            self.vectors[rows], self.means[rows], self.deviations[rows]
        )

    def norms(self) -> np.ndarray:
        return (
            np.hypot(self.means[:, 0], self.deviations[:, 0], dtype=np.float64)
            * self.vectors.shape[1] ** 0.5
        )

    def levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each level's means and deviations, scaled so that their products are weighted by segment length."""
        start = 0
        for lengths in segment_lengths(self.vectors.shape[1]):
            level = slice(start, start + len(lengths))
            weights = np.sqrt(lengths, dtype=np.float32)
            yield self.means[:, level] * weights, self.deviations[:, level] * weights
            start = level.stop


class CandidatePairs:
    """Unpruned (anchor, row) pairs, stored as a dense mask at first and as index arrays once they are sparse."""

    def __init__(self, mask: np.ndarray):
        self.mask = mask
        self.anchors = np.arange(len(mask))[:, None]
        self.rows = None

    def products(
        self, anchor_vectors: np.ndarray, row_vectors: np.ndarray
    ) -> np.ndarray:
        if self.rows is None:
            return anchor_vectors @ row_vectors.T
        return np.einsum(
            "ij,ij->i", anchor_vectors[self.anchors], row_vectors[self.rows]
        )

    def keep(self, condition: np.ndarray) -> None:
        """Filter the pairs in place by a boolean array with the same shape as the output of ``products``."""
        if self.rows is not None:
            self.anchors, self.rows = self.anchors[condition], self.rows[condition]
            return
        self.mask = self.mask & condition
        if np.count_nonzero(self.mask) < _SPARSE_SHARE * self.mask.size:
            self.anchors, self.rows = np.nonzero(self.mask)

    def listed(
        self, condition: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor index, row index and value of each remaining pair that satisfies ``condition``."""
        if self.rows is None:
            anchor_idx, row_idx = np.nonzero(self.mask & condition)
            return anchor_idx, row_idx, values[anchor_idx, row_idx]
        return self.anchors[condition], self.rows[condition], values[condition]


def prune_by_bounds(
    anchors: VectorSummaries,
    rows: VectorSummaries,
    mask: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> CandidatePairs:
    """Return the pairs in ``mask`` whose score bounds overlap their anchor's ``[low, high]`` range at every level."""
    # The tolerance exceeds the total rounding error of the summaries and their products, so no valid pair is pruned.
    tolerance = (
        (anchors.means.shape[1] + 8) * 2.0**-22 * anchors.norms() * rows.norms().max()
    )
    low = (low - tolerance).astype(np.float32)
    high = (high + tolerance).astype(np.float32)
    pairs = CandidatePairs(mask)
    for (anchor_means, anchor_deviations), (row_means, row_deviations) in zip(
        anchors.levels(), rows.levels()
    ):
        estimate = pairs.products(anchor_means, row_means)
        margin = pairs.products(anchor_deviations, row_deviations)
        pairs.keep(
            (estimate + margin >= low[pairs.anchors])
            & (estimate - margin <= high[pairs.anchors])
        )
    return pairs


class BandedTopK:
    """Track the top ``k`` rows in each score band, ``low[anchor, band]`` to ``high[anchor, band]``.

    Rows must be added in tie-break order. A full band then only accepts scores above its current minimum, so pruning
    tightens as the search progresses.
    """

    def __init__(
        self, anchors: VectorSummaries, low: np.ndarray, high: np.ndarray, k: int
    ):
        self.anchors = anchors
        self.low = low.copy()
        self.high = high
        self.count = k
        self.bands, self.rows, self.scores = np.zeros((3, 0), np.int64)

    def offer(
        self, rows: VectorSummaries, row_offset: int, eligible: np.ndarray
    ) -> None:
        """Update the top k with a batch of consecutive rows, using only pairs allowed by ``eligible[anchor, row]``."""
        active_bands = self.low <= self.high
        low = self.low.min(axis=1, where=active_bands, initial=UNBOUNDED_SCORE)
        high = self.high.max(axis=1, where=active_bands, initial=-UNBOUNDED_SCORE)
        pairs = prune_by_bounds(self.anchors, rows, eligible, low, high)
        exact_dtype = (
            np.float64
            if self.anchors.norms().max() * rows.norms().max() < 2**52
            else np.int64
        )
        scores = pairs.products(
            self.anchors.vectors.astype(exact_dtype), rows.vectors.astype(exact_dtype)
        )
        in_range = (scores >= low.astype(exact_dtype)[pairs.anchors]) & (
            scores <= high.astype(exact_dtype)[pairs.anchors]
        )
        anchor_idx, row_idx, scores = pairs.listed(in_range, scores)
        scores = scores.astype(np.int64)
        pair, band = np.nonzero(
            (scores[:, None] >= self.low[anchor_idx])
            & (scores[:, None] <= self.high[anchor_idx])
        )
        self._merge(
            anchor_idx[pair] * self.low.shape[1] + band,
            row_offset + row_idx[pair],
            scores[pair],
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, band, row and score of each current top-k result."""
        return *np.divmod(self.bands, self.low.shape[1]), self.rows, self.scores

    def _merge(self, *candidates: np.ndarray) -> None:
        bands, rows, scores = map(
            np.concatenate, zip((self.bands, self.rows, self.scores), candidates)
        )
        order = np.lexsort((rows, -scores, bands))
        ranks = np.arange(len(order)) - np.searchsorted(bands[order], bands[order])
        top_idx = order[ranks < self.count]
        kth_idx = order[ranks == self.count - 1]
        self.bands, self.rows, self.scores = (
            bands[top_idx],
            rows[top_idx],
            scores[top_idx],
        )
        np.put(self.low, bands[kth_idx], scores[kth_idx] + 1)


def iter_growing_batches(n_rows: int) -> Iterator[slice]:
    """Yield row slices of growing size. Early batches are small so the bands fill before most rows are processed."""
    start = 0
    while start < n_rows:
        batch = slice(start, start + min(max(start, _FIRST_ROWS), _MOST_ROWS))
        yield batch
        start = batch.stop
