"""Search a tile by probing Voronoi cells, so that each query is compared only with nearby candidates.

A query searches its own cell first. It then probes every cell whose boundary, halfway between two centroids, is within
``reach`` times the distance to its current k-th neighbour. A reach of 1 gives exact results, but in 32 dimensions it
covers almost every boundary, and a closer neighbour rarely lies just beyond a distant boundary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

_KMEANS_ITERATIONS = 4
_QUERY_BATCH_SIZE = 16_384
# A matrix product of this size fits in the CPU cache.
_PAIR_BATCH_SIZE = 1 << 18
# After buffering this many new pairs, prune those that can no longer reach the top k.
_MAX_BUFFERED_PAIRS = 1 << 20

# Centroids and the candidate indices assigned to each.
Cells = tuple[np.ndarray, list[np.ndarray]]


def nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            distances.argmin(axis=1)
            for _, distances in _iter_centroid_distances(vectors, centres)
        ]
    )


def find_cells_to_probe(
    vectors: np.ndarray,
    centres: np.ndarray,
    assignments: np.ndarray,
    thresholds: np.ndarray,
    reach: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (vector, cell) index pairs to probe, sorted by vector and excluding each vector's assigned cell.

    ``thresholds`` are the cosines of the current k-th neighbours. Vectors without a positive one probe all cells.
    """
    squared_norms = (centres**2).sum(axis=1)
    probes = []
    radii = np.where(
        thresholds > 0,
        reach * np.sqrt(np.maximum(2 - 2 * thresholds, 0) + 1e-8),
        np.inf,
    )
    for batch, distances in _iter_centroid_distances(vectors, centres):
        assigned_cells = assignments[batch, None]
        centre_distances = (
            np.sqrt(
                np.maximum(
                    squared_norms
                    + squared_norms[assigned_cells]
                    - 2 * centres[assignments[batch]] @ centres.T,
                    0,
                )
            )
            + 1e-3
        )
        should_probe = (
            distances - np.take_along_axis(distances, assigned_cells, axis=1)
            <= radii[batch, None] * centre_distances
        )
        np.put_along_axis(should_probe, assigned_cells, False, axis=1)
        probes.append(batch.start * len(centres) + np.flatnonzero(should_probe))
    return np.divmod(np.concatenate(probes), len(centres))


def contenders_in_cells(
    vectors: np.ndarray,
    index: np.ndarray,
    thresholds: np.ndarray,
    count: int,
    reach: float,
    cells: Cells | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and candidate indices for a small superset of each query's nearest neighbours in its probed cells.

    If ``cells`` is not given, the n candidates are clustered into up to sqrt(n) cells. Uses float32 with a margin for
    rounding error.
    """
    vectors, index = vectors.astype(np.float32), index.astype(np.float32)
    margin = np.finfo(np.float32).eps * 2 * (index.shape[1] + 2)
    centres, members = cells or cluster_index(index, math.isqrt(len(index)))
    transposed = [
        np.ascontiguousarray(index[candidate_idx].T) for candidate_idx in members
    ]

    def iter_cosines(
        probe_queries: np.ndarray, cells: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for probe_idx, candidate_idx, matrix in zip(
            _group_indices_by_cell(cells, len(centres)), members, transposed
        ):
            step = max(_PAIR_BATCH_SIZE // len(candidate_idx), 1)
            for query_idx in (
                probe_queries[probe_idx[start : start + step]]
                for start in range(0, len(probe_idx), step)
            ):
                yield query_idx, candidate_idx, vectors[query_idx] @ matrix

    thresholds, active_idx = thresholds.astype(np.float32) - margin, np.flatnonzero(
        np.isfinite(thresholds)
    )
    for batch in (
        active_idx[start : start + _QUERY_BATCH_SIZE]
        for start in range(0, len(active_idx), _QUERY_BATCH_SIZE)
    ):
        assignments = nearest_centres(vectors[batch], centres)
        for query_idx, candidate_idx, cosines in iter_cosines(batch, assignments):
            if len(candidate_idx) >= count:
                thresholds[query_idx] = np.maximum(
                    thresholds[query_idx],
                    np.partition(cosines, -count, axis=1)[:, -count] - margin,
                )
        probe_queries, probe_cells = find_cells_to_probe(
            vectors[batch], centres, assignments, thresholds[batch], reach
        )
        pairs, n_buffered = [], 0
        for query_idx, candidate_idx, cosines in iter_cosines(
            np.append(batch, batch[probe_queries]), np.append(assignments, probe_cells)
        ):
            # Most probes find nothing, and checking their maximum cosine is faster than comparing every pair.
            hits = np.flatnonzero(cosines.max(axis=1) >= thresholds[query_idx])
            query_idx, cosines = query_idx[hits], cosines[hits]
            rows, columns = np.divmod(
                np.flatnonzero(cosines >= thresholds[query_idx, None]),
                len(candidate_idx),
            )
            pairs.append(
                (query_idx[rows], candidate_idx[columns], cosines[rows, columns])
            )
            if (n_buffered := n_buffered + len(rows)) > _MAX_BUFFERED_PAIRS:
                pairs = [
                    _prune_to_top_k(
                        *map(np.concatenate, zip(*pairs)), thresholds, count, margin
                    )
                ]
                n_buffered = 0
        yield _prune_to_top_k(
            *map(np.concatenate, zip(*pairs)), thresholds, count, margin
        )[:2]


def cluster_index(index: np.ndarray, cells: int) -> Cells:
    """Run k-means and return up to ``cells`` centroids with their candidate indices, dropping empty clusters."""
    centres = index[np.random.default_rng(0).choice(len(index), cells, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        members = _group_indices_by_cell(nearest_centres(index, centres), len(centres))
        centres = np.stack(
            [index[indices].mean(axis=0) for indices in members if len(indices)]
        )
    nonempty_cells, assignments = np.unique(
        nearest_centres(index, centres), return_inverse=True
    )
    return centres[nonempty_cells], _group_indices_by_cell(
        assignments, len(nonempty_cells)
    )


def _group_indices_by_cell(cells: np.ndarray, n_cells: int) -> list[np.ndarray]:
    """Return the indices at which each cell ID occurs in ``cells``."""
    order = cells.astype(np.min_scalar_type(n_cells)).argsort(kind="stable")
    return np.split(order, np.cumsum(np.bincount(cells, minlength=n_cells))[:-1])


def _iter_centroid_distances(
    vectors: np.ndarray, centres: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each batch's slice and half its squared distances to all centroids, up to a constant per vector."""
    half_squared_norms = (centres**2).sum(axis=1) / 2
    step = max(_PAIR_BATCH_SIZE // len(centres), 1)
    for batch in (slice(start, start + step) for start in range(0, len(vectors), step)):
        yield batch, half_squared_norms - vectors[batch] @ centres.T


def _prune_to_top_k(
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    cosines: np.ndarray,
    thresholds: np.ndarray,
    count: int,
    margin: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep the pairs within ``margin`` of each query's top ``count`` cosines, and raise ``thresholds`` in place."""
    keys = 4.0 * query_idx - cosines
    sorted_keys = np.sort(keys)
    sizes = np.bincount(query_idx)
    kth_idx = np.cumsum(sizes) - sizes + np.minimum(sizes, count) - 1
    full_queries = np.flatnonzero(sizes >= count)
    thresholds[full_queries] = np.maximum(
        thresholds[full_queries],
        4.0 * full_queries - sorted_keys[kth_idx[full_queries]] - 2 * margin,
    )
    in_top_k = keys <= sorted_keys[kth_idx[query_idx]] + margin
    return query_idx[in_top_k], candidate_idx[in_top_k], cosines[in_top_k]
