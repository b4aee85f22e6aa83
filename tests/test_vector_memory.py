"""Tests that peak task memory during vectorization and vector search stays close to the size of the vectors."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from feedsift.functions.vectors import vectorize
from feedsift.matching.probing import contenders_in_cells


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_vectorize_peak_memory_is_under_twice_output_size():
    texts = pa.array(f"part{number:016d}" for number in range(100_000))
    matrix, peak_bytes = measure_peak_memory(lambda: vectorize(texts, 32))
    assert peak_bytes < 2 * matrix.nbytes
    assert np.array_equal(matrix[::997], vectorize(texts[::997], 32))


def test_search_memory_is_bounded_when_nearest_cell_is_nearly_empty():
    vectors = vectorize(
        pa.array(f"ab{number * 7919 % 1_000_003}" for number in range(20_500)), 32
    )
    queries, index = vectors[:500], vectors[500:]
    # The first cell is nearest to every query but has too few candidates to set a top-k similarity threshold.
    cell_members = [np.arange(2), *np.array_split(np.arange(2, len(index)), 40)]
    centroids = np.vstack([queries.mean(axis=0), -index[:40]]).astype(np.float32)
    search = contenders_in_cells(
        queries, index, np.zeros(len(queries)), 10, 0.35, (centroids, cell_members)
    )
    ((query_ids, candidate_ids),), peak_bytes = measure_peak_memory(
        lambda: list(search)
    )
    assert peak_bytes < 150 << 20
    exact_top_k = np.argsort(-queries @ index.T, axis=1)[:, :10]
    assert {
        (query_id, candidate_id)
        for query_id, neighbours in enumerate(exact_top_k)
        for candidate_id in neighbours
    } <= set(zip(query_ids, candidate_ids))
