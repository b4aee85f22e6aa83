"""Compress embeddings to one byte per subvector (Jégou, Douze and Schmid, "Product Quantization", 2011).

Each subvector (part) is replaced by the nearest centroid (entry) in its position's codebook, found by equal-average
search (Guan and Kamel, 1992). Two w-dimensional subvectors whose sums differ by g have a squared distance of at least
g * g / w, so distances are only computed for centroids whose sum is close to the subvector's.

Fitting scans the vectors once per iteration and shuffles one set of partial sums per task. Encoding needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from feedsift.llm.columns import with_struct_fields
from feedsift.llm.integer_vectors import (
    to_list_array,
    to_padded_matrix,
    is_finite_vector,
    get_max_dimension,
    quantize_vectors,
)
from feedsift.storage.sizes import totals

_MAX_DISTANCE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Codebooks:
    """Product quantization centroids, stored as ``entries[part, index, component]`` in units of 1 / ``scale``."""

    entries: np.ndarray
    scale: int

    def cut(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Quantize the vectors and split them into subvectors, indexed as ``[part, vector, component]``."""
        parts, _, width = self.entries.shape
        quantized = quantize_vectors(vectors, parts * width, self.scale).reshape(
            len(vectors), parts, width
        )
        return np.ascontiguousarray(quantized.swapaxes(0, 1))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per centroid (``part``, ``index``, ``entry``, ``scale``), to store alongside the codes."""
        part, index = np.indices(self.entries.shape[:2]).reshape(2, -1)
        entry = to_list_array(self.entries[part, index])
        scale = np.full_like(part, self.scale)
        return spark.createDataFrame(
            pa.table({"part": part, "index": index, "entry": entry, "scale": scale})
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> Codebooks:
        """Load ``as_table`` output so later jobs can encode or decode. Raises ValueError if the table is invalid."""
        aggregates = (
            "count(*)",
            "count(DISTINCT part, index)",
            "max(part) + 1",
            "max(index) + 1",
        )
        n_rows, n_keys, parts, entries, n_formats = totals(
            df, *aggregates, "count(DISTINCT scale, size(entry))"
        )
        if n_formats != 1 or not n_rows == n_keys == parts * entries or entries > 256:
            raise ValueError(
                "the table must hold every entry of one set of codebooks exactly once"
            )
        table = (
            df.select("part", "index", "entry", "scale")
            .toArrow()
            .sort_by("index")
            .sort_by("part")
        )
        matrix = to_padded_matrix(table["entry"], len(table["entry"][0]), np.int64)
        return cls(matrix.reshape(parts, entries, -1), table["scale"][0].as_py())


def fit_codebooks(
    df: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    vector_col: str = "embedding",
) -> Codebooks:
    """Split vectors into ``parts`` equal, contiguous subvectors and fit a k-means codebook for each position.

    Components are quantized to floor(``scale`` * x) for exact integer arithmetic. Centroids are initialized from the
    rows with the smallest ``vec_id``. Each iteration moves a centroid to the floored mean of its assigned subvectors,
    or leaves it unchanged if its cluster is empty.

    Null vectors and vectors with a null or non-finite component are skipped. Short and empty vectors are zero-padded to
    the maximum length, rounded up to a multiple of ``parts``. Null ids sort last, and ties are broken by vector.
    Rows are not deduplicated. With fewer valid rows than ``entries`` (including zero), each codebook has one centroid
    per row. Other columns are ignored.
    """
    if parts < 1 or not 1 <= entries <= 256 or rounds < 0 or scale < 1:
        raise ValueError(
            "needs a part, 1 to 256 entries, a positive scale and no negative number of rounds"
        )
    valid_df = df.filter(is_finite_vector(vector_col)).select(
        "vec_id", df[vector_col].alias("vector")
    )
    width = max(-(-get_max_dimension(valid_df, "vector") // parts), 1)
    seed_rows = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).toArrow()
    )
    codebooks = Codebooks(np.zeros((parts, 0, width), np.int64), scale)
    codebooks = replace(codebooks, entries=codebooks.cut(seed_rows["vector"]))
    for _ in range(rounds if len(seed_rows) else 0):
        codebooks, previous = (
            _update_centroids(valid_df.select("vector"), codebooks),
            codebooks,
        )
        if np.array_equal(codebooks.entries, previous.entries):
            break
    return codebooks


def encode_vectors(
    df: DataFrame, codebooks: Codebooks, vector_col: str = "embedding"
) -> DataFrame:
    """Add each vector's ``code`` (one byte per subvector) and ``error`` (the squared reconstruction error).

    Ties go to the centroid with the lowest index. Rows whose vector is null, or has a null or non-finite component,
    are dropped; nulls in other columns have no effect. Short vectors are zero-padded. Duplicate rows are preserved,
    existing ``code`` and ``error`` columns are replaced, and empty input gives empty output.
    """

    def encode_batch(vectors: pa.Array) -> pa.Array:
        indices, distances = zip(
            *map(nearest_entries, codebooks.cut(vectors), codebooks.entries)
        )
        buffer = pa.py_buffer(np.stack(indices, axis=1).astype(np.uint8))
        codes = pa.Array.from_buffers(
            pa.binary(len(indices)), len(vectors), [None, buffer]
        ).cast(pa.binary())
        return pa.StructArray.from_arrays(
            [codes, pa.array(sum(distances))], ["code", "error"]
        )

    valid_df = df.filter(is_finite_vector(vector_col))
    return with_struct_fields(
        valid_df,
        F.arrow_udf(encode_batch, DataType.fromDDL("code binary, error long"))(
            df[vector_col]
        ),
    )


def decode_vector(code: Column, codebooks: Codebooks) -> Column:
    """Reconstruct a vector by concatenating its centroids, dequantized to bin midpoints. A null code gives null."""
    centroids = ((codebooks.entries + 0.5) / codebooks.scale).astype(np.float32)
    parts, _, width = centroids.shape

    def decode_batch(codes: pa.Array) -> pa.Array:
        indices = np.frombuffer(
            b"".join(codes.fill_null(bytes(parts)).to_pylist()), np.uint8
        ).reshape(-1, parts)
        return to_list_array(
            centroids[np.arange(parts), indices].reshape(len(codes), parts * width)
        )

    return F.when(
        code.isNotNull(),
        F.arrow_udf(decode_batch, DataType.fromDDL("array<float>"))(code),
    )


def nearest_entries(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and squared distance of each subvector's nearest centroid. Ties go to the lowest index."""
    nearest = np.zeros(len(parts), np.int64)
    min_dist = np.full(len(parts), _MAX_DISTANCE)
    for active, indices in _iter_candidates_by_sum_gap(parts, entries, min_dist):
        differences = parts[active] - entries[indices]
        distances = np.einsum("ij,ij->i", differences, differences)
        is_better = (distances < min_dist[active]) | (
            (distances == min_dist[active]) & (indices < nearest[active])
        )
        nearest[active[is_better]], min_dist[active[is_better]] = (
            indices[is_better],
            distances[is_better],
        )
    return nearest, min_dist


def _iter_candidates_by_sum_gap(
    parts: np.ndarray, entries: np.ndarray, min_dist: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of the active subvectors and of each one's next closest centroid by component sum.

    A subvector is pruned once the lower bound gap * gap / width exceeds ``min_dist``, which the caller lowers in place.
    """
    if not len(entries):
        raise ValueError("the codebooks were fitted to no vector")
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums = np.concatenate(
        [[-_MAX_DISTANCE // 2], entries.sum(axis=1)[order], [_MAX_DISTANCE // 2]]
    )
    width = parts.shape[1]
    active = np.arange(len(parts))
    query_sums = parts.sum(axis=1)
    right = np.searchsorted(sums, query_sums)
    for n_visited in range(len(entries)):
        left = right - n_visited - 1
        take_right = sums[right] - query_sums < query_sums - sums[left]
        candidates = np.where(take_right, right, left)
        # Compute ceil(gap * gap / width) without squaring, which could overflow int64.
        gap = np.abs(sums[candidates] - query_sums)
        within_bound = (
            gap // width * gap - (-(gap % width) * gap) // width <= min_dist[active]
        )
        active = active[within_bound]
        query_sums = query_sums[within_bound]
        right = (right + take_right)[within_bound]
        if not len(active):
            return
        yield active, order[candidates[within_bound] - 1]


def _update_centroids(df: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration. ``cell`` is a flat index into each cluster's component sums, followed by its count."""
    parts, entries, width = codebooks.entries.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for points, centroids, acc in zip(
                codebooks.cut(batch["vector"]), codebooks.entries, partial_sums
            ):
                cells = nearest_entries(points, centroids)[0][:, None] * (
                    width + 1
                ) + np.arange(width + 1)
                np.add.at(
                    acc.reshape(-1),
                    cells.ravel(),
                    np.pad(points, [(0, 0), (0, 1)], constant_values=1).ravel(),
                )
        cells = np.flatnonzero(partial_sums)
        yield pa.record_batch({"cell": cells, "total": partial_sums.ravel()[cells]})

    aggregated = (
        df.mapInArrow(sum_partition, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    cluster_totals = np.zeros((parts, entries, width + 1), np.int64)
    np.put(cluster_totals, *(column.to_numpy() for column in aggregated.columns))
    sums = cluster_totals[..., :-1]
    counts = cluster_totals[..., -1:]
    return replace(
        codebooks,
        entries=np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries),
    )
