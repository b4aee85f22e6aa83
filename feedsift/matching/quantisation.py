"""Encode and search string vectors at one byte per subvector (Jégou, Douze and Schmid, "Product Quantization", 2011).

Codes represent the residual (the vector minus its cell's centroid), which has a much smaller norm than the vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedsift.functions.arrays import to_matrix
from feedsift.matching.probing import (
    cluster_index,
    contenders_in_cells,
    nearest_centres,
)

SUBVECTOR_DIM = 4
CODEBOOK_SIZE = 256

# Field order defines the sort order of a shortlist. ``distance`` is the negated estimate of the cosine similarity.
ESTIMATE_TYPE = pa.struct({"distance": pa.float32(), "form_id": pa.int64()})


@dataclass(frozen=True)
class ProductQuantiser:
    """Codebooks that map codes to residuals, indexed as ``entries[subvector, code, component]``."""

    entries: np.ndarray

    @classmethod
    def fitted(cls, vectors: np.ndarray) -> ProductQuantiser:
        """Fit codebooks to the residuals of ``vectors``. Codebooks with too few entries are padded by repetition."""
        centres, members = cluster_index(vectors, math.isqrt(len(vectors)))
        residuals = np.concatenate(
            [vectors[indices] - centre for centre, indices in zip(centres, members)]
        )
        codebooks = (
            cluster_index(subvectors, min(CODEBOOK_SIZE, len(subvectors)))[0]
            for subvectors in _parts(residuals)
        )
        return cls(
            np.stack(
                [
                    np.resize(codebook, (CODEBOOK_SIZE, SUBVECTOR_DIM))
                    for codebook in codebooks
                ]
            )
        )

    @property
    def dim(self) -> int:
        return len(self.entries) * SUBVECTOR_DIM

    def encode(self, vectors: np.ndarray, centres: np.ndarray) -> bytes:
        """Encode the vectors' residuals and return the concatenated codes."""
        codes = list(map(nearest_centres, _parts(vectors - centres), self.entries))
        return np.stack(codes, axis=1).astype(np.uint8).tobytes()

    def decode(self, codes: bytes, centres: np.ndarray) -> np.ndarray:
        """Reconstruct approximate vectors from codes. Like string vectors, they are non-negative and unit length."""
        n_subvectors = len(self.entries)
        residuals = self.entries[
            np.arange(n_subvectors),
            np.frombuffer(codes, np.uint8).reshape(-1, n_subvectors),
        ]
        vectors = np.maximum(centres + residuals.reshape(-1, self.dim), 0)
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9
        )


def build_shortlists(
    vectors: np.ndarray,
    thresholds: np.ndarray,
    cells: pa.Table,
    quantiser: ProductQuantiser,
    count: int,
    reach: float,
) -> tuple[np.ndarray, pa.Array]:
    """Return the indices of queries with estimated cosines above their thresholds, and the top ``count`` for each.

    ``cells`` has ``centre``, ``form_ids`` and ``codes`` columns. Cells in the same ``layer`` were clustered together.
    """
    vectors = vectors.astype(np.float32)
    thresholds = thresholds.copy()
    top_k = np.zeros(0, np.int64), np.zeros(0, np.float32), np.zeros(0, np.int64)
    for layer in sorted(pc.unique(cells["layer"]).to_pylist()):
        estimates = _estimate_distances(
            vectors,
            thresholds,
            cells.filter(pc.equal(cells["layer"], layer)),
            quantiser,
            count,
            reach,
        )
        query_idx, distances, form_ids = map(np.concatenate, zip(top_k, *estimates))
        order = np.lexsort((form_ids, distances, query_idx))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_idx = order[ranks < count]
        kth_idx = order[ranks == count - 1]
        top_k, thresholds[query_idx[kth_idx]] = (
            query_idx[top_idx],
            distances[top_idx],
            form_ids[top_idx],
        ), -distances[kth_idx]
    matched_queries, offsets = np.unique(top_k[0], return_index=True)
    flat = pa.StructArray.from_arrays(top_k[1:], type=ESTIMATE_TYPE)
    return matched_queries, pa.ListArray.from_arrays(
        np.append(offsets, len(flat)).astype(np.int32), flat
    )


def _estimate_distances(
    vectors: np.ndarray,
    thresholds: np.ndarray,
    cells: pa.Table,
    quantiser: ProductQuantiser,
    count: int,
    reach: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, estimated distances and form IDs for the prefiltered pairs in one layer's cells."""
    centres = to_matrix(cells["centre"])
    sizes = pc.list_value_length(cells["form_ids"]).to_numpy()
    index = quantiser.decode(
        b"".join(cells["codes"].to_pylist()), centres.repeat(sizes, axis=0)
    )
    members = np.split(np.arange(len(index)), np.cumsum(sizes)[:-1])
    form_ids = pc.list_flatten(cells["form_ids"]).to_numpy()
    for query_idx, candidate_idx in contenders_in_cells(
        vectors, index, thresholds, count, reach, (centres, members)
    ):
        yield query_idx, -np.einsum(
            "ij,ij->i", vectors[query_idx], index[candidate_idx]
        ), form_ids[candidate_idx]


def _parts(vectors: np.ndarray) -> list[np.ndarray]:
    return [
        np.ascontiguousarray(subvectors, np.float32)
        for subvectors in np.hsplit(vectors, vectors.shape[1] // SUBVECTOR_DIM)
    ]
