"""Encode part numbers as unit vectors of hashed character features, so similar strings have high cosine similarity.

A vector has four feature groups. The first three each use a quarter of the dimensions and count character
unigrams, bigrams and trigrams. The remaining dimensions encode the prefix and suffix and, if there are enough of
them, the string length and the fractions of digits and letters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.types import ArrayType, DoubleType

from feedsift.functions.arrays import make_arrow_udf, to_code_points, from_matrix

# These values define the vector format; stored indexes depend on them.
GRAM_MULTIPLIERS = ((1,), (1, 31), (1, 37, 1369))
END_CHARACTERS = 3
END_STRIDE = 256
SUFFIX_OFFSET = 10
LENGTH_WEIGHT = 2.0
SLOTS_FOR_LENGTH = 11
SLOTS_FOR_SHARES = 16

# Features take over 100 bytes per character, so vectorize in batches to limit memory use.
_VECTORIZE_BATCH_SIZE = 4_096


def string_vector(column: Column | str, dim: int) -> Column:
    """Return the feature vector of a normalized string. An empty string yields the zero vector."""
    if dim < 4:
        raise ValueError(f"a string vector needs at least 4 dimensions, not {dim}")

    def vectorize_batch(strings: pa.Array) -> pa.Array:
        return from_matrix(vectorize(strings, dim))

    return make_arrow_udf(vectorize_batch, ArrayType(DoubleType()))(column)


def vectorize(strings: pa.Array, dim: int) -> np.ndarray:
    """Return a feature matrix with one row per normalized string."""
    matrix = np.empty((len(strings), dim))
    for start in range(0, len(strings), _VECTORIZE_BATCH_SIZE):
        matrix[start : start + _VECTORIZE_BATCH_SIZE] = _build_unit_vectors(
            strings[start : start + _VECTORIZE_BATCH_SIZE], dim
        )
    return matrix


def _build_unit_vectors(strings: pa.Array, dim: int) -> np.ndarray:
    code_points, starts, lengths = to_code_points(strings)
    code_points = code_points.astype(np.int64)
    row_idx = np.repeat(np.arange(len(strings)), lengths)
    from_start = np.arange(len(code_points)) - starts[row_idx]
    from_end = lengths[row_idx] - 1 - from_start
    ngram_dim = dim // 4
    extra_dim = dim - 3 * ngram_dim

    # Each feature is a (character mask, slot, weight) tuple, vectorized over all characters in the batch.
    features = []
    for group, multipliers in enumerate(GRAM_MULTIPLIERS):
        ngram_hash = sum(
            factor * np.roll(code_points, -shift)
            for shift, factor in enumerate(multipliers)
        )
        features.append(
            (from_end >= group, group * ngram_dim + ngram_hash % ngram_dim, 1.0)
        )
    for position, offset in ((from_start, 0), (from_end, SUFFIX_OFFSET)):
        slot = (
            3 * ngram_dim + (code_points + END_STRIDE * (position + offset)) % extra_dim
        )
        features.append((position < END_CHARACTERS, slot, 1 / (position + 1)))
    if extra_dim >= SLOTS_FOR_LENGTH:
        features.append(
            (
                from_start == 0,
                3 * ngram_dim + np.minimum(lengths[row_idx] // 2, extra_dim - 1),
                LENGTH_WEIGHT,
            )
        )
    if extra_dim >= SLOTS_FOR_SHARES:
        is_letter = (code_points >= ord("a")) & (code_points <= ord("z"))
        features.append((True, dim - 2 + is_letter, 1 / lengths[row_idx]))

    size = len(strings) * dim
    counts = sum(
        np.bincount(row_idx * dim + slot, mask * weight, size)
        for mask, slot, weight in features
    )
    matrix = counts.reshape(len(strings), dim)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1.0)
