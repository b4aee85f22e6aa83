"""Similarity scoring and candidate filters for normalized part numbers.

The ratio is ``200 * LCS / (sum of lengths)``, where LCS is the length of the longest common subsequence. It is
based on indel distance (insertions and deletions), unlike Spark's ``levenshtein``, which also allows substitutions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from feedsift.functions.arrays import make_arrow_udf, to_code_points

# Short queries get a wider length tolerance than configured: (maximum query length, minimum tolerance).
SHORT_QUERY_TOLERANCES = ((6, 0.4), (10, 0.3))


def max_length_difference(query_length: Column, tolerance: Column | float) -> Column:
    """Return the maximum allowed length difference between a candidate and the query, in characters."""
    min_tolerances = [
        F.when(query_length <= max_len, min_tol)
        for max_len, min_tol in SHORT_QUERY_TOLERANCES
    ]
    return F.floor(query_length * F.greatest(F.lit(tolerance), *min_tolerances))


def is_within_length_tolerance(
    query: str, candidate: str, tolerance: Column | float
) -> Column:
    """Check whether the candidate length is within tolerance of the query length. The check is not symmetric."""
    return F.abs(F.length(candidate) - F.length(query)) <= max_length_difference(
        F.length(query), tolerance
    )


def passes_edit_distance_filter(
    left: str, right: str, cutoff: Column | float
) -> Column:
    """Return a JVM-side prefilter that never rejects a pair with a ratio of at least ``cutoff``.

    Levenshtein distance is a lower bound on indel distance. It takes quadratic time, so long strings skip the
    check.
    """
    max_distance = (100 - cutoff) * (F.length(left) + F.length(right)) / 100 + 1e-9
    return (F.length(left) > 16) | (F.levenshtein(left, right) <= max_distance)


def character_bitmask(column: str) -> Column:
    """Return a 64-bit signature in which inserting or deleting a character flips exactly one bit.

    Each character flips a bit chosen by hashing it with its occurrence index. Two strings cannot match if the
    Hamming distance between their signatures exceeds the indel distance allowed by the cutoff, a check that takes
    nanoseconds.
    """
    chars_sql = f"sort_array(split({column}, ''))"
    masks_sql = "transform(cs, (c, i) -> shiftleft(bigint(length(c)), hash(c, i - array_position(cs, c)) & 63))"
    return F.expr(
        f"transform(array({chars_sql}), cs -> aggregate({masks_sql}, 0L, (bits, flip) -> bits ^ flip))[0]"
    )


def ratio_sql(lcs_length: str, left: str, right: str) -> str:
    """Build the SQL for the similarity ratio of two strings from their LCS length. Two empty strings score 100."""
    total_length = f"length({left}) + length({right})"
    return f"if({left} = '' AND {right} = '', 100D, 200D * {lcs_length} / ({total_length}))"


def with_similarity_ratio(pairs_df: DataFrame, left: str, right: str) -> DataFrame:
    """Add ``lcs_length`` and ``ratio`` for two string columns. Both are null if either input is null."""
    lcs_df = pairs_df.withColumn(
        "lcs_length", make_arrow_udf(lcs_lengths, IntegerType())(left, right)
    )
    return lcs_df.withColumn("ratio", F.expr(ratio_sql("lcs_length", left, right)))


def similarity_score(ratio: Column | str) -> Column:
    """Convert a ratio to the output score: round half to even, then scale to the range 0 to 1."""
    return F.rint(ratio) / 100


def lcs_lengths(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the longest common subsequence length for each pair, or null if either string is null.

    Uses the bit-parallel recurrence of Hyyrö, "Bit-Parallel LCS-length Computation Revisited" (2004). The
    computation is vectorized across pairs that fit in a machine word, one character position at a time.
    """
    encoded = to_code_points(left), to_code_points(right)
    max_lengths = np.maximum(encoded[0][2], encoded[1][2])
    result = np.zeros(len(left), np.int32)
    for lower_bound, bits in ((0, 16), (16, 32), (32, 64)):
        indices = np.flatnonzero((max_lengths > lower_bound) & (max_lengths <= bits))
        if len(indices):
            result[indices] = _lcs_length_vectorized(
                _to_padded_matrix(*encoded[0], indices, bits, -1),
                _to_padded_matrix(*encoded[1], indices, bits, -2),
            )
    for index in np.flatnonzero(max_lengths > 64):
        result[index] = _lcs_length_bigint(
            left[index].as_py() or "", right[index].as_py() or ""
        )
    return pa.array(result, mask=np.asarray(pc.or_(left.is_null(), right.is_null())))


def _to_padded_matrix(
    code_points: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    indices: np.ndarray,
    width: int,
    pad_value: int,
) -> np.ndarray:
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(code_points, (0, width)), width
    )
    return np.where(
        np.arange(width) < lengths[indices, None], windows[offsets[indices]], pad_value
    )


def _lcs_length_vectorized(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    word_dtype = np.dtype(f"<u{left.shape[1] // 8}")
    unmatched = ~np.zeros(len(left), word_dtype)
    for char in right.T:
        matches = unmatched & np.packbits(
            left == char[:, None], bitorder="little"
        ).view(word_dtype)
        unmatched = (unmatched + matches) | (unmatched - matches)
    return np.bitwise_count(~unmatched)


def _lcs_length_bigint(left: str, right: str) -> int:
    position_masks: dict[str, int] = {}
    for index, char in enumerate(left):
        position_masks[char] = position_masks.get(char, 0) | 1 << index
    unmatched = full_mask = (1 << len(left)) - 1
    for char in right:
        matches = unmatched & position_masks.get(char, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(left) - unmatched.bit_count()
