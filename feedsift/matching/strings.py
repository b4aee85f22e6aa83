"""Input and output tables shared by all matchers.

Queries have the columns ``original_string`` and ``clean_query``; candidates have ``candidate`` and
``clean_candidate``. Matchers read both several times, so they should be materialized. Results extend the queries
with ``matched_string``, the unrounded ``ratio`` and ``similarity_score``; unmatched queries get null, null and 0.0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.similarity import max_length_difference, similarity_score
from feedsift.functions.text import normalize_part_number
from feedsift.operators.joins import lookup_join
from feedsift.schemas import quoted, require_columns
from feedsift.storage.scratch import materialize

QUERY = "original_string"
CLEAN_QUERY = "clean_query"
CANDIDATE = "candidate"
CLEAN_CANDIDATE = "clean_candidate"
MATCH_COLUMNS = ("matched_string", "similarity_score")


def query_strings(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column as queries."""
    return _distinct_strings(df, column, "the query table").toDF(QUERY, CLEAN_QUERY)


def candidate_strings(df: DataFrame | None, column: str = "vpn") -> DataFrame:
    """Return the distinct non-null values of a column as candidates."""
    return _distinct_strings(df, column, "the spend data").toDF(
        CANDIDATE, CLEAN_CANDIDATE
    )


def length_histogram(candidates: DataFrame) -> DataFrame:
    """Count the ``candidates`` of each ``candidate_length``."""
    return candidates.groupBy(F.length(CLEAN_CANDIDATE).alias("candidate_length")).agg(
        F.count("*").alias("candidates")
    )


def band_sizes(
    queries: DataFrame, candidates: DataFrame, tolerance: float = 0.25
) -> DataFrame:
    """Return each query's length band and the number of candidates in it, using only the length histogram."""
    query_lengths = queries.select(QUERY, F.length(CLEAN_QUERY).alias("clean_length"))
    length = F.col("clean_length")
    max_diff = max_length_difference(length, tolerance).cast("int")
    bands = (
        query_lengths.select(
            length,
            (length - max_diff).alias("min_length"),
            (length + max_diff).alias("max_length"),
        )
        .distinct()
        .selectExpr(
            "*", "explode(sequence(min_length, max_length)) AS candidate_length"
        )
        .join(length_histogram(candidates), "candidate_length", "left")
        .groupBy("clean_length", "min_length", "max_length")
        .agg(F.zeroifnull(F.sum("candidates")).alias("pair_count"))
    )
    query_bands = lookup_join(
        query_lengths, materialize(bands), ["clean_length"], "inner"
    )
    return query_bands.select(QUERY, *bands.columns)


def select_best_matches(
    scored: DataFrame, group_cols: Sequence[str], tie_break: str = CANDIDATE
) -> DataFrame:
    """Return each group's highest-ratio candidate as ``matched_string``, breaking ties by the lowest ``tie_break``."""
    best = F.expr(
        f"min(struct(-ratio AS loss, {tie_break} AS tie_break, {CANDIDATE})) AS best"
    )
    return (
        scored.groupBy(*group_cols)
        .agg(best)
        .selectExpr(
            *group_cols, f"best.{CANDIDATE} AS matched_string", "-best.loss AS ratio"
        )
    )


def with_matches(
    queries: DataFrame, best_matches: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join queries to the output of ``select_best_matches`` and add the score, which is 0.0 if unmatched."""
    score = F.coalesce(similarity_score("ratio"), F.lit(0.0))
    return lookup_join(queries, materialize(best_matches), join_keys).withColumn(
        "similarity_score", score
    )


def _distinct_strings(df: DataFrame | None, column: str, table_label: str) -> DataFrame:
    require_columns(df, [column], table_label)
    values = (
        df.selectExpr(f"cast({quoted(column)} AS string) AS text").dropna().distinct()
    )
    return values.select("text", normalize_part_number("text"))
