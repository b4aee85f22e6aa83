"""Lossless fuzzy matching: the same results as comparing every query with every candidate, without the cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.limits import BUCKET_TILE_ROWS
from feedsift.matching.similarity_join import REQUEST, similarity_join
from feedsift.matching.strings import (
    CANDIDATE,
    CLEAN_CANDIDATE,
    CLEAN_QUERY,
    QUERY,
    select_best_matches,
    with_matches,
)
from feedsift.operators.joins import bucket_join
from feedsift.operators.ordering import with_row_number
from feedsift.storage.scratch import materialize, materialize_all

# At this length or above, a whole family of forms can match each other. Families are detected by a shared prefix or
# suffix of ``FAMILY_STEM_LENGTH`` characters. The stricter cutoffs allow such forms only one or two edits.
LONG_FORM_LENGTH = 20
FAMILY_STEM_LENGTH = 8
STRICTER_CUTOFFS = (98, 95)


def best_match(
    queries: DataFrame,
    candidates: DataFrame,
    cutoff: Column | float = 90,
    tolerance: Column | float = 0.25,
) -> DataFrame:
    """Return each query with its true best match, breaking ties by ascending candidate text.

    ``cutoff`` and ``tolerance`` may be column expressions over the queries, so that one join serves many systems.
    """
    queries_with_options = _with_options(queries, cutoff, tolerance)
    forms = candidates.groupBy(CLEAN_CANDIDATE).agg(F.min(CANDIDATE).alias(CANDIDATE))
    # An exact match is always the best, so queries that have one skip the similarity join.
    requests = (
        queries_with_options.select(*REQUEST)
        .distinct()
        .join(forms, F.col(CLEAN_QUERY) == F.col(CLEAN_CANDIDATE), "left")
    )
    forms, requests = materialize_all(forms, requests)
    matches = requests.filter(f"{CANDIDATE} IS NOT NULL AND cutoff <= 100").withColumn(
        "ratio", F.lit(100.0)
    )
    unmatched = requests.filter(F.isnull(CANDIDATE)).select(*REQUEST)
    for threshold in stricter_cutoffs(unmatched):
        strict_requests = unmatched.withColumn(
            "cutoff", F.lit(float(threshold))
        ).distinct()
        pairs = materialize(similarity_join(strict_requests, forms).drop("cutoff"))
        close_matches = pairs.join(unmatched, [CLEAN_QUERY, "tolerance"])
        matches = matches.unionByName(
            close_matches.filter("ratio >= cutoff").join(forms, CLEAN_CANDIDATE)
        )
        unmatched = materialize(
            unmatched.join(close_matches, list(REQUEST), "left_anti")
        )
    matches = matches.unionByName(
        similarity_join(unmatched, forms).join(forms, CLEAN_CANDIDATE)
    )
    return with_matches(
        queries_with_options, select_best_matches(matches, REQUEST), REQUEST
    ).drop("cutoff", "tolerance")


def find_matched_candidates(
    queries: DataFrame,
    candidates: DataFrame,
    cutoff: float = 90,
    tolerance: float = 0.25,
) -> DataFrame:
    """Return the candidate forms that match any query, each with its highest ``ratio``."""

    def match_at_threshold(remaining: DataFrame, min_ratio: float) -> DataFrame:
        pairs = find_similar_forms(queries, remaining, min_ratio, tolerance)
        return materialize(
            pairs.groupBy(CLEAN_CANDIDATE).agg(F.max("ratio").alias("ratio"))
        )

    strictest_cutoff, *looser_cutoffs = [*stricter_cutoffs(queries, cutoff), cutoff]
    matched = match_at_threshold(candidates, strictest_cutoff)
    for threshold in looser_cutoffs:
        forms = candidates.select(CLEAN_CANDIDATE).distinct()
        matched = matched.union(
            match_at_threshold(
                forms.join(matched, CLEAN_CANDIDATE, "left_anti"), threshold
            )
        )
    return matched


def stricter_cutoffs(queries: DataFrame, cutoff: float = 0) -> list[float]:
    """Return the cutoffs to try, in order, before ``cutoff``; empty unless the queries contain a large family.

    In a family of long part numbers that differ only in a serial number, nearly all pairs qualify. A stricter
    cutoff finds only each member's closest matches, which resolves most members without generating every pair.
    These extra passes do not change the result.
    """
    affix_counts = (
        queries.filter(F.length(CLEAN_QUERY) >= LONG_FORM_LENGTH)
        .selectExpr(
            f"posexplode(array(left({CLEAN_QUERY}, {FAMILY_STEM_LENGTH}), right({CLEAN_QUERY}, {FAMILY_STEM_LENGTH})))"
        )
        .groupBy("pos", "col")
        .count()
    )
    if affix_counts.filter(
        F.col("count") > BUCKET_TILE_ROWS.of(queries.sparkSession)
    ).isEmpty():
        return []
    return [threshold for threshold in STRICTER_CUTOFFS if threshold > cutoff]


def find_similar_forms(
    queries: DataFrame,
    candidates: DataFrame,
    cutoff: float = 90,
    tolerance: float = 0.25,
) -> DataFrame:
    """Return each distinct qualifying pair of cleaned forms with its ``ratio``."""
    requests, forms = materialize_all(
        _with_options(queries, cutoff, tolerance).select(*REQUEST).distinct(),
        candidates.select(CLEAN_CANDIDATE).distinct(),
    )
    return similarity_join(requests, forms).drop("cutoff", "tolerance")


def find_ambiguous_matches(
    queries: DataFrame,
    candidates: DataFrame,
    cutoff: float = 90,
    tolerance: float = 0.25,
) -> DataFrame:
    """Return all matches for queries that match more than one cleaned form, ranked from 1 in ``place``."""
    spelling_counts = candidates.groupBy(CLEAN_CANDIDATE).agg(
        F.count("*").alias("spelling_count")
    )
    pairs = materialize(
        find_similar_forms(queries, candidates, cutoff, tolerance).join(
            spelling_counts, CLEAN_CANDIDATE
        )
    )
    ranked = with_row_number(
        pairs.selectExpr("*", "-ratio AS loss"),
        [CLEAN_QUERY],
        ["loss", CLEAN_CANDIDATE],
        "place",
    )
    ambiguous = queries.join(
        pairs.groupBy(CLEAN_QUERY).count().filter("count > 1"), CLEAN_QUERY, "left_semi"
    )
    return bucket_join(materialize(ambiguous), ranked, [CLEAN_QUERY]).selectExpr(
        QUERY, CLEAN_CANDIDATE, "spelling_count", "ratio", "int(place) AS place"
    )


def _with_options(
    queries: DataFrame, cutoff: Column | float, tolerance: Column | float
) -> DataFrame:
    return queries.withColumns(
        {
            "cutoff": F.lit(cutoff).cast("double"),
            "tolerance": F.lit(tolerance).cast("double"),
        }
    )
