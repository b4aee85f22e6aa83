"""Persist a table of best matches and refresh it incrementally as new spend data is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedsift.matching.exact import best_match
from feedsift.matching.strings import CLEAN_QUERY, QUERY
from feedsift.storage.scratch import materialize
from feedsift.storage.store import Store, Table

BEST_MATCHES = Table(
    "best_matches",
    f"{QUERY} string, {CLEAN_QUERY} string, matched_string string, ratio double, similarity_score double",
    partition_by=(),
    key=(QUERY,),
)
_COLUMNS = (QUERY, CLEAN_QUERY, "matched_string", "ratio", "similarity_score")


def store_matches(store: Store, queries: DataFrame, candidates: DataFrame) -> None:
    """Match the queries against all candidates, and commit the results."""
    transaction = store.begin()
    transaction.write(BEST_MATCHES, best_match(queries, candidates).select(*_COLUMNS))
    transaction.commit("match queries")


def refresh_matches(store: Store, new_candidates: DataFrame) -> DataFrame:
    """Upsert the stored matches for which a new candidate ranks higher, and return the changes.

    Each stored match is already the best among earlier candidates, so only ``new_candidates`` needs to be searched.
    ``change_kind`` is 'gained', 'improved', or 'tie_moved' for an equally similar candidate whose text sorts first.
    """
    transaction = store.begin()
    stored_matches = transaction.read(BEST_MATCHES).selectExpr(
        QUERY,
        CLEAN_QUERY,
        "matched_string AS old_match",
        "ratio AS old_ratio",
        "similarity_score AS old_score",
    )
    change_kind_expr = """CASE WHEN old_match IS NULL AND matched_string IS NOT NULL THEN 'gained'
                   WHEN ratio > old_ratio THEN 'improved'
                   WHEN ratio = old_ratio AND matched_string < old_match THEN 'tie_moved' END AS change_kind"""
    changes = materialize(
        best_match(stored_matches, new_candidates)
        .selectExpr("*", change_kind_expr)
        .filter("change_kind IS NOT NULL")
    )
    transaction.write(BEST_MATCHES, changes.select(*_COLUMNS))
    transaction.commit("refresh matches")
    return changes.selectExpr(
        QUERY,
        "old_match",
        "old_score",
        "matched_string AS new_match",
        "similarity_score AS new_score",
        "change_kind",
    )
