"""One-to-one matching: each invoiced part number is matched to at most one contract part number."""

from __future__ import annotations

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.limits import EDGES_PER_TASK
from feedsift.matching.exact import find_similar_forms, stricter_cutoffs
from feedsift.matching.strings import CLEAN_CANDIDATE, CLEAN_QUERY
from feedsift.operators.components import connected_components
from feedsift.operators.joins import lookup_join
from feedsift.operators.ordering import with_row_number
from feedsift.storage.scratch import materialize
from feedsift.storage.sizes import row_count

_SIDES = (CLEAN_QUERY, CLEAN_CANDIDATE)
_PRIORITY = ("loss", *_SIDES)


def match_one_to_one(
    queries: DataFrame,
    candidates: DataFrame,
    cutoff: float = 90,
    tolerance: float = 0.25,
) -> DataFrame:
    """Return each non-empty query form with its assigned candidate form and ``ratio``, or null and 0.0 if unmatched.

    Equivalent to a greedy pass over all qualifying pairs, ordered by descending ratio and then by text, that
    accepts a pair if both its query and its candidate are still unmatched.
    """
    joined = materialize(
        queries.select(CLEAN_QUERY)
        .distinct()
        .join(
            candidates.select(CLEAN_CANDIDATE).distinct(),
            F.col(CLEAN_QUERY) == F.col(CLEAN_CANDIDATE),
            "full",
        )
        .filter(F.coalesce(*_SIDES) != "")
    )
    # Exact matches sort first and never conflict, so only the remaining forms need a similarity search.
    accepted = joined.dropna().withColumn("loss", F.lit(-100.0))
    unmatched = [
        joined.filter(F.isnull(other_side)).select(side)
        for side, other_side in (_SIDES, reversed(_SIDES))
    ]
    for threshold in [*stricter_cutoffs(unmatched[0], cutoff), cutoff]:
        matches = select_greedy_pairs(
            materialize(
                find_similar_forms(*unmatched, threshold, tolerance).selectExpr(
                    "-ratio AS loss", *_SIDES
                )
            )
        )
        unmatched = [
            forms.join(matches, side, "left_anti")
            for forms, side in zip(unmatched, _SIDES)
        ]
        accepted = accepted.unionByName(matches)
    return (
        joined.select(CLEAN_QUERY)
        .dropna()
        .join(accepted, CLEAN_QUERY, "left")
        .selectExpr(*_SIDES, "coalesce(-loss, 0D) AS ratio")
    )


def select_greedy_pairs(pairs: DataFrame) -> DataFrame:
    """Select, in parallel, the pairs that a sequential greedy pass ordered by ``loss``, query and candidate would accept.

    Mutual best matches are always accepted, which resolves most pairs. The rest can conflict only within a connected
    component. Each component is split, in priority order, into chunks of bounded size, and all chunks are processed
    in parallel. Each task accepts only the pairs that no earlier chunk can affect, so the number of rounds depends
    on the longest chain of dependent decisions rather than on component size.
    """
    chunk_size = EDGES_PER_TASK.of(pairs.sparkSession)
    accepted = []
    while True:
        mutual_best = _get_best_pairs(pairs, CLEAN_QUERY).intersect(
            _get_best_pairs(pairs, CLEAN_CANDIDATE)
        )
        accepted.append(materialize(mutual_best))
        pairs = _filter_unmatched_pairs(pairs, accepted[-1])
        num_tasks = math.ceil(row_count(pairs) / chunk_size)
        if num_tasks > 1 and "component" not in pairs.columns:
            pairs = _with_component(pairs)
        bucketed = (
            _stretches(pairs, num_tasks, chunk_size)
            if num_tasks > 1
            else pairs.selectExpr("*", "0 AS share", "false AS waits")
        )
        accepted.append(
            materialize(
                bucketed.groupBy("share").applyInArrow(
                    _accept_in_order, accepted[0].schema
                )
            )
        )
        if num_tasks <= 1:
            return reduce(DataFrame.unionByName, accepted)
        pairs = _filter_unmatched_pairs(pairs, accepted[-1])


def _get_best_pairs(pairs: DataFrame, side: str) -> DataFrame:
    return (
        pairs.groupBy(side)
        .agg(F.min(F.struct(*_PRIORITY)).alias("choice"))
        .select("choice.*")
    )


def _filter_unmatched_pairs(pairs: DataFrame, accepted: DataFrame) -> DataFrame:
    for side in _SIDES:
        pairs = lookup_join(pairs, accepted.select(side), [side], "left_anti")
    return materialize(pairs)


def _with_component(pairs: DataFrame) -> DataFrame:
    """Add each pair's connected ``component``. Pairs are only ever removed, so separate components stay independent."""
    tagged = pairs.selectExpr("*", f"'q' || {CLEAN_QUERY} AS node")
    components = materialize(
        connected_components(tagged.selectExpr("node", f"'c' || {CLEAN_CANDIDATE}"))
    )
    return materialize(lookup_join(tagged, components, ["node"], "inner").drop("node"))


def _stretches(pairs: DataFrame, num_tasks: int, chunk_size: int) -> DataFrame:
    """Split each component into ordered chunks and assign each chunk to a bucket (``share``).

    ``waits`` flags pairs whose query or candidate also appears in an earlier chunk.
    """
    ranked = with_row_number(pairs, ["component"], _PRIORITY, "position")
    annotated = ranked = materialize(
        ranked.withColumn("stretch", F.expr(f"(position - 1) div {chunk_size}"))
    )
    for side in _SIDES:
        chunk_ranges = ranked.groupBy(side).agg(
            F.min("stretch").alias(f"first_{side}"), F.max("stretch").alias("last")
        )
        multi_chunk_forms = materialize(
            chunk_ranges.filter(f"first_{side} < last").drop("last")
        )
        annotated = lookup_join(annotated, multi_chunk_forms, [side], spread_by=_SIDES)
    return annotated.selectExpr(
        *_PRIORITY,
        f"pmod(hash(component) + stretch, {num_tasks}) AS share",
        f"stretch > least(stretch, first_{CLEAN_QUERY}, first_{CLEAN_CANDIDATE}) AS waits",
    )


def _accept_in_order(pairs: pa.Table) -> pa.Table:
    """Return the pairs that are certain to be accepted. An undecided pair defers later pairs sharing either endpoint."""
    pairs = pairs.sort_by([(column, "ascending") for column in _PRIORITY])
    matched, undecided, accept_mask = set(), set(), []
    for query, candidate, is_deferred in zip(
        *(pairs[column].to_pylist() for column in (*_SIDES, "waits"))
    ):
        endpoints = (CLEAN_QUERY, query), (CLEAN_CANDIDATE, candidate)
        is_available = matched.isdisjoint(endpoints)
        accept_mask.append(
            is_available and not is_deferred and undecided.isdisjoint(endpoints)
        )
        if is_available:
            (matched if accept_mask[-1] else undecided).update(endpoints)
    return pairs.select(_PRIORITY).filter(accept_mask)
