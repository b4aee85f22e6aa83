"""Single-scan cube aggregation with sums and exact distinct counts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import compress, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cube_totals(
    df: DataFrame,
    dimensions: Mapping[str, str],
    sums: Mapping[str, Column],
    distinct: Mapping[str, Column],
) -> DataFrame:
    """Return one row per grouping set and observed combination of dimension values, or no rows for empty input.

    A plain cube would replicate every row per grouping set and distinct count before aggregating. Instead, rows are
    pre-aggregated into facts: one per counted value and finest-grain group. A single shuffle by value then flags each
    value's first occurrence in every coarser group. These flags are additive, so only the finest-grain totals are
    expanded to the grouping sets, and even the grand total is computed in parallel across all tasks.

    Args:
        dimensions: maps each dimension to its flag column, which distinguishes a subtotal from a null value.
        sums: additive measures, keyed by output column name.
        distinct: expressions to count distinct non-null values of, keyed by output column name. Must not be empty.
    """

    def build_fact(*included: str) -> Column:
        measures = {**distinct, **sums}.items()
        return F.struct(
            *(
                F.when(F.lit(name in included), value).alias(name)
                for name, value in measures
            )
        )

    # Each row yields one fact per distinct measure; only the first carries the additive measures.
    (first_distinct, *other_distinct), sum_aggs = distinct, [
        F.sum(name).alias(name) for name in sums
    ]
    exploded = df.select(
        *dimensions,
        F.inline(
            F.array(build_fact(first_distinct, *sums), *map(build_fact, other_distinct))
        ),
    )
    facts = exploded.groupBy(*dimensions, *distinct).agg(*sum_aggs)
    grouping_sets = _grouping_sets(list(dimensions))
    first_flags = {
        f"_first_{i}": _is_first_occurrence(grouping_set, list(dimensions), distinct)
        for i, grouping_set in enumerate(grouping_sets)
    }
    partial_counts = (
        F.count(F.when(F.col(flag), F.col(name))).alias(name + flag)
        for name in distinct
        for flag in first_flags
    )
    base_totals = (
        facts.withColumns(first_flags)
        .groupBy(*dimensions)
        .agg(*sum_aggs, *partial_counts)
    )
    distinct_counts = (
        F.array(*(F.sum(name + flag) for flag in first_flags))[F.grouping_id()].alias(
            name
        )
        for name in distinct
    )
    grouping_flags = (
        (F.grouping(name) == 1).alias(flag) for name, flag in dimensions.items()
    )
    cube = base_totals.cube(*dimensions).agg(
        *grouping_flags, *sum_aggs, *distinct_counts
    )
    return cube.select(*dimensions.values(), *dimensions, *sums, *distinct)


def _grouping_sets(dimensions: Sequence[str]) -> list[tuple[str, ...]]:
    """Return all subsets of the dimensions in Spark's ``grouping_id`` order."""
    return [
        tuple(compress(dimensions, mask))
        for mask in product((True, False), repeat=len(dimensions))
    ]


def _is_first_occurrence(
    grouping_set: Sequence[str], dimensions: Sequence[str], value_cols: Iterable[str]
) -> Column:
    """Flag each value's first occurrence per group of the grouping set. Many grouping sets reuse the same sort."""
    rotations = (
        (*dimensions[start:], *dimensions[:start]) for start in range(len(dimensions))
    )
    sort_cols = next(
        (
            rotation
            for rotation in rotations
            if set(rotation[: len(grouping_set)]) == set(grouping_set)
        ),
        grouping_set,
    )
    group_key = F.struct(F.lit(True), *grouping_set)
    return (
        ~F.lag(group_key)
        .over(Window.partitionBy(*value_cols).orderBy(*sort_cols))
        .eqNullSafe(group_key)
    )
