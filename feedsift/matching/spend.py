"""Match contract rows to spend, and report how much spend is covered by contracts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.config import SourceSystem, get_system_ids
from feedsift.functions.text import normalize_part_number
from feedsift.layout import BATCH_KEYS, ROW_ID, SYSTEM
from feedsift.matching.exact import best_match, find_matched_candidates
from feedsift.matching.index import stored_index
from feedsift.matching.strings import (
    CLEAN_CANDIDATE,
    CLEAN_QUERY,
    MATCH_COLUMNS,
    QUERY,
    candidate_strings,
)
from feedsift.matching.vector import vector_match
from feedsift.operators.cubes import cube_totals
from feedsift.operators.joins import lookup_join, prefilter_by_keys
from feedsift.storage.scratch import materialize, materialize_all, scratch_path

MATCH_KEY = "match_key"
_IS_KEYED_LINE = f"record_type = 'Line' AND {MATCH_KEY} IS NOT NULL"

# Takes queries (including ``system_id``) and candidates, and returns the queries with their matches.
Matcher = Callable[[DataFrame, DataFrame], DataFrame]


def with_match_key(df: DataFrame) -> DataFrame:
    """Add ``match_key``: the distributor part number, falling back to the vendor part number."""
    return df.withColumn(
        MATCH_KEY, F.expr("coalesce(nullif(distributor_part_no, ''), vendor_part_no)")
    )


def filter_keyed_lines(df: DataFrame) -> DataFrame:
    """Return the line records that have a non-null match key."""
    return with_match_key(df).filter(_IS_KEYED_LINE)


def as_queries(keys: DataFrame) -> DataFrame:
    """Normalize ``match_key`` into the ``clean_query`` column that matchers expect."""
    return keys.withColumn(CLEAN_QUERY, normalize_part_number(MATCH_KEY))


def match_keys(contracts: DataFrame) -> DataFrame:
    """Count the lines per system and match key, and how many of them have a distributor part number."""
    return (
        filter_keyed_lines(contracts)
        .groupBy(SYSTEM, MATCH_KEY)
        .agg(
            F.count("*").alias("line_rows"),
            F.expr("count_if(distributor_part_no != '') AS distributor_rows"),
        )
    )


def attach_spend(
    contracts: DataFrame,
    spend: DataFrame | None,
    matcher: Matcher = best_match,
    batch_keys: Sequence[str] = BATCH_KEYS,
    row_key: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    """Add ``match_key``, ``matched_string`` and ``similarity_score`` to every row.

    A key is looked up if it appears on a line in the batch, and the result applies to all rows in the batch with
    that key, including headers. Unmatched keys score 0.0; keys that were not looked up score null.
    """
    join_keys = [*batch_keys, MATCH_KEY]
    # A system's key has the same match in every batch, so it is matched once.
    query_cols = [column for column in join_keys if column in (SYSTEM, MATCH_KEY)]
    lines = filter_keyed_lines(contracts)
    other_rows = with_match_key(contracts).filter(f"({_IS_KEYED_LINE}) IS NOT TRUE")
    queries, candidates, non_line_keys = materialize_all(
        as_queries(lines.select(*query_cols).distinct()),
        candidate_strings(spend),
        other_rows.select(*join_keys).dropna(subset=MATCH_KEY).distinct(),
    )
    matches = materialize(
        matcher(queries, candidates).select(*query_cols, *MATCH_COLUMNS)
    )
    # Only non-line rows depend on the other rows in their batch.
    non_line_matches = materialize(
        prefilter_by_keys(lines.select(*join_keys), non_line_keys, join_keys)
        .distinct()
        .join(matches, query_cols)
    )
    return lookup_join(
        other_rows, non_line_matches, join_keys, spread_by=row_key
    ).unionByName(lookup_join(lines, matches, query_cols, spread_by=row_key))


def matcher_for(
    systems: Sequence[SourceSystem], index_root: str | None = None
) -> Matcher:
    """Build a matcher that applies each source system's matching options to its queries.

    All systems that use the exact matcher share one join. Systems that use the vector matcher persist their
    indexes under ``index_root`` between runs.
    """
    exact_systems = [system for system in systems if system.matching.matcher == "exact"]

    def get_system_option(name: str) -> Column:
        values = [float(getattr(system.matching, name)) for system in systems]
        return F.map_from_arrays(
            F.lit(get_system_ids(systems)).cast("array<bigint>"), F.lit(values)
        )[F.col(SYSTEM)]

    def match(queries: DataFrame, candidates: DataFrame) -> DataFrame:
        root = index_root or scratch_path(queries.sparkSession, "indexes")
        meets_min_length = F.length(CLEAN_QUERY) >= get_system_option("min_length")
        unmatched = queries.filter(~meets_min_length).selectExpr(
            "*", "string(NULL) AS matched_string", "0D AS similarity_score"
        )
        queries = queries.filter(meets_min_length)
        results = [
            _match_by_vectors(queries, candidates, s, root)
            for s in systems
            if s not in exact_systems
        ]
        if exact_systems:
            exact_queries = queries.filter(
                F.col(SYSTEM).isin(get_system_ids(exact_systems))
            )
            results.append(
                best_match(
                    exact_queries,
                    candidates,
                    get_system_option("cutoff"),
                    get_system_option("tolerance"),
                )
            )
        return reduce(
            DataFrame.union,
            (result.select(*unmatched.columns) for result in results),
            unmatched,
        )

    return match


def match_rate(contracts: DataFrame, spend: DataFrame) -> DataFrame:
    """Return per-batch counts of queried and matched keys, and the count and percentage of rows with a matched key."""
    keys, candidates = materialize_all(
        with_match_key(contracts)
        .groupBy(*BATCH_KEYS, MATCH_KEY)
        .agg(
            F.count("*").alias("key_rows"),
            F.expr("count_if(record_type = 'Line') > 0 AS on_line"),
        ),
        candidate_strings(spend),
    )
    queries = as_queries(keys.filter(f"on_line AND {MATCH_KEY} IS NOT NULL"))
    matched = best_match(queries, candidates).filter("matched_string IS NOT NULL")
    return (
        keys.selectExpr(
            *BATCH_KEYS,
            f"on_line AND {MATCH_KEY} IS NOT NULL AS queried",
            "key_rows",
            "0L AS matched_rows",
        )
        .union(matched.selectExpr(*BATCH_KEYS, "false", "0L", "key_rows"))
        .groupBy(*BATCH_KEYS)
        .agg(
            F.expr("count_if(queried) AS queried_keys"),
            F.expr("count_if(matched_rows > 0) AS matched_keys"),
            F.expr("sum(key_rows) AS total_rows"),
            F.expr("sum(matched_rows) AS matched_rows"),
        )
        .selectExpr("*", "100 * matched_rows / total_rows AS matched_percent")
    )


def spend_coverage(contracts: DataFrame, spend: DataFrame) -> DataFrame:
    """Aggregate spend by vendor, month and ``coverage``: 'exact', 'fuzzy', 'none' or 'no_key' (no part number)."""
    part_totals = (
        _invoice_lines(spend)
        .groupBy("vendor_no", "invoice_month", CLEAN_CANDIDATE)
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
    )
    contract_keys, part_totals = materialize_all(_contract_keys(contracts), part_totals)
    return (
        _with_coverage(part_totals, contract_keys)
        .groupBy("vendor_no", "invoice_month", "coverage")
        .agg(
            F.sum("lines").alias("line_count"),
            F.expr("cast(coalesce(sum(amount), 0) AS decimal(24, 2)) AS total_amount"),
        )
    )


def spend_cube(contracts: DataFrame, spend: DataFrame) -> DataFrame:
    """Build a cube of line counts, amounts, and distinct invoices and parts over the ``spend_coverage`` dimensions.

    A rolled-up dimension is null and has its flag set, which distinguishes it from an unknown vendor or month.
    """
    contract_keys, lines = materialize_all(
        _contract_keys(contracts), _invoice_lines(spend, "invoice_id")
    )
    dimensions = {
        "vendor_no": "all_vendors",
        "invoice_month": "all_months",
        "coverage": "all_coverages",
    }
    cube = cube_totals(
        _with_coverage(lines, contract_keys),
        dimensions,
        sums={"line_count": F.lit(1), "total_amount": F.col("amount")},
        distinct={
            "invoice_count": F.col("invoice_id"),
            "part_count": F.nullif(CLEAN_CANDIDATE, F.lit("")),
        },
    )
    amount = F.expr("cast(coalesce(total_amount, 0) AS decimal(24, 2)) AS total_amount")
    return cube.select(
        *dimensions.values(),
        *dimensions,
        "line_count",
        "invoice_count",
        "part_count",
        amount,
    )


def _contract_keys(contracts: DataFrame) -> DataFrame:
    return as_queries(filter_keyed_lines(contracts).select(MATCH_KEY).distinct())


def _invoice_lines(spend: DataFrame, *extra_cols: str) -> DataFrame:
    month = F.date_format("invoice_date", "yyyy-MM")
    clean_part_no = F.coalesce(normalize_part_number("vpn"), F.lit(""))
    return spend.select(
        "vendor_no",
        month.alias("invoice_month"),
        clean_part_no.alias(CLEAN_CANDIDATE),
        "amount",
        *extra_cols,
    )


def _with_coverage(lines: DataFrame, contract_keys: DataFrame) -> DataFrame:
    coverage = f"""CASE WHEN {CLEAN_CANDIDATE} = '' THEN 'no_key'
                        WHEN ratio = 100 THEN 'exact'
                        WHEN ratio IS NOT NULL THEN 'fuzzy'
                        ELSE 'none' END AS coverage"""
    return lookup_join(
        lines, find_matched_candidates(contract_keys, lines), [CLEAN_CANDIDATE]
    ).selectExpr("*", coverage)


def _match_by_vectors(
    queries: DataFrame, candidates: DataFrame, system: SourceSystem, index_root: str
) -> DataFrame:
    system_queries = queries.filter(F.col(SYSTEM) == system.system_id)
    options = system.matching
    matches = vector_match(
        materialize(
            system_queries.select(F.col(MATCH_KEY).alias(QUERY), CLEAN_QUERY).distinct()
        ),
        stored_index(candidates, system, index_root).vectors,
        options.cutoff,
        options.tolerance,
        options.top_k,
        [options.formula],
        options.neighbours,
    )
    return system_queries.join(
        matches.select(F.col(QUERY).alias(MATCH_KEY), *MATCH_COLUMNS), MATCH_KEY
    )
