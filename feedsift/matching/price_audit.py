"""Audit invoiced prices by matching each invoice line to the contract version in force on its invoice date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.similarity import similarity_score
from feedsift.functions.text import normalize_part_number
from feedsift.functions.values import amount, contract_date
from feedsift.layout import CONTRACT_FEED, RECORD_CLASS, ROW_ID, FeedLayout
from feedsift.matching.exact import find_similar_forms, stricter_cutoffs
from feedsift.matching.spend import as_queries, with_match_key
from feedsift.matching.strings import CLEAN_CANDIDATE, CLEAN_QUERY
from feedsift.operators.intervals import max_over_active_intervals
from feedsift.operators.joins import bucket_join, lookup_join
from feedsift.operators.lines import build_line_versions
from feedsift.schemas import quoted
from feedsift.storage.scratch import materialize, materialize_all

# Version dates come from file names and may not be valid dates, so all dates are compared as strings in this format.
_DAY_FORMAT = "yyyyMMdd"
# Join key for invoice lines. All lines with the same key share one match result.
_PURCHASE_KEY = (CLEAN_CANDIDATE, "_day")


def audit_prices(
    feed: DataFrame,
    spend: DataFrame,
    cutoff: float = 90,
    tolerance: float = 0.25,
    layout: FeedLayout = CONTRACT_FEED,
) -> DataFrame:
    """Return every row of ``spend`` with its applicable contract version and overcharge.

    A contract line version matches if it is not a removal and its part number matches ``vpn``. It is in force from
    ``start_date`` through ``end_date`` while it is the line's current version; the first version also applies
    retroactively. Multiple matches are ranked by highest similarity, then newest version, then latest row.

    Returns:
        The input rows with a ``status``: 'in_force', 'not_in_force' if versions match but none is in force on
        ``invoice_date``, or 'no_contract'. 'in_force' rows also have ``contract_row_id``, ``similarity_score``,
        ``contract_price`` and ``overcharge`` (``amount - quantity * contract_price``).
    """
    invoice_day = F.coalesce(F.date_format("invoice_date", _DAY_FORMAT), F.lit(""))
    invoice_lines = spend.withColumns(
        {CLEAN_CANDIDATE: normalize_part_number("vpn"), "_day": invoice_day}
    )
    versions, unmatched = materialize_all(
        _get_priced_versions(feed, layout),
        invoice_lines.select(*_PURCHASE_KEY)
        .filter(F.col(CLEAN_CANDIDATE) != "")
        .distinct(),
    )
    matches = []
    for stricter_cutoff in stricter_cutoffs(
        versions.select(CLEAN_QUERY).distinct(), cutoff
    ):
        matches.append(
            _match_purchases_to_versions(
                versions, unmatched, stricter_cutoff, tolerance
            ).dropna(subset="_best")
        )
        unmatched = materialize(
            unmatched.join(matches[-1], list(_PURCHASE_KEY), "left_anti")
        )
    matches.append(_match_purchases_to_versions(versions, unmatched, cutoff, tolerance))

    status = (
        F.when(F.isnotnull("_best"), "in_force")
        .when(F.col("_fits"), "not_in_force")
        .otherwise("no_contract")
    )
    return lookup_join(
        invoice_lines, reduce(DataFrame.union, matches), _PURCHASE_KEY
    ).select(
        *map(quoted, spend.columns),
        status.alias("status"),
        F.col(f"_best.version.{ROW_ID}").alias("contract_row_id"),
        similarity_score("_best.ratio").alias("similarity_score"),
        F.col("_best.version.price").alias("contract_price"),
        F.expr(
            "cast(amount - quantity * _best.version.price AS decimal(30, 4)) AS overcharge"
        ),
    )


def _get_priced_versions(feed: DataFrame, layout: FeedLayout) -> DataFrame:
    """Return each purchasable ``version`` with its normalized part number and validity interval, ``first`` to ``end``."""
    detail_columns = (
        ROW_ID,
        RECORD_CLASS,
        "price",
        "start_date",
        "end_date",
        "distributor_part_no",
        "vendor_part_no",
    )
    versions = as_queries(
        with_match_key(build_line_versions(feed, layout, detail_columns))
    )
    start_day, end_day = (
        F.date_format(contract_date(column), _DAY_FORMAT)
        for column in ("start_date", "end_date")
    )
    return versions.filter(f"{RECORD_CLASS} = 'LN' AND {CLEAN_QUERY} != ''").select(
        CLEAN_QUERY,
        F.greatest(
            start_day, F.when(F.col("version_no") > 1, F.col("valid_from"))
        ).alias("first"),
        # Appending any character turns the inclusive end date into an exclusive bound that sorts before the next day.
        F.least(F.concat(end_day, F.lit("+")), "valid_to").alias("end"),
        F.struct("valid_from", ROW_ID, amount("price").alias("price")).alias("version"),
    )


def _match_purchases_to_versions(
    versions: DataFrame, purchases: DataFrame, cutoff: float, tolerance: float
) -> DataFrame:
    """Return the purchases that match a version at ``cutoff``, with the best in-force version (or null) in ``_best``."""
    pairs = materialize(find_similar_forms(versions, purchases, cutoff, tolerance))
    matches = materialize(bucket_join(purchases, pairs, [CLEAN_CANDIDATE]))
    dated_matches = matches.filter("_day != ''")
    in_force = materialize(
        max_over_active_intervals(
            dated_matches, versions, [CLEAN_QUERY], "_day", "first", "end", "version"
        )
    )
    best = F.max(F.when(F.isnotnull("version"), F.struct("ratio", "version"))).alias(
        "_best"
    )
    with_versions = lookup_join(
        matches, in_force, [CLEAN_QUERY, "_day"], spread_by=[CLEAN_CANDIDATE]
    )
    return materialize(
        with_versions.groupBy(*_PURCHASE_KEY).agg(best, F.lit(True).alias("_fits"))
    )
