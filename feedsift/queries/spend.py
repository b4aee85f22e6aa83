"""Queries that match contract rows to invoiced spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedsift.layout import BATCH_KEYS, ROW_ID
from feedsift.matching import spend
from feedsift.matching.price_audit import audit_prices
from feedsift.matching.strings import MATCH_COLUMNS
from feedsift.queries import inputs
from feedsift.queries import sql_parts as sql
from feedsift.queries.lines import CONTRACT_LINE_VERSIONS_SQL

_KEYED_FEED = f"(SELECT *, {sql.MATCH_KEY} AS match_key FROM contract_feed)"


def match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each system's distinct part numbers to match against spend."""
    return spend.match_keys(inputs.feed(spark, data_dir))


MATCH_KEYS_SQL = f"""
    SELECT system_id, match_key, count(*) AS line_rows, count(nullif(distributor_part_no, '')) AS distributor_rows
    FROM {_KEYED_FEED} WHERE record_type = 'Line' AND match_key IS NOT NULL GROUP BY ALL"""


def spend_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed row with its best-matching invoiced part number."""
    matched = spend.attach_spend(
        inputs.feed(spark, data_dir), inputs.spend(spark, data_dir)
    )
    return matched.select(ROW_ID, *BATCH_KEYS, spend.MATCH_KEY, *MATCH_COLUMNS)


SPEND_MATCH_SQL = f"""
    SELECT row_id, system_id, processing_date, match_key,
           if(queried, matched_string, NULL) AS matched_string, if(queried, similarity_score, NULL) AS similarity_score
    FROM (SELECT *, bool_or(record_type = 'Line') OVER (PARTITION BY system_id, processing_date, match_key) AS queried
          FROM {_KEYED_FEED})
    LEFT JOIN {sql.KEY_MATCHES} USING (match_key)"""


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys and rows in each batch that have a match in spend."""
    return spend.match_rate(inputs.feed(spark, data_dir), inputs.spend(spark, data_dir))


MATCH_RATE_SQL = f"""
    SELECT system_id, processing_date,
           count(DISTINCT match_key) FILTER (similarity_score IS NOT NULL) AS queried_keys,
           count(DISTINCT match_key) FILTER (matched_string IS NOT NULL) AS matched_keys,
           count(*) AS total_rows, count(matched_string) AS matched_rows,
           100 * count(matched_string) / count(*) AS matched_percent
    FROM ({SPEND_MATCH_SQL}) GROUP BY ALL"""


def spend_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each vendor's monthly spend into exact-match, fuzzy-match and off-contract amounts."""
    return spend.spend_coverage(
        inputs.feed(spark, data_dir), inputs.spend(spark, data_dir)
    )


_LINES_WITH_COVERAGE = f"""(
    SELECT *, strftime(invoice_date, '%Y-%m') AS invoice_month,
           CASE WHEN vpn IS NULL OR {sql.clean("vpn")} = '' THEN 'no_key'
                WHEN {sql.clean("vpn")} IN (SELECT q FROM {sql.LINE_KEYS}) THEN 'exact'
                WHEN vpn IN (SELECT candidate FROM {sql.matching_pairs(sql.LINE_KEYS)}) THEN 'fuzzy'
                ELSE 'none' END AS coverage
    FROM spend_lines)"""
SPEND_COVERAGE_SQL = f"""
    SELECT vendor_no, invoice_month, coverage, count(*) AS line_count,
           coalesce(sum(amount), 0)::DECIMAL(24, 2) AS total_amount
    FROM {_LINES_WITH_COVERAGE} GROUP BY ALL"""


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend, invoice counts and part counts over a cube of vendor, month and contract coverage."""
    return spend.spend_cube(inputs.feed(spark, data_dir), inputs.spend(spark, data_dir))


SPEND_CUBE_SQL = f"""
    SELECT grouping(vendor_no) = 1 AS all_vendors, grouping(invoice_month) = 1 AS all_months,
           grouping(coverage) = 1 AS all_coverages, vendor_no, invoice_month, coverage, count(*) AS line_count,
           count(DISTINCT invoice_id) AS invoice_count, count(DISTINCT nullif({sql.clean("vpn")}, '')) AS part_count,
           coalesce(sum(amount), 0)::DECIMAL(24, 2) AS total_amount
    FROM {_LINES_WITH_COVERAGE} GROUP BY CUBE (vendor_no, invoice_month, coverage) HAVING count(*) > 0"""


def invoice_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each invoice line to the contract version effective on its date and compute the over- or undercharge."""
    lines = inputs.spend(spark, data_dir).select(
        "invoice_id", "vpn", "vendor_no", "invoice_date", "quantity", "amount"
    )
    return audit_prices(inputs.feed(spark, data_dir), lines)


INVOICE_PRICE_AUDIT_SQL = f"""
    WITH versions AS MATERIALIZED (
        SELECT row_id, {sql.clean(sql.MATCH_KEY)} AS q, version_no, valid_from, valid_to,
               {sql.amount("s.price")} AS price, {sql.date("start_date")} AS starts, {sql.date("end_date")} AS ends
        FROM ({CONTRACT_LINE_VERSIONS_SQL}) JOIN {sql.DEDUPLICATED_FEED} s USING (system_id, hash_key_daily)
        WHERE processing_date = valid_from AND main_rec_type = 'LN' AND q <> ''),
    fitting AS MATERIALIZED (FROM versions JOIN {sql.matching_pairs("(SELECT DISTINCT q FROM versions)")} USING (q)),
    tried AS (
        SELECT *, strftime(invoice_date, '%Y%m%d') AS day,
               day IS NOT NULL AND (invoice_date BETWEEN starts AND ends AND day < valid_to) IS NOT FALSE
                   AND (version_no = 1 OR day >= valid_from) AS in_force
        FROM (SELECT *, row_number() OVER () AS line FROM spend_lines) LEFT JOIN fitting ON candidate = vpn)
    SELECT invoice_id, vpn, vendor_no, invoice_date, quantity, amount,
           CASE WHEN row_id IS NULL THEN 'no_contract' WHEN in_force THEN 'in_force' ELSE 'not_in_force' END AS status,
           if(in_force, row_id, NULL) AS contract_row_id,
           if(in_force, round_even(ratio, 0) / 100, NULL) AS similarity_score,
           if(in_force, price, NULL) AS contract_price,
           (amount - quantity * contract_price::DECIMAL(28, 4))::DECIMAL(30, 4) AS overcharge
    FROM tried
    WINDOW best AS (PARTITION BY line ORDER BY in_force DESC, ratio DESC, valid_from DESC, row_id DESC)
    QUALIFY row_number() OVER best = 1"""
