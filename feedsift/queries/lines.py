"""Queries on contract line values and how they change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.layout import DELIVERED_AT, BATCH_KEYS, CONTRACT_FEED, ROW_ID
from feedsift.operators import lines
from feedsift.plans.current_lines import read_active_lines, merge_deliveries
from feedsift.plans.typed_rows import load_typed_rows, with_typed_values
from feedsift.queries import inputs
from feedsift.queries import sql_parts as sql

_LINE_DATE_WINDOW = (
    "WINDOW line AS (PARTITION BY system_id, hash_key_daily ORDER BY processing_date)"
)


def current_contract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier deliveries, merge in the latest day's, and return the active contract lines."""
    feed_df = inputs.feed(spark, data_dir)
    store = inputs.empty_store(spark)
    delivery_date = F.to_date(DELIVERED_AT)
    latest_date = feed_df.agg(F.max(delivery_date)).first()[0]
    merge_deliveries(store, feed_df.filter(delivery_date < latest_date))
    merge_deliveries(store, feed_df.filter(delivery_date == latest_date))
    return read_active_lines(store)


CURRENT_CONTRACT_LINES_SQL = f"""
    SELECT system_id, hash_key_daily, row_id, processing_date, contract_no, item_id, plant_id, vendor_part_no, price
    FROM {sql.HASHED_FEED} WHERE main_rec_type IN ('LN', 'LR')
    QUALIFY row_number() OVER (PARTITION BY system_id, hash_key_daily ORDER BY processing_date DESC, row_id DESC) = 1
            AND main_rec_type = 'LN'"""


def contract_line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's version history with validity dates (SCD Type 2)."""
    return lines.build_line_versions(inputs.feed(spark, data_dir))


CONTRACT_LINE_VERSIONS_SQL = f"""
    WITH changes AS (
        SELECT *, hash_key_historical IS DISTINCT FROM lag(hash_key_historical) OVER line AS changed
        FROM {sql.DEDUPLICATED_FEED} {_LINE_DATE_WINDOW}),
    numbered AS (SELECT *, (sum(changed::INT) OVER line)::INT AS version_no FROM changes {_LINE_DATE_WINDOW})
    SELECT system_id, hash_key_daily, version_no, hash_key_historical, first(price ORDER BY processing_date) AS price,
           min(processing_date) AS valid_from, max(processing_date) AS last_seen,
           lead(min(processing_date)) OVER (PARTITION BY system_id, hash_key_daily ORDER BY version_no) AS valid_to,
           count(*) AS days_seen
    FROM numbered GROUP BY system_id, hash_key_daily, version_no, hash_key_historical"""


def change_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changed lines per batch and column, and how many of those changes are formatting only."""
    return lines.change_reasons(inputs.feed(spark, data_dir))


_COMPARED_COLUMNS = ", ".join(
    column
    for column in sql.CONTENT_COLUMNS.split(", ")
    if column not in sql.BUSINESS_KEY_COLUMNS.split(", ")
)
_DECIMAL_CAST_TEMPLATE = r"CASE WHEN regexp_full_match({0}, '[0-9]{{1,18}}(\.[0-9]{{1,18}})?') THEN {0}::DECIMAL(36, 18) END"
CHANGE_REASONS_SQL = f"""
    SELECT system_id, processing_date, column_name, count(*) AS changed_lines,
           count(*) FILTER ({sql.is_blank("v")} AND {sql.is_blank("was")} OR {_DECIMAL_CAST_TEMPLATE.format("v")} = {_DECIMAL_CAST_TEMPLATE.format("was")})
               AS cosmetic_lines
    FROM (SELECT *, lag(v) OVER w AS was, row_number() OVER w AS sighting
          FROM {sql.DEDUPLICATED_FEED} UNPIVOT INCLUDE NULLS (v FOR column_name IN ({_COMPARED_COLUMNS}))
          WINDOW w AS (PARTITION BY system_id, hash_key_daily, column_name ORDER BY processing_date))
    WHERE sighting > 1 AND v IS DISTINCT FROM was GROUP BY ALL"""


def suppressed_reversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that revert to earlier content. These are real changes that the ledger suppresses as duplicates."""
    return lines.suppressed_reversions(inputs.feed(spark, data_dir))


SUPPRESSED_REVERSIONS_SQL = f"""
    WITH history AS (
        SELECT *, lag(processing_date) OVER line AS previous_date, lag(price) OVER line AS previous_price,
               lag(hash_key_historical) OVER line AS previous_hash
        FROM {sql.DEDUPLICATED_FEED} {_LINE_DATE_WINDOW})
    SELECT h.row_id, h.system_id, h.hash_key_daily, h.processing_date, h.price, h.previous_date, h.previous_price,
           max(e.processing_date) AS same_content_date
    FROM history h JOIN history e USING (system_id, hash_key_daily, hash_key_historical)
    WHERE e.processing_date < h.processing_date AND h.previous_hash <> h.hash_key_historical GROUP BY ALL"""


def typed_contract_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the typed and quarantine tables, and return all rows parsed, with their ``bad_columns``."""
    feed_df = inputs.feed(spark, data_dir).select(
        ROW_ID, *BATCH_KEYS, *CONTRACT_FEED.columns
    )
    load_typed_rows(inputs.empty_store(spark), feed_df)
    return with_typed_values(feed_df)


_PARSE_EXPRS = {
    "end_date": sql.date("f.end_date"),
    "pack_qty": f"nullif(regexp_extract({sql.trim_whitespace('f.pack_qty')}, '^[0-9]{{1,9}}$'), '')::INT",
    "price": sql.amount("f.price"),
    "start_date": sql.date("f.start_date"),
    "target_value": sql.amount("f.target_value"),
}
_TYPED_COLUMNS = ", ".join(f"{expr} AS {name}" for name, expr in _PARSE_EXPRS.items())
_INVALID_COLUMN_EXPRS = ", ".join(
    f"if({expr} IS NULL AND NOT {sql.is_blank(f'f.{name}')}, '{name}', NULL)"
    for name, expr in _PARSE_EXPRS.items()
)
TYPED_CONTRACT_ROWS_SQL = f"""
    SELECT * REPLACE ({_TYPED_COLUMNS}), [name FOR name IN [{_INVALID_COLUMN_EXPRS}] IF name IS NOT NULL] AS bad_columns
    FROM (SELECT row_id, system_id, processing_date, {sql.SHEET_COLUMNS} FROM contract_feed) f"""
