"""Queries on daily feed records: hash keys, deduplication, enrichment and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedsift.functions.digests import with_business_key, with_record_class
from feedsift.layout import (
    DELIVERED_AT,
    BATCH_KEYS,
    BUSINESS_KEY,
    CONTRACT_FEED,
    DELIVERY_KEYS,
    FINGERPRINT,
    RECORD_CLASS,
    ROW_ID,
    RUN,
)
from feedsift.operators import dedup, enrichment, quality, runs
from feedsift.operators.spreading import repartition_small_scan
from feedsift.queries import inputs
from feedsift.queries import sql_parts as sql
from feedsift.sources.tables import read_table

_KEY_IN_BATCH = (*BATCH_KEYS, BUSINESS_KEY)
_KEYED_ROW_COLUMNS = (ROW_ID, *_KEY_IN_BATCH, *CONTRACT_FEED.columns)


def business_key_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's business key hash, which identifies it within a day."""
    return with_business_key(inputs.feed(spark, data_dir)).select(ROW_ID, BUSINESS_KEY)


BUSINESS_KEY_HASH_SQL = f"SELECT row_id, hash_key_daily FROM {sql.HASHED_FEED}"


def content_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's content fingerprint, which identifies it across days."""
    return inputs.fingerprinted_feed(spark, data_dir).select(ROW_ID, FINGERPRINT)


CONTENT_HASH_SQL = f"SELECT row_id, hash_key_historical FROM {sql.HASHED_FEED}"


def classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row as a contract header, line removal or regular line."""
    return with_record_class(inputs.feed(spark, data_dir)).select(ROW_ID, RECORD_CLASS)


CLASSIFY_RECORDS_SQL = f"SELECT row_id, main_rec_type FROM {sql.HASHED_FEED}"


def daily_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each batch by business key, keeping the last row."""
    keyed_feed = with_business_key(inputs.feed(spark, data_dir)).select(
        *_KEYED_ROW_COLUMNS
    )
    return dedup.keep_last(keyed_feed, _KEY_IN_BATCH, [ROW_ID])


DAILY_KEEP_LAST_SQL = f"SELECT row_id, system_id, processing_date, hash_key_daily, {sql.SHEET_COLUMNS} FROM {sql.DEDUPLICATED_FEED}"


def daily_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with a duplicate business key in their batch, including the row that deduplication keeps."""
    keyed_feed = with_business_key(inputs.feed(spark, data_dir))
    return dedup.find_duplicate_rows(keyed_feed, _KEY_IN_BATCH, [ROW_ID]).select(
        *_KEYED_ROW_COLUMNS
    )


DAILY_DUPLICATES_SQL = f"""
    SELECT row_id, system_id, processing_date, hash_key_daily, {sql.SHEET_COLUMNS} FROM {sql.HASHED_FEED}
    QUALIFY count(*) OVER (PARTITION BY system_id, processing_date, hash_key_daily) > 1"""


def daily_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys for which keeping the last row discards conflicting content."""
    return quality.daily_conflicts(inputs.feed(spark, data_dir))


_DIFFERING_COLUMN_EXPRS = ", ".join(
    f"if(count(DISTINCT [{c}]) > 1, '{c}', NULL)"
    for c in sql.CONTENT_COLUMNS.split(", ")
)
DAILY_CONFLICTS_SQL = f"""
    SELECT system_id, processing_date, hash_key_daily, count(*) AS row_count,
           count(DISTINCT hash_key_historical) AS version_count, max(row_id) AS kept_row_id,
           last(price ORDER BY row_id) AS kept_price, list_sort(list_distinct([{_DIFFERING_COLUMN_EXPRS}])) AS differing_columns
    FROM {sql.HASHED_FEED} GROUP BY system_id, processing_date, hash_key_daily HAVING version_count > 1"""


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hash collisions caused by values that contain the '|' delimiter or equal the string 'None'."""
    return quality.find_digest_collisions(inputs.feed(spark, data_dir))


KEY_COLLISION_AUDIT_SQL = f"""
    SELECT system_id, hash_kind, digest, count(DISTINCT variant) AS variant_count, count(*) AS row_count,
           min(row_id) AS first_row_id
    FROM (SELECT system_id, row_id, 'daily' AS hash_kind, hash_key_daily AS digest, [{sql.BUSINESS_KEY_COLUMNS}] AS variant
          FROM {sql.HASHED_FEED}
          UNION ALL SELECT system_id, row_id, 'historical', hash_key_historical, [{sql.CONTENT_COLUMNS}] FROM {sql.HASHED_FEED})
    GROUP BY ALL HAVING variant_count > 1"""


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each sheet column per system for nulls, blanks, padding and delimiters that affect fingerprints."""
    return quality.profile_columns(
        repartition_small_scan(inputs.feed(spark, data_dir), ROW_ID)
    )


FEED_QUALITY_PROFILE_SQL = f"""
    SELECT system_id, column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
           count(v) FILTER ({sql.is_blank("v")}) AS blank_count,
           count(*) FILTER (NOT {sql.is_blank("v")} AND ({sql.is_blank("v[1]")} OR {sql.is_blank("v[-1]")})) AS padded_count,
           count(*) FILTER (v LIKE '%|%' OR v = 'None') AS ambiguous_count,
           count(DISTINCT v) AS distinct_count, max(length(v))::INT AS max_length
    FROM contract_feed UNPIVOT INCLUDE NULLS (v FOR column_name IN ({sql.SHEET_COLUMNS})) GROUP BY ALL"""


def assign_run_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each delivery a run ID within its date. A replayed delivery reuses the original run ID."""
    digests = runs.delivery_digests(
        inputs.feed(spark, data_dir), DELIVERY_KEYS, [ROW_ID], CONTRACT_FEED.columns
    )
    assigned = runs.assign_runs(
        digests,
        runs.archived_runs(read_table(spark, data_dir, "raw_archive")),
        DELIVERY_KEYS,
    )
    return assigned.select(*BATCH_KEYS, DELIVERED_AT, RUN, "is_replay", "row_count")


ASSIGN_RUN_ID_SQL = f"""
    WITH deliveries AS (
        SELECT system_id, processing_date, delivered_at, count(*) AS row_count,
               to_json(list([{sql.SHEET_COLUMNS}] ORDER BY row_id)) AS content
        FROM contract_feed GROUP BY ALL),
    origins AS (
        SELECT *, min(delivered_at) OVER (PARTITION BY system_id, processing_date, content) AS origin FROM deliveries)
    SELECT system_id, processing_date, delivered_at,
           (coalesce(highest, -1) + dense_rank() OVER (PARTITION BY system_id, processing_date ORDER BY origin))::INT
               AS run_id,
           origin < delivered_at AS is_replay, row_count
    FROM origins LEFT JOIN (SELECT system_id, processing_date, max(run_id) AS highest FROM raw_archive GROUP BY ALL)
    USING (system_id, processing_date)"""


def single_vendor_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contracts supplied only by their awarded vendor."""
    return enrichment.single_vendor_contracts(
        read_table(spark, data_dir, "vendor_master")
    )


SINGLE_VENDOR_CONTRACTS_SQL = sql.SINGLE_VENDOR_CONTRACTS


def enrich_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's distributor fields after backfilling, with a flag marking enriched rows."""
    backfilled = enrichment.backfill(
        inputs.feed(spark, data_dir), read_table(spark, data_dir, "vendor_master")
    )
    return backfilled.select(ROW_ID, *enrichment.FILLED_COLUMNS, "enriched")


ENRICH_BACKFILL_SQL = f"SELECT row_id, distributor_no, distributor_part_no, enriched FROM {sql.with_enrichment('contract_feed')}"


def enrichment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per batch, the rows backfilled by each enrichment rule and the lines that remain blank."""
    return enrichment.enrichment_stats(
        inputs.feed(spark, data_dir), read_table(spark, data_dir, "vendor_master")
    )


ENRICHMENT_STATS_SQL = f"""
    SELECT system_id, processing_date, count(*) AS total_rows, count(*) FILTER (enriched) AS enriched_rows,
           count(*) FILTER (enriched IS NULL) AS unknown_rows,
           count(*) FILTER (rule1) AS rule1_rows, count(*) FILTER (rule2) AS rule2_rows,
           count(*) FILTER (record_type = 'Line' AND {sql.is_blank("distributor_part_no")}) AS still_blank_rows
    FROM {sql.with_enrichment("contract_feed")} GROUP BY ALL"""
