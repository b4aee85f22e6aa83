"""Queries on the fingerprint ledger. They use the raw feed rows, without the daily processing steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions.digests import with_fingerprint
from feedsift.layout import BATCH_KEYS, DATE, FINGERPRINT, ROW_ID, SYSTEM
from feedsift.operators import ledger, reconciliation, sketches
from feedsift.operators.joins import lookup_join
from feedsift.operators.ledger import ENTRY_DATES, ENTRY_KEY
from feedsift.plans.history import (
    REKEYED_LEDGER,
    migrate_ledger,
    rebuild_ledger,
    prefilter_fingerprints,
    upsert_ledger,
    upsert_ledger_by_day,
)
from feedsift.plans.ledger_log import LEDGER_RECORDS, fold_ledger, read_ledger
from feedsift.queries import inputs
from feedsift.queries import sql_parts as sql
from feedsift.sources.tables import read_table
from feedsift.storage.scratch import materialize

_OCCURRENCE_COLUMNS = (ROW_ID, *BATCH_KEYS, FINGERPRINT)

# Each feed row joined to its ledger entry and to the earlier dates on which its fingerprint appears in the feed.
_FEED_WITH_HISTORY = f"""(
    SELECT row_id, f.system_id, f.processing_date, f.hash_key_historical,
           coalesce(any_value(l.first_date_str), min(e.processing_date)) AS first_date_str,
           greatest(any_value(l.recent_date_str), max(e.processing_date)) AS last_date_str
    FROM {sql.HASHED_FEED} f LEFT JOIN hash_ledger l USING (system_id, hash_key_historical)
    LEFT JOIN (SELECT DISTINCT system_id, hash_key_historical, processing_date FROM {sql.HASHED_FEED}) e
      ON e.system_id = f.system_id AND e.hash_key_historical = f.hash_key_historical
         AND e.processing_date < f.processing_date
    GROUP BY ALL)"""


def batch_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's distinct fingerprints (the set checked against the ledger) with their row counts."""
    return ledger.count_occurrences(inputs.fingerprinted_feed(spark, data_dir))


BATCH_FINGERPRINTS_SQL = f"""
    SELECT system_id, processing_date, hash_key_historical, count(*) AS row_count FROM {sql.HASHED_FEED} GROUP BY ALL"""


def history_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose content their system has never sent before."""
    return ledger.get_new_rows(*_load_rows_and_trace(spark, data_dir)).select(
        *_OCCURRENCE_COLUMNS
    )


HISTORY_NEW_ROWS_SQL = f"""
    SELECT row_id, system_id, processing_date, hash_key_historical FROM {_FEED_WITH_HISTORY} WHERE first_date_str IS NULL"""


def history_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose content was seen before, with its first-seen and last-seen dates."""
    duplicates_df = ledger.get_seen_rows(*_load_rows_and_trace(spark, data_dir))
    return duplicates_df.select(*_OCCURRENCE_COLUMNS, "first_date_str", "last_date_str")


HISTORY_DUPLICATES_SQL = (
    f"SELECT * FROM {_FEED_WITH_HISTORY} WHERE first_date_str IS NOT NULL"
)


def history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost ledger from the raw archive and the feed, and report which fingerprints were new on each date."""
    archived_df = with_fingerprint(read_table(spark, data_dir, "raw_archive")).select(
        *ENTRY_KEY, DATE
    )
    combined_df = archived_df.union(
        inputs.fingerprinted_feed(spark, data_dir).select(*archived_df.columns)
    )
    trace_df = rebuild_ledger(inputs.empty_store(spark), combined_df)
    return trace_df.select(
        *archived_df.columns, "row_count", "is_new", "first_date_str", "last_date_str"
    ).withColumn("first_date_str", F.coalesce("first_date_str", DATE))


HISTORY_REPLAY_SQL = f"""
    SELECT system_id, hash_key_historical, processing_date, count(*) AS row_count, row_number() OVER w = 1 AS is_new,
           min(processing_date) OVER w AS first_date_str, lag(processing_date) OVER w AS last_date_str
    FROM (SELECT * FROM {sql.HASHED_FEED} UNION ALL BY NAME SELECT * FROM {sql.with_hash_keys("raw_archive")})
    GROUP BY system_id, hash_key_historical, processing_date
    WINDOW w AS (PARTITION BY system_id, hash_key_historical ORDER BY processing_date)"""


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's fingerprints into the ledger and return the stored ledger."""
    store = inputs.store_with_state(spark, data_dir)
    upsert_ledger(store, inputs.fingerprinted_feed(spark, data_dir))
    return read_ledger(store)


LEDGER_UPSERT_SQL = f"SELECT * FROM {sql.upserted(sql.HASHED_FEED)}"


def ledger_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log changes per delivery day, compact all but the last five days into the base, and return the stored records."""
    store = inputs.store_with_state(spark, data_dir)
    upsert_ledger_by_day(store, inputs.fingerprinted_feed(spark, data_dir))
    fold_ledger(store, keep_days=5)
    return store.read(LEDGER_RECORDS).select(
        *ENTRY_KEY, "commit_no", "record_kind", *ENTRY_DATES
    )


# For each commit, replay the deliveries up to its day, using [system_id, commit_no] as a synthetic system id.
_UP_TO_EACH_COMMIT = f"""(
    SELECT [system_id, commit_no] AS system_id, hash_key_historical, processing_date, delivered_at::DATE AS arrival
    FROM {sql.HASHED_FEED} JOIN commits USING (system_id) WHERE delivered_at::DATE <= day)"""
_BEFORE_EACH_COMMIT = """(
    SELECT l.* REPLACE ([system_id, commit_no] AS system_id)
    FROM hash_ledger l JOIN (SELECT system_id, commit_no FROM commits UNION SELECT system_id, 0 FROM hash_ledger)
    USING (system_id))"""
LEDGER_CHANGE_LOG_SQL = f"""
    WITH commits AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY system_id ORDER BY day) AS commit_no,
               day < max(day) OVER (PARTITION BY system_id) - 5 AS folded
        FROM (SELECT DISTINCT system_id, delivered_at::DATE AS day FROM contract_feed)),
    states AS (
        SELECT system_id[1] AS system_id, hash_key_historical, system_id[2] AS number,
               first_date_str, last_date_str, recent_date_str
        FROM {sql.upserted(_UP_TO_EACH_COMMIT, _BEFORE_EACH_COMMIT, "arrival, processing_date")}),
    compared AS (
        SELECT *, lag(recent_date_str) OVER (PARTITION BY system_id, hash_key_historical ORDER BY number) AS earlier,
               (SELECT count(*) FROM commits c WHERE c.system_id = s.system_id AND folded) AS base
        FROM states s)
    SELECT system_id, hash_key_historical, if(number = base, 0, number)::INT AS commit_no,
           CASE WHEN number = base THEN 'base' WHEN earlier IS NULL THEN 'insert' ELSE 'update' END AS record_kind,
           first_date_str, last_date_str, recent_date_str
    FROM compared WHERE number = base OR (number > base AND earlier IS DISTINCT FROM recent_date_str)"""


def ledger_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each batch's effect on its system's ledger."""
    ledger_df = inputs.ledger(spark, data_dir)
    return ledger.ledger_stats(
        ledger.trace_occurrences(inputs.fingerprinted_feed(spark, data_dir), ledger_df),
        ledger_df,
    )


LEDGER_STATS_SQL = f"""
    WITH batches AS (
        SELECT system_id, processing_date, count(*) AS input_rows,
               count(DISTINCT hash_key_historical) FILTER (first_date_str IS NOT NULL) AS duplicate_hashes,
               count(DISTINCT hash_key_historical) FILTER (last_date_str < processing_date) AS updated_hashes,
               count(DISTINCT hash_key_historical) FILTER (first_date_str IS NULL) AS new_hashes,
               count(*) FILTER (first_date_str IS NULL) AS returned_rows
        FROM {_FEED_WITH_HISTORY} GROUP BY ALL),
    sized AS (
        SELECT *, ((SELECT count(*) FROM hash_ledger l WHERE l.system_id = b.system_id)
                   + sum(new_hashes) OVER (PARTITION BY system_id ORDER BY processing_date))::BIGINT AS ledger_after
        FROM batches b)
    SELECT system_id, processing_date, ledger_after - new_hashes AS ledger_before,
           * EXCLUDE (system_id, processing_date)
    FROM sized"""


def ledger_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit each system's earlier dates and then its latest, roll back the second commit, and return the diff."""
    store = inputs.store_with_state(spark, data_dir)
    occurrences_df = materialize(
        ledger.count_occurrences(inputs.fingerprinted_feed(spark, data_dir))
    )
    latest_batches_df = occurrences_df.groupBy(SYSTEM).agg(F.max(DATE).alias(DATE))
    target_version = upsert_ledger(
        store, lookup_join(occurrences_df, latest_batches_df, BATCH_KEYS, "left_anti")
    )
    reverted_version = upsert_ledger(
        store, lookup_join(occurrences_df, latest_batches_df, BATCH_KEYS, "left_semi")
    )
    store.restore(target_version)
    return ledger.diff_rollback(
        read_ledger(store, reverted_version), read_ledger(store)
    )


_EARLIER_DATES = f"""(
    SELECT * FROM {sql.HASHED_FEED} QUALIFY processing_date < max(processing_date) OVER (PARTITION BY system_id))"""
LEDGER_ROLLBACK_SQL = f"""
    SELECT system_id, hash_key_historical,
           CASE WHEN good.first_date_str IS NULL THEN 'removed'
                WHEN good.recent_date_str <> bad.recent_date_str THEN 'restored' ELSE 'kept' END AS effect,
           good.first_date_str, good.last_date_str, good.recent_date_str
    FROM {sql.upserted(sql.HASHED_FEED)} bad
    LEFT JOIN {sql.upserted(_EARLIER_DATES)} good USING (system_id, hash_key_historical)"""


def ledger_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a separate copy of the ledger with unambiguous fingerprints computed from the archived rows."""
    store = inputs.store_with_state(spark, data_dir)
    migrate_ledger(store, read_table(spark, data_dir, "deduped_archive"))
    return store.read(REKEYED_LEDGER).select(*ENTRY_KEY, "new_hash", *ENTRY_DATES)


LEDGER_REKEY_SQL = f"""
    SELECT DISTINCT system_id, hash_key_historical, new_hash, first_date_str, last_date_str, recent_date_str
    FROM hash_ledger LEFT JOIN (
        SELECT *, md5(array_to_string([coalesce(strlen(v) || ':' || v, '-') FOR v IN [{sql.CONTENT_COLUMNS}]], '')) AS new_hash
        FROM {sql.with_hash_keys("deduped_archive")}) USING (system_id, hash_key_historical)"""


def late_delivery_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger entries that differ from a date-ordered replay because of late-arriving files."""
    return ledger.late_delivery_effects(inputs.fingerprinted_feed(spark, data_dir))


_EMPTY_LEDGER = "(SELECT * FROM hash_ledger WHERE false)"
LATE_DELIVERY_EFFECTS_SQL = f"""
    SELECT system_id, hash_key_historical, a.first_date_str AS arrival_first, a.last_date_str AS arrival_last,
           r.first_date_str AS replay_first, r.last_date_str AS replay_last, r.recent_date_str
    FROM {sql.upserted(sql.HASHED_FEED, _EMPTY_LEDGER, "delivered_at, processing_date")} a
    JOIN {sql.upserted(sql.HASHED_FEED, _EMPTY_LEDGER)} r USING (system_id, hash_key_historical)
    WHERE a.first_date_str <> r.first_date_str OR a.last_date_str IS DISTINCT FROM r.last_date_str"""


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the ledger and the deduped archive have the same record count for each system."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("source_systems", "hash_ledger", "deduped_archive")
    )
    return reconciliation.reconcile(*tables)


RECONCILE_COUNTS_SQL = f"""
    SELECT system_id, ledger_count, archive_count, archive_fingerprints,
           abs(ledger_count - archive_count) AS difference, coalesce(ledger_count = archive_count, false) AS passed
    FROM source_systems
    FULL JOIN (SELECT system_id, count(*) AS ledger_count FROM hash_ledger GROUP BY ALL) USING (system_id)
    FULL JOIN (SELECT system_id, count(*) AS archive_count, count(DISTINCT hash_key_historical) AS archive_fingerprints
               FROM {sql.with_hash_keys("deduped_archive")} GROUP BY ALL) USING (system_id)"""


def ledger_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fingerprints that fail reconciliation between the ledger and the deduped archive."""
    return reconciliation.audit_entries(
        inputs.ledger(spark, data_dir), read_table(spark, data_dir, "deduped_archive")
    )


LEDGER_ARCHIVE_AUDIT_SQL = f"""
    SELECT system_id, hash_key_historical,
           CASE WHEN count(run_id) = 0 THEN 'not_archived' WHEN min(first_date_str) IS NULL THEN 'not_in_ledger'
                WHEN count(run_id) > 1 THEN 'repeated'
                WHEN min(processing_date) <> min(first_date_str) THEN 'date_differs' END AS problem,
           count(run_id) AS archive_rows, min(processing_date) AS archive_first_date,
           min(first_date_str) AS ledger_first_date
    FROM hash_ledger FULL JOIN {sql.with_hash_keys("deduped_archive")} USING (system_id, hash_key_historical)
    GROUP BY system_id, hash_key_historical HAVING problem IS NOT NULL"""


def cross_system_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure content overlap per pair of systems. Ledgers are separate, so shared content is published twice."""
    feed_keys_df = inputs.fingerprinted_feed(spark, data_dir).select(*ENTRY_KEY)
    return reconciliation.system_overlap(
        feed_keys_df.union(inputs.ledger(spark, data_dir).select(*ENTRY_KEY))
    )


CROSS_SYSTEM_OVERLAP_SQL = f"""
    WITH sets AS (
        SELECT *, count(*) OVER (PARTITION BY system_id) AS size
        FROM (SELECT system_id, hash_key_historical FROM {sql.HASHED_FEED}
              UNION SELECT system_id, hash_key_historical FROM hash_ledger))
    SELECT a.system_id AS system_a, b.system_id AS system_b, count(*) AS shared_count, a.size AS count_a,
           b.size AS count_b, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM sets a JOIN sets b USING (hash_key_historical) WHERE a.system_id < b.system_id
    GROUP BY a.system_id, b.system_id, a.size, b.size"""


def approx_ledger_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each batch's distinct fingerprint count and the ledger size after that batch."""
    return sketches.estimate_growth(
        inputs.fingerprinted_feed(spark, data_dir), inputs.ledger(spark, data_dir)
    )


def ledger_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit a Bloom filter alongside the ledger and test the feed's fingerprints against it."""
    return prefilter_fingerprints(
        inputs.store_with_state(spark, data_dir),
        inputs.fingerprinted_feed(spark, data_dir),
    )


def resent_file_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate files sent under different names or dates."""
    return sketches.similar_files(inputs.fingerprinted_feed(spark, data_dir))


def _load_rows_and_trace(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    feed_df = materialize(
        inputs.fingerprinted_feed(spark, data_dir).select(*_OCCURRENCE_COLUMNS)
    )
    return feed_df, materialize(
        ledger.trace_occurrences(feed_df, inputs.ledger(spark, data_dir))
    )
