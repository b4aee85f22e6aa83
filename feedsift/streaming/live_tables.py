"""Tables maintained from the feed stream, independent of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedsift.functions.digests import with_business_key, with_fingerprint
from feedsift.functions.text import parse_date
from feedsift.layout import (
    DELIVERED_AT,
    BATCH_KEYS,
    BUSINESS_KEY,
    CONTRACT_FEED,
    DATE,
    FINGERPRINT,
    ROW_ID,
    SYSTEM,
    FeedLayout,
)
from feedsift.matching.exact import best_match
from feedsift.matching.spend import MATCH_KEY, as_queries, filter_keyed_lines
from feedsift.matching.strings import MATCH_COLUMNS, candidate_strings
from feedsift.operators.archives import prune_to_batches
from feedsift.operators.joins import prefilter_by_keys
from feedsift.operators.ledger import ENTRY_KEY
from feedsift.storage.scratch import materialize
from feedsift.storage.store import Store, Table, Transaction
from feedsift.streaming.runner import SOURCE, consumed_sources, stream_into, with_source

_LATEST_RECORD_COLUMNS = ("price", "vendor_part_no", "maintenance_type")

LATEST_RECORDS = Table(
    "survivors",
    f"system_id bigint, processing_date string, {BUSINESS_KEY} string, row_id bigint, "
    "price string, vendor_part_no string, maintenance_type string, rows_seen bigint",
    partition_by=BATCH_KEYS,
    key=(*BATCH_KEYS, BUSINESS_KEY),
    merged=False,
)
NEW_FINGERPRINTS = Table("announcements", f"system_id bigint, {FINGERPRINT} string")
KEY_MATCHES = Table(
    "key_matches",
    "match_key string, line_rows bigint, matched_string string, similarity_score double",
    partition_by=(),
    key=(MATCH_KEY,),
)
FILE_ARRIVALS = Table(
    "file_arrivals",
    "system_id bigint, delivery_day date, file_name string, processing_date string, row_count bigint",
)
DELIVERY_DAYS = Table(
    "delivery_days",
    "system_id bigint, delivery_day date, row_count bigint, file_count bigint, "
    "bad_date_rows bigint, late_rows bigint, max_lag_days int",
    key=(SYSTEM, "delivery_day"),
)


def upsert_latest_records(
    store: Store,
    feed: DataFrame,
    layout: FeedLayout = CONTRACT_FEED,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest record and total row count for each feed batch and business key into ``LATEST_RECORDS``."""

    def process_batch(transaction: Transaction, incoming_df: DataFrame) -> None:
        def filter_affected_keys(existing_df: DataFrame) -> DataFrame:
            return prefilter_by_keys(
                prune_to_batches(existing_df, incoming_df),
                incoming_df,
                LATEST_RECORDS.key,
            )

        df = (
            incoming_df.unionByName(
                transaction.read(LATEST_RECORDS, filter_affected_keys)
            )
            if transaction.has(LATEST_RECORDS)
            else incoming_df
        )
        latest_record = F.max(F.struct(ROW_ID, *_LATEST_RECORD_COLUMNS)).alias("last")
        latest_df = df.groupBy(*LATEST_RECORDS.key).agg(
            latest_record, F.sum("rows_seen").alias("rows_seen")
        )
        transaction.write(
            LATEST_RECORDS, latest_df.select(*LATEST_RECORDS.key, "last.*", "rows_seen")
        )

    columns = (
        *LATEST_RECORDS.key,
        ROW_ID,
        *_LATEST_RECORD_COLUMNS,
        "1L AS rows_seen",
        SOURCE,
    )
    keyed_df = with_business_key(with_source(feed), layout).selectExpr(*columns)
    return stream_into(
        store,
        consumed_sources(LATEST_RECORDS.name),
        keyed_df,
        lambda df: df,
        process_batch,
        trigger_interval,
    )


def append_new_fingerprints(
    store: Store,
    feed: DataFrame,
    ledger: DataFrame,
    layout: FeedLayout = CONTRACT_FEED,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each fingerprint missing from its system's ledger to ``NEW_FINGERPRINTS`` exactly once."""

    def process_batch(transaction: Transaction, incoming_df: DataFrame) -> None:
        existing_df = prefilter_by_keys(
            ledger.select(*ENTRY_KEY).unionByName(transaction.read(NEW_FINGERPRINTS)),
            incoming_df,
            ENTRY_KEY,
        )
        transaction.write(
            NEW_FINGERPRINTS,
            incoming_df.distinct().join(existing_df, list(ENTRY_KEY), "left_anti"),
        )

    fingerprints = with_fingerprint(with_source(feed), layout).select(
        *ENTRY_KEY, SOURCE
    )
    return stream_into(
        store,
        consumed_sources(NEW_FINGERPRINTS.name),
        fingerprints,
        lambda df: df.distinct(),
        process_batch,
        trigger_interval,
    )


def match_incoming_keys(
    store: Store, feed: DataFrame, spend: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert into ``KEY_MATCHES``. Each key is matched when first seen; later rows only increment its count."""
    candidates = materialize(candidate_strings(spend))

    def count_keys(lines: DataFrame) -> DataFrame:
        return lines.groupBy(MATCH_KEY, SOURCE).count()

    def process_batch(transaction: Transaction, counts: DataFrame) -> None:
        existing_df = transaction.read(
            KEY_MATCHES, lambda matches: prefilter_by_keys(matches, counts, [MATCH_KEY])
        )
        incoming_df = counts.groupBy(MATCH_KEY).agg(F.sum("count").alias("arrived"))
        keys = materialize(incoming_df.join(existing_df, MATCH_KEY, "left"))
        upserts = keys.filter("line_rows IS NOT NULL").selectExpr(
            MATCH_KEY, "line_rows + arrived", *MATCH_COLUMNS
        )
        new_keys = as_queries(
            keys.filter("line_rows IS NULL").select(MATCH_KEY, "arrived")
        )
        if not new_keys.isEmpty():
            upserts = upserts.union(
                best_match(new_keys, candidates).select(
                    MATCH_KEY, "arrived", *MATCH_COLUMNS
                )
            )
        transaction.write(
            KEY_MATCHES, upserts.toDF(MATCH_KEY, "line_rows", *MATCH_COLUMNS)
        )

    lines = filter_keyed_lines(with_source(feed)).select(MATCH_KEY, SOURCE)
    return stream_into(
        store,
        consumed_sources(KEY_MATCHES.name, by_system=False),
        lines,
        count_keys,
        process_batch,
        trigger_interval,
    )


def monitor_deliveries(
    store: Store, feed: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert daily metrics into ``DELIVERY_DAYS``: volume, invalid dates, and rows arriving more than a day late.

    No watermark is used, because it would drop the late rows that this monitor is meant to report.
    """
    lag = F.datediff("delivery_day", parse_date(DATE))

    def count_rows(df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).agg(F.count("*").alias("row_count"))

    def process_batch(transaction: Transaction, files: DataFrame) -> None:
        transaction.write(FILE_ARRIVALS, files)
        daily_metrics = (
            transaction.read(FILE_ARRIVALS)
            .join(files, list(DELIVERY_DAYS.key), "left_semi")
            .withColumn("lag", lag)
            .groupBy(*DELIVERY_DAYS.key)
            .agg(
                F.sum("row_count").alias("row_count"),
                F.count_distinct("file_name").alias("file_count"),
                F.expr("sum(if(lag IS NULL, row_count, 0)) AS bad_date_rows"),
                F.expr("sum(if(lag > 1, row_count, 0)) AS late_rows"),
                F.max("lag").alias("max_lag_days"),
            )
        )
        transaction.write(DELIVERY_DAYS, daily_metrics)

    arrivals = with_source(feed).select(
        SYSTEM, F.to_date(DELIVERED_AT).alias("delivery_day"), "file_name", DATE, SOURCE
    )
    return stream_into(
        store,
        consumed_sources(DELIVERY_DAYS.name),
        arrivals,
        count_rows,
        process_batch,
        trigger_interval,
    )
