"""Publish each batch from a running stream as soon as its files stop arriving.

A batch's rows are grouped into sessions, in which each row is delivered within ``gap`` of the previous one. A session
closes once the stream's event time, across all systems, is more than ``gap`` past its last row. A batch is published
when its first session closes. Later rows go to a separate late-rows table and never change published data.

Open sessions and the stream's event time are persisted in the store and committed atomically with the published rows.
A watermark is not used because it would drop the late rows, which must be retained.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedsift.functions.digests import with_business_key
from feedsift.layout import (
    DELIVERED_AT,
    BATCH_KEYS,
    BUSINESS_KEY,
    CONTRACT_FEED,
    ROW_ID,
    FeedLayout,
)
from feedsift.operators.dedup import flag_duplicates
from feedsift.storage.scratch import materialize
from feedsift.storage.sizes import totals
from feedsift.storage.store import Store, Table, Transaction
from feedsift.streaming.runner import consumed_sources, stream_into, with_source
from feedsift.streaming.timers import split_signals, with_quiet_signals
from feedsift.streaming.waiting import release

_BATCH_SCHEMA = "system_id bigint, processing_date string"
_SESSION_SCHEMA = "session_no int, opened_at timestamp_ntz, last_seen_at timestamp_ntz, session_rows bigint"
_SESSION_FIELDS = ("session_no", "opened_at", "last_seen_at", "session_rows")
_ROW_SCHEMA = f"row_id bigint, {_BATCH_SCHEMA}, {_SESSION_SCHEMA}, outcome string"
# Event time is split into buckets as wide as the gap, so a batch's rows in the same bucket always share a session.
_TIME_BUCKET = "_stretch"

OPEN_ROWS = Table(
    "open_session_rows",
    f"{_BATCH_SCHEMA}, {DELIVERED_AT} timestamp_ntz, {_TIME_BUCKET} timestamp_ntz",
)
SESSIONS = Table("sessions", f"{_BATCH_SCHEMA}, {_SESSION_SCHEMA}")
# Rows from each batch's first session: 'published' for the latest row per business key, otherwise 'superseded'.
PUBLISHED_BATCHES = Table("published_batches", _ROW_SCHEMA, BATCH_KEYS, merged=False)
LATE_ROWS = Table("late_rows", _ROW_SCHEMA, BATCH_KEYS, merged=False)


def publish_sessions(
    store: Store,
    feed: DataFrame,
    gap: timedelta = timedelta(hours=12),
    idle_timeout: timedelta | None = None,
    layout: FeedLayout = CONTRACT_FEED,
    trigger_interval: str | None = "1 minute",
) -> StreamingQuery:
    """Start a query that publishes batches from a file stream of landed rows, ordered by ``delivered_at``.

    Args:
        idle_timeout: how long, in processing time, a batch must receive no rows before its sessions close even if no
            later data has arrived in any system. Defaults to ``gap``.
        trigger_interval: the time between micro-batches. If None, the query stops once it has caught up, and the last
            sessions stay open for the next run.
    """
    if gap <= timedelta(0):
        raise ValueError("the gap must be positive")

    def process_micro_batch(transaction: Transaction, micro_batch: DataFrame) -> None:
        new_rows, idle_batches = split_signals(micro_batch, BATCH_KEYS)
        new_rows = new_rows.withColumn(_TIME_BUCKET, _time_bucket_start(gap))
        closing_sessions = materialize(
            _find_closing_sessions(transaction, new_rows, idle_batches, gap)
        )
        buckets = closing_sessions.withColumn(
            _TIME_BUCKET, F.explode("stretches")
        ).drop("stretches")
        if (
            rows := release(
                transaction, OPEN_ROWS, new_rows, buckets, [*BATCH_KEYS, _TIME_BUCKET]
            )
        ) is not None:
            transaction.write_all(
                {
                    SESSIONS: closing_sessions.drop("stretches"),
                    **_assign_outcomes(rows.drop(_TIME_BUCKET), layout),
                }
            )

    stream = with_quiet_signals(
        with_source(feed),
        BATCH_KEYS,
        (idle_timeout or gap) if trigger_interval else None,
    )
    return stream_into(
        store,
        consumed_sources(SESSIONS.name),
        stream,
        lambda df: df,
        process_micro_batch,
        trigger_interval,
    )


def read_session_outcomes(store: Store) -> DataFrame:
    """Return all rows from closed sessions, with their session fields and ``outcome``."""
    snapshot = store.begin()
    columns = (ROW_ID, *BATCH_KEYS, *_SESSION_FIELDS, "outcome")
    return (
        snapshot.read(PUBLISHED_BATCHES)
        .select(*columns)
        .union(snapshot.read(LATE_ROWS).select(*columns))
    )


def _time_bucket_start(gap: timedelta) -> Column:
    origin = F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return origin + F.lit(gap) * F.call_function(
        "div", F.col(DELIVERED_AT) - origin, F.lit(gap)
    )


def _find_closing_sessions(
    transaction: Transaction,
    new_rows: DataFrame,
    idle_batches: DataFrame,
    gap: timedelta,
) -> DataFrame:
    """Return the sessions this micro-batch closes, with their time buckets, numbered after those already closed."""
    columns = (*BATCH_KEYS, _TIME_BUCKET, DELIVERED_AT)
    closed_sessions = transaction.read(SESSIONS)
    sessions = materialize(
        _sessionize(
            new_rows.select(*columns).union(
                transaction.read(OPEN_ROWS).select(*columns)
            ),
            gap,
        )
    )
    (max_event_time,) = totals(
        sessions.select("last_seen_at").union(closed_sessions.select("last_seen_at")),
        "string(max(last_seen_at))",
    )
    is_expired = F.col("last_seen_at") + F.lit(gap) < F.lit(max_event_time).cast(
        "timestamp_ntz"
    )
    session_no = F.zeroifnull("count") + F.row_number().over(
        Window.partitionBy(*BATCH_KEYS).orderBy("opened_at")
    )
    return (
        sessions.join(idle_batches, list(BATCH_KEYS), "left")
        .filter(is_expired | F.col("is_quiet"))
        .join(closed_sessions.groupBy(*BATCH_KEYS).count(), list(BATCH_KEYS), "left")
        .withColumn("session_no", session_no.cast("int"))
        .select(*BATCH_KEYS, *_SESSION_FIELDS, "stretches")
    )


def _sessionize(df: DataFrame, gap: timedelta) -> DataFrame:
    """Build sessions from each time bucket's first and last arrival, so no single task gets all of a batch's rows."""
    bucket_bounds = (
        df.groupBy(*BATCH_KEYS, _TIME_BUCKET)
        .agg(
            F.min(DELIVERED_AT).alias("first"),
            F.max(DELIVERED_AT).alias("last"),
            F.count("*").alias("n_rows"),
        )
        .selectExpr(
            *BATCH_KEYS,
            _TIME_BUCKET,
            "stack(2, first, n_rows, last, 0L) AS (seen_at, counted)",
        )
    )
    window = F.session_window(
        "seen_at", f"{gap // timedelta(microseconds=1)} microseconds"
    )
    return bucket_bounds.groupBy(*BATCH_KEYS, window).agg(
        F.min("seen_at").alias("opened_at"),
        F.max("seen_at").alias("last_seen_at"),
        F.sum("counted").alias("session_rows"),
        F.collect_set(_TIME_BUCKET).alias("stretches"),
    )


def _assign_outcomes(df: DataFrame, layout: FeedLayout) -> dict[Table, DataFrame]:
    first_session_rows = flag_duplicates(
        with_business_key(df.filter("session_no = 1"), layout),
        [*BATCH_KEYS, BUSINESS_KEY],
        [ROW_ID],
    )
    outcome = F.when(F.col("is_last"), "published").otherwise("superseded")
    return {
        PUBLISHED_BATCHES: first_session_rows.withColumn("outcome", outcome).drop(
            "is_last", "is_repeated"
        ),
        LATE_ROWS: df.filter("session_no > 1").withColumn("outcome", F.lit("late")),
    }
