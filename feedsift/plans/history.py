"""Ledger maintenance jobs: upsert, rebuild and migration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.layout import (
    DELIVERED_AT,
    BATCH_KEYS,
    CONTRACT_FEED,
    DATE,
    FINGERPRINT,
    SYSTEM,
    FeedLayout,
)
from feedsift.operators.ledger import (
    ENTRY_DATES,
    ENTRY_KEY,
    get_changed_entries,
    rekey,
    trace_occurrences,
)
from feedsift.operators.sketches import screen
from feedsift.plans.ledger_log import (
    COMMIT_DAY,
    ENTRY_SCHEMA,
    LEDGER_FILTER,
    Ledger,
    outweighs,
)
from feedsift.storage.scratch import materialize
from feedsift.storage.store import Store, Table, Transaction

REKEYED_LEDGER = Table("rekeyed_ledger", f"{ENTRY_SCHEMA}, new_hash string")


def upsert_ledger(store: Store, df: DataFrame) -> int:
    """Upsert fingerprinted rows into the ledger and return the store version. Only changed entries are written."""
    transaction = store.begin()
    Ledger(transaction).record(_trace_against_ledger(transaction, df, BATCH_KEYS))
    return transaction.commit("upsert the ledger")


def upsert_ledger_by_day(store: Store, df: DataFrame) -> int:
    """Backfill multiple ``delivered_at`` days at once, logging changes as if each day were upserted separately."""
    transaction = store.begin()
    dated_df = df.withColumn(COMMIT_DAY, F.to_date(DELIVERED_AT))
    Ledger(transaction).record_by_day(
        materialize(
            _trace_against_ledger(transaction, dated_df, (SYSTEM, COMMIT_DAY, DATE))
        )
    )
    return transaction.commit("upsert the ledger by day")


def prefilter_fingerprints(store: Store, df: DataFrame) -> DataFrame:
    """Return distinct fingerprints with ``maybe_seen`` from the stored Bloom filter, building it if missing."""
    if not store.begin().has(LEDGER_FILTER):
        rebuild_filter(store)
    return screen(df.select(*ENTRY_KEY).distinct(), store.read(LEDGER_FILTER))


def rebuild_filter(store: Store) -> None:
    """Rebuild the Bloom filter for the current ledger size. False positives exceed 1% once the ledger grows by 50%."""
    transaction = store.begin()
    Ledger(transaction).rebuild_filter()
    transaction.commit("rebuild the ledger filter")


def rebuild_ledger(store: Store, df: DataFrame) -> DataFrame:
    """Rebuild the ledger by replaying fingerprinted rows in date order, and return the replay's trace."""
    trace = materialize(trace_occurrences(df, ledger=None))
    transaction = store.begin()
    Ledger(transaction).replace(get_changed_entries(trace))
    transaction.commit("rebuild the ledger")
    return trace


def migrate_ledger(
    store: Store, archive: DataFrame, layout: FeedLayout = CONTRACT_FEED
) -> None:
    """Write the ledger with unambiguous fingerprints to ``REKEYED_LEDGER``, leaving the active ledger unchanged."""
    transaction = store.begin()
    transaction.replace(
        REKEYED_LEDGER, rekey(Ledger(transaction).entries(), archive, layout)
    )
    transaction.commit("migrate the ledger")


def switch_to_migrated_ledger(store: Store) -> None:
    """Replace the active ledger with the migrated one. Subsequent runs need a layout with ``unambiguous`` digests.

    An entry without archived rows keeps its old fingerprint, so its content will be treated as new once more.
    """
    transaction = store.begin()
    if not transaction.has(REKEYED_LEDGER):
        raise ValueError(f"{store.root} has no migrated ledger")
    fingerprint_expr = f"coalesce(new_hash, {FINGERPRINT}) AS {FINGERPRINT}"
    Ledger(transaction).replace(
        transaction.read(REKEYED_LEDGER).selectExpr(
            SYSTEM, fingerprint_expr, *ENTRY_DATES
        )
    )
    transaction.commit("switch to the migrated ledger")


def _trace_against_ledger(
    transaction: Transaction, df: DataFrame, batch_cols: Sequence[str]
) -> DataFrame:
    """Trace ``df``, prefiltering a large ledger by its keys and skipping any that a stored Bloom filter proves new."""
    ledger = Ledger(transaction)
    if not outweighs(ledger.records(), df):
        return trace_occurrences(df, ledger.entries_for(df), batch_cols)
    lookup_keys = df = materialize(df.select(*batch_cols, FINGERPRINT))
    if transaction.has(LEDGER_FILTER):
        screened = screen(
            df.select(*ENTRY_KEY).distinct(), transaction.read(LEDGER_FILTER)
        )
        lookup_keys = materialize(screened.filter("maybe_seen"))
    return trace_occurrences(df, ledger.entries_for(lookup_keys), batch_cols)
