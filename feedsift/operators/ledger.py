"""Deduplication across days, against a ledger of every fingerprint that a system has ever sent.

Each entry has three dates, compared as strings: the first occurrence, the previous one (``last_date_str``) and
the latest (``recent_date_str``). An unknown fingerprint inserts an entry. An occurrence dated after the latest
advances the last two dates. Any other occurrence, such as one in a late-arriving file, changes nothing.

Applying this rule batch by batch is a running maximum, so ``trace_occurrences`` processes any number of batches
in one pass. Its windows run over aggregated occurrences, at most one row per batch, never over raw feed rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsift.functions.digests import length_prefixed_digest, with_fingerprint
from feedsift.layout import (
    DELIVERED_AT,
    BATCH_KEYS,
    CONTRACT_FEED,
    DATE,
    DELIVERY_KEYS,
    FINGERPRINT,
    ROW_ID,
    SYSTEM,
    FeedLayout,
)
from feedsift.limits import ROWS_PER_TASK
from feedsift.operators.joins import (
    fits_broadcast,
    lookup_join,
    prefilter_by_keys,
    salted_join,
)
from feedsift.operators.packing import packed_join
from feedsift.storage.partitions import cluster_by
from feedsift.storage.scratch import materialize
from feedsift.storage.sizes import totals

ENTRY_KEY = (SYSTEM, FINGERPRINT)
ENTRY_DATES = ("first_date_str", "last_date_str", "recent_date_str")


def count_occurrences(
    df: DataFrame, batch_cols: Sequence[str] = BATCH_KEYS
) -> DataFrame:
    """Return the ``row_count`` for each batch and fingerprint."""
    return df.groupBy(*batch_cols, FINGERPRINT).agg(F.count("*").alias("row_count"))


def trace_occurrences(
    df: DataFrame, ledger: DataFrame | None, batch_cols: Sequence[str] = BATCH_KEYS
) -> DataFrame:
    """Compute each fingerprint's ledger state as of each batch that contains it.

    A system's batches are processed in ``batch_cols`` order.

    Returns:
        The occurrence counts with ``is_new``; ``first_date_str`` and ``last_date_str``, the first and latest
        occurrences known before the batch; ``advances``, whether the batch changes the entry; and ``is_final``,
        whether it is the last batch to do so.
    """
    occurrences = count_occurrences(df, batch_cols)
    if ledger is None:
        return _with_history_dates(
            occurrences.withColumns(_null_entry_columns()), batch_cols
        )
    entries = ledger.selectExpr(
        *ENTRY_KEY, "first_date_str AS _first", "recent_date_str AS _recent"
    )
    return _with_history_dates(
        occurrences.join(entries, list(ENTRY_KEY), "left"), batch_cols
    )


def get_new_rows(
    df: DataFrame,
    trace: DataFrame,
    batch_cols: Sequence[str] = BATCH_KEYS,
    row_key: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    """Return the rows with a new fingerprint. Rows that share one within a batch all count as new."""
    key_cols = [*batch_cols, FINGERPRINT]
    new_keys = trace.filter("is_new").select(*key_cols)
    if fits_broadcast(new_keys):
        return df.join(F.broadcast(new_keys), key_cols, "left_semi")
    # Most feed rows have already been seen, so filter them out before the shuffle.
    return salted_join(
        prefilter_by_keys(df, new_keys, key_cols),
        new_keys,
        key_cols,
        "left_semi",
        row_key,
    )


def get_seen_rows(
    df: DataFrame,
    trace: DataFrame,
    batch_cols: Sequence[str] = BATCH_KEYS,
    row_key: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    """Return the rows with a previously seen fingerprint, adding its first and latest known dates."""
    key_cols = [*batch_cols, FINGERPRINT]
    seen = trace.filter("NOT is_new").select(
        *key_cols, "first_date_str", "last_date_str"
    )
    return lookup_join(df, seen, key_cols, "inner", row_key)


def get_seen_rows_by_batch(
    df: DataFrame,
    trace: DataFrame,
    batch_cols: Sequence[str] = BATCH_KEYS,
    row_key: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    """Variant of ``get_seen_rows`` for wide rows that will be written by batch."""
    return _join_occurrences_by_batch(
        df,
        trace.filter("NOT is_new"),
        ["first_date_str", "last_date_str"],
        batch_cols,
        row_key,
    )


def get_new_rows_by_batch(
    df: DataFrame,
    trace: DataFrame,
    batch_cols: Sequence[str] = BATCH_KEYS,
    row_key: Sequence[str] = (ROW_ID,),
) -> DataFrame:
    """Variant of ``get_new_rows`` for wide rows that will be written by batch."""
    key_cols = [*batch_cols, FINGERPRINT]
    new_occurrences = trace.filter("is_new")
    df = (
        df
        if fits_broadcast(new_occurrences.select(*key_cols))
        else prefilter_by_keys(df, new_occurrences, key_cols)
    )
    return _join_occurrences_by_batch(df, new_occurrences, [], batch_cols, row_key)


def get_changed_entries(trace: DataFrame) -> DataFrame:
    """Return the final state of the ledger entries that the traced batches insert or update."""
    return trace.filter("is_final").selectExpr(
        *ENTRY_KEY,
        f"coalesce(first_date_str, {DATE}) AS first_date_str",
        "last_date_str",
        f"{DATE} AS recent_date_str",
    )


def build_change_records(
    trace: DataFrame, commit_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the post-commit state of the entries each commit changes, with ``record_kind`` 'insert' or 'update'.

    A commit is a run of consecutive batches with equal ``commit_cols``; by default all batches form one commit.
    """
    # Every update increases the date, so the maximum date identifies the commit's last change.
    last_change = F.max(F.struct(DATE, "first_date_str", "last_date_str")).alias("last")
    changes = (
        trace.filter("advances")
        .groupBy(*ENTRY_KEY, *commit_cols)
        .agg(last_change, F.bool_or("is_new").alias("inserts"))
    )
    return changes.selectExpr(
        *ENTRY_KEY,
        f"coalesce(last.first_date_str, last.{DATE}) AS first_date_str",
        "last.last_date_str",
        f"last.{DATE} AS recent_date_str",
        *commit_cols,
        "if(inserts, 'insert', 'update') AS record_kind",
    )


def ledger_stats(
    trace: DataFrame, ledger: DataFrame, batch_cols: Sequence[str] = BATCH_KEYS
) -> DataFrame:
    """Return the ledger size before and after each batch, with matched, updated and inserted fingerprint counts."""
    batch_stats = trace.groupBy(*batch_cols).agg(
        F.expr("sum(row_count) AS input_rows"),
        F.expr("count_if(NOT is_new) AS duplicate_hashes"),
        F.expr("count_if(advances AND NOT is_new) AS updated_hashes"),
        F.expr("count_if(is_new) AS new_hashes"),
        F.expr("sum(if(is_new, row_count, 0)) AS returned_rows"),
    )
    cumulative_inserts = F.sum("new_hashes").over(
        Window.partitionBy(SYSTEM).orderBy(*batch_cols)
    )
    return (
        batch_stats.join(ledger.groupBy(SYSTEM).count(), SYSTEM, "left")
        .withColumn("ledger_after", F.zeroifnull("count") + cumulative_inserts)
        .selectExpr(
            *batch_cols,
            "ledger_after - new_hashes AS ledger_before",
            *batch_stats.columns[len(batch_cols) :],
            "ledger_after",
        )
    )


def diff_rollback(before: DataFrame, restored: DataFrame) -> DataFrame:
    """Classify each entry as 'removed', 'restored' or 'kept' by a rollback, with its post-rollback dates."""
    previous_dates = before.select(*ENTRY_KEY, F.struct(*ENTRY_DATES).alias("_dates"))
    effect = (
        F.when(F.isnull("first_date_str"), "removed")
        .when(F.struct(*ENTRY_DATES) == F.col("_dates"), "kept")
        .otherwise("restored")
    )
    return previous_dates.join(restored, list(ENTRY_KEY), "left").select(
        *ENTRY_KEY, effect.alias("effect"), *ENTRY_DATES
    )


def rekey(
    ledger: DataFrame, archive: DataFrame, layout: FeedLayout = CONTRACT_FEED
) -> DataFrame:
    """Add ``new_hash``, the unambiguous digest of each ledger entry's archived content.

    An entry with a fingerprint collision gets one row per distinct content. An entry without archived rows is
    kept with a null ``new_hash``.
    """
    digests = (
        with_fingerprint(archive, layout)
        .select(
            *ENTRY_KEY,
            length_prefixed_digest(layout.fingerprint_columns).alias("new_hash"),
        )
        .distinct()
    )
    # Prevent a broadcast: the digests are far larger than Spark estimates from the compressed archive.
    return ledger.join(digests.hint("merge"), list(ENTRY_KEY), "left").select(
        *ENTRY_KEY, "new_hash", *ENTRY_DATES
    )


def late_delivery_effects(df: DataFrame) -> DataFrame:
    """Return the entries that differ between processing in arrival order and replaying in date order."""
    # Later deliveries for the same date never change an entry, so only the earliest is needed.
    first_arrivals = df.groupBy(*ENTRY_KEY, DATE).agg(
        F.min(DELIVERED_AT).alias(DELIVERED_AT)
    )
    date_window = Window.partitionBy(*ENTRY_KEY).orderBy(DATE)
    replayed = first_arrivals.withColumns(
        {
            "replay_first": F.first(DATE).over(date_window),
            "replay_last": F.lag(DATE).over(date_window),
            **_null_entry_columns(),
        }
    )
    return (
        _with_history_dates(replayed, DELIVERY_KEYS)
        .filter("is_final")
        .selectExpr(
            *ENTRY_KEY,
            f"coalesce(first_date_str, {DATE}) AS arrival_first",
            "last_date_str AS arrival_last",
            "replay_first",
            "replay_last",
            f"{DATE} AS recent_date_str",
        )
        .filter("NOT (arrival_first = replay_first AND arrival_last <=> replay_last)")
    )


def _join_occurrences_by_batch(
    df: DataFrame,
    occurrences: DataFrame,
    detail_cols: Sequence[str],
    batch_cols: Sequence[str],
    row_key: Sequence[str],
) -> DataFrame:
    """Inner-join ``df`` to aggregated occurrences, adding ``detail_cols`` and preserving any clustering by batch."""
    key_cols = [*batch_cols, FINGERPRINT]
    lookup = occurrences.select(*key_cols, *detail_cols)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key_cols)
    aggregates = F.sum("row_count").alias("count"), F.max("row_count").alias("copies")
    batch_sizes = materialize(occurrences.groupBy(*batch_cols).agg(*aggregates))
    if totals(batch_sizes, "coalesce(max(copies), 0)")[0] > ROWS_PER_TASK.of(
        df.sparkSession
    ):
        # A single fingerprint exceeds the per-task row limit, so the join must be salted.
        return cluster_by(
            salted_join(df, lookup, key_cols, "inner", row_key), batch_cols
        )
    return packed_join(df, lookup, key_cols, batch_cols, batch_sizes)


def _null_entry_columns() -> dict:
    return dict.fromkeys(("_first", "_recent"), F.lit(None).cast("string"))


def _with_history_dates(occurrences: DataFrame, batch_cols: Sequence[str]) -> DataFrame:
    entry_window = Window.partitionBy(*ENTRY_KEY).orderBy(
        *(column for column in batch_cols if column != SYSTEM)
    )
    preceding_window = entry_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = entry_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    advances_expr = f"coalesce({DATE} > last_date_str, true)"
    return (
        occurrences.withColumns(
            {
                "first_date_str": F.coalesce(
                    "_first", F.first(DATE).over(preceding_window)
                ),
                "last_date_str": F.greatest(
                    "_recent", F.max(DATE).over(preceding_window)
                ),
                "_latest": F.max(DATE).over(full_window),
            }
        )
        .selectExpr(
            "*",
            "last_date_str IS NULL AS is_new",
            f"{advances_expr} AS advances",
            f"{advances_expr} AND {DATE} = _latest AS is_final",
        )
        .drop("_first", "_recent", "_latest")
    )
