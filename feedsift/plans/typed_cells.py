"""Infer which cell-to-text convention was used to build a system's existing ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.config import CELL_TEXT_MODES, get_system_ids
from feedsift.functions.digests import with_fingerprint
from feedsift.layout import SYSTEM
from feedsift.operators.dedup import top_n_per_group
from feedsift.operators.enrichment import FILLED_COLUMNS, backfill
from feedsift.operators.joins import lookup_join, prefilter_by_keys
from feedsift.operators.ledger import ENTRY_KEY
from feedsift.plans.sifting import Setup
from feedsift.sources.workbooks import both_readings
from feedsift.storage.scratch import materialize

_ROW_KEY = ("file_id", "sheet_row")


def read_with_inferred_convention(
    files_df: DataFrame, ledger_df: DataFrame, setup: Setup
) -> DataFrame:
    """Read each system's workbooks using the convention that matches the most rows to its ledger.

    Most content repeats from day to day, so the correct convention matches far more fingerprints than the wrong
    one. Rows are fingerprinted after backfilling, as in the daily run. Ties default to the canonical convention.

    Returns:
        The rows as delivered, with their fingerprint, ``in_ledger``, and the ``cell_text`` value to configure.
    """
    df = both_readings(files_df, setup.layout).withColumn(
        "delivered", F.struct(*FILLED_COLUMNS)
    )
    if enrichment_systems := [
        system for system in setup.systems if system.enrichment_enabled
    ]:
        df = backfill(
            df,
            setup.vendor_master,
            F.col(SYSTEM).isin(get_system_ids(enrichment_systems)),
            _ROW_KEY,
        )
    original_values = {column: F.col("delivered")[column] for column in FILLED_COLUMNS}
    df = materialize(
        with_fingerprint(df, setup.layout)
        .withColumns(original_values)
        .drop("delivered", "enriched")
    )

    entries_df = materialize(
        prefilter_by_keys(ledger_df, df, ENTRY_KEY).select(
            *ENTRY_KEY, F.lit(True).alias("in_ledger")
        )
    )
    flagged_df = lookup_join(df, entries_df, ENTRY_KEY, spread_by=_ROW_KEY).fillna(
        False, ["in_ledger"]
    )
    match_counts_df = flagged_df.groupBy(SYSTEM, "cell_text").agg(
        F.count_if("in_ledger").alias("known")
    )
    best_convention_df = top_n_per_group(
        match_counts_df,
        [SYSTEM],
        [F.desc("known"), F.col("cell_text") != CELL_TEXT_MODES[0]],
        1,
    )
    selected_df = lookup_join(
        flagged_df,
        materialize(best_convention_df),
        [SYSTEM, "cell_text"],
        "left_semi",
        _ROW_KEY,
    )
    return selected_df.select(*df.columns, "in_ledger")
