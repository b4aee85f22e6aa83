"""Incremental maintenance of the current contract lines table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.layout import (
    BUSINESS_KEY,
    CONTRACT_FEED,
    DATE,
    RECORD_CLASS,
    ROW_ID,
    FeedLayout,
)
from feedsift.operators.joins import prefilter_by_keys
from feedsift.operators.lines import LINE_KEY, LINE_DETAIL_COLUMNS, extract_line_states
from feedsift.storage.scratch import materialize
from feedsift.storage.store import Store, Table

# Deleted lines are kept as tombstones so that a late-arriving older row cannot reinsert them.
LINE_STATES = Table(
    "contract_lines",
    f"system_id bigint, {BUSINESS_KEY} string, {ROW_ID} bigint, "
    + ", ".join(
        f"{column} string" for column in (DATE, *LINE_DETAIL_COLUMNS, RECORD_CLASS)
    ),
    key=LINE_KEY,
)


def merge_deliveries(
    store: Store, feed: DataFrame, layout: FeedLayout = CONTRACT_FEED
) -> None:
    """Apply the feed's inserts, updates and deletes. Merges are idempotent and order-independent."""
    transaction = store.begin()
    incoming = materialize(extract_line_states(feed, layout))
    version = F.struct(DATE, ROW_ID)
    candidates = transaction.read(
        LINE_STATES, lambda lines: prefilter_by_keys(lines, incoming, LINE_KEY)
    )
    existing = candidates.select(*LINE_KEY, version.alias("stored_age"))
    upserts = incoming.join(existing, list(LINE_KEY), "left").filter(
        F.isnull("stored_age") | (version > F.col("stored_age"))
    )
    transaction.write(LINE_STATES, upserts.select(*incoming.columns))
    transaction.commit("merge deliveries into the contract lines")


def read_active_lines(store: Store) -> DataFrame:
    return store.read(LINE_STATES).filter(f"{RECORD_CLASS} = 'LN'").drop(RECORD_CLASS)
