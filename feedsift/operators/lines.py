"""Contract line history: versions, change reasons and current state.

A line is identified by its system and business key. Its history has one row per date, so window partitions are
bounded by the number of dates, however often a key is duplicated in the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedsift.functions.digests import (
    with_business_key,
    with_fingerprint,
    with_record_class,
)
from feedsift.functions.text import is_blank, parse_number
from feedsift.layout import (
    BATCH_KEYS,
    BUSINESS_KEY,
    CONTRACT_FEED,
    DATE,
    FINGERPRINT,
    RECORD_CLASS,
    ROW_ID,
    SYSTEM,
    FeedLayout,
)
from feedsift.operators.dedup import keep_last
from feedsift.operators.joins import prefilter_by_keys
from feedsift.schemas import quoted
from feedsift.storage.scratch import materialize

LINE_KEY = (SYSTEM, BUSINESS_KEY)
LINE_DETAIL_COLUMNS = ("contract_no", "item_id", "plant_id", "vendor_part_no", "price")


def build_line_versions(
    feed: DataFrame,
    layout: FeedLayout = CONTRACT_FEED,
    detail_cols: Sequence[str] = ("price",),
) -> DataFrame:
    """Build SCD Type 2 history: one row per period in which a line's content is unchanged, with its validity range.

    Missing dates do not end a version, and reverting to earlier content starts a new one. ``detail_cols`` come from
    each version's first row. Most rows repeat an existing version, so only their digests are shuffled.
    """
    digest_cols = (BUSINESS_KEY, FINGERPRINT)
    binary_digests = {column: F.unhex(column) for column in digest_cols}
    key_cols = [*LINE_KEY, FINGERPRINT, DATE, ROW_ID]
    history = keep_last(
        _with_hash_keys(feed, layout).select(*key_cols).withColumns(binary_digests),
        [*LINE_KEY, DATE],
        [ROW_ID],
    )
    is_new_version = ~F.col(FINGERPRINT).eqNullSafe(
        F.lag(FINGERPRINT).over(_line_date_window())
    )
    versions = (
        history.withColumn("_starts", is_new_version)
        .withColumn(
            "version_no", F.count_if("_starts").over(_line_date_window()).cast("int")
        )
        .groupBy(*LINE_KEY, "version_no", FINGERPRINT)
        .agg(
            F.min_by(ROW_ID, DATE).alias(ROW_ID),
            F.min(DATE).alias("valid_from"),
            F.max(DATE).alias("last_seen"),
            F.count("*").alias("days_seen"),
        )
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy(*LINE_KEY).orderBy("version_no")
    )
    versions = materialize(
        versions.withColumns({"valid_to": valid_to, DATE: F.col("valid_from")})
    )
    # Join on a struct for null-safe comparison of its fields.
    join_key = F.struct(*key_cols).alias("_place")
    first_rows = _with_hash_keys(
        prefilter_by_keys(feed, versions, [*BATCH_KEYS, ROW_ID]), layout
    ).withColumns(binary_digests)
    first_rows = first_rows.select(
        join_key, *(quoted(column) for column in detail_cols if column not in key_cols)
    )
    return (
        versions.select(join_key, "version_no", "last_seen", "valid_to", "days_seen")
        .join(first_rows.dropDuplicates(["_place"]).hint("merge"), "_place")
        .select("*", "_place.*", F.col(f"_place.{DATE}").alias("valid_from"))
        .withColumns({column: F.lower(F.hex(column)) for column in digest_cols})
        .select(
            *LINE_KEY,
            "version_no",
            FINGERPRINT,
            *detail_cols,
            "valid_from",
            "last_seen",
            "valid_to",
            "days_seen",
        )
    )


def change_reasons(feed: DataFrame, layout: FeedLayout = CONTRACT_FEED) -> DataFrame:
    """Count total and cosmetic changes since each line's previous occurrence, per batch and column.

    A change is cosmetic if both values are blank or both are the same number, like '12.5' and '12.50'.
    """
    compare_cols = [
        column
        for column in layout.fingerprint_columns
        if column not in layout.key_columns
    ]
    values = F.array(*map(quoted, compare_cols))
    is_cosmetic = (is_blank("before") & is_blank("after")) | (
        parse_number("before") == parse_number("after")
    )
    return (
        _get_line_history(feed, compare_cols, layout)
        .select(
            *BATCH_KEYS,
            F.lag(values).over(_line_date_window()).alias("before"),
            values.alias("after"),
        )
        .filter("before != after")
        .select(
            *BATCH_KEYS,
            F.inline(
                F.arrays_zip(
                    F.lit(compare_cols).alias("column_name"), "before", "after"
                )
            ),
        )
        .filter("NOT before <=> after")
        .groupBy(*BATCH_KEYS, "column_name")
        .agg(
            F.count("*").alias("changed_lines"),
            F.count_if(is_cosmetic).alias("cosmetic_lines"),
        )
    )


def suppressed_reversions(
    feed: DataFrame, layout: FeedLayout = CONTRACT_FEED
) -> DataFrame:
    """Return the rows that revert a line to earlier content: real changes that the ledger treats as duplicates."""
    fingerprint_window = Window.partitionBy(*LINE_KEY, FINGERPRINT).orderBy(DATE)
    return (
        _get_line_history(feed, [FINGERPRINT, "price"], layout)
        .withColumns(
            {
                "previous_date": F.lag(DATE).over(_line_date_window()),
                "previous_price": F.lag("price").over(_line_date_window()),
            }
        )
        .withColumn("same_content_date", F.lag(DATE).over(fingerprint_window))
        .filter("same_content_date < previous_date")
        .select(
            ROW_ID,
            *LINE_KEY,
            DATE,
            "price",
            "previous_date",
            "previous_price",
            "same_content_date",
        )
    )


def extract_line_states(
    feed: DataFrame, layout: FeedLayout = CONTRACT_FEED
) -> DataFrame:
    """Return the latest state of each line in the feed. A ``main_rec_type`` of 'LR' marks a delete."""
    lines = with_business_key(
        with_record_class(feed.filter("record_type = 'Line'")), layout
    )
    return get_latest_states(
        lines.select(*LINE_KEY, ROW_ID, DATE, *LINE_DETAIL_COLUMNS, RECORD_CLASS)
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return each line's latest state by date, regardless of arrival order."""
    return keep_last(states, LINE_KEY, [DATE, ROW_ID])


def _get_line_history(
    feed: DataFrame, columns: Sequence[str], layout: FeedLayout
) -> DataFrame:
    keyed = _with_hash_keys(feed, layout)
    return keep_last(
        keyed.select(*LINE_KEY, DATE, ROW_ID, *map(quoted, columns)),
        [*LINE_KEY, DATE],
        [ROW_ID],
    )


def _with_hash_keys(feed: DataFrame, layout: FeedLayout) -> DataFrame:
    return with_fingerprint(with_business_key(feed, layout), layout)


def _line_date_window() -> WindowSpec:
    return Window.partitionBy(*LINE_KEY).orderBy(DATE)
