"""Data quality reports on feed issues that cause false or missed duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.digests import (
    delimited_digest,
    length_prefixed_digest,
    with_business_key,
    with_fingerprint,
    with_record_class,
)
from feedsift.functions.text import is_blank, has_outer_whitespace
from feedsift.layout import (
    BATCH_KEYS,
    BUSINESS_KEY,
    CONTRACT_FEED,
    FINGERPRINT,
    ROW_ID,
    SYSTEM,
    FeedLayout,
)
from feedsift.operators.joins import lookup_join
from feedsift.schemas import quoted
from feedsift.storage.scratch import materialize


def profile_columns(
    feed: DataFrame, columns: Sequence[str] = CONTRACT_FEED.columns
) -> DataFrame:
    """Profile string columns per system: null, blank, padded, ambiguous and distinct counts, and maximum length.

    Values are aggregated first, so each distinct value is checked only once.
    """
    value_counts = (
        feed.unpivot(SYSTEM, list(map(quoted, columns)), "column_name", "value")
        .groupBy(SYSTEM, "column_name", "value")
        .count()
    )
    checks = {
        "null_count": F.isnull("value"),
        "blank_count": F.isnotnull("value") & is_blank("value"),
        "padded_count": has_outer_whitespace("value") & ~is_blank("value"),
        "ambiguous_count": F.expr("contains(value, '|') OR value = 'None'"),
    }
    return value_counts.groupBy(SYSTEM, "column_name").agg(
        F.sum("count").alias("row_count"),
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in checks.items()
        ),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
    )


def find_digest_collisions(
    feed: DataFrame, layout: FeedLayout = CONTRACT_FEED
) -> DataFrame:
    """Find business keys ('daily') and fingerprints ('historical') shared by different values within a system."""
    columns_by_kind = {
        "daily": layout.key_columns,
        "historical": layout.fingerprint_columns,
    }
    digests = [
        F.struct(
            F.lit(kind).alias("hash_kind"),
            delimited_digest(columns).alias("digest"),
            length_prefixed_digest(columns).alias("variant"),
        )
        for kind, columns in columns_by_kind.items()
    ]
    # Most rows recur daily, so deduplicating by content first avoids most of the hashing.
    distinct_contents = (
        with_record_class(feed)
        .groupBy(
            SYSTEM,
            *map(
                quoted, dict.fromkeys(layout.key_columns + layout.fingerprint_columns)
            ),
        )
        .agg(F.count("*").alias("row_count"), F.min(ROW_ID).alias("first_row_id"))
    )
    return (
        distinct_contents.select(
            SYSTEM, F.inline(F.array(*digests)), "row_count", "first_row_id"
        )
        .groupBy(SYSTEM, "hash_kind", "digest")
        .agg(
            F.count_distinct("variant").alias("variant_count"),
            F.sum("row_count").alias("row_count"),
            F.min("first_row_id").alias("first_row_id"),
        )
        .filter("variant_count > 1")
    )


def daily_conflicts(feed: DataFrame, layout: FeedLayout = CONTRACT_FEED) -> DataFrame:
    """Report keys with conflicting duplicates in a batch, with the retained row and the columns that differ."""
    group_cols = [*BATCH_KEYS, BUSINESS_KEY]
    keyed = with_business_key(feed, layout)
    conflicts = materialize(
        with_fingerprint(keyed, layout)
        .groupBy(*group_cols)
        .agg(F.count_distinct(FINGERPRINT).alias("version_count"))
        .filter("version_count > 1")
    )
    diff_exprs = [
        F.when(
            F.expr(
                "min({0}) != max({0}) OR count({0}) NOT IN (0, count(*))".format(
                    quoted(name)
                )
            ),
            name,
        )
        for name in sorted(layout.fingerprint_columns)
    ]
    return (
        lookup_join(with_record_class(keyed), conflicts, group_cols, "inner", [ROW_ID])
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.max("version_count").alias("version_count"),
            F.max(ROW_ID).alias("kept_row_id"),
            F.max_by("price", ROW_ID).alias("kept_price"),
            F.array_compact(F.array(*diff_exprs)).alias("differing_columns"),
        )
    )
