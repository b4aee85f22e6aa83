"""Hash expressions for business keys and content fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.layout import (
    BUSINESS_KEY,
    CONTRACT_FEED,
    FINGERPRINT,
    RECORD_CLASS,
    FeedLayout,
)
from feedsift.schemas import quoted, require_columns


def delimited_digest(columns: Sequence[str]) -> Column:
    """Return the MD5 of the values joined by '|', with nulls encoded as 'None'. Existing ledgers use this format.

    Values are not trimmed or escaped, so an embedded '|' or a literal 'None' can make two records collide.
    """
    values_sql = ", ".join(
        f"coalesce({_cast_to_string_sql(column)}, 'None')" for column in columns
    )
    return F.expr(f"md5(concat_ws('|', {values_sql}))")


def length_prefixed_digest(columns: Sequence[str]) -> Column:
    """Return the MD5 of the values, each prefixed with its byte length and ':'. Nulls are encoded as '-'."""
    values_sql = ", ".join(
        f"coalesce(octet_length({_cast_to_string_sql(c)}) || ':' || {_cast_to_string_sql(c)}, '-')"
        for c in columns
    )
    return F.expr(f"md5(concat({values_sql}))")


def classify_record() -> Column:
    """Return 'H' for a contract header, 'LR' for a line removal, 'LN' for any other line, otherwise null."""
    return F.expr("""CASE record_type
             WHEN 'Header' THEN 'H'
             WHEN 'Line' THEN if(contains(maintenance_type, 'Line Removal'), 'LR', 'LN')
           END""")


def with_record_class(df: DataFrame) -> DataFrame:
    """Add the record class column ``main_rec_type``."""
    require_columns(df, ["record_type", "maintenance_type"], "the feed")
    return df.withColumn(RECORD_CLASS, classify_record())


def with_business_key(df: DataFrame, layout: FeedLayout = CONTRACT_FEED) -> DataFrame:
    """Add ``hash_key_daily``, the business key hash that identifies a record."""
    require_columns(df, layout.key_columns, "the feed")
    return df.withColumn(BUSINESS_KEY, _hash_columns(layout, layout.key_columns))


def with_fingerprint(df: DataFrame, layout: FeedLayout = CONTRACT_FEED) -> DataFrame:
    """Add ``main_rec_type`` and the content fingerprint ``hash_key_historical``."""
    classified_df = with_record_class(df)
    require_columns(classified_df, layout.fingerprint_columns, "the feed")
    return classified_df.withColumn(
        FINGERPRINT, _hash_columns(layout, layout.fingerprint_columns)
    )


def _hash_columns(layout: FeedLayout, columns: Sequence[str]) -> Column:
    return (
        length_prefixed_digest(columns)
        if layout.unambiguous
        else delimited_digest(columns)
    )


def _cast_to_string_sql(column: str) -> str:
    return f"cast({quoted(column)} AS string)"
