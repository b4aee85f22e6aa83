"""Parse the feed's prices, dates and quantities into typed columns for analysis, and quarantine invalid rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.text import is_blank
from feedsift.functions.values import amount, contract_date, quantity
from feedsift.layout import BATCH_KEYS, ROW_ID
from feedsift.operators.archives import prune_to_batches
from feedsift.operators.joins import anti_join
from feedsift.storage.store import Store, Table

ColumnParsers = Mapping[str, Callable[[str], Column]]
CONTRACT_PARSERS: ColumnParsers = {
    "price": amount,
    "target_value": amount,
    "start_date": contract_date,
    "end_date": contract_date,
    "pack_qty": quantity,
}

_ROW_SCHEMA = "row_id bigint, system_id bigint, processing_date string"
TYPED_ROWS = Table("typed_rows", _ROW_SCHEMA, BATCH_KEYS, merged=False)
# Invalid rows with their original values; ``bad_columns`` lists the columns that failed to parse.
QUARANTINE = Table(
    "quarantine", f"{_ROW_SCHEMA}, bad_columns array<string>", BATCH_KEYS, merged=False
)


def with_typed_values(
    df: DataFrame, parsers: ColumnParsers = CONTRACT_PARSERS
) -> DataFrame:
    """Parse the given columns and add ``bad_columns``, the sorted names of those that failed to parse.

    Blank values also become null, but are not treated as errors.
    """
    return df.withColumns(
        {
            **{name: parse(name) for name, parse in parsers.items()},
            "bad_columns": _invalid_column_names(parsers),
        }
    )


def load_typed_rows(
    store: Store, df: DataFrame, parsers: ColumnParsers = CONTRACT_PARSERS
) -> int:
    """Commit each row to ``TYPED_ROWS`` or ``QUARANTINE``, unless either already has its batch and ``row_id``."""
    transaction = store.begin()
    if transaction.has(TYPED_ROWS) or transaction.has(QUARANTINE):
        typed_df, quarantined_df = (
            transaction.read(table).select(*BATCH_KEYS, ROW_ID)
            for table in (TYPED_ROWS, QUARANTINE)
        )
        df = anti_join(
            df,
            prune_to_batches(typed_df.union(quarantined_df), df),
            [*BATCH_KEYS, ROW_ID],
        )
    transaction.write_all(
        {
            TYPED_ROWS: with_typed_values(df, parsers)
            .filter("size(bad_columns) = 0")
            .drop("bad_columns"),
            QUARANTINE: df.withColumn(
                "bad_columns", _invalid_column_names(parsers)
            ).filter("size(bad_columns) > 0"),
        }
    )
    return transaction.commit("load typed rows")


def _invalid_column_names(parsers: ColumnParsers) -> Column:
    names = (
        F.when(~is_blank(name) & parsers[name](name).isNull(), name).otherwise("")
        for name in sorted(parsers)
    )
    return F.array_remove(F.array(*names), "")
