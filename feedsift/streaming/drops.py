"""Streaming ingestion from the drop directory: extract, route, validate and land workbooks as zip files arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedsift.config import SourceSystem
from feedsift.layout import CONTRACT_FEED, SYSTEM, FeedLayout
from feedsift.operators.dedup import keep_last
from feedsift.operators.spreading import repartition_fixed
from feedsift.plans.state import REJECTED_DROPS
from feedsift.sources.workbooks import parse_workbooks, sheet_rows, verdicts
from feedsift.sources.zips import route_members, unpack_drops, unreadable_drops
from feedsift.storage.scratch import materialize
from feedsift.storage.store import Store, Table, Transaction
from feedsift.streaming.runner import SOURCE, consumed_sources, stream_into, with_source

_WORKBOOK_KEY = [SYSTEM, "member_name", "content_md5"]
_WORKBOOK_KEY_SCHEMA = "system_id bigint, member_name string, content_md5 string"
_STATUS_COLUMNS = ("status", "data_rows", "reason")

LANDED_WORKBOOKS = Table(
    "landed_workbooks",
    f"{_WORKBOOK_KEY_SCHEMA}, times_dropped bigint, first_drop_id bigint, status string, data_rows bigint, reason string",
    key=tuple(_WORKBOOK_KEY),
)
LANDED_ROWS = Table("landed_rows", _WORKBOOK_KEY_SCHEMA, merged=False)

# Sentinel system ID for unreadable drops, which have no system; consumed files are tracked per system.
_NO_SYSTEM_ID = -(2**63) + 1


def ingest_drops(
    store: Store,
    drops: DataFrame,
    systems: Sequence[SourceSystem],
    layout: FeedLayout = CONTRACT_FEED,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert workbooks into ``LANDED_WORKBOOKS`` and append each valid workbook's rows to ``LANDED_ROWS`` exactly once.

    Workbooks are deduplicated by system, path and content hash. A redelivered workbook is counted but not parsed
    again; a corrected file with the same name is treated as a new workbook.
    """

    def extract_and_route(files: DataFrame) -> DataFrame:
        extracted_df = materialize(unpack_drops(files, SOURCE), store.spark)
        unreadable_df = extracted_df.filter("reason IS NOT NULL").withColumn(
            SYSTEM, F.lit(_NO_SYSTEM_ID)
        )
        return (
            route_members(extracted_df, systems)
            .dropna(subset=SYSTEM)
            .unionByName(unreadable_df, allowMissingColumns=True)
        )

    def process_batch(transaction: Transaction, extracted_df: DataFrame) -> None:
        existing_df = transaction.read(LANDED_WORKBOOKS)
        members = extracted_df.filter("reason IS NULL").withColumn(
            "content_md5", F.md5("file_bytes")
        )
        new_df = keep_last(members, _WORKBOOK_KEY, ["drop_id", "member_no"]).join(
            existing_df, _WORKBOOK_KEY, "left_anti"
        )
        parsed_df = materialize(
            parse_workbooks(
                repartition_fixed(
                    new_df.select(*_WORKBOOK_KEY, "file_bytes"), *_WORKBOOK_KEY
                ),
                layout,
            )
        )

        workbooks = (
            members.groupBy(*_WORKBOOK_KEY)
            .agg(F.count("*").alias("drops"), F.min("drop_id").alias("drop_id"))
            .join(
                existing_df.unionByName(verdicts(parsed_df), allowMissingColumns=True),
                _WORKBOOK_KEY,
            )
            .selectExpr(
                *_WORKBOOK_KEY,
                "coalesce(times_dropped, 0) + drops AS times_dropped",
                "least(first_drop_id, drop_id) AS first_drop_id",
                *_STATUS_COLUMNS,
            )
        )
        transaction.write_all(
            {
                LANDED_WORKBOOKS: workbooks,
                LANDED_ROWS: sheet_rows(parsed_df),
                REJECTED_DROPS: unreadable_drops(extracted_df),
            }
        )

    return stream_into(
        store,
        consumed_sources("drops"),
        with_source(drops),
        extract_and_route,
        process_batch,
        trigger_interval,
    )
