"""Query the source systems' workbook directories in place as a single table.

The file listing is a DataFrame, and a UDTF expands each file into its rows. Spark pushes predicates on system, date or
file name below the UDTF, so a query opens only the matching files.

A Python data source could only push down simple comparisons. Worse, in Spark 4.1 it reuses one query's pushed filters
for the next query on the same DataFrame, which silently drops rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedsift.layout import BATCH_KEYS, CONTRACT_FEED, FeedLayout
from feedsift.operators.spreading import repartition_fixed
from feedsift.sources.folders import list_inboxes
from feedsift.sources.workbooks import dated_workbooks, read_workbook, row_fields
from feedsift.storage.filesystem import read_in_task


def read_workbook_table(
    spark: SparkSession,
    folders: Mapping[int, str],
    layout: FeedLayout = CONTRACT_FEED,
    cell_text: str = "canonical",
) -> DataFrame:
    """Lazily read the dated workbooks currently in each system's directory, without modifying them.

    Each row has ``system_id``, ``processing_date`` and ``file_name``, the file's ``status`` and ``reason`` as in
    ``validate_workbooks``, and the columns of ``sheet_rows``. A file whose status isn't 'ok' produces a single row with
    ``sheet_row`` 0 and null cells.
    """
    fields = row_fields(layout)

    class WorkbookRows:
        def eval(self, path: str) -> Iterator[tuple]:
            validation, tables = read_workbook(read_in_task(path), layout, cell_text)
            if validation["status"] != "ok":
                yield validation["status"], validation["reason"], 0, *[None] * (
                    len(fields) - 1
                )
            for table in tables:
                yield from (
                    ("ok", None, *row)
                    for row in zip(*(table[name].to_pylist() for name in fields))
                )

    schema = from_arrow_schema(
        pa.schema({"status": pa.string(), "reason": pa.string(), **fields})
    )
    workbook_udtf = F.udtf(
        WorkbookRows, returnType=schema, useArrow=True
    ).asDeterministic()
    files = dated_workbooks(list_inboxes(spark, folders, hidden=True)).select(
        *BATCH_KEYS, "file_name", "path"
    )
    return (
        repartition_fixed(files, "path")
        .lateralJoin(workbook_udtf(F.col("path").outer()))
        .drop("path")
    )
