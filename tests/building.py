"""Builders for small test feeds, workbooks and zip archives. All names, numbers and files are synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedsift.layout import CONTRACT_FEED
from feedsift.matching.strings import candidate_strings, query_strings
from feedsift.storage.scratch import materialize_all

HEADERS = list(CONTRACT_FEED.headers.values())

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_arrow_table(schema: str, rows: Sequence[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dictionaries, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [
            r if isinstance(r, Mapping) else dict(zip(arrow_schema.names, r))
            for r in rows
        ],
        arrow_schema,
    )


def table(
    spark: SparkSession, schema: str, rows: Sequence[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def line(
    item_id: str | None = "I1", day: str = "20250402", **overrides: object
) -> dict:
    """Build a feed row for a contract line in system 1, with ``overrides`` replacing the defaults."""
    return {
        "system_id": 1,
        "processing_date": day,
        "delivered_at": datetime(2025, 4, 10),
        "file_name": f"contract_{day}.xlsx",
        "contract_no": "C1",
        "item_id": item_id,
        "record_type": "Line",
        "price": "1.00",
        **overrides,
    }


def make_matcher_inputs(
    spark: SparkSession, queries: Sequence, candidates: Sequence
) -> list[DataFrame]:
    """Convert lists of query and candidate strings into the DataFrames the matchers expect."""
    dfs = [
        table(spark, "text string", [(text,) for text in texts])
        for texts in (queries, candidates)
    ]
    return materialize_all(
        query_strings(dfs[0], "text"), candidate_strings(dfs[1], "text")
    )


def make_zip(members: Mapping[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def make_workbook_from_xml(
    rows: str, shared_strings: str = "", styles: str = "", settings: str = ""
) -> bytes:
    """Build a workbook from raw XML fragments. Its first tab points to the second worksheet file."""

    def make_relationships(*targets: tuple[str, str]) -> str:
        entries = (
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NAMESPACE}/{k}" Target="{t}"/>'
            for n, (k, t) in enumerate(targets)
        )
        return f"<Relationships>{''.join(entries)}</Relationships>"

    sheets = '<sheet name="Extract" r:id="r1"/><sheet name="Notes" r:id="r0"/>'
    return make_zip(
        {
            "_rels/.rels": make_relationships(("officeDocument", "xl/workbook.xml")),
            "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}">{settings}<sheets>{sheets}</sheets></workbook>',
            "xl/_rels/workbook.xml.rels": make_relationships(
                ("worksheet", "worksheets/sheet1.xml"),
                ("worksheet", "/xl/worksheets/sheet2.xml"),
                ("sharedStrings", "sharedStrings.xml"),
                ("styles", "styles.xml"),
            ),
            "xl/worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData/></worksheet>",
            "xl/worksheets/sheet2.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows}</sheetData></worksheet>",
            "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings}</sst>",
            "xl/styles.xml": f"<styleSheet {_SPREADSHEET_XMLNS}>{styles}</styleSheet>",
        }
    )


def row_xml(values: Sequence[str | None]) -> str:
    """Build the XML for a worksheet row of text cells. Values starting with ``<c`` are treated as raw cell XML."""

    def cell_xml(value: str | None) -> str:
        if value is None or value.startswith("<c"):
            return value or "<c/>"
        return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'

    return f"<row>{''.join(map(cell_xml, values))}</row>"


def make_workbook(*rows: Sequence[str | None], styles: str = "") -> bytes:
    return make_workbook_from_xml("".join(map(row_xml, rows)), styles=styles)


def make_feed_workbook(*lines: dict, styles: str = "") -> bytes:
    """Build a workbook of feed rows with the standard contract feed headers."""
    return make_workbook(
        HEADERS,
        *([row.get(column) for column in CONTRACT_FEED.columns] for row in lines),
        styles=styles,
    )
