"""Readers for Parquet, Excel and CSV lookup tables, such as spend extracts and the vendor master."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.csv as arrow_csv
import pyarrow.parquet as arrow_parquet
from pyspark.sql import DataFrame, SparkSession

from feedsift.schemas import MissingColumnsError, quoted, require_columns
from feedsift.sources.csv_ranges import read_csv_files
from feedsift.sources.decoding import DECODING_ERRORS, decode_files
from feedsift.sources.xlsx import first_sheet_rows
from feedsift.storage.filesystem import literal_path
from feedsift.storage.scratch import materialize

# Output column names mapped to their headers in the lookup files.
SPEND_HEADERS = {"vpn": "VPN"}
VENDOR_MASTER_HEADERS = {
    "contract_no": "Contract Number",
    "distributor_check": "Distributor Check",
}

# File extensions that Spark recognises as compressed text.
_COMPRESSED_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)


def read_lookup(
    spark: SparkSession, path: str, headers: Mapping[str, str]
) -> DataFrame:
    """Read the requested columns of the lookup table at ``path`` as strings. Raises if the table is invalid.

    A Parquet or CSV table may be a file or a directory of any size, and is split across tasks. The exception is a
    directory of compressed CSV files, where each file is read by a single task.
    """
    extension = posixpath.splitext(path)[1].lower()
    if extension == ".xlsx":
        files = spark.read.format("binaryFile").load(literal_path(path))
        parsed_df = materialize(
            scan_lookups(
                files.selectExpr("'.xlsx' AS file_name", "content AS file_bytes"),
                headers,
            )
        )
        if error_row := parsed_df.filter("status != 'ok'").first():
            raise MissingColumnsError(
                f"{path} gives no columns {list(headers.values())}: {error_row.status}"
            )
        return parsed_df.select(*headers)
    if extension == ".parquet":
        df = spark.read.parquet(literal_path(path))
    elif extension == ".csv":
        files = spark.read.format("binaryFile").load(literal_path(path))
        if not any(
            name.endswith(_COMPRESSED_EXTENSIONS) for name in files.inputFiles()
        ):
            return read_csv_files(files, headers)
        reader = spark.read.options(header=True, escape='"')
        df = reader.csv(
            literal_path(path), reader.csv(literal_path(path)).schema, multiLine=True
        )
    else:
        raise ValueError(f"{path} is neither a Parquet, an Excel nor a CSV file")
    require_columns(df, headers.values(), path)
    return df.select(
        *(
            df[quoted(header)].cast("string").alias(name)
            for name, header in headers.items()
        )
    )


def scan_lookups(files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Parse the requested columns as strings from a DataFrame of lookup files (``file_name``, ``file_bytes``).

    Data rows have a 1-based ``row_no`` and ``status`` 'ok'. An invalid file produces a single row with ``row_no`` 0
    and status 'unsupported', 'unreadable' or 'no_column'.
    """
    schema = pa.schema(
        {
            "row_no": pa.int64(),
            "status": pa.string(),
            **dict.fromkeys(headers, pa.string()),
        }
    )
    wanted = list(headers.values())

    def build_error_result(status: str) -> list[pa.Table]:
        return [pa.Table.from_pylist([{"row_no": 0, "status": status}], schema)]

    def decode(file: dict) -> list[pa.Table]:
        reader = next(
            (
                r
                for extension, r in _READERS.items()
                if file["file_name"].endswith(extension)
            ),
            None,
        )
        if reader is None:
            return build_error_result("unsupported")
        try:
            columns = {
                header: values.cast(pa.string())
                for header, values in reader(file["file_bytes"], wanted)
            }
        except DECODING_ERRORS:
            return build_error_result("unreadable")
        if len(columns) < len(wanted):
            return build_error_result("no_column")
        num_rows = len(columns[wanted[0]])
        return [
            pa.table(
                [
                    np.arange(1, num_rows + 1),
                    pa.repeat("ok", num_rows),
                    *map(columns.get, wanted),
                ],
                schema=schema,
            )
        ]

    return decode_files(files, decode, schema)


def _read_parquet_columns(
    data: bytes, wanted: Sequence[str]
) -> Iterator[tuple[str, pa.ChunkedArray]]:
    return _select_first_matching_columns(
        arrow_parquet.ParquetFile(pa.BufferReader(data)).read(
            wanted, use_threads=False
        ),
        wanted,
    )


def _read_csv_columns(
    data: bytes, wanted: Sequence[str]
) -> Iterator[tuple[str, pa.ChunkedArray]]:
    text = data.decode("utf-8-sig")
    csv_bytes = (text if text.endswith("\n") else text + "\n").encode()

    def parse(skip_empty_lines: bool) -> pa.Table:
        return arrow_csv.read_csv(
            pa.BufferReader(csv_bytes),
            arrow_csv.ReadOptions(
                use_threads=False, block_size=min(len(csv_bytes), 1 << 28)
            ),
            arrow_csv.ParseOptions(
                newlines_in_values=True, ignore_empty_lines=skip_empty_lines
            ),
            arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(wanted, pa.string()),
                null_values=[""],
                strings_can_be_null=True,
                quoted_strings_can_be_null=False,
            ),
        )

    table = parse(skip_empty_lines=True)
    # In a single-column file, an empty line represents a null.
    return _select_first_matching_columns(
        table if table.num_columns > 1 else parse(skip_empty_lines=False), wanted
    )


def _read_workbook_columns(
    data: bytes, wanted: Sequence[str]
) -> Iterator[tuple[str, pa.ChunkedArray]]:
    headers, *rows = [cells for _, cells in first_sheet_rows(data)] or [{}]
    matched_headers = sorted(
        (column, header) for column, header in headers.items() if header in wanted
    )
    columns = [
        pa.array([cells.get(column) for cells in rows], pa.string())
        for column, _ in matched_headers
    ]
    return _select_first_matching_columns(
        pa.table(columns, names=[header for _, header in matched_headers]), wanted
    )


def _select_first_matching_columns(
    table: pa.Table, wanted: Sequence[str]
) -> Iterator[tuple[str, pa.ChunkedArray]]:
    names = table.column_names
    return (
        (header, table.column(names.index(header)))
        for header in wanted
        if header in names
    )


_READERS = {
    ".parquet": _read_parquet_columns,
    ".csv": _read_csv_columns,
    ".xlsx": _read_workbook_columns,
}
