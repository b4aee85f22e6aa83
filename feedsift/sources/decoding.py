"""Decode a DataFrame of binary files into a DataFrame of their records."""

from __future__ import annotations

import lzma
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from xml.etree.ElementTree import ParseError

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Exceptions raised by the standard library and Arrow for corrupt, encrypted or malformed input.
DECODING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ParseError,
    EOFError,
    OSError,
    LookupError,
    OverflowError,
    ValueError,
    RuntimeError,
)

_BYTES_PER_BATCH = 8 << 20
_ROWS_PER_BATCH = 50_000


def decode_files(
    files: DataFrame, decode: Callable[[dict], Iterable[pa.Table]], schema: pa.Schema
) -> DataFrame:
    """Apply ``decode`` to each row of a DataFrame with a ``file_bytes`` column, one file at a time per task.

    ``decode`` receives the row as a dictionary and yields Arrow tables matching ``schema``. The output contains
    the input columns other than ``file_bytes``, followed by the decoded columns.
    """
    metadata_schema = files.drop("file_bytes").schema
    metadata_columns = metadata_schema.names

    def decode_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Table]]:
        for index in range(len(batch)):
            for table in decode(batch.slice(index, 1).to_pylist()[0]):
                yield index, table

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            file_metadata = batch.select(metadata_columns)
            for indexes, tables in _batch_parts(
                decode_batch(batch), file_metadata.nbytes // len(batch)
            ):
                row_metadata = file_metadata.take(
                    np.repeat(indexes, [len(table) for table in tables])
                )
                columns = [
                    *row_metadata.columns,
                    *pa.concat_tables(tables).combine_chunks().columns,
                ]
                yield from pa.table(
                    columns, names=[*metadata_columns, *schema.names]
                ).to_batches(_ROWS_PER_BATCH)

    return files.mapInArrow(
        decode_partition, StructType([*metadata_schema, *from_arrow_schema(schema)])
    )


def format_error(error: Exception) -> str:
    """Format an exception as the error message recorded for a file that failed to decode."""
    return f"{type(error).__name__}: {error}"


def _batch_parts(
    parts: Iterator[tuple[int, pa.Table]], row_overhead: int
) -> Iterator[tuple[list[int], list[pa.Table]]]:
    """Group decoded tables and their file indexes into batches by size, adding ``row_overhead`` bytes per row.

    Each Arrow call costs as much as processing many rows, so small files are batched to minimize calls per file.
    """
    indexes, tables, batch_bytes = [], [], 0
    for index, table in parts:
        indexes.append(index)
        tables.append(table)
        batch_bytes += table.get_total_buffer_size() + row_overhead * len(table)
        if batch_bytes >= _BYTES_PER_BATCH:
            yield indexes, tables
            indexes, tables, batch_bytes = [], [], 0
    if tables:
        yield indexes, tables
