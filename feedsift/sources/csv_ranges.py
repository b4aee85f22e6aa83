"""Parallel reader for large CSV files whose quoted values may contain line breaks.

Spark reads a multiline CSV file in one task, because a reader starting mid-file can't tell whether it is inside quotes.
Here, a first pass summarizes each byte range for both initial quote states, and a window over the summaries (one row
per range) resolves the actual state (the conservative approach in Ge et al., "Speculative Distributed CSV Data
Parsing", 2019). A second pass then parses complete records. No records are shuffled.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.csv as arrow_csv
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from feedsift.limits import CSV_RANGE_BYTES
from feedsift.schemas import MissingColumnsError
from feedsift.storage.filesystem import open_in_task
from feedsift.storage.scratch import materialize
from feedsift.storage.sizes import totals

_QUOTE, _COMMA, _RETURN, _NEWLINE = b'",\r\n'
_PEEK_BYTES = 1 << 14
_TASK_BYTES = 128 << 20


def read_csv_files(files: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Read selected columns as strings from uncompressed CSV files listed by ``path`` and ``length``.

    ``headers`` maps output column names to CSV headers. Each file has its own header row, and the leftmost of any
    duplicate headers is used. Quotes are special only in fields that start with one. Unquoted empty fields are null,
    and empty lines are skipped. Short records are padded with nulls, and invalid UTF-8 is replaced with U+FFFD.
    Row order is not guaranteed.

    Raises eagerly if a file is missing a required header or is truncated inside a quoted field.
    """
    required_headers = list(headers.values())
    spark = files.sparkSession
    range_bytes = CSV_RANGE_BYTES.of(spark)
    parallelism = spark.sparkContext.defaultParallelism

    def read_layout(file: pa.NativeFile, _: dict) -> tuple:
        names, body_offset = _read_header(file)
        return (
            body_offset,
            len(names),
            [names.index(header) for header in required_headers if header in names],
        )

    files = materialize(
        _with_file_metadata(
            files.select("path", "length"),
            read_layout,
            "body long, width int, places array<int>",
        )
    )
    total_bytes, invalid_path = totals(
        files,
        "coalesce(sum(length), 0)",
        f"min(path) FILTER (WHERE size(places) < {len(required_headers)})",
    )
    if invalid_path or not total_bytes:
        raise MissingColumnsError(
            f"{invalid_path or 'an empty file'} lacks some of the columns {required_headers}"
        )
    num_tasks = max(
        total_bytes // max(range_bytes, _TASK_BYTES),
        min(total_bytes // range_bytes + 1, parallelism),
    )

    def repartition_ranges(df: DataFrame) -> DataFrame:
        return df.repartitionById(
            num_tasks,
            F.expr(
                f"int(pmod(hash(path) + (start - body) div {range_bytes}, {num_tasks}))"
            ),
        )

    ranges = files.withColumn(
        "start", F.expr(f"explode(sequence(body, length, {range_bytes}L))")
    )
    summaries = _with_file_metadata(
        repartition_ranges(ranges),
        lambda file, row: _summarize_range(
            file, row["start"], row["start"] + range_bytes
        ),
        "first_record array<long>, ends_quoted array<int>",
    )
    ranges = materialize(_align_to_records(summaries))
    if truncated_path := totals(ranges, "min(path) FILTER (WHERE cut_off)")[0]:
        raise ValueError(f"{truncated_path} ends inside a quoted value")

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with open_in_task(row["path"]) as file:
                text = file.read_at(row["end"] - row["first"], row["first"]).decode(
                    errors="replace"
                )
            for table in _parse_records(text, row["width"], row["places"]):
                yield from table.rename_columns(list(headers)).to_batches()

    schema = StructType([StructField(name, StringType()) for name in headers])
    return repartition_ranges(ranges.where("first < end")).mapInArrow(
        read_ranges, schema
    )


def find_record_ends(data: bytes, starts_quoted: int) -> tuple[np.ndarray, int]:
    """Return the offset after each record terminator, and the final quote state (1 inside quotes, otherwise 0).

    ``data`` must start at a line boundary. Only odd-length runs of quotes affect the state. At a possible field start,
    such a run toggles it. Anywhere else, the run closes a field or is literal text, so the state becomes unquoted.
    """
    byte_values = np.frombuffer(data, np.uint8)
    quote_offsets = np.flatnonzero(byte_values == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
    odd_run_offsets = quote_offsets[
        run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
    ]
    may_open_field = (odd_run_offsets == 0) | np.isin(
        byte_values[odd_run_offsets - 1], [_COMMA, _RETURN, _NEWLINE]
    )
    run_numbers = np.arange(1, len(odd_run_offsets) + 1)
    last_reset = np.maximum.accumulate(
        np.where(may_open_field, -starts_quoted, run_numbers)
    )
    quote_states = np.append(starts_quoted, (run_numbers - last_reset) % 2)
    line_breaks = np.flatnonzero((byte_values == _NEWLINE) | (byte_values == _RETURN))
    return line_breaks[
        quote_states[np.searchsorted(odd_run_offsets, line_breaks)] == 0
    ] + 1, int(quote_states[-1])


def _with_file_metadata(
    df: DataFrame, read_metadata: Callable[[pa.NativeFile, dict], tuple], ddl: str
) -> DataFrame:
    """Call ``read_metadata`` on the file at each row's ``path`` and append the results as the columns in ``ddl``."""
    schema = StructType([*df.schema, *StructType.fromDDL(ddl)])
    arrow_schema = to_arrow_schema(schema)

    def append_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with open_in_task(row["path"]) as file:
                values = (*row.values(), *read_metadata(file, row))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, values))], arrow_schema
            )

    return df.mapInArrow(append_metadata, schema)


def _read_header(file: pa.NativeFile) -> tuple[list[str], int]:
    """Return the column names from the first record and the byte offset after it."""
    read_size = _PEEK_BYTES
    while True:
        data = file.read_at(read_size, 0)
        stripped = data.removeprefix(codecs.BOM_UTF8).lstrip(b"\r\n")
        record_ends, _ = find_record_ends(stripped, 0)
        if len(record_ends) or len(data) < read_size:
            header_end = int(record_ends[0]) if len(record_ends) else len(stripped)
            names = next(
                csv.reader(
                    io.StringIO(
                        stripped[:header_end].decode(errors="replace"), newline=""
                    )
                ),
                [],
            )
            return names, len(data) - len(stripped) + header_end
        read_size *= 2


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first position at or after ``offset`` that follows a line break, or the file size if none does."""
    for start in range(offset, file.size(), _PEEK_BYTES):
        if match := re.search(rb"[\r\n]", file.read_at(_PEEK_BYTES, start - 1)):
            return start + match.start()
    return file.size()


def _summarize_range(
    file: pa.NativeFile, start: int, end: int
) -> tuple[list[int | None], list[int]]:
    """Return the first record offset and the final quote state for the lines that start in a byte range.

    Each result is a pair indexed by the initial quote state: 0 for outside quotes, 1 for inside.
    """
    start = _find_line_start(file, start)
    end = _find_line_start(file, end)
    data = file.read_at(end - start, start)
    (_, state_if_unquoted), (record_ends, state_if_quoted) = find_record_ends(
        data, 0
    ), find_record_ends(data, 1)
    return [start, start + int(record_ends[0]) if len(record_ends) else None], [
        state_if_unquoted,
        state_if_quoted,
    ]


def _align_to_records(summaries: DataFrame) -> DataFrame:
    """Add record-aligned ``first`` and ``end`` offsets to each range, and a ``cut_off`` flag for file truncation.

    A range that ends in the same quote state for both initial states resets the state. Any other range preserves or
    flips it, so the state is given by the parity of the flips since the last reset.
    """
    file_window = Window.partitionBy("path").orderBy("start")
    following_window = (
        Window.partitionBy("path")
        .orderBy(F.desc("start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flips_at_reset = F.expr(
        "if(ends_quoted[0] = ends_quoted[1], flips - ends_quoted[0], 0)"
    )
    return (
        summaries.withColumn("flips", F.sum(F.col("ends_quoted")[0]).over(file_window))
        .withColumn(
            "quoted",
            ((F.col("flips") - F.max(flips_at_reset).over(file_window)) % 2).cast(
                "int"
            ),
        )
        .withColumn(
            "first", F.get("first_record", F.lag("quoted", default=0).over(file_window))
        )
        .withColumn(
            "cut_off",
            (F.col("quoted") == 1) & F.lead("start").over(file_window).isNull(),
        )
        .withColumn("end", F.coalesce(F.min("first").over(following_window), "length"))
    )


def _parse_records(
    text: str, num_columns: int, column_indexes: Sequence[int]
) -> Iterator[pa.Table]:
    """Parse the selected columns from complete records. Ragged records are grouped by column count and reparsed."""
    ragged_records = defaultdict(list)
    names = list(map(str, column_indexes))

    def collect_ragged_record(record: arrow_csv.InvalidRow) -> str:
        ragged_records[record.actual_columns].append(record.text)
        return "skip"

    # Prepend an empty line so that a leading U+FEFF is not treated as a byte-order mark.
    data = f"\n{text}\n".encode()
    yield arrow_csv.read_csv(
        pa.BufferReader(data),
        arrow_csv.ReadOptions(
            use_threads=False,
            block_size=len(data),
            column_names=list(map(str, range(num_columns))),
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=collect_ragged_record
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.string()),
            include_columns=names,
            include_missing_columns=True,
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    )
    for actual_num_columns, records in ragged_records.items():
        yield from _parse_records(
            "\n".join(records), actual_num_columns, column_indexes
        )
