"""Test byte-range CSV reads against sequential reads. All file contents are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedsift.limits import CSV_RANGE_BYTES
from feedsift.schemas import MissingColumnsError
from feedsift.sources.csv_ranges import find_record_ends
from feedsift.sources.lookups import read_lookup
from tests.comparing import assert_same_rows, collect_rows

BOM = "\N{BYTE ORDER MARK}"
HEADERS = {"vpn": "VPN", "note": "Note"}
VALUES = [
    "aé😀",
    '3/4" pipe',
    'x""',
    '"\n"',
    '"a,\r\n""b"""',
    '"\n1,2\n3,4\n"',
    '","',
    '"a"b"c',
    f"{BOM}d",
    '""""',
]


@pytest.fixture
def in_ranges(spark):
    """Return a function that reads a lookup file in byte ranges of a given size."""

    def read(path, range_bytes):
        session = spark.newSession()
        session.conf.set(CSV_RANGE_BYTES.key, range_bytes)
        return read_lookup(session, str(path), HEADERS)

    return read


@settings(max_examples=500, deadline=None, database=None)
@given(st.text('a",\n\r', max_size=40), st.booleans())
def test_record_ends_match_reference_state_machine(text, starts_quoted):
    state = "quoted" if starts_quoted else "start"
    expected_ends = []
    for offset, character in enumerate(text, 1):
        if state == "quoted":
            state = "closing" if character == '"' else state
        elif character == '"':
            state = "plain" if state == "plain" else "quoted"
        else:
            state = "plain" if character == "a" else "start"
            expected_ends += [offset] * (character in "\r\n")
    actual_ends, ends_quoted = find_record_ends(text.encode(), int(starts_quoted))
    assert (actual_ends.tolist(), ends_quoted) == (expected_ends, state == "quoted")


@pytest.mark.parametrize("range_bytes", [1, 23, CSV_RANGE_BYTES.default])
def test_matches_sequential_reader_for_any_range_size(in_ranges, tmp_path, range_bytes):
    rng = random.Random(1)
    csv_dir = tmp_path / "spend [1].csv"
    expected = []
    csv_dir.mkdir()
    for index, (header, newline) in enumerate(
        [("VPN,Note", "\n"), ('"a\nb",Note,"VPN"', "\r\n"), ("Note,VPN", "\r")]
    ):
        lines = [
            ",".join(rng.choices(VALUES, k=rng.choice([0, 1, 2, 2, 3, 3, 5])))
            for _ in range(40)
        ]
        text = newline.join([header, *lines])
        (csv_dir / f"part {index}.csv").write_bytes(
            (f"{BOM}\n" * (index % 2) + text).encode()
        )
        expected += [
            (row["VPN"], row["Note"])
            for row in csv.DictReader(io.StringIO(text, newline=""))
        ]
    assert_same_rows(in_ranges(csv_dir, range_bytes), expected)


def test_single_file_is_split_evenly_across_partitions(spark, in_ranges, tmp_path):
    (tmp_path / "spend.csv").write_text(
        "VPN,Note\n" + "".join(f'{n:05d},"two\nlines"\n' for n in range(20_000))
    )
    partition_counts_df = (
        in_ranges(tmp_path / "spend.csv", 9_000).groupBy(F.spark_partition_id()).count()
    )
    sizes = [size for _, size in collect_rows(partition_counts_df)]
    assert (
        sum(sizes) == 20_000
        and max(sizes) <= 1.1 * 20_000 / spark.sparkContext.defaultParallelism
    )


def test_handles_blanks_invalid_utf8_and_values_spanning_ranges(in_ranges, tmp_path):
    long_value = "1,2\n" * 50_000
    (tmp_path / "spend.csv").write_bytes(
        b'VPN,Note,VPN\n,"",x\n\xff,"%s",x\n a ,\t,x' % long_value.encode()
    )
    assert_same_rows(
        in_ranges(tmp_path / "spend.csv", 5_000),
        [(None, ""), ("\ufffd", long_value), (" a ", "\t")],
    )


def test_header_only_file_returns_no_rows(in_ranges, tmp_path):
    (tmp_path / "spend.csv").write_text("VPN,Note")
    assert in_ranges(tmp_path / "spend.csv", 3).isEmpty()


@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        ('VPN,Note\n1,2\n3,"cut\noff', ValueError, "inside a quoted value"),
        ("VPN\n1\n", MissingColumnsError, "Note"),
        ("", MissingColumnsError, "VPN"),
    ],
)
def test_invalid_file_raises_before_rows_are_read(
    in_ranges, tmp_path, text, error, message
):
    (tmp_path / "spend.csv").write_text(text)
    with pytest.raises(error, match=message):
        in_ranges(tmp_path / "spend.csv", 4)


def test_reads_directory_of_compressed_part_files(in_ranges, tmp_path):
    (tmp_path / "spend.csv").mkdir()
    (tmp_path / "spend.csv" / "part.csv.gz").write_bytes(
        gzip.compress(b'VPN,Note\n1,"a\nb"\n')
    )
    assert collect_rows(in_ranges(tmp_path / "spend.csv", 4)) == [("1", "a\nb")]
