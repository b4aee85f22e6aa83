"""Predicates, normalization and parsing for free-text fields in feeds and invoices."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsift.schemas import quoted

# Unicode decimal digits. The three explicit ranges cover scripts newer than Java 17's Unicode tables.
DIGITS = r"\p{Nd}\x{11F50}-\x{11F59}\x{16AC0}-\x{16AC9}\x{1E4F0}-\x{1E4F9}"
SPACE = r"\p{IsWhite_Space}"


def is_blank(column: str) -> Column:
    """Check whether a string is null, empty or only Unicode whitespace. Never returns null."""
    value = F.col(quoted(column))
    return value.isNull() | value.rlike(rf"\A{SPACE}*\z")


def has_outer_whitespace(column: str) -> Column:
    """Check whether a string has leading or trailing Unicode whitespace."""
    return F.col(quoted(column)).rlike(rf"\A{SPACE}|{SPACE}\z")


def normalize_part_number(column: Column | str) -> Column:
    """Normalize a part number for matching: keep only ASCII letters and decimal digits, then lowercase."""
    alphanumeric = F.regexp_replace(column, f"[^a-zA-Z{DIGITS}]+", "")
    return F.translate(alphanumeric, string.ascii_uppercase, string.ascii_lowercase)


def extract_filename_date(column: Column | str) -> Column:
    """Return the first eight consecutive digits in a file name, or null. They are not validated as a date."""
    return F.regexp_substr(column, F.lit(f"[{DIGITS}]{{8}}"))


def parse_date(column: str) -> Column:
    """Parse a YYYYMMDD date in the years 1900 to 2099. Return null for any other input."""
    text = F.col(column)
    iso_date = F.regexp_replace(text, r"(....)(..)(..)", "$1-$2-$3")
    return F.when(text.rlike(r"\A(19|20)[0-9]{6}\z"), iso_date.try_cast("date"))


def parse_number(column: str) -> Column:
    """Parse an unsigned number with up to 18 ASCII digits on each side of an optional decimal point, or return null."""
    text = F.col(column)
    return F.when(
        text.rlike(r"\A[0-9]{1,18}(\.[0-9]{1,18})?\z"), text.try_cast("decimal(36,18)")
    )
