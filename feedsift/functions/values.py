"""Strict parsers for feed amounts, quantities and dates. Values are never rounded; unsupported formats yield null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedsift.functions.text import SPACE
from feedsift.schemas import quoted

_YEAR = "(19[0-9]{2}|[2-9][0-9]{3})"
_TWO_DIGITS = "([0-9]{2})"
# Supported date patterns, each mapped to a replacement that produces YYYY-MM-DD.
_DATE_PATTERNS = {
    f"{_YEAR}-{_TWO_DIGITS}-{_TWO_DIGITS}(?: 00:00:00)?": "$1-$2-$3",
    f"{_YEAR}{_TWO_DIGITS}{_TWO_DIGITS}": "$1-$2-$3",
    f"{_TWO_DIGITS}/{_TWO_DIGITS}/{_YEAR}": "$3-$1-$2",
}


def amount(column: str) -> Column:
    """Parse an amount with an optional minus sign and up to 14 integer digits.

    Accepts up to four decimal places after a point or up to two after a comma. A comma followed by three digits
    is rejected because it could be a thousands separator.
    """
    patterns = {
        r"(-?[0-9]{1,14}(?:\.[0-9]{1,4})?)": "$1",
        "(-?[0-9]{1,14}),([0-9]{1,2})": "$1.$2",
    }
    return _rewrite_first_match(column, patterns).cast("decimal(18, 4)")


def quantity(column: str) -> Column:
    """Parse an unsigned integer of up to nine digits."""
    return _rewrite_first_match(column, {"([0-9]{1,9})": "$1"}).cast("int")


def contract_date(column: str) -> Column:
    """Parse a date from 1900 onward, formatted as YYYY-MM-DD (optionally with 00:00:00), YYYYMMDD or MM/DD/YYYY."""
    return _rewrite_first_match(column, _DATE_PATTERNS).try_cast("date")


def _rewrite_first_match(column: str, patterns: dict[str, str]) -> Column:
    """Apply the replacement for the first pattern that matches the whole string, ignoring surrounding whitespace."""
    text = F.col(quoted(column))
    anchored = {
        rf"\A{SPACE}*+{pattern}{SPACE}*+\z": replacement
        for pattern, replacement in patterns.items()
    }
    return F.coalesce(
        *(
            F.when(text.rlike(regex), F.regexp_replace(text, regex, repl))
            for regex, repl in anchored.items()
        )
    )
