"""Detect and redact personal data (PII) in a single scan, using strict regexes and a character-level tagger."""

from __future__ import annotations

import bisect
import itertools
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.llm.columns import text_or_empty, with_struct_fields
from feedsift.llm.spans import SPANS_ARROW_TYPE, SPANS_SCHEMA, mask_spans
from feedsift.llm.tagger import Span, SpanTagger
from feedsift.llm.words import make_text_udf, to_utf8_bytes

_SLICE_BYTES = 1 << 20


def find_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add ``base_spans`` and ``spans`` (``kind``, ``start``, ``end``, in code points) for the PII in each full ``text``.

    ``base_spans`` holds the leftmost regex matches for the kinds email, ip, card and phone that pass validation.
    ``spans`` holds all base spans in that order, followed by the tagger's spans that are not contained in a base span,
    sorted by kind and start.

    Rows are processed independently, so duplicates are preserved and other columns have no effect. A null text is
    treated as empty and has no spans. Run time is linear in text length. Existing columns with the same names as the
    added ones are replaced, and empty input produces an empty result.
    """
    return with_struct_fields(docs, _personal_data_column(tagger))


def redact_personal_data(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Mask all spans that ``find_personal_data`` detects in ``text``. A null text stays null."""
    return docs.withColumn(
        "text",
        mask_spans(
            F.col("text").cast("string"), _personal_data_column(tagger)["spans"]
        ),
    )


def _personal_data_column(tagger: SpanTagger) -> Column:
    detect_udf = make_text_udf(
        partial(_detect_spans, tagger),
        f"struct<base_spans: {SPANS_SCHEMA}, spans: {SPANS_SCHEMA}>",
        _SLICE_BYTES,
    )
    return detect_udf(text_or_empty())


def _detect_spans(tagger: SpanTagger, texts: pa.Array) -> pa.Array:
    base_spans = _find_base_spans(texts)
    all_spans = [
        base + _filter_uncovered_spans(base, tagged)
        for base, tagged in zip(base_spans, tagger.spans(texts))
    ]
    columns = [pa.array(spans, SPANS_ARROW_TYPE) for spans in (base_spans, all_spans)]
    return pa.StructArray.from_arrays(columns, ["base_spans", "spans"])


def _filter_uncovered_spans(
    base_spans: list[Span], tagged_spans: list[Span]
) -> list[Span]:
    bounds = sorted((start, end) for _, start, end in base_spans)
    starts = [start for start, _ in bounds]
    max_ends = [0, *itertools.accumulate((end for _, end in bounds), max)]
    return sorted(
        (kind, start, end)
        for kind, start, end in tagged_spans
        if max_ends[bisect.bisect_right(starts, start)] < end
    )


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ip_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


# (kind, pattern, validator) tuples. The email and ip patterns never retry from the middle of a run of characters,
# which could not match and would take quadratic time.
_BASE_KINDS = (
    (
        "email",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        lambda match: match[1],
    ),
    ("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    ("card", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    (
        "phone",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
)


def _find_base_spans(texts: pa.Array) -> list[list[Span]]:
    """Return the validated regex matches per text. Texts with no digit or at sign cannot match and are skipped."""
    data, offsets = to_utf8_bytes(texts)
    marker_positions = np.flatnonzero(
        ((data >= ord("0")) & (data <= ord("9"))) | (data == ord("@"))
    )
    candidate_rows = np.flatnonzero(np.diff(np.searchsorted(marker_positions, offsets)))
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for row, text in zip(candidate_rows, pc.take(texts, candidate_rows).to_pylist()):
        for kind, pattern, is_valid in _BASE_KINDS:
            spans[row] += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match)
            ]
    return spans
