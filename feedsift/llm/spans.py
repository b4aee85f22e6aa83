"""Schemas and masking helpers for spans of sensitive text."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Offsets are in code points, and the end is exclusive.
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its kind, e.g. ``[EMAIL]``. Merges overlapping spans and preserves nulls."""
    return F.arrow_udf(_mask_batch, StringType())(text, spans)


def _mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            _mask_text(text, row_spans) if text and row_spans else text
            for text, row_spans in rows
        ],
        pa.string(),
    )


def _mask_text(text: str, spans: list[dict]) -> str:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
        offset = max(offset, span["end"])
    return "".join(parts) + text[offset:]
