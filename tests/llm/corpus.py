"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import math
import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import table

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"
# Column names the operators use internally, plus one that needs special quoting.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "id",
        "size",
        "place",
        "digest",
        "shard",
        "slot",
        "kept",
        "n_words",
        "matches",
        "found",
        "spans",
    ),
    *(
        "score",
        "features",
        "probability",
        "host",
        "part",
        "position",
        "stretch",
        "origin",
        "weight",
        "odd.`name",
    ),
    *(
        "licenses",
        "code",
        "error",
        "vector",
        "entry",
        "bucket",
        "band",
        "rank",
        "low",
        "is_anchor",
    ),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b",
    "one",
    "\x00",
    "İß 😀 É",
    "x" * 70_000,
    "again and " * 6_000,
)
INVALID_VECTORS = (
    None,
    [0.5, None],
    [float("nan")] * 99,
    [0.5, float("inf")],
    [float("-inf")],
)


def documents(
    spark: SparkSession, texts: Sequence[str | None], sources: Sequence = ("web",)
) -> DataFrame:
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [(n, text, sources[n % len(sources)]) for n, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def prose(seed: int, words: int) -> str:
    """Generate lines of random words mixed with stop words to resemble a clean document."""
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 9)))
        for _ in range(words)
    ]
    tokens = [
        rng.choice(("the", "of", "and")) if pos % 4 == 0 else word
        for pos, word in enumerate(random_words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]) for start in range(0, words, 12)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    return " ".join(
        f"edit{pos}x{mark}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def quantize_vector(
    vector: Sequence[float | None] | None, scale: int
) -> list[int] | None:
    """Scale and floor each component. Return None if the vector is null or has null or non-finite components."""
    if vector is None or not all(
        component is not None and math.isfinite(component) for component in vector
    ):
        return None
    return [math.floor(scale * component) for component in vector]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))
