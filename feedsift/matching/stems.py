"""Group strings into families by stem (a common prefix or suffix) and strip that stem.

A stem shared by thousands of strings would skew the similarity join by putting them all in one bucket. A common
prefix or suffix adds exactly its length to the longest common subsequence, so pairs within a family can be compared
on the remaining text alone. Families nest, and each pair is matched only in the innermost family with both strings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.limits import BUCKET_TILE_ROWS
from feedsift.operators.joins import lookup_join
from feedsift.storage.scratch import materialize
from feedsift.storage.sizes import row_count

# Number of leading or trailing characters used to detect a family.
STEM_PROBE_LENGTH = 4

_PROBE_EXPRS = [
    f"if(length(text) >= {STEM_PROBE_LENGTH}, xxhash64(family, '{end}', {end}(text, {STEM_PROBE_LENGTH})), NULL)"
    for end in ("left", "right")
]


def build_nested_families(strings: DataFrame) -> DataFrame | None:
    """Return one row per string and family it belongs to, or None if there are no hot stems.

    ``strings`` start in their root ``family``, with the ``text`` left after removing ``stripped`` characters. The
    result has the same columns, with ``branch`` identifying the string's child family, if any.
    """
    levels = []
    while row_count(hot_stems := _find_hot_stems(strings)):
        with_stems = strings.drop("branch")
        for i, probe_expr in enumerate(_PROBE_EXPRS):
            stem_lookup = hot_stems.select(
                "probe", F.struct("probe", "head", "tail").alias(f"stem_{i}")
            )
            with_stems = lookup_join(
                with_stems.withColumn("probe", F.expr(probe_expr)),
                stem_lookup,
                ["probe"],
                spread_by=["text"],
            )
        with_stems = with_stems.withColumn(
            "stem", F.coalesce("stem_0", "stem_1")
        ).withColumn("branch", F.col("stem.probe"))
        with_stems = materialize(with_stems.select(*strings.columns, "stem"))
        levels.append(with_stems.drop("stem"))
        child_family_cols = {
            "family": F.col("branch"),
            "branch": F.lit(None).cast("long"),
            "stripped": F.expr("stripped + stem.head + stem.tail"),
            "text": F.expr(
                "substr(text, stem.head + 1, length(text) - stem.head - stem.tail)"
            ),
        }
        strings = (
            with_stems.filter("stem IS NOT NULL")
            .withColumns(child_family_cols)
            .drop("stem")
        )
    return reduce(DataFrame.unionByName, levels, strings) if levels else None


def _find_hot_stems(strings: DataFrame) -> DataFrame:
    """Return each ``probe`` over the tile row limit, with its common prefix (``head``) and suffix (``tail``) lengths."""
    probes = strings.selectExpr(
        "text", f"explode(array_compact(array({', '.join(_PROBE_EXPRS)}))) AS probe"
    )
    max_tile_rows = BUCKET_TILE_ROWS.of(strings.sparkSession)
    hot_probes = materialize(
        probes.groupBy("probe")
        .count()
        .filter(F.col("count") > max_tile_rows)
        .select("probe")
    )
    if not row_count(hot_probes):
        return hot_probes
    # A group's common prefix is the common prefix of its lexicographic minimum and maximum.
    by_probe = lookup_join(probes, hot_probes, ["probe"], "left_semi").groupBy("probe")
    stems = by_probe.agg(
        F.expr(f"{_common_prefix_length('min(text)', 'max(text)')} AS head"),
        F.expr(
            f"{_common_prefix_length('min(reverse(text))', 'max(reverse(text))')} AS tail"
        ),
        F.min(F.length("text")).alias("shortest"),
    )
    return materialize(
        stems.selectExpr("probe", "head", "least(tail, shortest - head) AS tail")
    )


def _common_prefix_length(a: str, b: str) -> str:
    char_matches = f"zip_with(split({a}, ''), split({b}, ''), (x, y) -> x <=> y)"
    return f"int(array_position(array_append({char_matches}, false), false) - 1)"
