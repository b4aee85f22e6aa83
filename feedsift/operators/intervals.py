"""As-of join over intervals: each point gets the maximum value among its key's intervals that contain it.

Points are never joined directly to intervals. Points and bounds are ranked, and each interval is decomposed into
aligned power-of-two bins of ranks, at most two per width. Each bin keeps only its maximum value, and each point probes
the one bin per width that contains it. The cost is that of an equi-join on rows * log(distinct values), regardless of
interval length or how many intervals overlap within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.operators.joins import lookup_join
from feedsift.operators.ordering import with_row_number
from feedsift.storage.scratch import materialize
from feedsift.storage.sizes import row_count


def max_over_active_intervals(
    points: DataFrame,
    intervals: DataFrame,
    key_cols: Sequence[str],
    point_col: str,
    start_col: str,
    end_col: str,
    value_col: str,
) -> DataFrame:
    """Return the maximum ``value_col`` over the intervals containing each distinct key and point.

    Intervals are half-open, ``[start_col, end_col)``, and a null bound means unbounded. Points and bounds must share
    an orderable type. Use a struct value to rank intervals by several fields or to carry extra columns. Unmatched
    points, null points and points with a null key are dropped. Both inputs are read multiple times.
    """
    points = points.select(*key_cols, point_col).dropna()
    values = points.select(F.col(point_col).alias("_value")).union(
        intervals.select(F.explode(F.array(start_col, end_col)))
    )
    ranks = materialize(
        with_row_number(
            materialize(values.dropna().distinct()), [], ["_value"], "_rank"
        )
    )
    open_end_rank = row_count(ranks) + 1
    levels_expr = f"explode(sequence(0, {open_end_rank.bit_length() - 1})) AS _level"

    def with_rank(df: DataFrame, column: str, rank_col: str) -> DataFrame:
        return lookup_join(
            df,
            ranks.select(F.col("_value").alias(column), F.col("_rank").alias(rank_col)),
            [column],
        )

    ranked_intervals = with_rank(
        with_rank(
            intervals.select(*key_cols, start_col, end_col, value_col),
            start_col,
            "_start",
        ),
        end_col,
        "_end",
    )
    # At each level, keep only an odd first bin and an even last bin; the rest are covered by wider bins.
    bins = (
        ranked_intervals.fillna({"_start": 0, "_end": open_end_rank})
        .selectExpr("*", levels_expr)
        .selectExpr(
            "*",
            "-shiftright(-_start, _level) AS _first",
            "shiftright(_end, _level) - 1 AS _last",
        )
        .filter("_first <= _last")
        .selectExpr(
            "*",
            "stack(2, if(_first % 2 = 1, _first, NULL), if(_last % 2 = 0, _last, NULL)) AS (_bin)",
        )
        .dropna(subset="_bin")
    )
    max_per_bin = bins.groupBy(*key_cols, "_level", "_bin").agg(
        F.max(value_col).alias(value_col)
    )
    probes = with_rank(materialize(points.distinct()), point_col, "_at").selectExpr(
        "*", levels_expr
    )
    point_bins = probes.withColumn("_bin", F.expr("shiftright(_at, _level)"))
    matches = lookup_join(
        point_bins,
        materialize(max_per_bin),
        [*key_cols, "_level", "_bin"],
        "inner",
        [point_col],
    )
    return matches.groupBy(*key_cols, point_col).agg(F.max(value_col).alias(value_col))
