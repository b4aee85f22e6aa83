"""Tests for value parsing, the interval join, the price audit and the cube against hand-computed and brute-force results."""

from __future__ import annotations

import itertools
import random
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from feedsift.functions.values import amount, contract_date, quantity
from feedsift.matching.spend import spend_coverage, spend_cube
from feedsift.operators.cubes import cube_totals
from feedsift.operators.intervals import max_over_active_intervals
from tests.building import table
from tests.comparing import assert_same_rows, collect_rows

SPEND_SCHEMA = "invoice_id bigint, vpn string, vendor_no string, invoice_date date, quantity int, amount decimal(14, 2)"


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsers_return_exact_value_or_null(spark):
    cases = {
        amount: {
            **dict.fromkeys(["12.50", "12.5000", "12,50", " 012,5\n"], Decimal("12.5")),
            "-" + "9" * 14: Decimal(1 - 10**14),
            **dict.fromkeys(
                [
                    "1,250",
                    "1.23456",
                    "9" * 15,
                    "+1",
                    ".5",
                    "5.",
                    "1e3",
                    "١٢",
                    "1 2",
                    "on request",
                    "",
                ]
            ),
        },
        quantity: {
            "007": 7,
            " 999999999\t": 999_999_999,
            **dict.fromkeys(["1234567890", "-1", "1.0", None]),
        },
        contract_date: {
            **dict.fromkeys(
                ["2024-02-29", "20240229", " 02/29/2024", "2024-02-29 00:00:00"],
                date(2024, 2, 29),
            ),
            "99991231": date(9999, 12, 31),
            **dict.fromkeys(
                [
                    "2025-02-29",
                    "1899-12-31",
                    "2/9/2024",
                    "29/02/2024",
                    "2024-02-29 00:00:01",
                    "2024-0229",
                ]
            ),
        },
    }
    for parse, expected in cases.items():
        input_df = table(spark, "text string", [(text,) for text in expected])
        assert dict(collect_rows(input_df.select("text", parse("text")))) == expected


def test_interval_join_matches_brute_force(spark, any_limits):
    rng = random.Random(0)
    keys = [0, 0, 0, 1, 2, None]
    days = [None, *range(-5, 70)]
    points = [(rng.choice(keys), rng.choice(days)) for _ in range(400)]
    starts = [(rng.choice(keys), rng.randrange(70)) for _ in range(60)]
    intervals = [
        (key, start, start + rng.randrange(-2, 20), rng.randrange(40))
        for key, start in starts
    ]
    intervals += [(0, None, 3, 7), (1, 60, None, 8), (2, None, None, -1)]
    expected = {}
    for (key, day), (interval_key, start, end, value) in itertools.product(
        points, intervals
    ):
        if (
            None not in (key, day)
            and key == interval_key
            and (start is None or start <= day)
            and (end is None or day < end)
        ):
            expected[key, day] = max(value, expected.get((key, day), value))
    input_dfs = table(spark, "k int, day int", points), table(
        spark, "k int, a int, b int, v int", intervals
    )
    result_df = max_over_active_intervals(*input_dfs, ["k"], "day", "a", "b", "v")
    assert_same_rows(result_df, [(*point, value) for point, value in expected.items()])
    assert "NestedLoop" not in get_executed_plan(
        result_df
    ) and "Cartesian" not in get_executed_plan(result_df)


def test_interval_join_avoids_row_explosion_on_hot_key(spark):
    points_df = spark.range(50_000).selectExpr("id div 99999 AS k", "id AS day")
    intervals_df = points_df.selectExpr(
        "k", "day AS a", "day + 40000 AS b", "-day AS v"
    )
    result_df = max_over_active_intervals(
        points_df, intervals_df, ["k"], "day", "a", "b", "v"
    )
    assert result_df.filter("v = -greatest(day - 39999, 0)").count() == 50_000


def test_cube_totals_matches_builtin_cube_with_one_scan_and_one_expand(spark):
    df = spark.range(99).selectExpr(
        "nullif(id % 3, 0) AS a",
        "id % 4 AS b",
        "nullif(id % 70, 1) AS x",
        "id % 9 AS y",
    )
    distinct_cols = {"xs": F.col("x"), "ys": F.col("y")}
    cube_df = cube_totals(
        df, {"a": "all_a", "b": "all_b"}, {"total": F.col("x")}, distinct_cols
    )
    agg_exprs = (
        *(F.grouping(name) == 1 for name in "ab"),
        F.sum("x"),
        F.count_distinct("x"),
        F.count_distinct("y"),
    )
    assert_same_rows(
        cube_df["a", "b", "all_a", "all_b", "total", "xs", "ys"],
        df.cube("a", "b").agg(*agg_exprs),
    )
    assert (
        get_executed_plan(cube_df.select("*")).count("Expand")
        == get_executed_plan(cube_df.select("*")).count("Range (")
        == 1
    )
