"""Sharding: a reproducible shuffle using a Feistel permutation of global row numbers, without UDFs.

The network's domain size is the smallest perfect square that covers all row numbers. Out-of-range values are
permuted again until they are back in range (cycle walking; Black and Rogaway, "Ciphers with Arbitrary Finite
Domains", 2002). The shard and slot are derived arithmetically from the permuted index.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.llm.columns import deduplicate_by_key, row_digest
from feedsift.operators.joins import salted_join
from feedsift.operators.ordering import with_row_number
from feedsift.schemas import quoted
from feedsift.storage.scratch import materialize
from feedsift.storage.sizes import row_count

FEISTEL_ROUNDS = 6


def assign_shards(
    docs: DataFrame, shards: int = 16, seed: int = 0, order_by: str = "doc_id"
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` in it, both zero-based. Shard sizes differ by at most one.

    The result depends on the rows and the seed, not on partitioning. Rows are numbered by ``order_by``, nulls first,
    with ties broken by a hash of all columns. Duplicate rows each get their own position. Text is passed through
    unchanged, whether null, empty or long. Existing ``shard`` or ``slot`` columns are replaced, and empty input
    returns an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    numbered_df, n_rows = _assign_row_numbers(docs, order_by)
    permuted_df = numbered_df.select(
        "row",
        permute_index(docs.sparkSession, F.col("number"), n_rows, seed).alias("place"),
    )
    return permuted_df.select(
        *(
            F.col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() not in ("shard", "slot")
        ),
        F.expr(f"int(place % {shards})").alias("shard"),
        F.expr(f"place div {shards}").alias("slot"),
    )


def sort_by_shard(sharded_df: DataFrame) -> DataFrame:
    """Sort the output of ``assign_shards`` by shard and slot. Large shards can span multiple partitions."""
    return sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    sort_by_shard(sharded_df).write.partitionBy("shard").parquet(path)


def permute_index(spark: SparkSession, index: Column, n_rows: int, seed: int) -> Column:
    """Map ``index`` through a seeded permutation of ``[0, n_rows)``."""
    radix = math.isqrt(max(n_rows, 1) - 1) + 1
    return F.aggregate(
        F.array_repeat(F.lit(0), _get_max_cycle_walk(spark, n_rows, radix, seed)),
        _feistel(index, radix, seed),
        lambda value, _: F.when(value < n_rows, value).otherwise(
            _feistel(value, radix, seed)
        ),
    )


def _feistel(index: Column, radix: int, seed: int) -> Column:
    def apply_round(value: Column, round_number: Column) -> Column:
        left = F.call_function("div", value, F.lit(radix))
        right = value % radix
        return (
            right * radix
            + (left + F.pmod(F.xxhash64(F.lit(seed), round_number, right), radix))
            % radix
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), index.cast("long"), apply_round
    )


def _get_max_cycle_walk(spark: SparkSession, n_rows: int, radix: int, seed: int) -> int:
    """Return an upper bound on the cycle-walking steps needed to bring every row index back in range.

    Repeatedly permutes the out-of-range values (fewer than 2 * ``radix``) until each is in range or has completed a
    cycle that contains no valid row index.
    """
    out_of_range_df = spark.range(n_rows, radix * radix, numPartitions=1).selectExpr(
        "id AS start", "id AS value"
    )
    steps = 0
    while not out_of_range_df.isEmpty():
        permuted_df = out_of_range_df.select(
            "start",
            F.explode(F.array(_feistel(F.col("value"), radix, seed))).alias("value"),
        )
        out_of_range_df = permuted_df.filter(f"value >= {n_rows} AND value != start")
        steps += 1
    return steps


def _assign_row_numbers(docs: DataFrame, order_by: str) -> tuple[DataFrame, int]:
    """Return each ``row`` with its zero-based ``number``, and the total row count.

    Only the keys are numbered. Duplicate rows are shuffled as a single row, then matched to their numbers with a
    salted join, so heavily duplicated rows do not cause skew.
    """
    key = F.struct(
        F.col(quoted(order_by)).alias("id"), row_digest(docs).alias("digest")
    )
    keys_df = materialize(docs.select(key.alias("key")))
    positions_df = with_row_number(keys_df, [], ["key"], "position")
    # Cast to the exact type of the materialized keys so the join reuses the partitioning and avoids a second shuffle.
    distinct_df = deduplicate_by_key(
        docs, key.cast(positions_df.schema["key"].dataType)
    )
    joined_df = salted_join(positions_df, distinct_df, ["key"], "inner", ["position"])
    return joined_df.selectExpr("row", "position - 1 AS number"), row_count(keys_df)
