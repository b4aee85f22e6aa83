"""Skew-resistant joins for data in which one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.limits import (
    BUCKET_TILE_ROWS,
    KEY_FILTER_WORDS,
    ROWS_PER_TASK,
    get_broadcast_threshold,
    estimate_num_partitions,
)
from feedsift.schemas import quoted
from feedsift.storage.scratch import materialize
from feedsift.storage.sizes import fits_within_bytes, row_count

# Only this many of the hottest keys are split, which bounds the hot-key broadcast. Any other key is joined
# unsplit and accounts for less than 1 / MAX_SPLIT_KEYS of the rows.
MAX_SPLIT_KEYS = 100_000

TILE = ("_tile_row", "_tile_column")
# Approximate number of rows sampled per side of a full tile when detecting hot buckets.
_SAMPLES_PER_TILE = 100
# Approximate number of rows sampled per task when detecting hot keys.
_SAMPLES_PER_TASK = 1_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df``, which may be heavily skewed, to a lookup table with few rows per key.

    The lookup is broadcast if its measured size is small enough. Otherwise the hot keys of ``df`` are salted.
    Either way the lookup is read twice, so materialize it first if it is expensive to compute.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        spread_by: columns that distinguish rows within a key, hashed to compute the salt; all columns by default.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how, spread_by)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the uncompressed size of ``df`` is within the broadcast threshold."""
    threshold = get_broadcast_threshold(df.sparkSession)
    return threshold > 0 and fits_within_bytes(df, threshold)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large stored table to the rows that match ``keys_df``, plus a few false positives.

    The table is scanned through a broadcast Bloom filter, avoiding the full shuffle a join would need. The filter's
    size is capped, so false positives increase with the number of keys per word, but there are no false negatives.
    """
    return df.join(*_build_bloom_filter(df, keys_df, on), "left_semi")


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for the stored keys (see ``prefilter_by_keys``) and definite non-matches."""
    bloom_filter = _build_bloom_filter(df, keys_df, on)
    return df.join(*bloom_filter, "left_semi"), df.join(*bloom_filter, "left_anti")


def anti_join(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti-join a large stored table to ``keys_df``, shuffling at most the rows that pass ``prefilter_by_keys``."""
    join_keys = keys_df.select(*map(quoted, on))
    if fits_broadcast(join_keys):
        return df.join(F.broadcast(join_keys), list(on), "left_anti").select(
            *map(quoted, df.columns)
        )
    bloom_filter = _build_bloom_filter(df, keys_df, on)
    false_positives = df.join(*bloom_filter, "left_semi").join(
        join_keys.hint("merge"), list(on), "left_anti"
    )
    return df.join(*bloom_filter, "left_anti").unionByName(false_positives)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Run the shuffle variant of ``lookup_join``: salt the hot keys and replicate their lookup rows per salt."""
    rows_per_task = ROWS_PER_TASK.of(df.sparkSession)
    key_hash = _key_hash(df, lookup, on)
    fraction = min(_SAMPLES_PER_TASK / rows_per_task, 1.0)
    # The number of salts does not affect the result, so an estimate is enough.
    sample = df.select(key_hash.alias("_key")).sample(fraction, seed=0)
    split_counts = sample.groupBy("_key").agg(
        _parts(F.count("*") / fraction, rows_per_task).alias("_parts")
    )
    hot_keys = _select_hot_keys(split_counts, F.col("_parts"))
    if not row_count(hot_keys):
        return df.join(lookup.hint("merge"), list(on), how)
    salted = _with_split_counts(df, hot_keys, key_hash).withColumn(
        "_salt", F.pmod(_hash(spread_by or df.columns), "_parts")
    )
    replicated = _with_split_counts(lookup, hot_keys, key_hash).withColumn(
        "_salt", _explode_salts("_parts")
    )
    return (
        salted.drop("_parts")
        .join(replicated.drop("_parts").hint("merge"), [*on, "_salt"], how)
        .drop("_salt")
    )


def bucket_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, splitting hot buckets into tiles to bound the work per task."""
    tile_size = BUCKET_TILE_ROWS.of(left.sparkSession)
    hot_buckets = _find_hot_buckets(left, right, on, tile_size, tile_size)
    if not row_count(hot_buckets):
        # Spark drops constant tile columns from the join keys, so partitioning by them would cause a second shuffle.
        left, right = (
            side.repartition(estimate_num_partitions(left, right), *on)
            for side in (left, right)
        )
        return left.join(right.hint("merge"), list(on))
    left, right = _assign_tiles(left, right, on, hot_buckets)
    return left.join(right.hint("merge"), [*on, *TILE]).drop(*TILE)


def tile_buckets(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_tile_size: int,
    right_tile_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Split hot buckets into a grid of tiles, each with roughly the given number of rows from each side.

    Both sides are returned co-partitioned, with the ``TILE`` columns added. Each row is replicated along its grid
    row or column, so every pair in a bucket appears in exactly one tile.
    """
    return _assign_tiles(
        left,
        right,
        on,
        _find_hot_buckets(left, right, on, left_tile_size, right_tile_size),
    )


def _find_hot_buckets(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_tile_size: int,
    right_tile_size: int,
) -> DataFrame:
    """Estimate the grid dimensions of each bucket that needs multiple tiles. Any grid yields the same pairs."""
    key_hash = _key_hash(left, right, on)
    fraction = min(_SAMPLES_PER_TILE / min(left_tile_size, right_tile_size), 1.0)
    tagged_keys = left.select(key_hash.alias("_key"), F.lit(True).alias("_left")).union(
        right.select(key_hash, F.lit(False))
    )
    split_counts = (
        tagged_keys.sample(fraction, seed=0)
        .groupBy("_key")
        .agg(
            _parts(F.expr("count_if(_left)") / fraction, left_tile_size).alias(TILE[0]),
            _parts(F.expr("count_if(NOT _left)") / fraction, right_tile_size).alias(
                TILE[1]
            ),
        )
    )
    return _select_hot_keys(split_counts, F.col(TILE[0]) * F.col(TILE[1]))


def _assign_tiles(
    left: DataFrame, right: DataFrame, on: Sequence[str], hot_buckets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    key_hash = _key_hash(left, right, on)
    is_skewed = row_count(hot_buckets) > 0
    num_partitions = estimate_num_partitions(left, right)

    def tile_side(side: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        if is_skewed:
            side = _with_split_counts(side, hot_buckets, key_hash).withColumn(
                salt_col, F.pmod(_hash(side.columns), salt_col)
            )
            side = side.withColumn(replica_col, _explode_salts(replica_col))
        else:
            side = side.withColumns(dict.fromkeys(TILE, F.lit(0)))
        return side.repartition(num_partitions, *on, *TILE)

    return tile_side(left, *TILE), tile_side(right, *reversed(TILE))


def _hash(columns: Sequence[str]) -> Column:
    return F.xxhash64(*map(quoted, columns))


def _key_hash(left: DataFrame, right: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key after casting to common types, so matching keys hash equally on both sides."""
    names = list(map(quoted, on))
    common_schema = left.select(*names).union(right.select(*names)).schema
    return F.xxhash64(
        *(F.col(name).cast(field.dataType) for name, field in zip(names, common_schema))
    )


def _build_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a blocked Bloom filter's words and the join condition to probe it. Each key sets six bits of one word."""
    key_hash = _key_hash(df, keys_df, on)
    word_index = F.pmod(
        key_hash,
        F.lit(
            min(max(row_count(keys_df), 1), KEY_FILTER_WORDS.of(keys_df.sparkSession))
        ),
    )
    one = F.lit(1).cast("long")
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (
            F.call_function("shiftleft", one, _bloom_bit_position(key_hash, i))
            for i in range(6)
        ),
    )
    words = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return F.broadcast(words), (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )


def _bloom_bit_position(key_hash: Column, hash_index: int) -> Column:
    return F.shiftright(key_hash, 58 - 6 * hash_index).bitwiseAND(63).cast("int")


def _parts(num_rows: Column, rows_per_part: int) -> Column:
    return F.greatest(F.ceil(num_rows / rows_per_part), F.lit(1))


def _explode_salts(num_salts_col: str) -> Column:
    return F.expr(f"explode(sequence(0L, {num_salts_col} - 1))")


def _select_hot_keys(split_counts: DataFrame, num_tasks: Column) -> DataFrame:
    return materialize(
        split_counts.filter(num_tasks > 1)
        .orderBy(num_tasks.desc(), "_key")
        .limit(MAX_SPLIT_KEYS)
    )


def _with_split_counts(
    df: DataFrame, hot_keys: DataFrame, key_hash: Column
) -> DataFrame:
    joined = (
        df.withColumn("_key", key_hash)
        .join(F.broadcast(hot_keys), "_key", "left")
        .drop("_key")
    )
    return joined.fillna(1, [column for column in hot_keys.columns if column != "_key"])
