"""Tests that skewed keys are distributed across tasks without changing results, and that query plans stay scalable."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedsift.limits import KEY_FILTER_WORDS
from feedsift.operators.archives import prune_to_batches
from feedsift.operators.components import connected_components
from feedsift.operators.joins import (
    TILE,
    bucket_join,
    lookup_join,
    prefilter_by_keys,
    tile_buckets,
    anti_join,
)
from feedsift.operators.ordering import with_part_number, with_row_number
from feedsift.operators.spreading import cluster_evenly
from feedsift.plans.state import RAW_ARCHIVE, merge_into_archive
from feedsift.queries import history, records, spend
from tests.building import table
from tests.comparing import assert_same_rows, collect_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half of the rows have key 0 and some have a null key."""
    return spark.range(2_000).selectExpr(
        "CASE WHEN id < 1000 THEN 0 WHEN id > 1020 THEN id END AS key", "id"
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_rows(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, tiny_limits, how):
    lookup_df = table(
        spark,
        "key int, name string",
        [(0, "hot"), (0, "again"), (1500, "cold"), (None, "none")],
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_lookup_join_splits_hot_key_across_partitions(
    spark, skewed, tiny_limits, uncoalesced
):
    assert (
        max_partition_rows(lookup_join(skewed, spark.range(2_000).toDF("key"), ["key"]))
        < 450
    )


def test_cluster_evenly_splits_hot_key_across_partitions(
    skewed, tiny_limits, uncoalesced
):
    clustered_df = cluster_evenly(skewed, ["key"], ["id"])
    assert max_partition_rows(clustered_df) < 500
    assert_same_rows(clustered_df, skewed)


def test_lookup_is_broadcast_only_when_measured_size_is_small(spark, skewed):
    narrow_df = spark.range(100).toDF("key")
    assert "SortMergeJoin" not in get_executed_plan(
        lookup_join(skewed, narrow_df, ["key"])
    )
    wide_df = narrow_df.selectExpr("key", "repeat(string(key), 500000) AS text")
    assert "Broadcast" not in get_executed_plan(lookup_join(skewed, wide_df, ["key"]))


def get_shuffle_write_rows(spark):
    """Return shuffle write record counts for the most recent stages, keyed by stage ID."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    stages = context.statusStore().stageList(
        None, False, False, no_quantiles, jvm.java.util.ArrayList()
    )
    recent_stages = (stages.apply(index) for index in range(min(stages.size(), 150)))
    return {stage.stageId(): stage.shuffleWriteRecords() for stage in recent_stages}


def test_undersized_key_filter_has_no_false_negatives(spark):
    session = spark.newSession()
    session.conf.set(KEY_FILTER_WORDS.key, 8)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    stored_df = session.range(5_000)
    keys_df = session.range(0, 5_000, 50).selectExpr("int(id) AS id")
    assert (
        set(collect_rows(keys_df))
        < set(collect_rows(prefilter_by_keys(stored_df, keys_df, ["id"])))
        < set(collect_rows(stored_df))
    )
    assert_same_rows(
        anti_join(stored_df, keys_df, ["id"]), stored_df.filter("id % 50 != 0")
    )


def test_bucket_join_tiles_skewed_buckets_and_emits_each_pair_once(spark, tiny_limits):
    left, right = (
        spark.range(120).selectExpr("greatest(id, 89) AS key", f"id AS {side}")
        for side in "ab"
    )
    assert_same_rows(bucket_join(left, right, ["key"]), left.join(right, "key"))
    for side in tile_buckets(left, right, ["key"], 10, 10):
        assert side.groupBy("key", *TILE).count().agg(F.max("count")).first()[0] <= 20


def test_bucket_join_shuffles_once_without_skew(spark):
    left, right = (
        spark.range(start, start + 3_000).selectExpr(
            "id % 1000 AS key", f"id AS id_{start}"
        )
        for start in (0, 1)
    )
    last_stage_id = max(get_shuffle_write_rows(spark), default=-1)
    actual = collect_rows(bucket_join(left, right, ["key"]))
    assert (
        6_000
        <= sum(
            num_rows
            for stage_id, num_rows in get_shuffle_write_rows(spark).items()
            if stage_id > last_stage_id
        )
        < 7_000
    )
    assert_same_rows(left.join(right, "key"), actual)


def test_row_and_part_numbers_match_window_row_number(skewed):
    df = skewed.selectExpr("coalesce(key % 3, -1) AS part", "xxhash64(id) AS rank")
    row_number = F.row_number().over(Window.partitionBy("part").orderBy("rank"))
    assert_same_rows(
        with_row_number(df, ["part"], ["rank"], "n"), df.withColumn("n", row_number)
    )
    assert_same_rows(
        with_part_number(df, ["part"], ["rank"], 400, "n"),
        df.withColumn("n", F.ceil(row_number / 400)),
    )


def test_connected_components_handles_long_chain_and_star_graphs(spark, any_limits):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(1000, 1000 + n) for n in range(100)]
        + [(-1, -1), (-2, -3), (-3, -2)]
    )
    labels_df = connected_components(table(spark, "a bigint, b bigint", edges))
    stats_df = (
        labels_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert sorted(collect_rows(stats_df)) == [
        (-3, -2, 2),
        (-1, -1, 1),
        (0, 150, 151),
        (1000, 1099, 100),
    ]


@pytest.mark.parametrize("query", [records.daily_keep_last])
def test_keep_last_uses_one_shuffle_with_map_side_group_limit(spark, data_dir, query):
    plan = get_executed_plan(query(spark, data_dir))
    assert plan.count("Exchange") == 1 and "row_number(), 1, Partial" in plan


def test_duplicate_key_detection_avoids_window_functions(spark, data_dir):
    assert "Window" not in get_executed_plan(records.daily_duplicates(spark, data_dir))


@pytest.mark.parametrize(
    "query", [records.content_hash, records.enrichment_stats, history.ledger_stats]
)
def test_deduplication_stays_in_the_jvm(spark, data_dir, query):
    assert "Python" not in get_executed_plan(query(spark, data_dir))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_executed_plan(spend.match_keys(spark, data_dir))
    assert "EqualTo(record_type,Line)" in plan and "item_description" not in plan


def test_prune_to_batches_skips_other_partitions_with_nonstandard_date(
    spark, store, tmp_path
):
    days = ("03052025", "20250310", "20250312")
    df = table(
        spark,
        f"{RAW_ARCHIVE.empty_schema}, price string",
        [(system_id, day, 0) for system_id in (1, 2) for day in days],
    )
    merge_into_archive(store, RAW_ARCHIVE, df)
    expected = [(1, "03052025", 0, None), (2, "20250312", 0, None)]
    for file in tmp_path.rglob("*.parquet"):
        if not any(
            f"system_id={system_id}/processing_date={day}" in str(file)
            for system_id, day, *_ in expected
        ):
            # Corrupt the file so the read fails unless its partition is pruned.
            file.write_bytes(b"made up for the test")
    assert_same_rows(
        prune_to_batches(
            store.read(RAW_ARCHIVE), table(spark, RAW_ARCHIVE.empty_schema, expected)
        ),
        expected,
    )
