"""Test that sharding produces a balanced, reproducible permutation of the rows."""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pyarrow.parquet as parquet
import pytest
import xxhash
from pyspark.sql import functions as F

from feedsift.limits import ROWS_PER_TASK
from feedsift.llm import queries
from feedsift.llm.sharding import (
    FEISTEL_ROUNDS,
    assign_shards,
    permute_index,
    write_shards,
)
from tests.building import table
from tests.comparing import assert_same_rows, records, collect_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    uses_python_udf,
    with_conflicting_columns,
)


def places(sharded, n_shards):
    return [
        slot * n_shards + shard
        for shard, slot in collect_rows(sharded["shard", "slot"])
    ]


@pytest.mark.parametrize("count", [1, 2, 5, 64, 65, 1_001])
def test_cycle_walking_produces_permutation(spark, count):
    permuted = spark.range(count).select(
        permute_index(spark, F.col("id"), count, seed=count)
    )
    assert sorted(index for (index,) in collect_rows(permuted)) == list(range(count))


def test_shards_are_balanced_and_shuffled(spark, data_dir):
    sharded = queries.shard_assignment(spark, data_dir)
    encoded_texts = {
        doc["doc_id"]: doc["text"].encode() for doc in records(data_dir, "documents")
    }
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data))
        for doc_id, data in encoded_texts.items()
    ]
    assert_same_rows(sharded["doc_id", "size", "text_crc32"], expected)
    positions = places(sharded.orderBy("doc_id"), 16)
    assert sorted(positions) == list(range(len(positions))) and not uses_python_udf(
        sharded
    )
    assert abs(np.corrcoef(positions, range(len(positions)))[0, 1]) < 0.1
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.1


def test_sizes_and_checksums_are_computed_after_sharding(spark, data_dir, monkeypatch):
    def assign_and_corrupt_shards(docs, shards):
        # Inject a fault: drop the first character of every text during sharding.
        return assign_shards(docs, shards).withColumn(
            "text", F.expr("substring(text, 2)")
        )

    monkeypatch.setattr(queries, "assign_shards", assign_and_corrupt_shards)
    corrupted_texts = {
        doc["doc_id"]: doc["text"][1:].encode()
        for doc in records(data_dir, "documents")
    }
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data))
        for doc_id, data in corrupted_texts.items()
    ]
    assert_same_rows(
        queries.shard_assignment(spark, data_dir)["doc_id", "size", "text_crc32"],
        expected,
    )


def test_assignment_depends_only_on_rows_and_seed(spark):
    docs = table(spark, DOCUMENT_SCHEMA, [(i // 3, str(i), None) for i in range(90)])
    first_run = collect_rows(assign_shards(docs, 4))
    assert_same_rows(
        assign_shards(docs.orderBy(F.desc("text")).repartition(5), 4), first_run
    )
    assert len(set(first_run) & set(collect_rows(assign_shards(docs, 4, seed=1)))) < 10


def test_handles_edge_case_inputs(spark):
    docs = with_conflicting_columns(
        table(
            spark,
            DOCUMENT_SCHEMA,
            [(None, text, None) for text in EDGE_CASE_TEXTS] + [(1, "twin", "web")] * 9,
        )
    )
    sharded = assign_shards(docs, 3)
    assert sorted(places(sharded, 3)) == list(range(17))
    assert_same_rows(sharded.drop("shard", "slot"), docs.drop("shard", "slot"))
    assert assign_shards(documents(spark, [])).count() == 0


def test_duplicate_rows_are_spread_across_partitions(spark, configure):
    docs = table(
        spark,
        DOCUMENT_SCHEMA,
        [(7, "twin", "web")] * 400 + [(i, str(i), None) for i in range(40)],
    )
    expected = collect_rows(assign_shards(docs, 4))
    configure(ROWS_PER_TASK.key, 10)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    sharded = assign_shards(docs, 4)
    assert_same_rows(sharded, expected)
    partition_sizes = np.bincount(
        [
            partition
            for (partition,) in collect_rows(sharded.select(F.spark_partition_id()))
        ]
    )
    assert partition_sizes.sum() == 440 and partition_sizes.max() < 150


def test_rows_differing_only_in_nested_values_are_not_duplicates(spark):
    rows = [(1, ["a, b"]), (1, ["a", "b"]), (1, ["null"]), (1, [None])]
    sharded = assign_shards(table(spark, "doc_id bigint, tags array<string>", rows), 2)
    assert sorted(map(str, sharded.toArrow()["tags"].to_pylist())) == sorted(
        str(tags) for _, tags in rows
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, list("abcdefghij")), 2), str(tmp_path / "shards")
    )
    for shard in (0, 1):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot
            for file in files
            for slot in parquet.read_table(file)["slot"].to_pylist()
        ] == list(range(5))


def reference_shuffle_position(index, count, seed):
    radix = math.isqrt(count - 1) + 1
    while True:
        for round_number in range(1, FEISTEL_ROUNDS + 1):
            (left, right), digest = divmod(index, radix), 42
            for value, n_bytes in ((seed, 4), (round_number, 4), (right, 8)):
                digest = xxhash.xxh64_intdigest(
                    value.to_bytes(n_bytes, "little"), digest
                )
            index = right * radix + (left + digest - (digest >> 63 << 64)) % radix
        if index < count:
            return index


def test_positions_match_reference_feistel_network_and_texts_are_shuffled_once(
    spark, data_dir
):
    ids = sorted(doc["doc_id"] for doc in records(data_dir, "documents"))
    sharded = assign_shards(
        spark.read.parquet(f"{data_dir}/documents.parquet"), shards=7, seed=3
    )
    positions = {
        row["doc_id"]: row["slot"] * 7 + row["shard"] for row in sharded.collect()
    }
    assert positions == {
        doc_id: reference_shuffle_position(i, len(ids), 3)
        for i, doc_id in enumerate(ids)
    }
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(.*key#",
                get_executed_plan(sharded).split("== Initial Plan ==")[0],
            )
        )
        == 2
    )
