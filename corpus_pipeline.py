"""Build shuffled training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables. Its output is
written to the shared checkpoint directory and read back, so executor loss never recomputes an earlier stage. Stages
preserve all input columns, regardless of name, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedsift.llm.decontamination import drop_contaminated
from feedsift.llm.mixing import build_cyclic_weights, plan_mix
from feedsift.llm.near_duplicates import drop_near_duplicates
from feedsift.llm.quality import drop_low_quality
from feedsift.llm.sharding import assign_shards, sort_by_shard
from feedsift.sources.tables import read_table
from feedsift.storage.scratch import run_in_scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including null and empty texts. Duplicate rows get the same outcome."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the smallest id, per near-duplicate cluster.

    Clusters are connected components of texts with a shingle similarity of at least 0.8. Rows with no words or
    no id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows where benchmark 13-grams cover at least 5% of the words. Rows with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3, ordering the null source last.

    Each row appears at most three times. Rows with no words are dropped.
    """
    return plan_mix(docs, build_cyclic_weights(docs)).documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle rows into 16 shards, adding or overwriting ``shard`` and ``slot`` for each copy of a row."""
    return sort_by_shard(assign_shards(docs, shards=16))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_in_scratch_scope(spark, partial(stage, spark, docs, sf_dir))
    return docs
