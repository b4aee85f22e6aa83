"""Input loaders shared by the queries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from feedsift.config import SourceSystem, load_systems_from_table
from feedsift.functions.digests import with_fingerprint
from feedsift.matching.neighbours import build_vector_index
from feedsift.matching.strings import candidate_strings, query_strings
from feedsift.plans.sifting import Setup
from feedsift.plans.state import import_state
from feedsift.sinks.bundles import BundleTarget
from feedsift.sources.tables import read_table, table_path
from feedsift.storage.scratch import materialize_all, scratch_path
from feedsift.storage.sizes import row_count
from feedsift.storage.store import Store


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contract_feed")


def fingerprinted_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_fingerprint(feed(spark, data_dir))


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hash_ledger")


def spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spend_lines")


def systems(spark: SparkSession, data_dir: str) -> list[SourceSystem]:
    return load_systems_from_table(read_table(spark, data_dir, "source_systems"))


def setup(spark: SparkSession, data_dir: str) -> Setup:
    """Build a setup for all configured systems with the vendor master and spend lookups."""
    return Setup(
        systems(spark, data_dir),
        read_table(spark, data_dir, "vendor_master"),
        spend(spark, data_dir),
    )


def setup_without_spend(spark: SparkSession, data_dir: str) -> Setup:
    """Build a setup for all configured systems with spend matching disabled."""
    systems_without_spend = [
        replace(system, spending_enabled=False) for system in systems(spark, data_dir)
    ]
    return Setup(systems_without_spend, read_table(spark, data_dir, "vendor_master"))


def with_stored_text_convention(setup: Setup) -> Setup:
    """Return a copy of the setup for ledgers that were built from the raw stored text of numeric cells."""
    return replace(
        setup, systems=[replace(system, cell_text="stored") for system in setup.systems]
    )


def bundle_target(spark: SparkSession) -> BundleTarget:
    return BundleTarget(scratch_path(spark, "bundles"))


def part_numbers(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return the contracts' vendor part numbers as queries and the invoiced part numbers as candidates."""
    return materialize_all(
        query_strings(feed(spark, data_dir), "vendor_part_no"),
        candidate_strings(spend(spark, data_dir)),
    )


def indexed_part_numbers(
    spark: SparkSession, data_dir: str, dim: int
) -> list[DataFrame]:
    """Like ``part_numbers``, but return the candidates as a vector index."""
    index_df = build_vector_index(candidate_strings(spend(spark, data_dir)), dim)
    return materialize_all(
        query_strings(feed(spark, data_dir), "vendor_part_no"), index_df
    )


def rerank_count(index_df: DataFrame) -> int:
    """Return the number of neighbours to re-rank, which the built-in vector reports define by index size."""
    index_size = row_count(index_df)
    return 40 if index_size <= 1_000 else 30 if index_size <= 10_000 else 75


def empty_store(spark: SparkSession) -> Store:
    return Store(spark, scratch_path(spark, "store"))


def store_with_state(spark: SparkSession, data_dir: str, *archive_names: str) -> Store:
    """Create a store seeded with the ledger and, optionally, 'raw_archive' and 'deduped_archive' (in that order)."""
    store = empty_store(spark)
    import_state(
        store,
        ledger(spark, data_dir),
        *(table_path(data_dir, name) for name in archive_names),
    )
    return store
