"""Readers for a directory of Parquet tables, each stored as a file or directory named ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedsift.storage.filesystem import literal_path


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(table_path(data_dir, name)))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    """Read the table's files as a stream with the given schema."""
    # The file stream source requires a directory unless the path is a glob, so use braces to make it a glob.
    return spark.readStream.schema(schema).parquet(
        f"{literal_path(str(data_dir))}/{{{name}.parquet}}"
    )
