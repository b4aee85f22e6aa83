"""Spark sessions for the tests."""

from __future__ import annotations

from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from feedsift import limits

# Low thresholds so that small inputs exercise the code paths for large and skewed data.
TINY_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    limits.ROWS_PER_TASK.key: 5,
    limits.BUCKET_TILE_ROWS.key: 3,
    limits.QUERY_BLOCK_ROWS.key: 40,
    limits.CANDIDATE_BLOCK_ROWS.key: 50,
    limits.EDGES_PER_TASK.key: 8,
}

# Skip the optimizing JIT compiler: short jobs on small tables finish before it pays off.
QUICK_START = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@cache
def start_session(scratch_dir: Path) -> SparkSession:
    """Get or create this process's SparkSession, with checkpoints and the warehouse under ``scratch_dir``."""
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", QUICK_START)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.checkpoint.dir", str(scratch_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session
