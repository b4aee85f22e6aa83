"""Size limits for tasks and broadcasts.

Limits never affect results: work that exceeds one is split further. Each can be overridden per session,
for example ``spark.conf.set("spark.feedsift.rowsPerTask", 2_000_000)``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Limit:
    """A Spark session config key and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows for one join key, batch or exported workbook before it is split across tasks.
ROWS_PER_TASK = Limit("spark.feedsift.rowsPerTask", 100_000)
# Maximum rows per task from each side of a bucket when generating pairs.
BUCKET_TILE_ROWS = Limit("spark.feedsift.bucketTileRows", 2_000)
# Maximum query and candidate vectors per task in a block matrix multiplication.
QUERY_BLOCK_ROWS = Limit("spark.feedsift.queryBlockRows", 20_000)
CANDIDATE_BLOCK_ROWS = Limit("spark.feedsift.candidateBlockRows", 200_000)
# Maximum edges that a task processes in memory after graph reduction.
EDGES_PER_TASK = Limit("spark.feedsift.edgesPerTask", 250_000)
# Size of the CSV byte range that a task parses at once, adjusted to record boundaries.
CSV_RANGE_BYTES = Limit("spark.feedsift.csvRangeBytes", 8 << 20)
# Size, in 64-bit words, of the broadcast Bloom filter used to prefilter a stored table by a batch's keys.
KEY_FILTER_WORDS = Limit("spark.feedsift.keyFilterWords", 4_000_000)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, defaulting to 32 MB.

    The threshold applies to a table's measured, uncompressed size.
    """
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "32m")
    number, unit = re.fullmatch(r"\s*(-?\d+)([kmgtp]?)b?\s*", setting.lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def input_bytes(rows: DataFrame) -> int:
    """Estimate the stored size of the source tables of ``rows`` from plan statistics, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).computeStats().sizeInBytes()))
        for index in range(leaves.size())
    )


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Estimate the partition count for a compute-heavy step whose small input Spark would otherwise coalesce.

    Uses one partition per megabyte of input, capped at the session's shuffle partitions, with at least one per core.
    """
    spark = dfs[0].sparkSession
    partitions_by_size = min(
        sum(map(input_bytes, dfs)) >> 20,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(partitions_by_size, spark.sparkContext.defaultParallelism)
