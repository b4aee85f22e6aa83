"""Split each host's pages into size-bounded partitions, counting every distinct article in exactly one partition.

Pages are duplicates if their main content, as identified from the markup, has the same digest; their ads may differ.
Each page is assigned to a partition by this digest, and the first duplicate is the canonical page. If the duplicates
would skew that partition, the non-canonical ones go to overflow partitions, numbered after the primary ones.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.limits import Limit
from feedsift.llm.columns import text_or_empty
from feedsift.llm.html_blocks import Block, Region, text_blocks
from feedsift.llm.story import UNIQUE, select_content_blocks
from feedsift.llm.words import make_text_udf
from feedsift.operators.joins import lookup_join
from feedsift.storage.scratch import materialize, materialize_all

# Size limit for the serialized text blocks in one suffix array. Each page adds _PAGE_BYTES of overhead.
HOST_PART_BYTES = Limit("spark.feedsift.hostPartBytes", 4 << 20)
_PAGE_BYTES = 8 << 10
# Maximum fraction of a partition that duplicates of a single page may occupy.
_COPIES_SHARE = 1 / 16
_SLICE_BYTES = 4 << 20
_PARTITIONS_PER_TASK = 1024
_HOST_PATTERN = r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)"
_SECTION_PATTERN = r"^[^/?#]*(?://[^/?#]*)?+/([^/?#]*)/[^?#]"
_DIGEST_BYTES = 8

PARTITION_KEYS = ("host", "part")


class Page(NamedTuple):
    """A parsed page. ``section`` hashes the URL's first directory; ``counts`` is true only for the canonical page."""

    blocks: list[Block]
    regions: list[Region]
    section: int
    counts: bool


def partition_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the pages with serialized ``blocks``, ``host`` and ``part``, and the hosts that span multiple partitions.

    A split host has ``n_pages`` distinct articles in ``counted`` primary partitions, plus ``spare`` overflow
    partitions. These columns are also added to its pages, and are null for hosts that fit entirely in partition 0.
    Pages are parsed twice, for sizing and for assignment, so their text is written to disk for only one shuffle.
    """
    max_bytes = HOST_PART_BYTES.of(pages.sparkSession)
    parsed_df = pages.select(
        *("page_id", "url"),
        F.regexp_extract(F.lower(text_or_empty("url")), _HOST_PATTERN, 1).alias("host"),
        make_text_udf(_serialize_blocks, "binary", _SLICE_BYTES)(
            text_or_empty("html")
        ).alias("blocks"),
        F.xxhash64(F.regexp_extract(text_or_empty("url"), _SECTION_PATTERN, 1)).alias(
            "section"
        ),
    ).selectExpr(
        "*",
        f"xxhash64(substring(blocks, 1, {_DIGEST_BYTES})) AS content",
        "xxhash64(page_id, url, blocks) AS copy",
    )
    content_stats_df = materialize(
        parsed_df.groupBy("host", "content").agg(
            F.min("copy").alias("first"),
            F.max(F.length("blocks") + _PAGE_BYTES).alias("size"),
            F.sum(F.length("blocks") + _PAGE_BYTES).alias("total"),
        )
    ).selectExpr(
        "*", f"if(total - size > {max_bytes * _COPIES_SHARE}, total - size, 0) AS moved"
    )
    host_stats_df = content_stats_df.groupBy("host").agg(
        F.count("*").alias("n_pages"),
        F.expr(f"least(ceil(sum(total - moved) / {max_bytes}), count(*)) AS counted"),
        F.expr(
            f"least(ceil(sum(moved) / {max_bytes}), sum(ceil(moved / size))) AS spare"
        ),
    )
    split_hosts_df, skewed_content_df = materialize_all(
        host_stats_df.filter("counted + spare > 1"),
        content_stats_df.filter("moved > 0").select("host", "content", "first"),
    )
    joined_df = lookup_join(parsed_df, split_hosts_df, ["host"], spread_by=["copy"])
    joined_df = lookup_join(
        joined_df, skewed_content_df, ["host", "content"], spread_by=["copy"]
    )
    partition_expr = "coalesce(if(copy != first, counted + pmod(copy, spare), pmod(content, counted)), 0) AS part"
    return (
        joined_df.selectExpr(
            *parsed_df.columns, partition_expr, "n_pages", "counted", "spare"
        ),
        split_hosts_df,
    )


def replicate_to_partitions(host_df: DataFrame, n_partitions_expr: str) -> DataFrame:
    """Replicate each row to every ``part`` below ``n_partitions_expr``, in two stages so no task makes all copies."""
    ranges_df = host_df.selectExpr(
        "*",
        f"explode(sequence(0L, {n_partitions_expr} - 1, {_PARTITIONS_PER_TASK})) AS part",
    )
    partition_col = F.expr(
        f"explode(sequence(part, least(part + {_PARTITIONS_PER_TASK}, {n_partitions_expr}) - 1))"
    )
    return ranges_df.repartition(*PARTITION_KEYS).withColumn("part", partition_col)


def deduplicate_pages(partition: pa.Table) -> tuple[list[Page], list[int]]:
    """Return a partition's distinct pages and each input row's index into that list."""
    rows = list(
        zip(
            *(
                partition[name].to_pylist()
                for name in ("content", "copy", "blocks", "section")
            )
        )
    )
    canonical_by_content = {
        content: (blocks, section)
        for content, _, blocks, section in sorted(rows, reverse=True)
    }
    pages, page_indices = [], {}
    for content, _, serialized, section in rows:
        if page_indices.setdefault((serialized, section), len(pages)) == len(pages):
            blocks, regions = json.loads(zlib.decompress(serialized[_DIGEST_BYTES:]))
            is_canonical = canonical_by_content[content] == (serialized, section)
            pages.append(
                Page(
                    list(map(Block._make, blocks)),
                    list(map(Region._make, regions)),
                    section,
                    is_canonical,
                )
            )
    return pages, [page_indices[row[2:]] for row in rows]


def _serialize_blocks(pages: pa.Array) -> pa.Array:
    """Serialize each page as a content digest followed by its compressed blocks and regions.

    This keeps the markup out of the shuffle and compresses better than Spark would.
    """
    serialized = []
    for blocks, regions in map(text_blocks, pages.to_pylist()):
        main_content = "\n".join(
            block.text
            for block in select_content_blocks(blocks, regions, [UNIQUE] * len(blocks))
        )
        digest = hashlib.blake2b(
            main_content.encode(), digest_size=_DIGEST_BYTES
        ).digest()
        serialized.append(
            digest
            + zlib.compress(
                json.dumps([blocks, regions], ensure_ascii=False).encode(), 1
            )
        )
    return pa.array(serialized, pa.binary())
