"""Near-duplicate detection: MinHash LSH finds candidates, odd sketches filter them, and exact Jaccard confirms them.

Candidate pairs are never materialized as rows. Documents are partitioned into cells of bounded size, and each cell
emits only the edges that merge two components, so a group of n near duplicates produces about n rows.

1. Deduplicate identical shingle sets.
2. Assign each set that shares an LSH bucket to a cell keyed by the smallest id in its buckets. Hot keys are salted
   across several cells, with each set sent to two of them to keep the cells connected. This finds nearly all edges.
3. A bucket is resolved if all its sets are in one component or were in one cell. In every other bucket, compare the
   sets outside the largest component with all other sets, in tiles. No candidate pair is missed, and only mutually
   similar sets that are not connected take quadratic work.

Skewed groups are only aggregated or joined many-to-one, using salting or adaptive query execution to split them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.arrays import to_matrix
from feedsift.limits import Limit, estimate_num_partitions
from feedsift.llm.columns import deduplicate_by_key, text_or_empty, row_as_struct
from feedsift.llm.odd_sketches import SIGNATURE_SCHEMA, SimilarityOptions
from feedsift.llm.words import concat_ranges, make_text_udf
from feedsift.operators.components import connected_components
from feedsift.operators.joins import lookup_join, prefilter_by_keys, anti_join
from feedsift.storage.scratch import materialize

# Shingles per block; a cell holds two blocks. Each set counts as its shingle count plus an overhead of _SET_WEIGHT.
BLOCK_SHINGLES = Limit("spark.feedsift.blockShingles", 400_000)
_SET_WEIGHT = 1000
_SLICE_BYTES = 512 << 10

DEFAULT_SIMILARITY_OPTIONS = SimilarityOptions()


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityOptions = DEFAULT_SIMILARITY_OPTIONS
) -> DataFrame:
    """Group ``docs`` (an integer ``doc_id``, ``text``) into connected components of near duplicates.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are shingled in full regardless of length.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept``
    (whether ``doc_id`` equals ``component_id``) for each row.

    Null texts and texts without words never match. Rows with a null id never match and are kept. Duplicate rows get
    the same result; different texts with the same id may merge their groups. Other columns are ignored, and empty
    input produces an empty result.
    """
    signature_udf = make_text_udf(similarity.signatures, SIGNATURE_SCHEMA, _SLICE_BYTES)
    signatures = materialize(
        docs.select(
            F.col("doc_id").cast("long"),
            F.inline(F.array(signature_udf(text_or_empty()))),
        )
    )
    signatures = signatures.withColumn(
        "fingerprint", F.when(F.isnotnull("doc_id"), F.col("fingerprint"))
    )
    unique_sets = materialize(
        signatures.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("id"),
            *(F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")),
        )
    )
    labels = _find_components(docs, unique_sets, similarity)
    labels = _with_group_totals(labels, "component", F.min("id").alias("smallest"))
    fingerprint_labels = unique_sets.join(labels, "id", "left").select(
        "fingerprint", "id", "smallest"
    )
    return (
        signatures.join(fingerprint_labels, "fingerprint", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(smallest, id, doc_id) AS component_id"
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityOptions = DEFAULT_SIMILARITY_OPTIONS
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups`` and all rows with a null id, with columns unchanged.

    Rows are checked against a filter of the ids that have rows to drop, so those it rules out are not shuffled.
    """
    key = F.col("doc_id").cast("long")
    by_id = (
        find_near_duplicate_groups(docs, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy(key.alias("key"))
    )
    id_stats = by_id.agg(F.count("*").alias("copies"), F.bool_or("kept").alias("kept"))
    affected_ids = materialize(id_stats.filter("copies > 1 OR NOT kept"))
    rows = docs.filter("doc_id IS NOT NULL").select(
        key.alias("key"), row_as_struct(docs).alias("row")
    )
    unaffected_rows = (
        anti_join(rows, affected_ids, ["key"])
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )
    repeated_ids = affected_ids.filter("kept").select("key")
    if repeated_ids.isEmpty():
        return unaffected_rows
    deduplicated = deduplicate_by_key(
        prefilter_by_keys(rows, repeated_ids, ["key"]).select("row.*"), key
    )
    return unaffected_rows.union(
        deduplicated.join(repeated_ids, "key", "left_semi").select("row.*")
    )


def _find_components(
    docs: DataFrame, unique_sets: DataFrame, similarity: SimilarityOptions
) -> DataFrame:
    """Return the ``id`` and ``component`` of every set with at least one edge."""
    block_size = BLOCK_SHINGLES.of(docs.sparkSession)
    members = materialize(_find_shared_buckets(unique_sets))
    candidates = materialize(_build_candidates(docs, unique_sets, members, block_size))
    cell_members = candidates.selectExpr(
        "*", "explode(cells) AS cell", "id AS component", "true AS seeks"
    )
    edges = materialize(_find_edges(cell_members, similarity))
    labels = materialize(connected_components(edges)).toDF("id", "component")

    assignments = candidates.selectExpr(
        "id", "weight", "home", "cells[0] AS cell"
    ).join(labels, "id", "left")
    labelled = members.select("bucket", "id").join(
        assignments.withColumn("component", F.coalesce("component", "id")), "id"
    )
    unresolved = materialize(_find_unresolved_sets(labelled))
    if unresolved.isEmpty():
        return labels
    tile_members = _assign_tiles(unresolved, block_size).join(
        candidates.select("id", "bands", "sketch", "text"), "id"
    )
    edges = edges.union(materialize(_find_edges(tile_members, similarity)))
    return materialize(connected_components(edges)).toDF("id", "component")


def _find_shared_buckets(unique_sets: DataFrame) -> DataFrame:
    """Return ``bucket``, ``id`` and ``pivot`` (the bucket's smallest id) for LSH buckets with more than one set."""
    banded = unique_sets.select("id", F.explode("bands").alias("bucket"))
    id_ranges = banded.groupBy("bucket").agg(
        F.min("id").alias("pivot"), F.max("id").alias("last")
    )
    shared_buckets = materialize(id_ranges.filter("pivot < last").drop("last"))
    return prefilter_by_keys(banded, shared_buckets, ["bucket"]).join(
        shared_buckets, "bucket"
    )


def _build_candidates(
    docs: DataFrame, unique_sets: DataFrame, members: DataFrame, block_size: int
) -> DataFrame:
    """Return sets that share a bucket, with ``text``, ``weight``, ``home`` (minimum pivot) and one or two ``cells``."""
    min_pivots = materialize(members.groupBy("id").agg(F.min("pivot").alias("home")))
    weighted = unique_sets.selectExpr(
        "id", "bands", "sketch", f"n_shingles + {_SET_WEIGHT} AS weight"
    )
    candidates = materialize(
        prefilter_by_keys(weighted, min_pivots, ["id"]).join(min_pivots, "id")
    )
    with_cell_counts = _with_group_totals(
        candidates, "home", F.ceil(F.sum("weight") / block_size).alias("parts")
    )
    cells = F.array(
        *(
            F.xxhash64("home", F.pmod(F.xxhash64("id", F.lit(seed)), "parts"))
            for seed in (1, 2)
        )
    )
    candidate_docs = prefilter_by_keys(
        docs.selectExpr("bigint(doc_id) AS id", "string(text) AS text"),
        min_pivots,
        ["id"],
    )
    texts = deduplicate_by_key(candidate_docs, F.col("id")).selectExpr(
        "key AS id", "row.text"
    )
    return with_cell_counts.withColumn("cells", F.array_distinct(cells)).join(
        texts, "id"
    )


def _find_unresolved_sets(members: DataFrame) -> DataFrame:
    """Return the sets in unresolved buckets, once per ``family``. ``stray`` flags those outside the largest component.

    A family is a group of buckets that contain the same sets, or that have the same majority component and minimum
    ``home``, as all the buckets of a large group of near duplicates do.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        *map(
            F.expr,
            (
                "sum(weight) AS weight",
                "min(home) AS home",
                "min(cell) AS low",
                "max(cell) AS high",
            ),
        ),
        F.expr("bit_xor(xxhash64(id)) AS roster"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.expr("count(*) > 1 AND min(low) < max(high) AS unsettled"),
        F.expr("max(struct(weight, component)).component AS main"),
        F.expr("if(2 * max(weight) > sum(weight), min(home), bit_xor(roster)) AS kin"),
    )
    bucket_groups = buckets.filter("unsettled").selectExpr(
        "bucket", "main", "struct(main, kin) AS family"
    )
    unresolved = members.join(bucket_groups, "bucket")
    return unresolved.selectExpr(
        "family", "id", "weight", "component", "component != main AS stray"
    ).distinct()


def _assign_tiles(unresolved: DataFrame, block_size: int) -> DataFrame:
    """Split each ``family`` into blocks and assign a ``cell`` to each pair of blocks to compare.

    Blocks of sets outside the largest component come first, and each of them is paired with every later block.
    """
    with_block_counts = _with_group_totals(
        unresolved,
        "family",
        F.expr(f"ceil(sum(if(stray, weight, 0)) / {block_size}) AS strays"),
        F.expr(f"ceil(sum(if(stray, 0, weight)) / {block_size}) AS mains"),
    )
    block_pairs = with_block_counts.selectExpr(
        *("family", "id", "component"),
        "if(stray, pmod(xxhash64(id), strays), strays + pmod(xxhash64(id), mains)) AS own",
        "explode(sequence(0, strays - 1 + if(stray, mains, 0))) AS other",
    )
    cell_expr = "xxhash64(family, least(own, other), greatest(own, other)) AS cell"
    return block_pairs.filter("own != other").selectExpr(
        "id", "component", cell_expr, "own < other AS seeks"
    )


def _with_group_totals(df: DataFrame, group_col: str, *aggregates: Column) -> DataFrame:
    """Join per-group aggregates onto a materialized DataFrame, without loading a whole group into one task."""
    return lookup_join(
        df,
        materialize(df.groupBy(group_col).agg(*aggregates)),
        [group_col],
        "inner",
        ["id"],
    )


def _find_edges(members: DataFrame, similarity: SimilarityOptions) -> DataFrame:
    rows = members.select("cell", "id", "component", "seeks", "bands", "sketch", "text")
    cells = rows.repartition(estimate_num_partitions(rows), "cell").groupBy("cell")
    return cells.applyInArrow(
        lambda cell: _find_spanning_edges(cell, similarity), "a long, b long"
    )


def _find_spanning_edges(cell: pa.Table, similarity: SimilarityOptions) -> pa.Table:
    """Return spanning edges by comparing each set flagged ``seeks`` with all later sets not yet in its component."""
    cell = cell.sort_by([("seeks", "descending"), ("id", "ascending")])
    bands = to_matrix(cell["bands"])
    sketches = to_matrix(cell["sketch"])
    labels = cell["component"].to_numpy().copy()
    shingle_index = None
    edges = []
    for query_idx in np.flatnonzero(cell["seeks"].to_numpy()):
        candidates = (
            query_idx + 1 + np.flatnonzero(labels[query_idx + 1 :] != labels[query_idx])
        )
        candidates = candidates[(bands[candidates] == bands[query_idx]).any(axis=1)]
        candidates = candidates[
            similarity.estimate(sketches[query_idx], sketches[candidates])
            >= similarity.least_estimate()
        ]
        if len(candidates):
            shingle_index = shingle_index or _ShingleSetIndex(
                similarity.shingle_sets(cell["text"])
            )
            matched_labels = np.unique(
                labels[
                    candidates[
                        shingle_index.reach(query_idx, candidates, similarity.percent)
                    ]
                ]
            )
            edges += [(labels[query_idx], label) for label in matched_labels]
            labels[np.isin(labels, matched_labels)] = labels[query_idx]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T.copy()), names=["a", "b"]
    )


class _ShingleSetIndex:
    """The shingle sets of a cell, dictionary-encoded so that a membership test is a single array lookup."""

    def __init__(self, shingle_sets: list[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in shingle_sets])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.codes = (
            pa.array(np.concatenate(shingle_sets))
            .dictionary_encode()
            .indices.to_numpy()
        )

    def reach(
        self, query_idx: int, candidates: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Return a mask of the candidates whose Jaccard similarity to the query set is at least ``min_percent``."""
        in_query = np.zeros(len(self.codes), bool)
        sizes = self.sizes[candidates]
        in_query[
            self.codes[
                self.starts[query_idx] : self.starts[query_idx] + self.sizes[query_idx]
            ]
        ] = True
        cumulative_matches = np.append(
            0,
            np.cumsum(
                in_query[self.codes[concat_ranges(self.starts[candidates], sizes)]]
            ),
        )
        intersection = np.diff(cumulative_matches[np.cumsum(sizes)], prepend=0)
        return (intersection > 0) & (
            100 * intersection
            >= min_percent * (self.sizes[query_idx] + sizes - intersection)
        )
