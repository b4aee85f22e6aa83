"""A q-gram prefix filter for strings whose segments are hot keys in the similarity join.

A segment inside a common stem puts every string with that stem into the same bucket. However, any split of a query into
the same number of segments leaves one of them intact, along with every q-gram in it. Such a query can therefore be keyed
by that many non-overlapping q-grams, choosing the rarest among the candidates (Deng, Li and Feng, "A Pivotal Prefix
Based Filtering Algorithm for String Similarity Search", 2014). This avoids stems at any position without losing matches.

A query is only rekeyed if that reduces its candidate count, which it does not in a family whose members all match.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from feedsift.functions.arrays import make_arrow_udf
from feedsift.limits import BUCKET_TILE_ROWS
from feedsift.matching.strings import CLEAN_CANDIDATE, CLEAN_QUERY
from feedsift.operators.joins import lookup_join
from feedsift.operators.spreading import repartition_fixed
from feedsift.storage.scratch import materialize, materialize_all
from feedsift.storage.sizes import row_count

GRAM_SIZES = (1, 2, 3, 4, 6)

# A bucket is hot if its candidate count exceeds both of these fractions: of a tile's rows per side, and of its class.
_SHARE_OF_TILE, _SHARE_OF_CLASS = 1 / 16, 1 / 1000
_COST_BATCH_SIZE = 1 << 22

_QUERY_CLASS_KEY = (CLEAN_QUERY, "length_class")
_SEGMENTATION_KEY = ("family", "text", "pieces")
_GRAMS_EXPR = f"""inline(flatten(transform(sequence(0, length(text) - 1), start -> transform(
    filter(array{GRAM_SIZES}, size -> start + size <= length(text)),
    size -> struct(start AS start, size AS size, xxhash64(family, substr(text, start + 1, size)) AS gram)))))"""
# Each key adds its bucket and subtracts its branch's sub-bucket, since strings in the same branch are never paired.
BUCKETS_EXPR = "stack(2, key, 1, if(branch IS NULL, NULL, xxhash64(key, branch)), -1) AS (bucket, sign)"


def with_rare_grams(
    queries: DataFrame,
    candidates: DataFrame,
    payload_columns: tuple[Sequence[str], Sequence[str]],
    may_crowd: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return both sides' join keys, with q-gram keys replacing hot segment keys. Only ``may_share`` keys are checked.

    Args:
        payload_columns: the query and candidate columns to keep alongside ``key``.
        may_crowd: the value of the ``may_crowd`` column for the new keys.
    """
    hot_threshold = int(BUCKET_TILE_ROWS.of(queries.sparkSession) * _SHARE_OF_TILE)
    eligible_queries = queries.filter("may_share")
    eligible_candidates = candidates.filter("may_share")
    if not row_count(
        hot_buckets := _find_hot_buckets(eligible_candidates, hot_threshold)
    ):
        return queries, candidates
    hot_bucket_rows = lookup_join(
        eligible_candidates,
        hot_buckets.selectExpr("bucket AS key"),
        ["key"],
        "left_semi",
        [CLEAN_CANDIDATE],
    )
    hot_queries, hot_candidates = materialize_all(
        _find_hot_bucket_queries(
            eligible_queries, hot_buckets, payload_columns[0]
        ).filter(F.col("crowd") > hot_threshold),
        hot_bucket_rows.select(
            *payload_columns[1], "family", "text", "candidate_length"
        ).distinct(),
    )
    if not row_count(hot_queries):
        return queries, candidates

    candidate_grams = (
        repartition_fixed(hot_candidates, "text")
        .selectExpr("*", _GRAMS_EXPR)
        .selectExpr("*", _gram_key("start"))
    )
    gram_keys = materialize(_build_rare_gram_keys(hot_queries, candidate_grams))
    key_counts = lookup_join(
        gram_keys,
        materialize(candidate_grams.groupBy("key").count()),
        ["key"],
        spread_by=_QUERY_CLASS_KEY,
    )
    costs = key_counts.groupBy(*_QUERY_CLASS_KEY).agg(
        F.zeroifnull(F.sum("count")).alias("cost")
    )
    rekeyed_queries = materialize(
        hot_queries.join(costs, list(_QUERY_CLASS_KEY)).filter("cost < crowd")
    )
    replaced_keys = rekeyed_queries.selectExpr(
        CLEAN_QUERY, "explode(crowded_keys) AS key"
    )
    retained_keys = queries.filter("NOT may_share").unionByName(
        eligible_queries.join(replaced_keys, [CLEAN_QUERY, "key"], "left_anti")
    )

    def union_keys(
        old_keys: DataFrame, new_keys: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        return old_keys.select("key", "may_crowd", *columns).union(
            new_keys.select("key", F.lit(may_crowd), *columns)
        )

    return union_keys(
        retained_keys,
        gram_keys.join(rekeyed_queries, list(_QUERY_CLASS_KEY)),
        payload_columns[0],
    ), union_keys(candidates, candidate_grams, payload_columns[1])


def _find_hot_buckets(candidates: DataFrame, hot_threshold: int) -> DataFrame:
    """Return each hot ``bucket`` with its candidate count in ``members``."""
    buckets = candidates.selectExpr("candidates", BUCKETS_EXPR).dropna(subset="bucket")
    sizes = buckets.groupBy("bucket", "candidates").agg(F.count("*").alias("members"))
    return materialize(
        sizes.filter(
            f"members > greatest({hot_threshold}, candidates * {_SHARE_OF_CLASS})"
        ).drop("candidates")
    )


def _find_hot_bucket_queries(
    queries: DataFrame, hot_buckets: DataFrame, payload_columns: Sequence[str]
) -> DataFrame:
    """Return the hot keys (``crowded_keys``) and their total candidate count (``crowd``) per query and length class."""
    hot_keys = lookup_join(
        queries.selectExpr("*", BUCKETS_EXPR).dropna(subset="bucket"),
        hot_buckets,
        ["bucket"],
        "inner",
        _QUERY_CLASS_KEY,
    )
    group_columns = (
        "length_class",
        "family",
        "text",
        "candidate_length",
        "query_loss",
        "candidate_loss",
    )
    return (
        hot_keys.groupBy(*payload_columns, *group_columns)
        .agg(
            F.collect_set("key").alias("crowded_keys"),
            F.expr("sum(sign * members) AS crowd"),
        )
        .selectExpr("*", "query_loss + candidate_loss + 1 AS pieces")
    )


def _build_rare_gram_keys(
    hot_queries: DataFrame, candidate_grams: DataFrame
) -> DataFrame:
    """Build a join key for each position at which a query's rarest q-grams can occur in a candidate.

    As with segments, there is always an intact q-gram whose index equals the number of edits before it.
    """
    segmentations = hot_queries.select(*_SEGMENTATION_KEY).distinct()
    query_grams = repartition_fixed(
        segmentations.select("family", "text").distinct(), "text"
    ).selectExpr("*", _GRAMS_EXPR)
    gram_frequencies = lookup_join(
        query_grams,
        materialize(candidate_grams.groupBy("gram").count()),
        ["gram"],
        spread_by=["text"],
    )
    counts = gram_frequencies.groupBy("family", "text").agg(
        F.expr("collect_list(struct(start, size, count)) AS counts")
    )
    select_grams_udf = make_arrow_udf(
        _select_rarest_grams, DataType.fromDDL("array<struct<start: int, size: int>>")
    )
    with_counts = repartition_fixed(
        segmentations.join(counts, ["family", "text"]), "text"
    )
    rarest_grams = with_counts.select(
        *_SEGMENTATION_KEY,
        select_grams_udf(F.length("text"), "pieces", "counts").alias("grams"),
    )
    return (
        hot_queries.join(rarest_grams, list(_SEGMENTATION_KEY))
        .selectExpr("*", "explode(sequence(0, query_loss)) AS dropped")
        .selectExpr("*", "explode(sequence(0, candidate_loss)) AS added")
        .selectExpr("*", "grams[dropped + added] AS piece")
        .selectExpr(
            "*", "xxhash64(family, substr(text, piece.start + 1, piece.size)) AS gram"
        )
        .selectExpr(*_QUERY_CLASS_KEY, _gram_key("piece.start + added - dropped"))
    )


def _gram_key(position_expr: str) -> str:
    return f"xxhash64(gram, int(candidate_length), int({position_expr})) AS key"


def _select_rarest_grams(
    lengths: pa.Array, pieces: pa.Array, counts: pa.Array
) -> pa.Array:
    """Return the start and size of each text's ``pieces`` rarest non-overlapping q-grams, based on ``counts``."""
    shapes = np.stack([lengths.to_numpy(), pieces.to_numpy()], axis=1)
    offsets = np.append(0, np.cumsum(shapes[:, 1]))
    selected = np.zeros((2, offsets[-1]), np.int32)
    for length, gram_count in np.unique(shapes, axis=0).tolist():
        group_idx = np.flatnonzero((shapes == (length, gram_count)).all(axis=1))
        batch_size = max(
            _COST_BATCH_SIZE // (length * (gram_count + len(GRAM_SIZES))), 1
        )
        for text_idx in np.split(
            group_idx, range(batch_size, len(group_idx), batch_size)
        ):
            batch_counts, costs = counts.take(text_idx), np.full(
                (len(GRAM_SIZES), len(text_idx), length + 1), np.inf
            )
            start, size, count = (
                field.fill_null(0).to_numpy()
                for field in batch_counts.flatten().flatten()
            )
            # Break frequency ties in favour of the longer q-gram, which is likely to be more selective.
            costs[
                np.searchsorted(GRAM_SIZES, size),
                pc.list_parent_indices(batch_counts),
                start + size,
            ] = (
                count + 0.5**size
            )
            selected[:, offsets[text_idx, None] + np.arange(gram_count)] = (
                _select_cheapest_disjoint_grams(costs, gram_count)
            )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(selected), ["start", "size"])
    )


def _select_cheapest_disjoint_grams(costs: np.ndarray, gram_count: int) -> np.ndarray:
    """Return the starts and sizes of each text's minimum-cost disjoint q-grams, given ``costs[size, text, end]``."""
    sizes = np.array(GRAM_SIZES)
    text_idx = np.arange(costs.shape[1])
    ends = np.arange(costs.shape[2])
    prefix_costs, choices = np.zeros(costs.shape[1:]), []
    for _ in range(gram_count):
        totals = costs + np.stack(
            [np.roll(prefix_costs, size, axis=1) for size in sizes]
        )
        choices.append((totals.min(axis=0), totals.argmin(axis=0)))
        prefix_costs = np.minimum.accumulate(choices[-1][0], axis=1)
    limit = np.full(len(text_idx), ends[-1])
    selected = []
    for min_costs, size_idx in reversed(choices):
        end = np.where(ends <= limit[:, None], min_costs, np.inf).argmin(axis=1)
        limit = end - sizes[size_idx[text_idx, end]]
        selected.append((limit, end - limit))
    return np.array(selected[::-1]).transpose(1, 2, 0)
