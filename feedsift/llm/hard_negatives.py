"""Hard negative mining for contrastive training: find rows of another label that score nearly as high as a positive.

Rows that score about as high as the positive are often false negatives, and low-scoring rows give no training signal,
so negatives come from a band defined as percentages of the positive's score (Moreira et al., "NV-Retriever", 2024).

Each vector is materialized once with its segment summaries. Two exact searches follow: for positives within each label,
and for negatives across all rows. Both compare a block of anchors with a block of candidates in each tile, and emit
only the tile's top-k rows per anchor. Vectors are never broadcast or collected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsift.limits import CANDIDATE_BLOCK_ROWS, Limit, estimate_num_partitions
from feedsift.llm.integer_vectors import (
    to_list_array,
    to_padded_matrix,
    is_finite_vector,
    get_max_dimension,
    quantize_vectors,
)
from feedsift.llm.segment_bounds import (
    UNBOUNDED_SCORE,
    BandedTopK,
    VectorSummaries,
    iter_growing_batches,
)
from feedsift.operators.joins import TILE, tile_buckets
from feedsift.storage.scratch import materialize
from feedsift.storage.sizes import row_count

# Number of anchors per block. The candidates are shuffled once per anchor block.
ANCHOR_BLOCK_ROWS = Limit("spark.feedsift.anchorBlockRows", 100_000)
_ANCHOR_BATCH_SIZE = 256
_SUMMARY_COLUMNS = ("vector", "means", "deviations")


@dataclass(frozen=True)
class MiningOptions:
    """The number of ``positives`` per anchor and ``negatives`` per positive, and the score band for negatives."""

    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.scale) < 1
            or not 0 <= self.least_percent <= self.most_percent
        ):
            raise ValueError(
                "the counts and the scale must be positive, and the percentages ascend from 0 or more"
            )


DEFAULT_MINING_OPTIONS = MiningOptions()


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    options: MiningOptions = DEFAULT_MINING_OPTIONS,
    vector_col: str = "embedding",
) -> DataFrame:
    """Mine training triplets from ``df`` (``vec_id``, ``label`` and a vector) for the rows matching ``is_anchor``.

    Each component x is quantized to floor(``scale`` * x), and a row's score is its inner product with the anchor. Rows
    are ranked by descending score, then by id. An anchor's positives are the top rows with the same label and a
    different id. Each positive's negatives are the top rows of other labels that score within the configured
    percentages of its score, so a positive that scores below zero gets none. Returns ``anchor_id``, ``positive_id``,
    a 1-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or with a null or non-finite component, are excluded. Short or empty vectors
    are zero-padded. Duplicate rows count separately as anchors, positives and negatives.
    Other columns are used only by ``is_anchor``, and empty input gives no triplets.
    """
    vectors_df = materialize(
        _summarise_vectors(df, is_anchor, vector_col, options.scale)
    )
    anchors_df = vectors_df.filter("is_anchor").drop("is_anchor")
    candidates_df = vectors_df.drop("is_anchor")
    rows_per_task = (
        row_count(vectors_df) // (2 * estimate_num_partitions(vectors_df)) + 1
    )
    tile_shape = ANCHOR_BLOCK_ROWS.of(df.sparkSession), min(
        CANDIDATE_BLOCK_ROWS.of(df.sparkSession), rows_per_task
    )

    unbounded_df = anchors_df.withColumns(
        {"low": F.lit([-UNBOUNDED_SCORE]), "high": F.lit([UNBOUNDED_SCORE])}
    )
    nearest_df = _search_top_k(
        *tile_buckets(unbounded_df, candidates_df, ["label"], *tile_shape),
        ["label"],
        "id",
        options.positives,
    )
    positives_df = nearest_df.groupBy("entry").agg(
        F.expr("sort_array(collect_list(struct(rank, id, score))) AS positives")
    )
    queries_df = materialize(anchors_df.join(positives_df, "entry"))

    def build_score_bounds(rounding: str, percent: int) -> Column:
        return F.expr(
            f"transform(positives, p -> bigint({rounding}(cast(p.score AS decimal(19)) * {percent} / 100)))"
        )

    bands = {
        "low": build_score_bounds("ceil", options.least_percent),
        "high": build_score_bounds("floor", options.most_percent),
    }
    banded_df = queries_df.withColumns(bands).drop("positives")
    negatives_df = _search_top_k(
        *_assign_tiles(banded_df, candidates_df, *tile_shape),
        [],
        "label",
        options.negatives,
    )
    return negatives_df.join(
        queries_df.selectExpr("entry", "id AS anchor_id", "positives"), "entry"
    ).selectExpr(
        *(
            "anchor_id",
            "positives[band].id AS positive_id",
            "rank",
            "id AS negative_id",
        ),
        *("positives[band].score AS positive_score", "score AS negative_score"),
    )


def _summarise_vectors(
    df: DataFrame, is_anchor: Column, vector_col: str, scale: int
) -> DataFrame:
    """Return the valid rows, each with a unique ``entry`` id, its quantized vector and its segment summaries."""
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite_vector(vector_col)
    ).select(
        F.col("vec_id").alias("id"),
        "label",
        is_anchor.alias("is_anchor"),
        df[vector_col].alias("given"),
    )
    dimension = max(get_max_dimension(valid_df, "given"), 1)

    def summarise_batch(vectors: pa.Array) -> pa.Array:
        batch_summaries = VectorSummaries.of(
            quantize_vectors(vectors, dimension, scale)
        )
        matrices = (
            batch_summaries.vectors.astype(np.int32),
            batch_summaries.means,
            batch_summaries.deviations,
        )
        return pa.StructArray.from_arrays(
            [to_list_array(matrix) for matrix in matrices], _SUMMARY_COLUMNS
        )

    summaries = F.arrow_udf(
        summarise_batch,
        "vector array<int>, means array<float>, deviations array<float>",
    )("given")
    summaries_df = valid_df.select(
        "id", "label", "is_anchor", F.inline(F.array(summaries))
    )
    return summaries_df.withColumn("entry", F.monotonically_increasing_id())


def _assign_tiles(
    anchors_df: DataFrame, candidates_df: DataFrame, *block_sizes: int
) -> list[DataFrame]:
    """Hash both sides into blocks of about ``block_sizes`` rows and replicate them to form one tile per block pair."""
    n_blocks = {
        name: row_count(df) // size + 1
        for name, df, size in zip(TILE, (anchors_df, candidates_df), block_sizes)
    }
    return [
        df.withColumn(
            block_col, F.pmod(F.xxhash64("entry"), F.lit(n_blocks[block_col]))
        )
        .withColumn(
            other_block_col,
            F.expr(f"explode(sequence(0L, {n_blocks[other_block_col] - 1}))"),
        )
        .repartition(estimate_num_partitions(candidates_df), *TILE)
        for df, (block_col, other_block_col) in (
            (anchors_df, TILE),
            (candidates_df, reversed(TILE)),
        )
    ]


def _search_top_k(
    anchors_df: DataFrame,
    candidates_df: DataFrame,
    join_keys: list[str],
    exclusion_col: str,
    k: int,
) -> DataFrame:
    """Return the ``id``, ``score`` and ``rank`` of the top ``k`` candidates per anchor ``entry`` and ``band``.

    Both inputs must be tiled. A candidate must match the anchor on ``join_keys`` and differ on ``exclusion_col``.
    """
    schema = candidates_df.selectExpr(
        "entry", "0 AS band", "id", "0L AS score"
    ).schema.toNullable()
    # Both sides come from the same table, so re-alias one side's columns to avoid ambiguous references.
    tiles = (
        anchors_df.toDF(*anchors_df.columns)
        .groupBy(*join_keys, *TILE)
        .cogroup(candidates_df.groupBy(*join_keys, *TILE))
    )
    local_top_k_df = tiles.applyInArrow(
        lambda anchors, candidates: _search_tile(anchors, candidates, exclusion_col, k),
        schema,
    )
    rank = F.row_number().over(
        Window.partitionBy("entry", "band").orderBy(F.desc("score"), "id")
    )
    return local_top_k_df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _search_tile(
    anchors: pa.Table, candidates: pa.Table, exclusion_col: str, k: int
) -> pa.Table:
    candidates = candidates.sort_by("id")
    values = pc.unique(candidates[exclusion_col])
    anchor_codes, candidate_codes = (
        pc.index_in(table[exclusion_col], values).fill_null(-1).to_numpy()
        for table in (anchors, candidates)
    )
    results = [np.zeros((4, 0), np.int64)]
    if len(anchors) and len(candidates):
        anchor_summaries, candidate_summaries, (low, high) = (
            _read_summaries(anchors),
            _read_summaries(candidates),
            _get_band_bounds(anchors),
        )
        for start in range(0, len(anchors), _ANCHOR_BATCH_SIZE):
            anchor_batch = slice(start, start + _ANCHOR_BATCH_SIZE)
            top_k = BandedTopK(
                anchor_summaries[anchor_batch], low[anchor_batch], high[anchor_batch], k
            )
            for batch in iter_growing_batches(len(candidates)):
                top_k.offer(
                    candidate_summaries[batch],
                    batch.start,
                    anchor_codes[anchor_batch, None] != candidate_codes[batch],
                )
            anchor_idx, *other_fields = top_k.found()
            results.append(np.stack([start + anchor_idx, *other_fields]))
    anchor_idx, band, candidate_idx, score = np.hstack(results)
    columns = [
        anchors["entry"].take(anchor_idx),
        band.astype(np.int32),
        candidates["id"].take(candidate_idx),
        score,
    ]
    return pa.table(columns, names=["entry", "band", "id", "score"])


def _read_summaries(table: pa.Table) -> VectorSummaries:
    column_dtypes = zip(_SUMMARY_COLUMNS, (np.int32, np.float32, np.float32))
    return VectorSummaries(
        *(
            to_padded_matrix(table[name], len(table[name][0]), dtype)
            for name, dtype in column_dtypes
        )
    )


def _get_band_bounds(anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper score bounds of each anchor's bands, padded to equal length with empty bands."""
    n_bands = pc.list_value_length(anchors["low"]).to_numpy()
    low, high = (
        to_padded_matrix(anchors[name], n_bands.max(), np.int64)
        for name in ("low", "high")
    )
    return (
        np.where(np.arange(n_bands.max()) < n_bands[:, None], low, UNBOUNDED_SCORE),
        high,
    )
