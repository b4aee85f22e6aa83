"""Exact k-nearest-neighbour search over string vectors.

Queries and candidates are split into blocks, and each task multiplies one tile (a query block by a candidate block) at
a time. A task holds its query block in memory and streams the materialized candidates, which avoids shuffling
replicated candidates or per-tile results. Pairs are never expanded into rows: a task emits one row per query with a
bounded ``neighbours`` array, sorted nearest first. The computation is still quadratic; see ``feedsift.matching.cells``
for an approximate search when both sides are very large.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedsift.functions.arrays import to_matrix
from feedsift.functions.similarity import lcs_lengths
from feedsift.functions.vectors import string_vector, vectorize
from feedsift.limits import CANDIDATE_BLOCK_ROWS, QUERY_BLOCK_ROWS
from feedsift.matching.strings import CANDIDATE, CLEAN_CANDIDATE, CLEAN_QUERY, QUERY
from feedsift.storage.scratch import materialize
from feedsift.storage.sizes import row_count

# Cosines are rounded so that ties don't depend on the order of floating-point additions.
COSINE_DECIMALS = 9

# Field order defines the sort order of neighbours. ``distance`` is the negated cosine similarity.
_NEIGHBOUR_TYPE = pa.struct(
    {
        "distance": pa.float64(),
        CANDIDATE: pa.string(),
        CLEAN_CANDIDATE: pa.string(),
        "lcs_length": pa.int32(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        QUERY: pa.string(),
        CLEAN_QUERY: pa.string(),
        "neighbours": pa.list_(_NEIGHBOUR_TYPE),
    }
)

# Batches are sized so that each matrix product fits in the CPU cache.
_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 1_024

_MIN_QUERY_BLOCK = 250

# Selects the pairs in a tile that need an exact cosine similarity. See ``_prefilter_pairs``.
Prefilter = Callable[
    [np.ndarray, np.ndarray, np.ndarray, int], Iterator[tuple[np.ndarray, np.ndarray]]
]


def build_vector_index(candidates: DataFrame, dim: int) -> DataFrame:
    """Add a ``vec`` column containing each candidate's string vector."""
    return candidates.withColumn("vec", string_vector(CLEAN_CANDIDATE, dim))


def find_nearest_neighbours(
    queries: DataFrame,
    index: DataFrame,
    count: int,
    prefilter: Prefilter | None = None,
    dim: int | None = None,
) -> DataFrame:
    """Return each query with its ``count`` nearest candidates in ``neighbours``, breaking ties by ascending text.

    ``prefilter`` replaces the full matrix product. If ``dim`` is given, ``index`` does not need a ``vec`` column.
    """
    spark = queries.sparkSession
    cores = spark.sparkContext.defaultParallelism
    block_rows = CANDIDATE_BLOCK_ROWS.of(spark)
    n_queries = row_count(queries)
    n_candidates = row_count(index)
    n_query_blocks = max(
        math.ceil(n_queries / QUERY_BLOCK_ROWS.of(spark)),
        min(cores, n_queries // _MIN_QUERY_BLOCK),
        1,
    )
    queries = queries.select(QUERY, CLEAN_QUERY)
    index = index.select(CANDIDATE, CLEAN_CANDIDATE, *([] if dim else ["vec"]))
    if n_query_blocks * n_candidates <= block_rows:
        # At this size, replicating and shuffling the candidates is faster than materializing them.
        tiles = (
            queries.selectExpr(
                "*", f"int(pmod(xxhash64({QUERY}), {n_query_blocks})) AS _tile"
            ),
            index.selectExpr(
                "*", f"explode(sequence(0, {n_query_blocks - 1})) AS _tile"
            ),
        )
        return search_tiles(
            *(df.repartitionById(n_query_blocks, "_tile") for df in tiles),
            ["_tile"],
            count,
            prefilter,
            dim,
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        payloads = (
            pair
            for batch in batches
            for pair in zip(batch["queries"], batch["candidates"])
        )
        if first := next(payloads, None):
            blocks = _iter_blocks(
                (
                    _deserialize_block(payload)
                    for _, payload in chain([first], payloads)
                ),
                block_rows,
            )
            yield from _search_blocks(
                _deserialize_block(first[0]),
                blocks,
                count,
                prefilter or _prefilter_pairs,
                dim,
            ).to_batches()

    n_candidate_blocks = math.ceil(n_candidates / block_rows)
    # Each candidate partition produces a partial result per query, so use more than one only to fill idle cores.
    n_candidate_partitions = max(min(cores // n_query_blocks, n_candidate_blocks), 1)
    candidate_blocks = materialize(
        _serialize_blocks(
            index.repartition(n_candidate_blocks, CANDIDATE),
            "candidates",
            whole_partitions=False,
        )
    )
    query_blocks = _serialize_blocks(
        queries.repartition(n_query_blocks, QUERY), "queries", whole_partitions=True
    )
    block_pairs = candidate_blocks.coalesce(n_candidate_partitions).crossJoin(
        query_blocks.hint("shuffle_replicate_nl")
    )
    results = block_pairs.mapInArrow(
        search_partition, from_arrow_schema(_RESULT_SCHEMA)
    )
    return results if n_candidate_partitions == 1 else merge_neighbours(results, count)


def search_tiles(
    queries: DataFrame,
    index: DataFrame,
    tile_key: Sequence[str],
    count: int,
    prefilter: Prefilter | None,
    dim: int | None,
) -> DataFrame:
    """Find each query's nearest candidates per tile. An optional ``floor`` column sets the minimum cosine similarity."""

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_blocks(
            query_block, [candidate_block], count, prefilter or _prefilter_pairs, dim
        )

    return (
        queries.groupBy(*tile_key)
        .cogroup(index.groupBy(*tile_key))
        .applyInArrow(search, from_arrow_schema(_RESULT_SCHEMA))
    )


def merge_neighbours(partial_results: DataFrame, count: int) -> DataFrame:
    """Merge per-tile results into one row per query, keeping the ``count`` nearest neighbours."""
    nearest = F.slice(F.sort_array(F.flatten(F.collect_list("neighbours"))), 1, count)
    return partial_results.groupBy(QUERY, CLEAN_QUERY).agg(nearest.alias("neighbours"))


def explode_neighbours(results: DataFrame) -> DataFrame:
    """Return one row per query and neighbour, with its 1-based rank in ``place`` and its similarity in ``cosine``."""
    return results.select(QUERY, F.posexplode("neighbours")).selectExpr(
        QUERY, "pos + 1 AS place", f"col.{CANDIDATE}", "0 - col.distance AS cosine"
    )


def _serialize_blocks(df: DataFrame, column: str, whole_partitions: bool) -> DataFrame:
    """Serialize each Arrow batch or partition to one binary value, so that joins pair blocks instead of rows."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in filter(
            None,
            [list(batches)] if whole_partitions else ([batch] for batch in batches),
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, group[0].schema) as writer:
                writer.write_table(pa.Table.from_batches(group))
            yield pa.record_batch({column: [sink.getvalue().to_pybytes()]})

    return df.mapInArrow(serialize, f"{column} binary")


def _deserialize_block(payload: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(payload.as_py()).read_all()


def _iter_blocks(tables: Iterable[pa.Table], block_rows: int) -> Iterator[pa.Table]:
    """Rebatch the tables into blocks of at most ``block_rows`` rows."""
    buffer: list[pa.Table] = []
    for table in tables:
        buffer.append(table)
        while sum(map(len, buffer)) >= block_rows:
            combined = pa.concat_tables(buffer)
            yield combined[:block_rows]
            buffer = [combined[block_rows:]]
    if buffer:
        yield pa.concat_tables(buffer)


def _search_blocks(
    queries: pa.Table,
    blocks: Iterable[pa.Table],
    count: int,
    prefilter: Prefilter,
    dim: int | None,
) -> pa.Table:
    """Find each query's nearest candidates across all blocks, using earlier results to prune later blocks."""
    if not (len(queries) and count > 0):
        return _RESULT_SCHEMA.empty_table()
    clean_queries = queries[CLEAN_QUERY].combine_chunks()
    vectors = None
    results = []
    thresholds = (
        queries["floor"].to_numpy().copy()
        if "floor" in queries.column_names
        else np.zeros(len(queries))
    )
    for block in filter(len, blocks):
        block = _limit_spellings_per_form(block.sort_by(CANDIDATE), count)
        index = (
            vectorize(block[CLEAN_CANDIDATE].combine_chunks(), dim)
            if dim
            else to_matrix(block["vec"])
        )
        # Vectorize queries here: their text is a twentieth of the size of their vectors, so it is cheaper to shuffle.
        vectors = (
            vectorize(clean_queries, dim=index.shape[1]) if vectors is None else vectors
        )
        query_idx, candidate_idx, distances = _search_tile(
            vectors, index, thresholds, count, prefilter
        )
        texts = {
            column: block[column].take(candidate_idx)
            for column in (CANDIDATE, CLEAN_CANDIDATE)
        }
        results.append(pa.table({"owner": query_idx, "distance": distances, **texts}))
        # Merging sorts all retained pairs, so defer it until enough new results have accumulated.
        if 2 * sum(map(len, results[1:])) > len(results[0]):
            results = [_top_k_per_query(results, count)]
        query_idx = np.asarray(results[0]["owner"])
        kth_idx = np.flatnonzero(_rank_within_groups(query_idx) == count - 1)
        thresholds[query_idx[kth_idx]] = np.maximum(
            thresholds[query_idx[kth_idx]], -np.asarray(results[0]["distance"])[kth_idx]
        )
    if not sum(map(len, results)):
        return _RESULT_SCHEMA.empty_table()

    top_k = _top_k_per_query(results, count) if len(results) > 1 else results[0]
    query_idx, distances, texts, clean_candidates = (
        column.combine_chunks() for column in top_k.columns
    )
    query_idx = np.asarray(query_idx)
    offsets = np.flatnonzero(np.diff(query_idx, prepend=-1))
    lcs = lcs_lengths(clean_queries.take(query_idx), clean_candidates)
    flat = pa.StructArray.from_arrays(
        [distances, texts, clean_candidates, lcs], type=_NEIGHBOUR_TYPE
    )
    neighbours = pa.ListArray.from_arrays(
        np.append(offsets, len(query_idx)).astype(np.int32), flat
    )
    return pa.table(
        [
            queries[QUERY].take(query_idx[offsets]),
            clean_queries.take(query_idx[offsets]),
            neighbours,
        ],
        schema=_RESULT_SCHEMA,
    )


def _search_tile(
    vectors: np.ndarray,
    index: np.ndarray,
    thresholds: np.ndarray,
    count: int,
    prefilter: Prefilter,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate indices and distances of the nearest pairs, sorted by query and distance."""
    # An empty normalized query is equidistant from all candidates, so assign it the first ones without searching.
    is_nonzero = vectors.any(axis=1)
    default_idx = np.arange(min(count, len(index)))
    default_pairs = (
        np.flatnonzero(~is_nonzero).repeat(len(default_idx)),
        np.tile(default_idx, np.count_nonzero(~is_nonzero)),
    )
    results = []
    for rows, columns in chain(
        [default_pairs],
        prefilter(vectors, index, np.where(is_nonzero, thresholds, np.inf), count),
    ):
        batch_distances = -np.einsum("ij,ij->i", index[columns], vectors[rows]).round(
            COSINE_DECIMALS
        )
        order = np.lexsort((columns, batch_distances, rows))
        order = order[_rank_within_groups(rows[order]) < count]
        results.append((rows[order], columns[order], batch_distances[order]))
    query_idx, candidate_idx, distances = map(np.concatenate, zip(*results))
    order = query_idx.argsort(kind="stable")
    return query_idx[order], candidate_idx[order], distances[order]


def _top_k_per_query(results: list[pa.Table], count: int) -> pa.Table:
    """Return the ``count`` nearest pairs for each query index (``owner``), in sorted order."""
    pairs = pa.concat_tables(results).combine_chunks()
    pairs = pairs.sort_by(
        [(column, "ascending") for column in ("owner", "distance", CANDIDATE)]
    )
    return pairs.filter(_rank_within_groups(np.asarray(pairs["owner"])) < count)


def _rank_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its group of equal keys."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def _limit_spellings_per_form(candidates: pa.Table, count: int) -> pa.Table:
    """Keep the first ``count`` candidates per normalized form. Later spellings would always lose the tie-break."""
    form_ids = np.asarray(
        candidates[CLEAN_CANDIDATE].combine_chunks().dictionary_encode().indices
    )
    order = form_ids.argsort(kind="stable")
    ranks = _rank_within_groups(form_ids[order])
    return (
        candidates.take(np.sort(order[ranks < count]))
        if ranks.max() >= count
        else candidates
    )


def _prefilter_pairs(
    vectors: np.ndarray, index: np.ndarray, thresholds: np.ndarray, count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and candidate indices for a small superset of each query's nearest neighbours above its threshold.

    Uses float32 with a margin for rounding error. Candidates are split into groups. At least ``count`` candidates
    reach the count-th highest of the per-group maximum cosines, so anything below it can be pruned.
    """
    margin = np.finfo(np.float32).eps * 2 * (index.shape[1] + 2)
    n_groups = min(8 * count, len(index))
    batch_size = math.ceil(_CANDIDATE_BATCH_SIZE / n_groups) * n_groups
    # Randomize the order so that thresholds tighten early, wherever a query's neighbours sort alphabetically.
    permutation = np.random.default_rng(0).permutation(len(index))
    candidate_batches = [
        (indices, np.ascontiguousarray(index[indices].T, np.float32))
        for indices in np.split(permutation, range(batch_size, len(index), batch_size))
    ]
    for start in range(0, len(vectors), _QUERY_BATCH_SIZE):
        query_batch = vectors[start : start + _QUERY_BATCH_SIZE].astype(np.float32)
        batch_thresholds = (
            thresholds[start : start + _QUERY_BATCH_SIZE].astype(np.float32) - margin
        )
        pairs = []
        for step, (indices, matrix) in enumerate(candidate_batches, 1):
            cosines = query_batch @ matrix
            if step == 1:
                maxima = (
                    cosines[:, : len(indices) // n_groups * n_groups]
                    .reshape(len(query_batch), -1, n_groups)
                    .max(axis=1)
                )
            if n_groups >= count and step.bit_count() == 1:
                batch_thresholds = np.maximum(
                    batch_thresholds,
                    np.partition(maxima, -count, axis=1)[:, -count] - margin,
                )
            rows, columns = np.divmod(
                np.flatnonzero(cosines >= batch_thresholds[:, None]), len(indices)
            )
            pairs.append((rows, indices[columns], cosines[rows, columns]))
            np.maximum.at(
                maxima.ravel(), rows * n_groups + columns % n_groups, pairs[-1][2]
            )
        rows, candidate_idx, scores = map(np.concatenate, zip(*pairs))
        yield start + rows[scores >= batch_thresholds[rows]], candidate_idx[
            scores >= batch_thresholds[rows]
        ]
