"""Inverted file (IVF) partitioning of string vectors, and a search that probes only the cells near each query."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from feedsift.functions.arrays import make_arrow_udf, from_matrix
from feedsift.functions.vectors import vectorize
from feedsift.limits import CANDIDATE_BLOCK_ROWS, QUERY_BLOCK_ROWS
from feedsift.matching.neighbours import (
    merge_neighbours,
    find_nearest_neighbours,
    search_tiles,
)
from feedsift.matching.probing import (
    find_cells_to_probe,
    cluster_index,
    contenders_in_cells,
    nearest_centres,
)
from feedsift.matching.strings import CANDIDATE, CLEAN_CANDIDATE, CLEAN_QUERY, QUERY
from feedsift.operators.joins import lookup_join
from feedsift.operators.spreading import repartition_fixed
from feedsift.storage.scratch import materialize, materialize_all
from feedsift.storage.sizes import row_count
from feedsift.storage.store import Store, Table

CENTROIDS = Table("centres", "cell_id int, centre array<double>", partition_by=())
CELL_MEMBERS = Table(
    "members",
    f"{CANDIDATE} string, {CLEAN_CANDIDATE} string, vec array<double>, cell_id int",
    ("cell_id",),
)

_VECTORS_PER_PARTITION = 5_000
_MAX_PARTITIONS = 4_096

# The ``reach`` that gives about 96% nearest-neighbour recall on part numbers.
DEFAULT_SEARCH_RADIUS = 0.35
# Multiplier applied to ``reach`` when probing groups, because recall losses accumulate across the two levels.
_GROUP_SEARCH_RADIUS = 1.5
# A task scores only a fraction of its tile, so it takes extra queries to amortise the cost of clustering.
_QUERY_BLOCKS_PER_TILE = 5
# Number of candidates sampled per group to train the group centroids, and a cap on the total sample size.
_SAMPLES_PER_GROUP = 500
_MAX_SAMPLES = 200_000


def train_centroids(
    index: DataFrame, num_cells: int, iterations: int = 12
) -> np.ndarray:
    """Train up to ``num_cells`` k-means centroids on a non-empty index and return them as the rows of a matrix.

    Vectors are first repartitioned and sorted by text, so the result is independent of the input partitioning.
    """
    if num_cells < 2:
        raise ValueError(f"there must be two cells or more, not {num_cells}")
    num_partitions = min(
        math.ceil(row_count(index) / _VECTORS_PER_PARTITION), _MAX_PARTITIONS
    )
    vectors = index.repartition(num_partitions, CANDIDATE).sortWithinPartitions(
        CANDIDATE
    )
    # Small k is sensitive to initialisation. For large k, k-means|| would cost more than the iterations themselves.
    kmeans = KMeans(
        k=num_cells,
        initMode="k-means||" if num_cells <= 32 else "random",
        maxIter=iterations,
        seed=1,
    )
    return np.array(
        kmeans.fit(
            vectors.select(array_to_vector(F.col("vec")).alias("features"))
        ).clusterCenters()
    )


def centroids_to_df(spark: SparkSession, centroids: np.ndarray) -> DataFrame:
    """Convert a centroid matrix to a DataFrame with the ``CENTROIDS`` schema."""
    cell_ids = np.arange(len(centroids), dtype=np.int32)
    return spark.createDataFrame(
        pa.table({"cell_id": cell_ids, "centre": from_matrix(centroids)})
    )


def with_cell_id(index: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each candidate's ``cell_id``."""
    return index.withColumn("cell_id", nearest_cell_id(CLEAN_CANDIDATE, centroids))


def store_cells(index: DataFrame, num_cells: int, store: Store) -> None:
    """Cluster the index and commit the centroids and the candidates, partitioned by cell, in one transaction."""
    if index.isEmpty():
        return
    centroids = train_centroids(index, num_cells)
    transaction = store.begin()
    transaction.replace(CENTROIDS, centroids_to_df(store.spark, centroids))
    transaction.replace(CELL_MEMBERS, with_cell_id(index, centroids))
    transaction.commit(f"{len(centroids)} cells")


def get_centroid_distances(store: Store) -> DataFrame:
    """Return each stored candidate with its cell's centroid (``centre``) and its ``squared_distance`` from it."""
    distance_expr = "aggregate(zip_with(vec, centre, (x, y) -> (x - y) * (x - y)), 0D, (total, term) -> total + term)"
    members = lookup_join(
        store.read(CELL_MEMBERS),
        store.read(CENTROIDS),
        ["cell_id"],
        "inner",
        [CANDIDATE],
    )
    return members.selectExpr(
        CANDIDATE, "cell_id", "centre", f"{distance_expr} AS squared_distance"
    )


def find_ivf_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    reach: float = DEFAULT_SEARCH_RADIUS,
    dim: int = 32,
) -> DataFrame:
    """Approximate ``find_nearest_neighbours`` with a two-level IVF index; see ``feedsift.matching.probing`` for ``reach``.

    The first level clusters all candidates into task-sized groups, and the second clusters each group into cells
    within the task. A query is shuffled once per probed group, not per cell. Both sides are shuffled as text, which
    is smaller than a quantised vector, and the returned cosine similarities are exact. Sampling is used only to train
    the first-level centroids; every candidate is then assigned to a group.
    """
    prefilter = partial(contenders_in_cells, reach=reach)
    spark = queries.sparkSession
    num_groups = math.ceil(row_count(candidates) / CANDIDATE_BLOCK_ROWS.of(spark))
    candidates = candidates.select(CANDIDATE, CLEAN_CANDIDATE)
    if num_groups < 2:
        return find_nearest_neighbours(queries, candidates, k, prefilter, dim)

    def search(probes: DataFrame) -> DataFrame:
        return search_tiles(
            *_partition_into_tiles(probes, members, group_sizes),
            ["_tile"],
            k,
            prefilter,
            dim,
        )

    centroids = _train_centroids_on_sample(candidates, num_groups, dim)
    forms = queries.selectExpr(f"{CLEAN_QUERY} AS {QUERY}", CLEAN_QUERY).distinct()
    members, forms = materialize_all(
        with_cell_id(candidates, centroids),
        forms.withColumn("cell_id", nearest_cell_id(CLEAN_QUERY, centroids)),
    )
    group_sizes = _group_sizes(members, len(centroids))
    # The k-th best cosine in any of a query's tiles is a valid lower bound, so neighbours are merged only once, at the end.
    primary_neighbours = materialize(search(forms))
    lower_bounds = primary_neighbours.groupBy(QUERY).agg(
        F.expr(f"max(-try_element_at(neighbours.distance, {k})) AS floor")
    )
    forms_with_bounds = repartition_fixed(
        forms.join(lower_bounds, QUERY, "left").fillna(0.0, ["floor"]), QUERY
    )
    probe_lists = materialize(
        forms_with_bounds.withColumn(
            "groups", groups_to_probe(centroids, reach, "cell_id")
        )
    )
    probes = probe_lists.selectExpr(
        QUERY, CLEAN_QUERY, "floor", "explode(groups) AS cell_id"
    )
    # One shuffle serves both the merge and the join.
    neighbours = merge_neighbours(
        primary_neighbours.union(search(probes)).repartition(CLEAN_QUERY), k
    )
    return queries.select(QUERY, CLEAN_QUERY).join(neighbours.drop(QUERY), CLEAN_QUERY)


def nearest_cell_id(form_col: str, centroids: np.ndarray) -> Column:
    """Return the index of the centroid nearest to each cleaned form."""

    def assign_cells(forms: pa.Array) -> pa.Array:
        return pa.array(
            nearest_centres(vectorize(forms, centroids.shape[1]), centroids), pa.int32()
        )

    return make_arrow_udf(assign_cells, IntegerType())(form_col)


def groups_to_probe(
    centroids: np.ndarray, reach: float, primary_group_col: str
) -> Column:
    """Return the groups to probe besides a query's primary (nearest) group, given its k-th best cosine in ``floor``."""
    reach = min(_GROUP_SEARCH_RADIUS * reach, 1)

    def select_groups(
        forms: pa.Array, primary_groups: pa.Array, lower_bounds: pa.Array
    ) -> pa.Array:
        vectors = vectorize(forms, centroids.shape[1])
        query_indices, group_ids = find_cells_to_probe(
            vectors,
            centroids,
            primary_groups.to_numpy(),
            lower_bounds.to_numpy(),
            reach,
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(query_indices, np.arange(len(forms) + 1)),
            group_ids.astype(np.int32),
        )

    return make_arrow_udf(select_groups, ArrayType(IntegerType()))(
        CLEAN_QUERY, primary_group_col, "floor"
    )


def _train_centroids_on_sample(
    candidates: DataFrame, num_groups: int, dim: int
) -> np.ndarray:
    """Train up to ``num_groups`` k-means centroids on a bounded sample that is independent of the input partitioning."""
    sample = candidates.orderBy(F.xxhash64(CANDIDATE), CANDIDATE).limit(
        min(num_groups * _SAMPLES_PER_GROUP, _MAX_SAMPLES)
    )
    forms = sample.toArrow()[CLEAN_CANDIDATE].combine_chunks()
    return cluster_index(vectorize(forms, dim), min(num_groups, len(forms)))[0]


def _group_sizes(df: DataFrame, num_groups: int) -> np.ndarray:
    counts = dict(df.groupBy("cell_id").count().collect())
    return np.array([counts.get(group_id, 0) for group_id in range(num_groups)])


def _partition_into_tiles(
    probes: DataFrame, members: DataFrame, group_sizes: np.ndarray
) -> list[DataFrame]:
    """Split each group's probes and members into a grid of tiles, with one partition per ``_tile``.

    Tiles are few and long-running, so hash partitioning would give some tasks several while other cores sit idle.
    """
    spark = probes.sparkSession
    probe_counts = _group_sizes(probes, len(group_sizes))
    block_rows = QUERY_BLOCK_ROWS.of(spark)
    num_cores = spark.sparkContext.defaultParallelism
    heights = np.ceil(
        probe_counts
        / np.clip(
            probe_counts.sum() / num_cores,
            block_rows,
            block_rows * _QUERY_BLOCKS_PER_TILE,
        )
    ).astype(int)
    # Group sizes are uneven, so each tile allows headroom above the mean group size.
    widths = np.ceil(group_sizes / (2 * CANDIDATE_BLOCK_ROWS.of(spark))).astype(int)
    tile_counts = heights * widths
    offsets = np.empty(len(group_sizes), int)
    # Schedule the largest tiles first, so that the small ones fill idle cores at the end.
    order = np.argsort(
        -probe_counts * group_sizes / np.maximum(tile_counts, 1), kind="stable"
    )
    offsets[order] = np.cumsum(tile_counts[order]) - tile_counts[order]
    offset, height, width = (
        f"array({', '.join(map(str, values))})[cell_id]"
        for values in (offsets, heights, widths)
    )

    def assign_tiles(df: DataFrame, row_expr: str, column_expr: str) -> DataFrame:
        positioned = df.filter(f"{height} * {width} > 0").selectExpr(
            "*", f"{row_expr} AS _row", f"{column_expr} AS _column"
        )
        tiled = positioned.selectExpr(
            *df.drop("cell_id").columns,
            f"int({offset} + _row * {width} + _column) AS _tile",
        )
        return tiled.repartitionById(max(int(tile_counts.sum()), 1), "_tile")

    return [
        assign_tiles(
            probes,
            f"pmod(xxhash64({QUERY}), {height})",
            f"explode(sequence(0, {width} - 1))",
        ),
        assign_tiles(
            members,
            f"explode(sequence(0, {height} - 1))",
            f"pmod(xxhash64({CANDIDATE}), {width})",
        ),
    ]
