"""A persistent, compressed (IVF-PQ) index of string vectors, for repeated searches of a large spend table.

``find_ivf_neighbours`` clusters and shuffles all candidates on every search. Here both levels of centroids are trained
once and stored: task-sized groups, one per table partition, and cells within them. Each cell is one row holding an id
and a product-quantised code for each of its cleaned forms; in 32 dimensions that is 16 bytes instead of a vector's 256.

A search reads only the groups that its queries probe, and shortlists forms by their codes. It then fetches the text of
only the shortlisted forms and re-ranks them by exact cosine similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DoubleType

from feedsift.concurrency import run_concurrently
from feedsift.functions.arrays import make_arrow_udf, from_matrix, to_matrix
from feedsift.functions.vectors import vectorize
from feedsift.limits import (
    CANDIDATE_BLOCK_ROWS,
    QUERY_BLOCK_ROWS,
    estimate_num_partitions,
)
from feedsift.matching.cells import (
    CENTROIDS,
    DEFAULT_SEARCH_RADIUS,
    centroids_to_df,
    groups_to_probe,
    nearest_cell_id,
    train_centroids,
)
from feedsift.matching.neighbours import COSINE_DECIMALS, build_vector_index
from feedsift.matching.probing import cluster_index
from feedsift.matching.quantisation import (
    CODEBOOK_SIZE,
    ESTIMATE_TYPE,
    SUBVECTOR_DIM,
    ProductQuantiser,
    build_shortlists,
)
from feedsift.matching.strings import CANDIDATE, CLEAN_CANDIDATE, CLEAN_QUERY, QUERY
from feedsift.operators.joins import lookup_join, prefilter_by_keys
from feedsift.schemas import empty_table
from feedsift.storage.scratch import materialize
from feedsift.storage.sizes import row_count
from feedsift.storage.store import Store, Table, Transaction

CODEBOOKS = Table("codebooks", "part int, entries array<float>", partition_by=())
SPELLINGS = Table(
    "spellings", f"{CANDIDATE} string, {CLEAN_CANDIDATE} string", partition_by=()
)
# A ``block`` is one split of an oversized group, and a ``layer`` is the data added by one commit. Each is clustered separately.
ENCODED_CELLS = Table(
    "coded_cells",
    "group_id int, block int, layer int, centre array<float>, form_ids array<bigint>, codes binary",
    partition_by=("group_id",),
)

# Maximum number of forms, sampled by hash, used to train the codebooks. All forms are still indexed.
TRAINING_SAMPLE_SIZE = 20_000
# The index is rebuilt once it has this many layers, which bounds the number of codes per block.
MAX_LAYERS = 8

_LAYERS = "layers"
_MIN_QUERY_BLOCK = 250
_SHORTLIST_SCHEMA = pa.schema(
    {CLEAN_QUERY: pa.string(), "shortlist": pa.list_(ESTIMATE_TYPE)}
)


def build_index(store: Store, candidates: DataFrame, dim: int = 32) -> None:
    """Build and commit an index of the distinct ``candidates``, replacing any existing one. The input may be empty."""
    if dim < SUBVECTOR_DIM or dim % SUBVECTOR_DIM:
        raise ValueError(
            f"the dimensions must be a multiple of {SUBVECTOR_DIM}, not {dim}"
        )
    forms = materialize(candidates.select(CLEAN_CANDIDATE).distinct())
    model = _IndexModel.fitted(forms, dim)
    transaction = store.begin()
    tables = model.tables(store) | {
        SPELLINGS: candidates.select(CANDIDATE, CLEAN_CANDIDATE),
        ENCODED_CELLS: _encode_cells(forms, model, layer=0),
    }
    run_concurrently(
        store.spark,
        *(partial(transaction.replace, table, df) for table, df in tables.items()),
    )
    transaction.commit("build the index", {_LAYERS: int(transaction.has(SPELLINGS))})


def extend_index(store: Store, candidates: DataFrame) -> int:
    """Add any of the distinct ``candidates`` that are not yet indexed, and return the number added.

    Idempotent. Only new candidates are written, unless the index is empty or has ``MAX_LAYERS``, which forces a rebuild.
    """
    transaction = store.begin()
    model = _IndexModel.read(transaction)
    num_layers = transaction.base.progress[_LAYERS]
    stored = transaction.read(SPELLINGS)
    incoming = candidates.select(CANDIDATE, CLEAN_CANDIDATE)
    existing = materialize(prefilter_by_keys(stored, incoming, [CLEAN_CANDIDATE]))
    new_candidates = materialize(incoming.join(existing, CANDIDATE, "left_anti"))
    num_added = row_count(new_candidates)
    if num_added and not 0 < num_layers < MAX_LAYERS:
        build_index(store, stored.unionByName(new_candidates), model.quantiser.dim)
    elif num_added:
        forms, existing_forms = (
            df.select(CLEAN_CANDIDATE).distinct() for df in (new_candidates, existing)
        )
        cells = _encode_cells(
            forms.join(existing_forms, CLEAN_CANDIDATE, "left_anti"), model, num_layers
        )
        transaction.write_all({SPELLINGS: new_candidates, ENCODED_CELLS: cells})
        transaction.commit(f"add {num_added} candidates", {_LAYERS: num_layers + 1})
    return num_added


def search_index(
    store: Store,
    queries: DataFrame,
    k: int,
    reach: float = DEFAULT_SEARCH_RADIUS,
    overfetch: int = 3,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest candidates (all, if fewer) in the ``explode_neighbours`` format.

    Shortlists ``k * overfetch`` forms from the cells within ``reach`` (see ``feedsift.matching.probing``).
    Cosine similarities are exact, and ties within a shortlist are broken by ascending candidate text.
    """
    if k < 1 or overfetch < 1:
        raise ValueError("count and overfetch must be positive")
    snapshot = store.begin()
    searcher = _ShortlistSearcher(_IndexModel.read(snapshot), k * overfetch, reach)
    if not snapshot.has(SPELLINGS):
        return empty_table(
            store.spark, f"{QUERY} string, place int, {CANDIDATE} string, cosine double"
        )
    pairs = materialize(
        searcher.pairs(
            queries.select(CLEAN_QUERY).distinct(), snapshot.read(ENCODED_CELLS)
        )
    )

    stored = prefilter_by_keys(
        snapshot.read(SPELLINGS).withColumn("form_id", _form_id()), pairs, ["form_id"]
    )
    # Spellings of the same form tie on cosine, so only the first k by text can appear in the result.
    spellings = materialize(_first(stored, k, CLEAN_CANDIDATE, CANDIDATE).drop("place"))
    scored = lookup_join(pairs, spellings, ["form_id"], "inner").select(
        CLEAN_QUERY,
        CANDIDATE,
        _exact_cosine(searcher.model.quantiser.dim).alias("cosine"),
    )
    nearest = materialize(_first(scored, k, CLEAN_QUERY, F.desc("cosine"), CANDIDATE))
    results = lookup_join(
        queries.select(QUERY, CLEAN_QUERY), nearest, [CLEAN_QUERY], "inner", [QUERY]
    )
    return results.select(QUERY, "place", CANDIDATE, "cosine")


@dataclass(frozen=True)
class _IndexModel:
    """The trained state that every task needs: one centroid per group, and the codebooks."""

    centres: np.ndarray
    quantiser: ProductQuantiser

    @classmethod
    def fitted(cls, forms: DataFrame, dim: int) -> _IndexModel:
        num_forms = row_count(forms)
        sampled_forms = forms.where(
            F.pmod(_form_id(), F.lit(max(num_forms // TRAINING_SAMPLE_SIZE, 1))) == 0
        )
        sample = (
            sampled_forms.orderBy(_form_id())
            .limit(TRAINING_SAMPLE_SIZE)
            .toArrow()[0]
            .to_pylist()
        )
        quantiser = ProductQuantiser.fitted(vectorize(pa.array(sample or [""]), dim))
        num_groups = math.ceil(num_forms / CANDIDATE_BLOCK_ROWS.of(forms.sparkSession))
        if num_groups < 2:
            return cls(np.zeros((1, dim)), quantiser)
        vectors = build_vector_index(
            forms.withColumn(CANDIDATE, F.col(CLEAN_CANDIDATE)), dim
        )
        return cls(train_centroids(vectors, num_groups, iterations=4), quantiser)

    @classmethod
    def read(cls, transaction: Transaction) -> _IndexModel:
        if not transaction.has(CODEBOOKS):
            raise ValueError(f"no index has been built in {transaction.store.root}")
        centroids = to_matrix(
            transaction.read(CENTROIDS).toArrow().sort_by("cell_id")["centre"]
        )
        entries = to_matrix(
            transaction.read(CODEBOOKS).toArrow().sort_by("part")["entries"]
        )
        return cls(
            centroids,
            ProductQuantiser(entries.reshape(-1, CODEBOOK_SIZE, SUBVECTOR_DIM)),
        )

    def tables(self, store: Store) -> dict[Table, DataFrame]:
        entries = self.quantiser.entries.reshape(-1, CODEBOOK_SIZE * SUBVECTOR_DIM)
        codebooks = pa.table(
            {
                "part": np.arange(len(entries), dtype=np.int32),
                "entries": from_matrix(entries),
            }
        )
        return {
            CENTROIDS: centroids_to_df(store.spark, self.centres),
            CODEBOOKS: store.spark.createDataFrame(codebooks),
        }


def _encode_cells(forms: DataFrame, model: _IndexModel, layer: int) -> DataFrame:
    """Cluster and quantise distinct forms into ``ENCODED_CELLS`` rows."""
    quantiser = model.quantiser

    def encode_block(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by(CLEAN_CANDIDATE)
        vectors = vectorize(
            block[CLEAN_CANDIDATE].combine_chunks(), quantiser.dim
        ).astype(np.float32)
        (centroids, members), form_ids = (
            cluster_index(vectors, math.isqrt(len(vectors))),
            block["form_id"].to_numpy(),
        )
        block_keys = {
            "group_id": key[0].as_py(),
            "block": key[1].as_py(),
            "layer": layer,
        }
        return pa.table(
            {
                **{
                    name: np.full(len(centroids), value, np.int32)
                    for name, value in block_keys.items()
                },
                "centre": from_matrix(centroids),
                "form_ids": [form_ids[indices] for indices in members],
                "codes": [
                    quantiser.encode(vectors[indices], centroid)
                    for centroid, indices in zip(centroids, members)
                ],
            }
        )

    grouped = materialize(
        forms.withColumn("group_id", nearest_cell_id(CLEAN_CANDIDATE, model.centres))
    )
    # Group sizes are uneven, so each block allows headroom above the mean group size.
    block_counts = _count_splits_per_group(
        grouped, 2 * CANDIDATE_BLOCK_ROWS.of(forms.sparkSession)
    )
    assigned = lookup_join(grouped, block_counts, ["group_id"], "inner").withColumn(
        "form_id", _form_id()
    )
    assigned = assigned.selectExpr(
        "group_id", "int(pmod(form_id, shares)) AS block", "form_id", CLEAN_CANDIDATE
    )
    by_block = assigned.repartition(
        estimate_num_partitions(grouped), "group_id", "block"
    ).groupBy("group_id", "block")
    return by_block.applyInArrow(encode_block, ENCODED_CELLS.empty_schema)


@dataclass(frozen=True)
class _ShortlistSearcher:
    """Searches the quantised codes for a shortlist of ``length`` forms per query."""

    model: _IndexModel
    length: int
    reach: float

    def pairs(self, forms: DataFrame, cells: DataFrame) -> DataFrame:
        """Pair each query form with every shortlisted ``form_id``, probing its nearest group, then those within ``reach``."""
        primary_probes = materialize(
            forms.withColumn(
                "group_id", nearest_cell_id(CLEAN_QUERY, self.model.centres)
            )
        )
        shortlists = self._merged(
            self._visit(primary_probes.withColumn("floor", F.lit(0.0)), cells)
        )
        if len(self.model.centres) > 1:
            shortlists = materialize(shortlists)
            lower_bounds = shortlists.selectExpr(
                CLEAN_QUERY,
                f"-double(get(shortlist.distance, {self.length - 1})) AS floor",
            )
            # An empty form is equidistant from all candidates, so it probes more groups only if its shortlist isn't full.
            pending = primary_probes.join(lower_bounds, CLEAN_QUERY, "left").where(
                f"{CLEAN_QUERY} != '' OR floor IS NULL"
            )
            extra_groups = F.explode(
                groups_to_probe(self.model.centres, self.reach, "group_id")
            ).alias("group_id")
            probes = materialize(
                pending.fillna(0.0, ["floor"]).select(
                    CLEAN_QUERY, "floor", extra_groups
                )
            )
            shortlists = self._merged(shortlists.union(self._visit(probes, cells)))
        return shortlists.selectExpr(
            CLEAN_QUERY, "explode(array_distinct(shortlist.form_id)) AS form_id"
        )

    def _merged(self, shortlists: DataFrame) -> DataFrame:
        nearest = F.slice(
            F.sort_array(F.flatten(F.collect_list("shortlist"))), 1, self.length
        )
        return (
            shortlists.repartition(estimate_num_partitions(shortlists), CLEAN_QUERY)
            .groupBy(CLEAN_QUERY)
            .agg(nearest.alias("shortlist"))
        )

    def _visit(self, probes: DataFrame, cells: DataFrame) -> DataFrame:
        """Build a shortlist per probe and block, cogrouping each block of a group with each split of its queries."""
        quantiser = self.model.quantiser
        length = self.length
        reach = self.reach

        def search_block(queries: pa.Table, block: pa.Table) -> pa.Table:
            if not (len(queries) and len(block)):
                return _SHORTLIST_SCHEMA.empty_table()
            forms = queries[CLEAN_QUERY].combine_chunks()
            lower_bounds = queries["floor"].to_numpy()
            query_indices, shortlists = build_shortlists(
                vectorize(forms, quantiser.dim),
                lower_bounds,
                block,
                quantiser,
                length,
                reach,
            )
            return pa.table(
                [forms.take(query_indices), shortlists], schema=_SHORTLIST_SCHEMA
            )

        spark = probes.sparkSession
        tile_keys = ("group_id", "block", "share")
        target_split_rows = max(
            row_count(probes) // (2 * estimate_num_partitions(probes)), _MIN_QUERY_BLOCK
        )
        split_counts = _count_splits_per_group(
            probes, min(QUERY_BLOCK_ROWS.of(spark), target_split_rows)
        )
        # This list and the grid are bounded by the number of centroids. Literal group ids enable partition pruning.
        cells = cells.where(
            F.col("group_id").isin(split_counts.toArrow()["group_id"].to_pylist())
        )
        grid = materialize(
            cells.groupBy("group_id")
            .agg(F.max("block").alias("last_block"))
            .join(split_counts, "group_id")
        )
        tiled_queries = probes.join(F.broadcast(grid), "group_id").selectExpr(
            *(
                "group_id",
                "explode(sequence(0, last_block)) AS block",
                CLEAN_QUERY,
                "floor",
            ),
            f"pmod(xxhash64({CLEAN_QUERY}), shares) AS share",
        )
        tiled_cells = cells.join(F.broadcast(grid), "group_id").selectExpr(
            *cells.columns, "explode(sequence(0L, shares - 1)) AS share"
        )
        left, right = (
            df.repartition(estimate_num_partitions(probes, cells), *tile_keys).groupBy(
                *tile_keys
            )
            for df in (tiled_queries, tiled_cells)
        )
        return left.cogroup(right).applyInArrow(
            search_block, from_arrow_schema(_SHORTLIST_SCHEMA)
        )


def _form_id() -> Column:
    """Hash the cleaned form to an id. A collision only causes both forms to be shortlisted together."""
    return F.xxhash64(CLEAN_CANDIDATE)


def _count_splits_per_group(df: DataFrame, rows_per_split: int) -> DataFrame:
    return materialize(
        df.groupBy("group_id").agg(
            F.ceil(F.count("*") / rows_per_split).alias("shares")
        )
    )


def _first(
    df: DataFrame, k: int, partition_col: str, *order_by: Column | str
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked in ``place``. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(partition_col).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= k)


def _exact_cosine(dim: int) -> Column:
    def compute_cosines(queries: pa.Array, candidates: pa.Array) -> pa.Array:
        encoded_arrays = queries.dictionary_encode(), candidates.dictionary_encode()
        vectors = (
            vectorize(encoded.dictionary, dim)[encoded.indices.to_numpy()]
            for encoded in encoded_arrays
        )
        return pa.array(np.einsum("ij,ij->i", *vectors).round(COSINE_DECIMALS))

    return make_arrow_udf(compute_cosines, DoubleType())(CLEAN_QUERY, CLEAN_CANDIDATE)
