"""Connected components of a graph given as an edge list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.limits import EDGES_PER_TASK
from feedsift.operators.joins import lookup_join
from feedsift.storage.scratch import materialize
from feedsift.storage.sizes import row_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, identified by a representative node.

    The graph is contracted until it fits in one task (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Each iteration maps every node to its lowest-hash neighbour, using a new seed
    each time, which removes a constant fraction of the nodes regardless of path length. The remaining graph is
    bounded in size and resolved in memory. High-degree nodes are only ever aggregated or joined with salting.
    The edges are read more than once, so materialize them first if they are expensive to compute.
    """
    max_edges = EDGES_PER_TASK.of(edges.sparkSession)
    edges = edges.toDF("a", "b")
    node_mappings = []
    while row_count(edges) > max_edges:
        node_mappings.append(
            materialize(_find_min_hash_neighbours(edges, len(node_mappings)))
        )
        edges = materialize(_contract_edges(edges, node_mappings[-1]))

    schema = edges.toDF("node", "component").schema.toNullable()
    labels = (
        edges.repartition(1)
        .groupBy(F.lit("remainder"))
        .applyInArrow(_resolve_components_locally, schema)
    )
    for node_mapping in reversed(node_mappings):
        resolved_labels = materialize(labels).toDF("component", "final")
        labels = lookup_join(node_mapping, resolved_labels, ["component"]).selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return labels


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_node} AS neighbour"
    )
    return endpoints.groupBy("node").agg(
        F.expr(f"min_by(neighbour, xxhash64({seed}, neighbour)) AS component")
    )


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges,
            node_mapping.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            "inner",
            spread_by=["a", "b"],
        )
    return (
        edges.filter("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def _resolve_components_locally(edges: pa.Table) -> pa.Table:
    endpoints = pc.dictionary_encode(
        pa.concat_arrays([*edges["a"].chunks, *edges["b"].chunks])
    )
    a, b = np.asarray(endpoints.indices).reshape(2, -1)
    root = np.arange(len(endpoints.dictionary))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.table(
        {"node": endpoints.dictionary, "component": endpoints.dictionary.take(root)}
    )
