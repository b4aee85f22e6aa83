"""Group part numbers that refer to the same product, using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsift.functions.text import normalize_part_number
from feedsift.matching.exact import stricter_cutoffs
from feedsift.matching.similarity_join import similarity_join
from feedsift.matching.strings import CLEAN_CANDIDATE, CLEAN_QUERY
from feedsift.operators.components import connected_components
from feedsift.operators.joins import lookup_join
from feedsift.storage.scratch import materialize


def cluster_spellings(
    spend: DataFrame, cutoff: float = 90, tolerance: float = 0.25
) -> DataFrame:
    """Cluster the invoiced part numbers by transitive fuzzy matching.

    Returns:
        Each ``vpn`` with a non-empty cleaned form, with ``cluster_id`` (the cluster's smallest form), ``cluster_size``
        and ``preferred_vpn`` (the cluster's most frequently invoiced spelling).
    """
    spellings = materialize(
        spend.groupBy("vpn")
        .count()
        .withColumn("node", normalize_part_number("vpn"))
        .filter("node != ''")
    )
    members = _with_component(
        spellings, _build_edges(spellings.select("node"), cutoff, tolerance)
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.expr("min_by(vpn, struct(-count, vpn)) AS preferred_vpn"),
    )
    return lookup_join(members, clusters, ["component"], "inner", ["vpn"]).select(
        "vpn", *clusters.columns[1:]
    )


def group_linked_part_numbers(feed: DataFrame) -> DataFrame:
    """Group vendor ('v:...') and distributor ('d:...') part numbers that are linked by contract lines.

    Returns:
        Each ``node`` with ``group_id`` (the group's smallest node) and ``group_size``.
    """
    columns_by_prefix = {"v": "vendor_part_no", "d": "distributor_part_no"}
    endpoints = [
        F.concat(
            F.lit(f"{prefix}:"), F.nullif(normalize_part_number(column), F.lit(""))
        ).alias(prefix)
        for prefix, column in columns_by_prefix.items()
    ]
    lines = materialize(
        feed.filter("record_type = 'Line'")
        .select(*columns_by_prefix.values())
        .distinct()
        .select(*endpoints)
    )
    nodes = lines.selectExpr("explode(array(v, d)) AS node").dropna().distinct()
    members = _with_component(nodes, lines.dropna())
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"], "inner", ["node"]).drop(
        "component"
    )


def _build_edges(forms: DataFrame, cutoff: float, tolerance: float) -> DataFrame:
    """Return a subset of the matching pairs that yields the same connected components as the full set.

    Potentially huge families of long part numbers are connected first using stricter cutoffs. Later passes skip the
    many remaining pairs within each component, since those edges would be redundant.
    """

    def find_edges(nodes: DataFrame, min_ratio: float) -> DataFrame:
        options = {
            "cutoff": F.lit(float(min_ratio)),
            "tolerance": F.lit(float(tolerance)),
        }
        requests = nodes.withColumnRenamed("node", CLEAN_QUERY).withColumns(options)
        similar_pairs = similarity_join(
            requests, nodes.withColumnRenamed("node", CLEAN_CANDIDATE), mutual=True
        )
        dedup_condition = f"length({CLEAN_QUERY}) != length({CLEAN_CANDIDATE}) OR {CLEAN_QUERY} > {CLEAN_CANDIDATE}"
        return materialize(
            similar_pairs.filter(dedup_condition).select(CLEAN_QUERY, CLEAN_CANDIDATE)
        )

    forms = materialize(forms.distinct())
    strictest_cutoff, *looser_cutoffs = [
        *stricter_cutoffs(forms.toDF(CLEAN_QUERY), cutoff),
        cutoff,
    ]
    edges = find_edges(forms, strictest_cutoff)
    for threshold in looser_cutoffs:
        edges = edges.union(
            find_edges(
                materialize(forms.join(connected_components(edges), "node", "left")),
                threshold,
            )
        )
    return edges


def _with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = lookup_join(nodes, materialize(connected_components(edges)), ["node"])
    return materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
