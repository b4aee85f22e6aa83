"""Test that clustering searches for each undirected edge from only one endpoint."""

from __future__ import annotations

from feedsift.matching import groups
from tests.building import table
from tests.comparing import collect_rows


def test_each_edge_is_found_once(spark):
    nodes_df = table(
        spark, "node string", [("abcdefghij",), ("abcdefghi",), ("abcdefghix",)]
    )
    edges = [
        sorted(edge) for edge in collect_rows(groups._build_edges(nodes_df, 90, 0.25))
    ]
    assert sorted(edges) == [
        ["abcdefghi", "abcdefghij"],
        ["abcdefghi", "abcdefghix"],
        ["abcdefghij", "abcdefghix"],
    ]


def test_keeps_edge_found_only_from_shorter_string(spark):
    # With zero tolerance, a 10-character string still allows a length difference of 3; an 11-character one allows none.
    spend_df = table(spark, "vpn string", [("abcdefghij",), ("abcdefghijk",)])
    assert collect_rows(
        groups.cluster_spellings(spend_df, tolerance=0).select("cluster_size")
    ) == [(2,), (2,)]
