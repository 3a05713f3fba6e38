"""Tests for connected components and chain traversal on graphs with known structure."""

from collections import defaultdict

import pytest

from docketflow.operators.graphs import connected_components, follow_chains
from docketflow.session import MAX_GROUP_ROWS
from tests.helpers import configured, collect_sorted_tuples


@pytest.mark.parametrize("max_group_rows", ["1000000", "20"])
def test_connected_components_handles_long_path_star_and_separate_scopes(
    spark, max_group_rows
):
    path = [(1, n, n + 1) for n in range(300)]
    star = [(1, 1000, n) for n in range(1001, 1200)]
    other_scope_edges = [(2, 0, 1000), (2, 1000, 0), (2, 5, 5)]
    edges_df = spark.createDataFrame(
        path + star + other_scope_edges, "scope int, a int, b int"
    )
    with configured(spark, {MAX_GROUP_ROWS: max_group_rows}):
        labelled_nodes = collect_sorted_tuples(connected_components(edges_df, "scope"))

    members = defaultdict(list)
    for scope, node, component in labelled_nodes:
        members[scope, component].append(node)
    assert sorted(members.values()) == [
        [*range(301)],
        [0, 1000],
        [5],
        [*range(1000, 1200)],
    ]


@pytest.mark.parametrize("max_hops", [1, 4, 7])
def test_follow_chains_resolves_within_max_hops_or_returns_null(spark, max_hops):
    chain_edges = [(n, n - 1) for n in range(1, 10)]
    null_and_cycle_edges = [(20, None), (21, 20), (30, 31), (31, 30), (32, 30)]
    edges_df = spark.createDataFrame(
        chain_edges + null_and_cycle_edges, "node int, next int"
    )
    assert collect_sorted_tuples(follow_chains(edges_df, max_hops)) == [
        *((n, 0, n) if n <= max_hops else (n, None, None) for n in range(1, 10)),
        (20, 20, 0),
        (21, 20, 1),
        *((n, None, None) for n in (30, 31, 32)),
    ]
