"""Graph algorithms whose iteration count is logarithmic in the graph size."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from docketflow.operators.joins import join_lookup
from docketflow.operators.ordered import has_group_larger_than
from docketflow.session import checkpoint, max_group_rows


def connected_components(edges: DataFrame, group_key: str) -> DataFrame:
    """Label each group's undirected graph, returning ``group_key``, ``node`` and ``component``.

    ``edges`` has the columns ``group_key``, ``a`` and ``b``. While any graph is too large for one
    task, all graphs are reduced by randomised contraction (Bögeholz, Brand and Todor, 2020): each
    node merges into the neighbour with the lowest hash, which removes a constant fraction of the
    nodes even from long chains. Union-find then labels each remaining graph.
    """
    return _label_components(
        checkpoint(edges.select(group_key, "a", "b").distinct()), group_key, seed=0
    )


def follow_chains(links: DataFrame, max_hops: int) -> DataFrame:
    """Follow ``next`` pointers to each chain's end, returning ``node``, ``end`` and ``hops``.

    ``links`` has one row per node. A chain ends at a node that has no row or a null ``next``.
    ``end`` and ``hops`` are null for cycles and for chains longer than ``max_hops``. Pointer
    jumping doubles the distance covered in each iteration, and only unresolved chains are extended.
    """
    paths = links.select(
        "node",
        coalesce("next", "node").alias("end"),
        isnotnull("next").cast("int").alias("hops"),
        isnull("next").alias("done"),
    )
    for _ in range(max_hops.bit_length()):
        paths = checkpoint(paths)
        successors = paths.selectExpr(
            "node AS end", "struct(end, hops, done) AS onward"
        )
        extended_paths = join_lookup(
            paths.filter("NOT done"), successors, ["end"]
        ).selectExpr(
            "node",
            "coalesce(onward.end, end) AS end",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.done, true) AS done",
        )
        paths = paths.filter("done").unionByName(extended_paths)
    is_resolved = col("done") & (col("hops") <= max_hops)
    return paths.select(
        "node", *(when(is_resolved, col(c)).alias(c) for c in ("end", "hops"))
    )


def _label_components(edges: DataFrame, group_key: str, seed: int) -> DataFrame:
    if not has_group_larger_than(
        edges, [group_key], max_group_rows(edges.sparkSession)
    ):
        schema = edges.selectExpr(
            group_key, "a AS node", "b AS component"
        ).schema.toNullable()
        return edges.groupBy(group_key).applyInArrow(_union_find, schema)

    def hash_node(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node")
        )

    node_mapping = checkpoint(
        edges.withColumn("node", explode(array("a", "b")))
        .groupBy(group_key, "node")
        .agg(F.min(least(hash_node("a"), hash_node("b")))["node"].alias("merged"))
    )
    for endpoint in ("a", "b"):
        mapped_edges = join_lookup(
            edges,
            node_mapping.withColumnRenamed("node", endpoint),
            [group_key, endpoint],
            "inner",
        )
        edges = mapped_edges.drop(endpoint).withColumnRenamed("merged", endpoint)
    contracted_edges = edges.filter("a != b").selectExpr(
        group_key, "least(a, b) AS a", "greatest(a, b) AS b"
    )
    labels = _label_components(
        checkpoint(contracted_edges.distinct()), group_key, seed + 1
    )
    labelled_nodes = join_lookup(
        node_mapping, labels.withColumnRenamed("node", "merged"), [group_key, "merged"]
    )
    component = coalesce("component", "merged").alias("component")
    return checkpoint(labelled_nodes.select(group_key, "node", component))


def _union_find(edges: pa.Table) -> pa.Table:
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
        parent[find_root(a)] = find_root(b)
    group_key = edges.column_names[0]
    nodes = list(parent)
    node_type = edges["a"].type
    return pa.table(
        {
            group_key: pa.repeat(edges[group_key][0], len(nodes)),
            "node": pa.array(nodes, node_type),
            "component": pa.array(map(find_root, nodes), node_type),
        }
    )
