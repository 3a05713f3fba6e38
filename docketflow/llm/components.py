"""Distributed connected components, labelled by minimum node id. No component is ever collected."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from docketflow.operators.joins import join_lookup
from docketflow.session import checkpoint


def connected_components(adjacency: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each row of ``adjacency`` has a 64-bit ``node`` and a possibly partial list of ``neighbours``.
    Each Arrow batch is first reduced to a spanning forest, so a dense cluster shuffles about one
    edge per node per batch. Large-star and small-star steps (Kiveris et al., 2014) then merge the
    forests. The number of iterations grows with the logarithm of the longest path.
    """
    forests = adjacency.select("node", "neighbours").mapInArrow(
        _build_local_forests, "node long, root long"
    )
    # Checkpoint first: a retried task may batch its rows differently, and the shuffle could then
    # mix edges from both attempts' forests.
    edges = checkpoint(forests).distinct()
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    joined = join_lookup(edges, _min_neighbours(edges).toDF("root", "least"), ["root"])
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _min_neighbours(edges), ["node"], "inner")
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined.select(node.alias("node"), col("least").alias("root")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").count() == 0


def _build_local_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        neighbours = batch["neighbours"]
        endpoints = [
            batch["node"].take(neighbours.value_parent_indices()),
            neighbours.flatten(),
        ]
        nodes, edges = np.unique(np.stack(endpoints), return_inverse=True)
        roots = nodes[_find_roots(edges.reshape(2, -1), len(nodes))]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def _find_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Find each node's minimum root using vectorised union-find with pointer jumping."""
    roots = np.arange(num_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
    return roots
