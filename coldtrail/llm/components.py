"""Distributed connected components for graphs too large for a single task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrail.workspace import materialize


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an in-memory edge list to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(0), endpoints.min(0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component. Roots get no row.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which converge in about log n rounds even
    on a path graph. Each node's minimum neighbour is aggregated before the shuffle and materialized, so a high-degree
    node is just a skewed key in a regular join, which Spark can split.
    """
    non_loop_edges = edges.toDF("one", "other").where("one <> other")
    edges = materialize(
        non_loop_edges.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    while True:
        symmetric_edges = edges.selectExpr(
            "stack(2, node, root, root, node) AS (centre, neighbour)"
        )
        # The graph has not converged to stars while any node has both a smaller neighbour and a second neighbour.
        unconverged = materialize(
            symmetric_edges.groupBy("centre")
            .agg(
                F.min("neighbour").alias("least"), F.max("neighbour").alias("greatest")
            )
            .where("least < centre AND least < greatest")
            .select("centre", "least")
        )
        if unconverged.isEmpty():
            return edges
        large_star = edges.join(unconverged, F.col("root") == F.col("centre"), "left")
        edges = materialize(
            _small_star(
                materialize(
                    large_star.select("node", F.coalesce("least", "root").alias("root"))
                )
            )
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("root").alias("least"))
    )
    joined = edges.join(min_neighbours, "node")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
