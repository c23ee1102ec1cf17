"""Connected components by alternating star operations (Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.common.staging import staged


def connected_components(input_edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by the smallest reachable node.

    ``input_edges`` has two long columns. A chain of n nodes takes about 2 log n iterations. Each is staged in
    ``scratch_dir``, which the result reads from. A node's edges are pre-aggregated within tasks and then
    joined to a staged table, which lets Spark split the skewed partitions of high-degree nodes.
    """
    edges = input_edges.toDF("one", "other").filter("one != other")
    use_large_star = False
    edges = edges.selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
    while True:
        edges = staged(edges.distinct(), scratch_dir)
        adjacency = edges.selectExpr(
            "inline(array((high AS node, low AS neighbour), (low AS node, high AS neighbour)))"
        )
        nodes = adjacency.groupBy("node").agg(
            F.min("neighbour").alias("lowest"), F.count("*").alias("degree")
        )
        # The graph has converged to stars once every node with a smaller neighbour has degree 1.
        unconverged_nodes = staged(
            nodes.filter("lowest < node AND degree > 1").drop("degree"), scratch_dir
        )
        if not unconverged_nodes.count():
            return edges.union(edges.select("low", "low").distinct()).toDF(
                "node", "component"
            )
        edges = (
            _large_star(edges, unconverged_nodes)
            if use_large_star
            else _small_star(edges, unconverged_nodes)
        )
        use_large_star = not use_large_star


def _small_star(edges: DataFrame, unconverged_nodes: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined_edges = edges.join(unconverged_nodes, F.expr("high = node"), "left")
    return joined_edges.selectExpr(
        "IF(lowest < low, low, high) AS high", "least(lowest, low) AS low"
    )


def _large_star(edges: DataFrame, unconverged_nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    return edges.join(unconverged_nodes, F.expr("low = node"), "left").selectExpr(
        "high", "least(lowest, low) AS low"
    )
