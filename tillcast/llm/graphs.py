"""Distributed connected components and tree roots for graphs too large for one machine.

Each iteration is staged in the shared scratch directory. Neighbours of high-degree nodes are only
processed in aggregations and joins that Spark can split, and are never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillcast.sources import scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` to ``root``, the smallest node in its component.

    ``edges`` has the columns ``high`` and ``low``, with ``high > low``. Large-star and small-star
    steps alternate until every component is a star (Kiveris et al., 2014).
    """
    while True:
        edges = scratch.stage_as_parquet(edges.distinct(), "links")
        nodes = scratch.stage_as_parquet(_min_neighbours(edges), "nodes")
        if nodes.filter("n_links > 1").isEmpty():
            return nodes.selectExpr("node", "lowest AS root")
        edges = _small_star(_large_star(edges, nodes))


def find_tree_roots(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for each (``node``, ``parent``) edge of a forest.

    Uses pointer jumping, so a chain of n nodes takes log n iterations.
    """
    ancestors = edges.selectExpr(
        "node", "parent AS root", "1L AS depth", "false AS arrived"
    )
    while not ancestors.filter("NOT arrived").isEmpty():
        next_hops = ancestors.toDF("root", "next_root", "next_depth", "next_arrived")
        advanced = ancestors.filter("NOT arrived").join(next_hops, "root", "left")
        advanced = advanced.selectExpr(
            "node",
            "coalesce(next_root, root) AS root",
            "depth + coalesce(next_depth, 0) AS depth",
            "coalesce(next_arrived, true) AS arrived",
        )
        ancestors = scratch.stage_as_parquet(
            ancestors.filter("arrived").unionByName(advanced), "ancestors"
        )
    return ancestors.drop("arrived")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour and degree of each node that has a smaller neighbour.

    In a star, each of these nodes has degree 1.
    """
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
    nodes = adjacency.groupBy("node").agg(
        F.min("other").alias("lowest"), count("*").alias("n_links")
    )
    return nodes.filter("lowest < node")


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    joined = edges.join(nodes.withColumnRenamed("node", "low"), "low", "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(edges.groupBy("high").agg(F.min("low").alias("lowest")), "high")
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
