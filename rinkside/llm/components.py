"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkside.llm.frames import aggregate_by_key
from rinkside.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` has two integer columns. The number of iterations is logarithmic in component size,
    even for a chain, and no step collects a node's adjacency list.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    while True:
        directed_edges = materialize(directed_edges.filter("node != root").distinct())
        if _is_star_forest(directed_edges):
            return directed_edges
        directed_edges = _small_star(_large_star(directed_edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return degrees.filter("has_root AND n > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate_by_key(edges, "node", F.min("root")).toDF(
        "root", "lowest"
    )
    joined = edges.join(min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = edges.join(
        aggregate_by_key(edges, "node", F.min("root").alias("lowest")), "node"
    )
    return joined.selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
