"""Connected components of an arbitrary graph, using the alternating large-star/small-star algorithm."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.steps import stored
from logweir.operators.lookup import lookup


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest node in its connected component.

    `edge_list` must have two columns. Each iteration preserves connectivity while flattening components into stars.
    The number of iterations is logarithmic even for a path graph, the edge count never grows, and a high-degree
    node does not overload a single task.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    )
    while True:
        edges = stored(edges.filter("node != root").distinct(), "edges")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg((F.max("is_leaf") & (F.count("*") > 1)).alias("busy"))
        .filter("busy")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = lookup(
        edges,
        _min_neighbours(edges).toDF("root", "least"),
        ["root"],
        spread_by=["node"],
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges), ["node"], spread_by=["root"])
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")
