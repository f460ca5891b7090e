"""Connected components of a graph whose nodes are points in time and whose edges connect nearby nodes."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.sources.storage import materialize

_BLOCK_GROWTH_FACTOR = 256


def find_components_by_block(edges: DataFrame, block: int) -> DataFrame:
    """Label each `node` with its `component`, the smallest node reachable through `edges` (`node`, `other`).

    Blocks of `block` consecutive nodes are processed in parallel. Edges are short, so few cross a block boundary.
    Those that do form a much smaller graph over the per-block components, which is solved recursively with larger
    blocks. The number of iterations is therefore logarithmic in the time range and independent of path length.
    """

    def label_block_components(key: tuple, block_edges: pd.DataFrame) -> pd.DataFrame:
        return _union_find(block_edges).assign(block=key[0])

    node_block = F.expr(f"node div {block}")
    # Add self-loops so that every node also appears in its own block.
    all_edges = edges.selectExpr(
        "stack(2, node, other, other, other) AS (node, other)"
    ).distinct()
    labels = all_edges.groupBy(node_block.alias("block")).applyInPandas(
        label_block_components, "node long, component long, block long"
    )
    labels = materialize(labels, "block-components")
    local_labels = labels.where(F.col("block") == node_block).select(
        "node", "component"
    )
    cross_block_labels = labels.where(F.col("block") != node_block).select(
        "node", F.col("component").alias("other")
    )
    if cross_block_labels.isEmpty():
        return local_labels
    component_edges = local_labels.join(cross_block_labels, "node").select(
        F.col("component").alias("node"), "other"
    )
    merged_labels = find_components_by_block(
        component_edges, block * _BLOCK_GROWTH_FACTOR
    ).toDF("component", "joined")
    return local_labels.join(merged_labels, "component", "left").select(
        "node", F.coalesce("joined", "component").alias("component")
    )


def _union_find(edges: pd.DataFrame) -> pd.DataFrame:
    """Run union-find over the edges, using the smallest node of each set as its root."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for node, neighbor in zip(edges["node"].tolist(), edges["other"].tolist()):
        low, high = sorted((find_root(node), find_root(neighbor)))
        parent[high] = low
    nodes = list(parent)
    return pd.DataFrame(
        {"node": nodes, "component": [find_root(node) for node in nodes]}
    )
