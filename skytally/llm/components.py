"""Connected components of a graph with 64-bit integer node ids."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, when

from skytally.llm.execution import (
    Batches,
    Columns,
    map_batches,
    item_row_indices,
    stage,
)


def build_spanning_edges(adjacency: DataFrame) -> DataFrame:
    """Reduce adjacency lists (`node`, `neighbours`) to edges from `node` to a smaller `parent`.

    Connectivity is preserved, but each batch emits at most one edge per node, so a dense cluster
    never expands into one row per pair.
    """

    def contract_edges(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            neighbours = batch["neighbours"]
            sources = batch["node"].to_numpy()[
                item_row_indices(neighbours.value_lengths().to_numpy())
            ]
            endpoints = np.concatenate([sources, neighbours.flatten().to_numpy()])
            nodes, endpoint_indices = np.unique(endpoints, return_inverse=True)
            roots = nodes[_find_roots(len(nodes), *np.split(endpoint_indices, 2))]
            yield {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}

    return map_batches(
        adjacency.select("node", "neighbours"), contract_edges, "node long, parent long"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's smallest node as `parent`. Root nodes are omitted.

    Each iteration links a node's other parents to its smallest parent and applies pointer jumping,
    until every component is a star. It uses only aggregations and joins, so no task has to hold a
    whole component.
    """
    while True:
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
        needs_relink = col("parent") != col("least")
        relinked = edges.join(min_parents, "node").select(
            when(needs_relink, col("parent")).otherwise(col("node")).alias("node"),
            col("least").alias("parent"),
            needs_relink.alias("moved"),
        )
        # A derived join key forces a plain shuffle on both sides, so Spark can split skewed
        # partitions caused by a large star.
        grandparents = min_parents.select(
            bitwise_not("node").alias("key"), col("least").alias("above")
        )
        edges = stage(
            relinked.join(grandparents, bitwise_not("parent") == col("key"), "left")
            .groupBy("node", coalesce("above", "parent").alias("parent"))
            .agg(F.max(col("moved") | col("above").isNotNull()).alias("moved")),
            "component-links",
        )
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def _find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to `num_nodes` - 1."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
