"""Connected components of a graph stored as an edge list, with ``high`` > ``low`` in each edge."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandprep.llm.tables import join_lookup_table
from demandprep.session import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` in the edge list with its ``root``, the smallest node in its component.

    In each iteration, a node takes its smallest neighbour as its parent and is linked to its grandparent,
    and all other edges move to the parents of their endpoints (Liu and Tarjan, "Simple concurrent labeling
    algorithms for connected components", 2019). The edge count never grows, path lengths halve, and no task
    collects a node's adjacency list. Runs until convergence, materializing each iteration.
    """
    edges = saved(edges.select("high", "low", F.lit(True).alias("moved")))
    while not edges.filter("moved").isEmpty():
        parents = saved(edges.groupBy("high").agg(F.min("low").alias("parent")))
        parent_edges = parents.select(
            "high", F.col("parent").alias("low"), F.lit(False).alias("moved")
        )
        rewired_edges = (
            join_lookup_table(edges, parents, ["high"], "inner", spread_by="low")
            .filter(F.col("low") != F.col("parent"))
            .select("parent", "low", F.lit(True))
        )
        low_parent = F.coalesce("above", "low")
        edges = saved(
            join_lookup_table(
                parent_edges.union(rewired_edges),
                parents.toDF("low", "above"),
                ["low"],
                "left",
                spread_by="high",
            )
            .filter(low_parent != F.col("high"))
            .select(
                F.greatest("high", low_parent).alias("high"),
                F.least("high", low_parent).alias("low"),
                (F.col("moved") | F.isnotnull("above")).alias("moved"),
            )
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def reduce_to_star_edges(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to at most one per node, pointing to the smallest node in its local component."""
    nodes, endpoints = np.unique(np.concatenate([high, low]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes != nodes[roots]
    return nodes[is_leaf], nodes[roots[is_leaf]]
