"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each
iteration roughly halves the length of a path, and the number of edges never grows.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fluewatch.plans.joins import lookup_join
from fluewatch.plans.lineage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node with its component's minimum node as parent, given edges (node, parent) with parent < node.

    The minimum nodes themselves have no output row.
    """
    edges = written(_contract_within_batches(edges))
    while not _is_star_forest(edges):
        edges = written(
            _contract_within_batches(_small_star(_large_star(edges)).distinct())
        )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("least"))
        .withColumnRenamed("node", "parent")
    )
    joined = lookup_join(edges, min_neighbours, ["parent"], "left")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child_node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return lookup_join(edges, min_neighbours, ["node"]).select(
        child_node.alias("node"), F.col("least").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "id")
    node_stats = endpoints.groupBy("id").agg(
        F.count("*").alias("n"), F.bool_or(F.col("role") == "node").alias("is_child")
    )
    return node_stats.where(F.col("is_child") & (F.col("n") > 1)).isEmpty()


def _contract_within_batches(edges: DataFrame) -> DataFrame:
    """Contract each Arrow batch of edges into equivalent stars with union-find, to reduce the number of iterations."""

    def contract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def find_root(parents: dict, node):
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        for batch in batches:
            parents: dict = {}
            for node, parent in zip(batch["node"], batch["parent"]):
                min_root, max_root = sorted(
                    (find_root(parents, node), find_root(parents, parent))
                )
                if min_root != max_root:
                    parents[max_root] = min_root
            if parents:
                yield pd.DataFrame(
                    {
                        "node": list(parents),
                        "parent": [find_root(parents, n) for n in parents],
                    }
                )

    edges = edges.select("node", "parent")
    return edges.mapInPandas(contract_batches, edges.schema)
