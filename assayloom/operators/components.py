"""Connected components using alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in the graph diameter, and the edge count never increases. No step
collects a node's adjacency list: each aggregates a minimum per node and joins it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayloom.operators.lookup import lookup
from assayloom.sources.scratch import stage


def find_component_roots(pairs: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, the minimum node in its component. Root nodes are excluded.

    ``pairs`` has two columns, the endpoints of an undirected edge.
    """
    oriented_edges = pairs.select(
        F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias("low")
    )
    edges = stage(oriented_edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges.toDF("node", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("degree"))
    )
    return nodes.filter("least < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    joined_df = lookup(edges, {"low": min_neighbours}, spread_by=["high"])
    return joined_df.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined_df = lookup(edges, {"high": min_neighbours}, "inner", spread_by=["low"])
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()
