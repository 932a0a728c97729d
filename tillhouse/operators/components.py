"""Connected components using alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of edges never grows, and a chain of n nodes converges in about log(n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import advance, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no row of their own.

    ``edges`` must have two columns, the endpoints of each undirected edge.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    current_edges = materialize(oriented_edges.filter("high != low").distinct())
    while not _has_converged(current_edges):
        current_edges = advance(current_edges, _small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "root")


def _smallest_neighbours(edges: DataFrame, key_column: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", key_column)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _smallest_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = lookup_join(edges, _smallest_neighbours(edges, "high"), "high")
    source_node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined.select(
        source_node.alias("high"), col("smallest").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("side", "node"))
    node_degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), F.min("side").alias("side")
    )
    return node_degrees.filter("side = 0 and links > 1").isEmpty()
