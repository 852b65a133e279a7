"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components
in MapReduce and Beyond" (2014). The edge count never increases, and the number of iterations grows
only with the logarithm of a component's size, regardless of its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchment.sources.scratch import materialize

_EDGES_PER_TASK = 1_000_000

# Larger graphs use a sort-merge join, to avoid collecting and broadcasting their nodes at each step.
MAX_BROADCAST_EDGES = 50_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for a two-column edge list.

    A component's id is its smallest node. These root nodes and isolated nodes are omitted, so any
    node missing from the result is its own component id.
    """
    current_edges = (
        edges.toDF("one", "two")
        .filter("one <> two")
        .selectExpr("greatest(one, two) AS node", "least(one, two) AS other")
    )
    current_edges = materialize(current_edges.distinct())
    # The edge count never increases, so the initial count can size the partitions for every step.
    num_edges = current_edges.count()
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism, num_edges // _EDGES_PER_TASK
    )

    def find_min_neighbours(edges_df: DataFrame) -> DataFrame:
        """Materialize each node's smallest neighbour, so Spark has size statistics for skew joins."""
        min_neighbours = edges_df.groupBy("node").agg(F.min("other").alias("smallest"))
        min_neighbours = materialize(min_neighbours.coalesce(num_partitions))
        return (
            min_neighbours.hint("merge")
            if num_edges > MAX_BROADCAST_EDGES
            else min_neighbours
        )

    while not _is_star_forest(current_edges, num_partitions):
        next_edges = _large_star(current_edges, find_min_neighbours(current_edges))
        next_edges = _small_star(next_edges, find_min_neighbours(next_edges))
        current_edges = materialize(next_edges.distinct().coalesce(num_partitions))
    return current_edges.toDF("node", "component")


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return edges.join(
        min_neighbours.withColumnRenamed("node", "other"), "other", "left"
    ).selectExpr("node", "coalesce(smallest, other) AS other")


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return edges.join(min_neighbours, "node").selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    )


def _is_star_forest(edges: DataFrame, num_partitions: int) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.bool_or("points").alias("points")
    )
    return degrees.filter("points AND links > 1").coalesce(num_partitions).count() == 0
