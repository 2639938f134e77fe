"""Connected components of a graph.

Alternates large-star and small-star operations (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014). Each step roughly halves path lengths, so long chains converge quickly.
"""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tripmill.storage.workspace import checkpoint


def connected_components(edges: DataFrame, hub_degree: int = 32) -> DataFrame:
    """Map each node of undirected edges (node, other) to ``root``, its component's minimum node.

    Roots have no row of their own. A hub is a node whose degree exceeds both ``hub_degree`` and the
    total degree per shuffle partition. Hub edges are salted across tasks to avoid skew.
    """
    n_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    oriented_edges = checkpoint(_orient_edges(edges))
    while True:
        converged, total_degree = _convergence_stats(oriented_edges)
        if converged:
            return oriented_edges.withColumnRenamed("other", "root")
        hub_threshold = max(hub_degree, total_degree // n_partitions)
        large_stars = _large_stars(
            with_min_node(_symmetrize_edges(oriented_edges), hub_threshold)
        )
        oriented_edges = checkpoint(
            _small_stars(with_min_node(large_stars, hub_threshold))
        )


def with_min_node(edges: DataFrame, hub_threshold: int) -> DataFrame:
    """Add ``least``, the minimum of ``node`` and its neighbours, to each edge (node, other).

    Only nodes with at most ``hub_threshold`` edges are shuffled to a single task. Hub minimums are
    aggregated and broadcast: with a threshold of one partition's share of the edges, there are
    fewer hubs than partitions.
    """
    node_stats = edges.groupBy("node").agg(
        F.min("other").alias("of_hub"), F.count("*").alias("degree")
    )
    hubs = F.broadcast(
        node_stats.filter(F.col("degree") > hub_threshold).drop("degree")
    )
    salt = F.when(F.isnotnull("of_hub"), F.col("other"))
    min_node = F.least(
        "node", "of_hub", F.min("other").over(Window.partitionBy("node", salt))
    )
    return edges.join(hubs, "node", "left").select(
        "node", "other", min_node.alias("least")
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("node", "other")
    oriented_edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("other")
    )
    return oriented_edges.filter(F.col("node") != F.col("other")).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _large_stars(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood (``least``)."""
    edges_to_larger = edges.filter(F.col("other") > F.col("node"))
    return edges_to_larger.select(
        F.col("other").alias("node"), F.col("least").alias("other")
    )


def _small_stars(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum (``least``)."""
    endpoint = F.explode(F.array("node", "other")).alias("node")
    return _orient_edges(edges.select(endpoint, F.col("least").alias("other")))


def _convergence_stats(edges: DataFrame) -> Row:
    """Return whether the graph has converged to stars, and its total degree.

    It has converged when every node with a smaller neighbour has degree 1.
    """
    degree = F.count("*").alias("degree")
    has_smaller_neighbour = F.bool_or(F.col("other") < F.col("node")).alias(
        "has_lesser"
    )
    node_stats = (
        _symmetrize_edges(edges).groupBy("node").agg(degree, has_smaller_neighbour)
    )
    n_internal_nodes = F.count_if(F.col("has_lesser") & (F.col("degree") > 1))
    return node_stats.agg(n_internal_nodes == 0, F.sum("degree")).first()
