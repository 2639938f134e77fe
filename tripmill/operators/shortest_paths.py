"""All-pairs shortest paths in a directed graph with positive integer costs.

Paths grow by one edge per iteration (Bellman-Ford), so the iteration in which a cost last improved
is also the minimum number of hops that achieves it.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.dedup import min_row_per_key
from tripmill.operators.joins import BROADCAST_LIMIT_BYTES, size_in_bytes
from tripmill.storage.workspace import checkpoint

PATH_SCHEMA = "source long, target long, cost long, hops int"

_UNREACHED = np.iinfo(np.int64).max


def shortest_paths(
    edges: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Compute ``PATH_SCHEMA`` rows from distinct (source, target, cost) edges with no self-loops.

    If the edges fit ``limit_bytes``, they are broadcast and the source nodes are distributed across
    tasks. Larger graphs use iterative joins. The edges are scanned several times, so checkpoint
    them first if they are expensive.
    """
    if size_in_bytes(edges) <= limit_bytes:
        return _paths_by_source(edges)
    return _paths_by_joins(edges)


def _paths_by_joins(edges: DataFrame) -> DataFrame:
    next_edges = edges.select("source", "target", "cost").toDF(
        "target", "next", "next_cost"
    )
    paths = edges.select("source", "target", "cost", F.lit(1).alias("hops"))
    for hops in count(1):
        frontier = paths.filter(F.col("hops") == hops)
        if frontier.isEmpty():
            return paths
        extended = (
            frontier.join(next_edges, "target")
            .filter(F.col("source") != F.col("next"))
            .select(
                "source", "next", F.col("cost") + F.col("next_cost"), F.lit(hops + 1)
            )
        )
        shortest = min_row_per_key(
            paths.union(extended), ["source", "target"], ["cost", "hops"]
        )
        paths = checkpoint(shortest)


def _paths_by_source(edges: DataFrame) -> DataFrame:
    sc = edges.sparkSession.sparkContext
    broadcast_edges = sc.broadcast(edges.select("source", "target", "cost").toArrow())

    def find_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources, targets, costs = (
            column.to_numpy() for column in broadcast_edges.value.columns
        )
        nodes = np.union1d(sources, targets)
        src_idx = nodes.searchsorted(sources)
        dst_idx = nodes.searchsorted(targets)
        for source in (
            node for batch in batches for node in batch["source"].to_numpy()
        ):
            dist, hops = _single_source_paths(
                nodes.searchsorted(source), len(nodes), src_idx, dst_idx, costs
            )
            reached = np.flatnonzero(hops)
            columns = [
                np.full(len(reached), source),
                nodes[reached],
                dist[reached],
                hops[reached],
            ]
            yield pa.record_batch(columns, names=["source", "target", "cost", "hops"])

    source_nodes = (
        edges.select("source").distinct().repartition(sc.defaultParallelism, "source")
    )
    return source_nodes.mapInArrow(find_paths, PATH_SCHEMA)


def _single_source_paths(
    source: int,
    node_count: int,
    src_idx: np.ndarray,
    dst_idx: np.ndarray,
    costs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's minimum cost and hop count from ``source``.

    The hop count is 0 for the source itself and for unreachable nodes.
    """
    dist = np.full(node_count, _UNREACHED)
    hops = np.zeros(node_count, np.int32)
    dist[source] = 0
    frontier = dist == 0
    for step in count(1):
        active, prev_dist = frontier[src_idx], dist.copy()
        np.minimum.at(dist, dst_idx[active], prev_dist[src_idx[active]] + costs[active])
        frontier = dist < prev_dist
        if not frontier.any():
            return dist, hops
        hops[frontier] = step
