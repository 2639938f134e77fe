"""PageRank of a weighted graph, by power iteration: each step is a join and an aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.joins import BROADCAST_LIMIT_BYTES, size_in_bytes
from tripmill.storage.workspace import checkpoint

_STEPS_PER_CHECKPOINT = 4


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Compute (node, ``out_weight``, ``score``) from distinct (source, target, weight) edges.

    Scores are the stationary distribution of a random walk that follows an edge, chosen by weight,
    with probability ``damping``. Otherwise, and at dangling nodes, it teleports to a random node.
    If the scores are small enough to broadcast, the edges are not reshuffled.
    """
    edges = checkpoint(edges)
    endpoints = edges.select("source", "weight").union(edges.select("target", F.lit(0)))
    nodes = checkpoint(
        endpoints.groupBy("source").agg(F.sum("weight")).toDF("node", "out_weight")
    )
    node_count = max(nodes.count(), 1)
    can_broadcast = size_in_bytes(nodes) <= limit_bytes

    edge_prob = damping * F.col("weight") / F.col("out_weight")
    transitions = edges.withColumnRenamed("source", "node").join(nodes, "node")
    # Zero-probability self-loops keep nodes with no incoming edges in the result.
    self_loops = nodes.select("node", "node", F.lit(0.0))
    transitions = checkpoint(
        transitions.select("node", "target", edge_prob.alias("chance")).union(
            self_loops
        )
    )

    score = F.col("score")
    teleport_prob = F.when(F.col("out_weight") > 0, 1 - damping).otherwise(1.0)
    state = nodes.withColumn("score", F.lit(1 / node_count))
    teleport_mass = 1 - damping
    while True:
        scores = state.select("node", "score")
        for _ in range(_STEPS_PER_CHECKPOINT):
            contribs = transitions.join(
                F.broadcast(scores) if can_broadcast else scores, "node"
            )
            new_score = F.sum(F.col("chance") * score) + teleport_mass / node_count
            scores = contribs.groupBy("target").agg(new_score).toDF("node", "score")
        previous = state.select("node", "out_weight", score.alias("previous"))
        state = checkpoint(previous.join(scores, "node"))
        total, teleport_mass, delta = state.agg(
            F.sum(score),
            F.sum(score * teleport_prob),
            F.sum(F.abs(score - F.col("previous"))),
        ).first()
        if total is None or delta <= tolerance * total:
            return state.select(
                "node", "out_weight", (score / F.lit(total)).alias("score")
            )
