"""Shortest paths and PageRank over a table of directed edges (`source`, `target` and a cost or weight).

Each iteration joins the state to the edges once and aggregates, so the query plan grows only
linearly. The state is checkpointed to shared storage every few iterations to truncate the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from hubtally.operators.joins import lookup, union_all
from hubtally.sources.scratch import ScratchSpace

CHECKPOINT_INTERVAL = 5


def shortest_paths(edges: DataFrame, source_node: int) -> DataFrame:
    """Return the minimum total `cost`, and fewest `hops` at that cost, for each `node` reachable from `source_node`.

    Costs must be non-negative integers. Edges are relaxed until convergence (Bellman-Ford), each round
    starting only from the frontier of nodes whose paths just improved.
    """
    spark = edges.sparkSession
    checkpoints = ScratchSpace(spark)
    best_paths = spark.range(1, numPartitions=1).selectExpr(
        f"bigint({source_node:d}) AS node",
        "named_struct('cost', 0L, 'hops', 0) AS way",
        "true AS is_open",
    )
    with ScratchSpace(spark) as scratch:
        # Zero-cost self-loops carry each node's current best path into the next iteration.
        forward_edge = expr(
            "struct(source AS node, target, bigint(cost) AS cost, 1 AS hops)"
        )
        self_loop = expr("struct(target AS node, target, 0L AS cost, 0 AS hops)")
        transitions = scratch.save(
            edges.select(inline(array(forward_edge, self_loop))).distinct()
        )
        while not best_paths.filter("is_open").isEmpty():
            frontier = best_paths.filter("is_open")
            for _ in range(CHECKPOINT_INTERVAL):
                frontier = _relax_edges(frontier, transitions)
            best_paths = checkpoints.save(
                _select_best_paths(
                    best_paths.withColumn("is_open", lit(False)).unionByName(frontier)
                )
            )
            checkpoints.discard(keep=1)
    return best_paths.select("node", "way.cost", "way.hops")


def _relax_edges(frontier: DataFrame, transitions: DataFrame) -> DataFrame:
    candidate_paths = lookup(transitions, frontier, ["node"], "inner").selectExpr(
        "target AS node",
        "named_struct('cost', way.cost + cost, 'hops', way.hops + hops) AS way",
        "hops > 0 AS is_open",
    )
    return _select_best_paths(candidate_paths)


def _select_best_paths(candidate_paths: DataFrame) -> DataFrame:
    """Select the best path per node. It stays open for expansion only if no closed path is at least as good."""
    best_path = F.min(struct("way", "is_open")).alias("winner")
    return (
        candidate_paths.groupBy("node")
        .agg(best_path)
        .select("node", "winner.way", "winner.is_open")
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return the PageRank `score` per `node` after `iterations` steps from a uniform distribution. Scores sum to 1.

    Each node distributes the `damping` fraction of its score over its outgoing edges in proportion to `weight`.
    The remainder, and the entire score of dangling nodes, is spread uniformly over all nodes. That mass is held
    in a virtual teleport node (null), so no iteration needs a global sum over the state.
    """
    spark = edges.sparkSession
    checkpoints = ScratchSpace(spark)
    teleport_node = lit(None).cast("bigint")
    with ScratchSpace(spark) as scratch:
        edges = scratch.save(edges)
        endpoints = expr(
            "inline(array(struct(source AS node, weight), struct(target AS node, 0 AS weight)))"
        )
        nodes = (
            edges.select(endpoints)
            .groupBy("node")
            .agg(F.sum("weight").alias("outflow"))
        )
        uniform_prob = 1.0 / max(nodes.count(), 1)

        edge_transitions = lookup(
            edges.withColumnRenamed("source", "node"), nodes, ["node"], "inner"
        ).select(
            "node", "target", (col("weight") / col("outflow") * damping).alias("share")
        )
        teleport_prob = when(col("outflow") > 0, 1 - damping).otherwise(1.0)
        node_transitions = union_all(
            [
                edge_transitions,
                nodes.select(
                    "node", teleport_node.alias("target"), teleport_prob.alias("share")
                ),
            ]
        )
        teleport_transitions = node_transitions.groupBy("target").agg(
            (F.sum("share") * uniform_prob).alias("share")
        )
        transitions = scratch.save(
            union_all(
                [
                    node_transitions,
                    teleport_transitions.withColumn("node", teleport_node),
                ]
            ).hint("rebalance")
        )

        scores = spark.range(1, numPartitions=1).select(
            teleport_node.alias("node"), lit(1.0).alias("score")
        )
        for iteration in range(iterations):
            if iteration and iteration % CHECKPOINT_INTERVAL == 0:
                scores = checkpoints.save(scores)
            scores = _propagate_scores(scores, transitions)

        self_loop = struct(
            col("node"), col("node").alias("target"), lit(1.0).alias("share")
        )
        teleport_edge = struct(
            teleport_node.alias("node"),
            col("node").alias("target"),
            lit(uniform_prob).alias("share"),
        )
        scores = checkpoints.save(
            _propagate_scores(
                scores, nodes.select(inline(array(self_loop, teleport_edge)))
            )
        )
    checkpoints.discard(keep=1)
    return scores


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    contributions = lookup(transitions, scores, ["node"], "inner", nulls_match=True)
    return (
        contributions.groupBy("target")
        .agg(expr("sum(score * share)"))
        .toDF("node", "score")
    )
