"""Algorithms on a graph in which two nodes are adjacent if they share a team.

``members`` has one row per ``node`` and ``team``, both integers, and ``nodes`` lists every
``node``. Messages are passed from nodes to their teams and back, so a large team of n members
costs n rows rather than n squared. ``members`` is read many times, so materialize it first.
"""

from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.operators.joins import repeated_join, salted_join
from tillroll.operators.overlap import grouped_overlaps
from tillroll.scratch import materialize
from tillroll.session import overridden, estimate_partition_count

_ITERATIONS_PER_JOB = 5
# A hub aggregates messages from a team, a single node, or an equivalence class ("kind") of
# nodes that belong to the same large teams.
_HUB = ["hub", "gathers"]


def assign_components(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Label each node with its component's ``group_id`` (the smallest node) and ``group_size``."""
    representatives = members.groupBy("team").agg(F.min("node").alias("leader"))
    star_edges = salted_join(members, representatives, ["team"], spread_by=["node"])
    components = connected_components(
        star_edges.select("node", "leader").toDF("a", "b")
    )
    labelled_nodes = materialize(
        nodes.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    stats = labelled_nodes.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return salted_join(labelled_nodes, stats, ["component"], spread_by=["node"]).drop(
        "component"
    )


def compute_shortest_paths(members: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search from the nodes in ``sources``, with no depth limit.

    Returns each reachable ``node`` with its ``distance`` in hops and its predecessor ``via``,
    the smallest neighbour that is one hop closer to a source.
    """
    levels = [
        materialize(sources.select("node", F.lit(None).cast("bigint").alias("via")))
    ]
    with (
        _pin_shuffle_partitions(members),
        repeated_join(members, ["node"], spread_by=["team"]) as join_on_node,
        repeated_join(members, ["team"], spread_by=["node"]) as join_on_team,
    ):
        while not levels[-1].isEmpty():
            teams = (
                join_on_node(levels[-1]).groupBy("team").agg(F.min("node").alias("via"))
            )
            neighbours = (
                join_on_team(teams).groupBy("node").agg(F.min("via").alias("via"))
            )
            # Edges are undirected, so any visited neighbour is in one of the last two levels.
            visited = reduce(DataFrame.union, levels[-2:])
            levels.append(materialize(neighbours.join(visited, "node", "left_anti")))
    return reduce(
        DataFrame.union,
        (
            level.withColumn("distance", F.lit(depth))
            for depth, level in enumerate(levels)
        ),
    )


def page_rank(
    nodes: DataFrame, members: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each node's ``degree`` and PageRank ``score``.

    Edges are unweighted. Isolated nodes distribute their score across all nodes. They all
    have the same score, so it is tracked as a single scalar across iterations.
    """
    send_routes, receive_routes = _build_hub_routes(members)
    node_count = max(nodes.count(), 1)
    isolated_score = 1 / node_count
    with (
        _pin_shuffle_partitions(members),
        repeated_join(send_routes, ["node"], spread_by=_HUB) as send,
        repeated_join(receive_routes, _HUB, spread_by=["node"]) as receive,
    ):

        def update_scores(scores: DataFrame, base_score: float) -> DataFrame:
            hub_totals = (
                send(scores)
                .groupBy(*_HUB)
                .agg(
                    F.expr("sum(if(degree > 0, score / degree, 0)) AS shares"),
                    F.expr("count(*) AS senders"),
                )
            )
            return (
                receive(hub_totals)
                .groupBy("node")
                .agg(
                    F.expr("sum(senders * factor) AS degree"),
                    (base_score + damping * F.expr("sum(shares * factor)")).alias(
                        "score"
                    ),
                )
            )

        # Run one update with zero scores to compute the degrees.
        zero_scores = (
            members.select("node")
            .distinct()
            .selectExpr("node", "0 AS degree", "0 AS score")
        )
        scores = materialize(update_scores(zero_scores, isolated_score))
        isolated_ratio = 1 - scores.filter("degree > 0").count() / node_count
        for iteration in range(1, iterations + 1):
            isolated_score = (
                1 - damping
            ) / node_count + damping * isolated_score * isolated_ratio
            scores = update_scores(scores, isolated_score)
            if iteration % _ITERATIONS_PER_JOB == 0 or iteration == iterations:
                scores = materialize(scores)
    return nodes.join(scores, "node", "left").fillna(
        {"degree": 0, "score": isolated_score}
    )


def _build_hub_routes(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the node-to-hub routes and the hub-to-node routes, the latter with a ``factor``.

    Summing over a node's teams counts the node itself once per team, and each neighbour once
    per shared team. Overcounting from large teams is corrected per equivalence class, and
    the remainder per node.
    """
    overlaps = grouped_overlaps(
        members.selectExpr("node AS set_id", "team AS element"), 2
    )
    classes = overlaps.kinds.withColumnRenamed("set_id", "node").filter("frequent > 1")
    team_routes = members.selectExpr(
        "node", "team AS hub", "'team' AS gathers", "1 AS factor"
    )
    self_corrections = (
        members.groupBy("node")
        .count()
        .join(classes, "node", "left")
        .selectExpr(
            "node", "node AS hub", "'node'", "coalesce(frequent, 1) - 1 - count"
        )
    )
    class_routes = classes.selectExpr("node", "kind", "'kind'")
    class_corrections = classes.join(overlaps.between_kinds, "kind").selectExpr(
        "node", "other_kind", "'kind'", "1 - shared"
    )
    pair_corrections = overlaps.pairs.selectExpr(
        "stack(2, set_a, set_b, set_b, set_a)",
        "'node'",
        "greatest(frequent, 1) - shared",
    )
    base_routes = team_routes.union(self_corrections)
    return base_routes.drop("factor").union(class_routes), materialize(
        base_routes.union(class_corrections).union(pair_corrections)
    )


def _pin_shuffle_partitions(members: DataFrame) -> AbstractContextManager:
    """Pin the shuffle partition count so that joins in a loop can reuse the partitioning."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(estimate_partition_count(members)),
    }
    return overridden(members.sparkSession, settings)
