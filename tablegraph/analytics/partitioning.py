"""Balanced graph partitioning with a small edge cut."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.analytics.adjacency import PartitionedAdjacency
from tablegraph.analytics.communities import modularity_communities
from tablegraph.errors import PlanError
from tablegraph.operators.joins import lookup_join
from tablegraph.operators.ordering import with_global_row_number, with_group_row_number
from tablegraph.scratch import materialize, save


def partition_graph(
    edges: DataFrame, n_parts: int, slack: float = 0.1, tolerance: float = 0.002
) -> DataFrame:
    """Return ``id`` and a zero-based ``part`` for every node in ``src`` or ``dst``.

    No partition exceeds ``1 + slack`` times the average size, plus one node. Nodes are sorted by
    their community hierarchy and divided into equal ranges, which splits few communities. They then
    move to the partition that most of their edges lead to, subject to its capacity, for as long as
    each round reduces the cut by more than a ``tolerance`` fraction of the edges.
    """
    if n_parts < 1 or slack < 0:
        raise PlanError(
            "there must be at least one part, and the slack must not be negative"
        )
    symmetric_edges = edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
    weighted_edges = save(
        symmetric_edges.groupBy("src", "dst").agg(F.count("*").alias("weight")),
        total=F.sum("weight"),
    )
    levels = modularity_communities(weighted_edges.rows, tolerance=5 * tolerance)
    community_path = F.sort_array(
        F.collect_list(F.struct(-F.col("level"), "community_id"))
    )
    nodes = save(levels.groupBy("id").agg(community_path.alias("lineage")))
    initial_part = F.expr(
        f"int(position * {n_parts} DIV {max(nodes.count, 1)}) AS part"
    )
    assignments = materialize(
        with_global_row_number(nodes.rows, ["lineage", "id"], "position").select(
            "id", initial_part
        )
    )

    capacity = math.floor((1 + slack) * nodes.count / n_parts) + 1
    best_assignments, best_cut = assignments, math.inf
    with PartitionedAdjacency(
        weighted_edges.rows.filter("src != dst"), few_hubs=True
    ) as graph:
        while True:
            move_gains = _compute_move_gains(graph, assignments)
            cut = move_gains.agg(F.expr("coalesce(sum(cut), 0)")).first()[0]
            if cut < best_cut:
                best_assignments = assignments
            if best_cut - cut <= tolerance * (weighted_edges.figures["total"] or 0):
                return best_assignments
            best_cut, assignments = cut, _apply_moves(
                assignments, move_gains, capacity, seed=cut
            )


def _compute_move_gains(
    graph: PartitionedAdjacency, assignments: DataFrame
) -> DataFrame:
    """Return each node's ``cut`` weight, best ``target`` partition and ``gain`` from moving there.

    Edges are symmetric, so a node's incoming messages show which partitions its edges lead to.
    """
    messages = graph.spread(assignments)
    weights_by_target = (
        (messages if graph.has_hubs else graph.gather(messages))
        .groupBy("id", F.col("part").alias("target"))
        .agg(F.sum("weight").alias("weight"), F.bool_or("own").alias("home"))
        .filter("weight IS NOT NULL")
    )
    internal_weight = "sum(if(home, weight, 0))"
    return materialize(
        weights_by_target.groupBy("id").agg(
            F.expr("max(struct(weight, target)).target AS target"),
            F.expr(f"max(weight) - {internal_weight} AS gain"),
            F.expr(f"sum(weight) - {internal_weight} AS cut"),
        )
    )


def _apply_moves(
    assignments: DataFrame, move_gains: DataFrame, capacity: int, seed: int
) -> DataFrame:
    """Move the highest-gain nodes, up to each target partition's current free capacity."""
    free_capacity = assignments.groupBy(F.col("part").alias("target")).agg(
        (capacity - F.count("*")).alias("room")
    )
    # Sample the candidates, since neighbours would swap partitions if all moved at once.
    candidates = move_gains.filter(f"gain > 0 AND pmod(xxhash64({seed}, id), 4) > 0")
    ranked = with_group_row_number(candidates, "target", [F.desc("gain"), "id"], "rank")
    moves = (
        lookup_join(ranked, free_capacity, "target")
        .filter("rank <= room")
        .select("id", "target")
    )
    return materialize(
        assignments.join(moves, "id", "left").selectExpr(
            "id", "coalesce(target, part) AS part"
        )
    )
