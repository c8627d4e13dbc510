"""Community detection by label propagation and modularity optimization (Louvain)."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.analytics.adjacency import (
    PartitionedAdjacency,
    Step,
    iterate,
    with_group_stats,
    join_node_attributes,
)
from tablegraph.analytics.choices import choose_at_once, choose_in_steps
from tablegraph.operators.frames import union_all
from tablegraph.operators.joins import lookup_join
from tablegraph.scratch import MaterializedTable, materialize, save

log = logging.getLogger(__name__)

# Percentage of nodes allowed to move per sweep. If all could move, neighbours would oscillate.
_MOVE_PERCENT = 70

# Pulling from a neighbour costs two shuffles and pushing costs one. Once less than this fraction of
# the weight moves, pulling for the few active nodes is cheaper than pushing from every node.
_CALM_SHARE = 0.05


def label_propagation(graph: PartitionedAdjacency, iterations: int = 10) -> DataFrame:
    """Return ``id``, ``community_id`` and ``community_size`` after exactly ``iterations`` rounds.

    All nodes synchronously adopt the most frequent label among themselves and their neighbours.
    Ties go to the smallest label, so the result is deterministic.
    """

    def step(state: DataFrame) -> DataFrame:
        votes = graph.spread(state).groupBy("id", "label").count()
        return votes.groupBy("id").agg(
            F.expr("min(struct(-count, label)).label AS label")
        )

    initial_state = graph.edges.selectExpr("src AS id", "src AS label").distinct()
    labels = iterate(initial_state, step, iterations)
    return with_group_stats(labels, "label").selectExpr(
        "id", "label AS community_id", "size AS community_size"
    )


def modularity_communities(
    edges: DataFrame, resolution: float = 1.0, tolerance: float = 0.002
) -> DataFrame:
    """Return a community hierarchy with one row per ``id`` and ``level``; level 1 is the finest.

    ``edges`` must contain every pair once in each direction, with a positive ``weight``. Each row
    has the ``community_id`` (its smallest member), the ``community_size`` and the ``modularity`` of
    the whole level, which increases with each level.

    This is a parallel variant of the Louvain method (Blondel et al., "Fast unfolding of
    communities in large networks", 2008). Nodes move to the neighbouring community with the largest
    modularity gain, communities are contracted into single nodes, and the process repeats. Sweeps
    and levels continue while they improve modularity by at least ``tolerance``. Once few nodes
    move, a sweep evaluates only those nodes and their neighbours.
    """
    current = _CoarsenedGraph.of(edges)
    levels: list[DataFrame] = []
    members, best_modularity = None, None
    while True:
        communities = _run_local_moves(current, resolution, tolerance, seed=len(levels))
        grouped_edges = join_node_attributes(
            current.edges.rows, communities, "src", "dst"
        ).groupBy(
            F.col("src_community").alias("src"), F.col("dst_community").alias("dst")
        )
        previous = current
        current = _CoarsenedGraph.of(grouped_edges.agg(F.sum("weight").alias("weight")))
        previous.edges.discard()
        modularity = current.modularity(resolution)
        if best_modularity is not None and modularity < best_modularity + tolerance:
            break
        if members is not None:
            parents = communities.toDF("community", "parent")
            communities = materialize(
                lookup_join(members, parents, "community").selectExpr(
                    "id", "parent AS community"
                )
            )
        members, best_modularity = communities, modularity
        log.info("level %d has modularity %.4f", len(levels) + 1, modularity)
        levels.append(
            with_group_stats(members, "community").select(
                "id",
                F.lit(len(levels) + 1).alias("level"),
                F.col("smallest").alias("community_id"),
                F.col("size").alias("community_size"),
                F.lit(modularity).alias("modularity"),
            )
        )
    return union_all(levels)


@dataclass(frozen=True)
class _CoarsenedGraph:
    """A graph of contracted communities, where a self-loop holds a community's internal weight."""

    edges: MaterializedTable
    strengths: MaterializedTable

    @classmethod
    def of(cls, edges: DataFrame) -> _CoarsenedGraph:
        weighted_edges = edges.select("src", "dst", F.col("weight").cast("double"))
        internal_weight = F.expr("sum(if(src = dst, weight, 0))")
        edge_table = save(weighted_edges, total=F.sum("weight"), inside=internal_weight)
        strengths = edge_table.rows.groupBy(F.col("src").alias("id")).agg(
            F.sum("weight").alias("strength")
        )
        return cls(
            edge_table, save(strengths, squares=F.expr("sum(strength * strength)"))
        )

    def modularity(self, resolution: float) -> float:
        """Return the modularity with each node treated as its own community."""
        total_weight = self.edges.figures["total"]
        if not total_weight:
            return 0.0
        expected = self.strengths.figures["squares"] / total_weight**2
        return self.edges.figures["inside"] / total_weight - resolution * expected


def _run_local_moves(
    level: _CoarsenedGraph, resolution: float, tolerance: float, seed: int
) -> DataFrame:
    """Run local-move sweeps from singleton communities and return ``id`` and ``community``."""
    edges = level.edges.rows
    strengths = level.strengths.rows
    total_weight = level.edges.figures["total"] or 1.0
    metric_exprs = {"gain": "gain", "worth": "worth", "moved": "if(moved, strength, 0)"}
    metrics = {
        name: F.expr(f"coalesce(sum({expr}), 0D) / {total_weight}D")
        for name, expr in metric_exprs.items()
    }
    state = strengths.selectExpr(
        "id", "strength", "id AS community", "0D AS links", "0 AS sweep"
    )
    non_loop_edges = join_node_attributes(edges, strengths, "dst").filter("src != dst")
    with PartitionedAdjacency(non_loop_edges, few_hubs=True) as graph:
        choose = choose_in_steps if graph.has_hubs else partial(choose_at_once, graph)
        previous, n_completed, score_history = None, 0, {}
        while True:
            few_moved = previous and previous.figures["moved"] < _CALM_SHARE
            gather, n_sweeps = (
                (_gather_active_messages, 1) if few_moved else (_gather_all_messages, 2)
            )
            # A sweep reads the state more than once, so checkpoint each one to avoid recomputation.
            for _ in range(n_sweeps):
                next_state = _run_sweep(
                    partial(gather, graph, state),
                    resolution / total_weight,
                    seed,
                    state,
                    choose,
                )
                checkpoint = save(next_state, **metrics)
                if previous:
                    previous.discard()
                previous, state = checkpoint, checkpoint.rows
            # Simultaneous moves can cancel out, so check the actual gain as well as the potential
            # gain. Modularity is the sum of the nodes' current scores (``worth``) plus a constant.
            # Compare over at least two sweeps, since one may sample no node that would gain.
            n_completed += n_sweeps
            earlier_scores = [
                score
                for sweep, score in score_history.items()
                if sweep <= n_completed - 2
            ]
            score_history[n_completed] = checkpoint.figures["worth"]
            actual_gain = (
                score_history[n_completed] - earlier_scores[-1]
                if earlier_scores
                else tolerance
            )
            if min(2 * checkpoint.figures["gain"], actual_gain) < tolerance:
                break
    return state.select("id", "community")


def _with_community_volumes(state: DataFrame, last_saved: DataFrame) -> DataFrame:
    volumes = state.groupBy("community").agg(F.sum("strength").alias("volume"))
    return lookup_join(state, volumes, "community", like=last_saved)


def _gather_all_messages(
    graph: PartitionedAdjacency, last_saved: DataFrame, state: DataFrame
) -> DataFrame:
    """Return every node's ``own`` row, plus one message per neighbour with its ``community``."""
    messages = graph.spread(_with_community_volumes(state, last_saved))
    return messages.withColumn("strength", F.coalesce("dst_strength", "strength"))


def _gather_active_messages(
    graph: PartitionedAdjacency, last_saved: DataFrame, state: DataFrame
) -> DataFrame:
    """Return every node's ``own`` row, plus neighbour messages for active nodes only.

    A node is active if it had a positive gain in the last sweep or one of its neighbours moved.
    """
    with_volumes = _with_community_volumes(state, last_saved)
    affected_nodes = graph.send(state.filter("moved").select("id")).select(
        "id", "dst_strength"
    )
    active_nodes = (
        state.filter("gain > 0")
        .select("id", "strength")
        .union(affected_nodes)
        .distinct()
    )
    requests = graph.send(active_nodes.withColumn("asker", F.col("id")))
    assignments = with_volumes.select("id", "community", "volume")
    neighbours = graph.edges.select("dst")
    responses = lookup_join(
        requests, assignments, "id", like=neighbours.toDF("id")
    ).selectExpr(
        "asker AS id", "false AS own", "strength", "community", "volume", "weight"
    )
    return with_volumes.withColumn("own", F.lit(True)).unionByName(
        responses, allowMissingColumns=True
    )


def _run_sweep(
    hear: Step,
    price: float,
    seed: int,
    state: DataFrame,
    choose: Callable[[DataFrame, float], DataFrame] = choose_in_steps,
) -> DataFrame:
    """Move a sample of nodes to their best community; ``gain`` is the improvement over staying.

    A node that receives no neighbour messages keeps its community and its ``links`` value.
    """
    may_move = f"pmod(xxhash64({seed}, sweep, id), 100) < {_MOVE_PERCENT}"
    return (
        choose(hear(state), price)
        .withColumn("worth", F.expr("links - cost"))
        .withColumn("gain", F.expr("greatest(offer - worth, 0D)"))
        .withColumn("moved", F.expr(f"gain > 0 AND {may_move}"))
        .selectExpr(
            *("id", "strength", "links", "gain", "worth", "moved"),
            "if(moved, best, home) AS community",
            "sweep + 1 AS sweep",
        )
    )
