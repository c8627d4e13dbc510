"""Weighted and unweighted shortest paths, and parent-child hierarchy resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.analytics.adjacency import (
    PartitionedAdjacency,
    out_degrees,
    propagate_min,
    join_node_attributes,
)
from tablegraph.analytics.chains import skip_chains
from tablegraph.operators.joins import lookup_join
from tablegraph.scratch import materialize, save


def find_max_degree_node(edges: DataFrame) -> DataFrame:
    """Return the ``id`` of the node with the highest out-degree, if any; the smallest id wins ties."""
    return out_degrees(edges).orderBy(F.desc("degree"), "id").limit(1).select("id")


def hop_distances(edges: DataFrame, source_nodes: DataFrame) -> DataFrame:
    """Return each node's ``id``, ``hops`` and smallest ``parent``, with nulls if unreachable."""
    distances = materialize(
        weighted_shortest_paths(
            edges.withColumn("weight", F.lit(1)), source_nodes
        ).drop("cost")
    )
    parent = F.expr("min(if(src_hops = dst_hops - 1, src, NULL)) AS parent")
    return (
        join_node_attributes(edges, distances, "src", "dst", how="left")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.min("dst_hops").alias("hops"), parent)
    )


def weighted_shortest_paths(edges: DataFrame, source_nodes: DataFrame) -> DataFrame:
    """Compute the shortest path to every node reachable from ``source_nodes``.

    Returns ``id``, the minimum ``cost`` and the fewest ``hops`` at that cost. ``edges`` must be
    distinct and have a positive integer ``weight``. Linear chains are traversed in one iteration.
    """
    source_nodes = materialize(source_nodes)
    shortcuts = (
        skip_chains(edges, source_nodes)
        .filter("NOT ring")
        .select("src", "dst", "weight", "hops")
    )
    initial_state = source_nodes.selectExpr(
        "id", "struct(0L AS cost, 0L AS hops) AS best"
    )
    with PartitionedAdjacency(shortcuts) as graph:
        distances = propagate_min(
            graph,
            initial_state,
            F.expr("struct(best.cost + weight AS cost, best.hops + hops AS hops)"),
        )
    return distances.selectExpr("id", "best.cost", "int(best.hops) AS hops")


def resolve_parent_chains(nodes: DataFrame) -> DataFrame:
    """Resolve each ``id`` to its topmost ancestor, returning ``status``, ``top`` and ``depth``.

    The status is ``rooted`` if the chain ends at a null parent, ``broken`` if it references an
    unknown id, and ``cycle`` if it never ends. Pointer jumping doubles the distance covered per
    iteration, so a chain of a million nodes takes twenty. Once an iteration resolves no new nodes,
    only cycles remain.
    """
    known_ids = nodes.selectExpr("id AS parent", "true AS known")
    initial_state = lookup_join(nodes, known_ids, "parent", "left").selectExpr(
        "id",
        "CASE WHEN parent IS NULL THEN 'rooted' WHEN known IS NULL THEN 'broken' END AS status",
        "if(known, parent, id) AS top",
        "if(known, 1L, 0L) AS depth",
    )
    state = save(initial_state, ended=F.count("status"))
    n_resolved = 0
    while n_resolved < state.figures["ended"] < state.count:
        n_resolved = state.figures["ended"]
        ancestors = state.rows.toDF("top", "its_status", "its_top", "its_depth")
        updated = lookup_join(
            state.rows.filter("status IS NULL"), ancestors, "top"
        ).selectExpr(
            "id", "its_status AS status", "its_top AS top", "depth + its_depth AS depth"
        )
        previous_state = state
        state = save(
            updated.union(state.rows.filter("status IS NOT NULL")),
            ended=F.count("status"),
        )
        previous_state.discard()
    return state.rows.selectExpr(
        "id",
        "coalesce(status, 'cycle') AS status",
        "if(status IS NULL, NULL, top) AS top",
        "int(if(status IS NULL, NULL, depth)) AS depth",
    )
