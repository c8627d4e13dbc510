"""Connected and strongly connected components."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.analytics.adjacency import (
    CHECKPOINT_INTERVAL,
    PartitionedAdjacency,
    iterate_until_converged,
    iterate,
    with_group_stats,
    join_node_attributes,
)
from tablegraph.analytics.chains import skip_chains
from tablegraph.operators.edges import undirected_edges
from tablegraph.operators.frames import union_all
from tablegraph.operators.joins import lookup_join
from tablegraph.scratch import materialize, save


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``id``, ``component_id`` (smallest member) and ``component_size``, ignoring direction.

    ``nodes`` is a single column of all edge endpoints and any isolated nodes. It may contain
    duplicates.

    In each pass, every node adopts the label with the lowest random rank within a few hops, and
    nodes with the same label are contracted. The graph shrinks by a constant factor per pass, so
    the number of passes is logarithmic in its size rather than dependent on its diameter (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """
    labels_by_pass: list[DataFrame] = []
    remaining = save(undirected_edges(edges, "src", "dst"))
    while remaining.count:
        with PartitionedAdjacency(remaining) as graph:
            initial_state = graph.edges.selectExpr(
                "src AS id", "src AS label"
            ).distinct()
            step = partial(_propagate_best_label, graph, len(labels_by_pass))
            labels_by_pass.append(iterate(initial_state, step, CHECKPOINT_INTERVAL))
            labelled_edges = join_node_attributes(
                graph.edges, labels_by_pass[-1], "src", "dst"
            )
            contracted_edges = labelled_edges.selectExpr(
                "src_label AS src", "dst_label AS dst"
            ).filter("src != dst")
            remaining = save(contracted_edges.distinct())
    remaining.discard()

    # Resolve labels backwards from the smallest graph so the full node list is joined only once.
    members = nodes.toDF("id").dropna().distinct().withColumn("label", F.col("id"))
    resolved = None
    for labels in reversed([members, *labels_by_pass]):
        if resolved is not None:
            label_mapping = resolved.toDF("label", "later_label")
            labels = lookup_join(labels, label_mapping, "label", "left")
            labels = labels.selectExpr("id", "coalesce(later_label, label) AS label")
        resolved = labels
    return _with_component_stats(resolved)


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id``, ``component_id`` and ``component_size`` for groups of mutually reachable nodes.

    Chains are first contracted to single edges. A chain's interior nodes belong to a component if
    both of its endpoints do, and a ring (an isolated cycle) forms its own component.
    """
    edges = materialize(edges)
    shortcuts = materialize(skip_chains(edges.withColumn("weight", F.lit(1))))
    labels = _label_cyclic_components(
        shortcuts.filter("NOT inner AND src != dst").select("src", "dst").distinct()
    )

    # Forward shortcuts link an interior node to its chain's start, and reversed ones to its end.
    reversed_edges = edges.selectExpr("dst AS src", "src AS dst", "1 AS weight")
    chain_endpoints = shortcuts.union(skip_chains(reversed_edges)).filter(
        "inner AND NOT ring"
    )
    interior_labels = (
        join_node_attributes(
            chain_endpoints.select("src", "dst"), labels, "src", how="left"
        )
        .selectExpr("dst AS id", "coalesce(src_label, src) AS label")
        .groupBy("id")
        .agg(F.expr("if(min(label) = max(label), min(label), NULL) AS label"))
    )
    ring_edges = shortcuts.filter("ring").select("src", "dst")
    ring_labels = connected_components(ring_edges, ring_edges.select("src")).selectExpr(
        "id", "component_id AS label"
    )
    nodes = edges.selectExpr("stack(2, src, dst) AS id").distinct()
    members = nodes.join(
        union_all([labels, interior_labels, ring_labels]), "id", "left"
    )
    return _with_component_stats(
        members.selectExpr("id", "coalesce(label, id) AS label")
    )


def _label_cyclic_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``label`` (a member's id) for nodes in components that contain a cycle.

    Each pass propagates the lowest-ranked labels forwards and backwards while trimming nodes with
    no incoming or no outgoing edges. If a node's two labels match, they identify its component. An
    edge whose endpoints differ in either label cannot lie on a cycle and is dropped.
    """
    bidirectional_expr = (
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, along)"
    )
    labels_by_pass = [edges.selectExpr("src AS id", "src AS label").limit(0)]
    remaining = save(edges.selectExpr(bidirectional_expr))
    while remaining.count:
        with PartitionedAdjacency(remaining) as graph:
            initial_state = (
                graph.edges.groupBy(F.col("src").alias("id"))
                .agg(
                    F.count_if(~F.col("along")).alias("n_in"),
                    F.count_if("along").alias("n_out"),
                )
                .selectExpr("*", "id AS reached_by", "id AS reaches", "true AS changed")
            )
            converged = iterate_until_converged(
                initial_state, partial(_exchange_labels, graph, len(labels_by_pass))
            )
            labels_by_pass.append(
                converged.filter("reached_by = reaches").selectExpr(
                    "id", "reaches AS label"
                )
            )
            unresolved = converged.filter("reached_by != reaches").select(
                "id", "reached_by", "reaches"
            )
            labels_match = (
                "src_reached_by = dst_reached_by AND src_reaches = dst_reaches"
            )
            remaining = join_node_attributes(
                graph.edges, unresolved, "src", "dst"
            ).filter(labels_match)
            remaining = save(remaining.select("src", "dst", "along"))
    remaining.discard()
    return materialize(union_all(labels_by_pass))


def _propagate_best_label(
    graph: PartitionedAdjacency, seed: int, state: DataFrame
) -> DataFrame:
    best_label = F.expr(f"min_by(label, xxhash64({seed}, label)) AS label")
    return graph.spread(state).groupBy("id").agg(best_label)


def _exchange_labels(
    graph: PartitionedAdjacency, seed: int, state: DataFrame
) -> DataFrame:
    """Run one step in which only changed nodes send their labels or signal they were trimmed."""
    is_untrimmed = "n_in > 0 AND n_out > 0"

    def best_label_expr(label_col: str, direction_filter: str) -> str:
        rank = f"if(own OR {direction_filter} AND {is_untrimmed}, xxhash64({seed}, {label_col}), NULL)"
        return f"min_by({label_col}, {rank}) AS {label_col}"

    def own_value_expr(name: str) -> str:
        return f"max(if(own AND {is_untrimmed}, {name}, NULL))"

    return (
        graph.spread(state, active="changed")
        .groupBy("id")
        .agg(
            F.expr(
                f"{own_value_expr('n_in')} - count_if(along AND NOT ({is_untrimmed})) AS n_in"
            ),
            F.expr(
                f"{own_value_expr('n_out')} - count_if(NOT along AND NOT ({is_untrimmed})) AS n_out"
            ),
            F.expr(best_label_expr("reached_by", "along")),
            F.expr(best_label_expr("reaches", "NOT along")),
            F.expr(f"{own_value_expr('reached_by')} AS old_reached_by"),
            F.expr(f"{own_value_expr('reaches')} AS old_reaches"),
        )
        .filter("old_reaches IS NOT NULL")
        .selectExpr(
            *("id", "n_in", "n_out", "reached_by", "reaches"),
            f"NOT ({is_untrimmed}) OR reached_by != old_reached_by OR reaches != old_reaches AS changed",
        )
    )


def _with_component_stats(members: DataFrame) -> DataFrame:
    return with_group_stats(materialize(members), "label").selectExpr(
        "id", "smallest AS component_id", "size AS component_size"
    )
