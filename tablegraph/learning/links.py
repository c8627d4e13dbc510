"""Link prediction for undirected graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.analytics.adjacency import out_degrees, join_node_attributes
from tablegraph.operators.joins import lookup_join, tiled_join
from tablegraph.operators.ordering import with_group_row_number
from tablegraph.scratch import materialize, save
from tablegraph.settings import HOT_KEY_ROWS, HUB_DEGREE

# Weight of the candidate's log degree, which is added to the common-neighbour score.
POPULARITY_WEIGHT = 0.01

# Each iteration multiplies the scan depth into a hub's ranked neighbours by this factor.
_DEPTH_GROWTH_FACTOR = 4

# Scores that differ by less than this are treated as tied.
_EPSILON = 1e-12


def predict_links(edges: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each ``id``'s top non-neighbours: 1-based ``position``, ``candidate`` and ``score``.

    The score is the resource allocation index, ``1 / degree`` summed over all common neighbours
    (Zhou, Lü and Zhang, "Predicting missing links via local information", 2009), plus a small
    popularity term for the candidate. The ranking is exact over all nodes without enumerating every
    pair of a hub's neighbours. Each node scans the neighbours of its hubs in descending degree
    order. A candidate's contribution from hubs is at most the weight of the smallest shared hub and
    the node's larger hubs, so a scan stops once that bound cannot beat the node's k-th best score.
    """
    hub_degree = HUB_DEGREE.get(edges.sparkSession)
    nodes = materialize(out_degrees(edges))
    adjacency = materialize(
        join_node_attributes(edges, nodes, "src").selectExpr(
            "src AS via", "src_degree AS size", "dst AS id"
        )
    )
    non_hub_edges = adjacency.filter(F.col("size").between(2, hub_degree))
    two_hop_pairs = tiled_join(
        non_hub_edges.selectExpr("via", "id", "1 / size AS close"),
        non_hub_edges.selectExpr("via", "id AS candidate"),
        "via",
    )
    hubs = (
        adjacency.filter(F.col("size") > hub_degree)
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("size", "via"))).alias("hubs"))
    )
    empty_hubs = F.array().cast(hubs.schema["hubs"].dataType)
    nodes = materialize(
        nodes.join(hubs, "id", "left").withColumn(
            "hubs", F.coalesce("hubs", empty_hubs)
        )
    )
    groups = _build_candidate_groups(nodes)
    ranked_members = materialize(
        with_group_row_number(groups, "circle", [F.desc("degree"), "id"], "rank")
    )

    # This depth leaves at least ``top_k`` candidates after excluding the node and its neighbours.
    initial_depth_expr = f"degree + {top_k + 1} AS last"
    scans = groups.selectExpr(
        "id", "circle", "weight", "1L AS first", initial_depth_expr
    )
    candidates = two_hop_pairs
    while True:
        pairs = candidates.select("id", "candidate", "close").union(
            _expand_candidates(scans, ranked_members)
        )
        candidates = materialize(_select_top_candidates(pairs, edges, nodes, top_k))
        active_scans = save(
            _extend_walks(
                scans, ranked_members, candidates.filter(F.col("position") == top_k)
            )
        )
        if not active_scans.count:
            return candidates.select("id", "position", "candidate", "score")
        scans = active_scans.rows


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Assign each node to one candidate group (``circle``) per adjacent hub and to a global group.

    Rows carry ``id``, ``degree`` and ``weight``, the sum of ``1 / size`` over that hub and all of
    the node's larger hubs.
    """
    hub_window = Window.partitionBy("id").orderBy(F.desc("size"), F.desc("via"))
    weight = F.sum(1 / F.col("size")).over(hub_window).alias("weight")
    hub_groups = nodes.select("id", "degree", F.inline("hubs")).select(
        "id", "degree", F.col("via").cast("string").alias("circle"), weight
    )
    return hub_groups.union(nodes.selectExpr("id", "degree", "'everyone'", "0D"))


def _expand_candidates(scans: DataFrame, ranked_members: DataFrame) -> DataFrame:
    """Pair each scan's node with the members of its group from rank ``first`` to ``last``."""
    # Repartition the rank range in blocks to avoid skew, so no single task explodes all of a hub's.
    block_size = HOT_KEY_ROWS.get(scans.sparkSession)
    requested_ranks = (
        scans.selectExpr(
            "id",
            "circle",
            "last",
            f"explode(sequence(first, last, {block_size})) AS low",
        )
        .repartition("id", "low")
        .withColumn(
            "rank",
            F.expr(f"explode(sequence(low, least(low + {block_size - 1}, last)))"),
        )
    )
    candidates = ranked_members.selectExpr("circle", "rank", "id AS candidate")
    return lookup_join(requested_ranks, candidates, ["circle", "rank"]).selectExpr(
        "id", "candidate", "0D"
    )


def _select_top_candidates(
    pairs: DataFrame, edges: DataFrame, nodes: DataFrame, top_k: int
) -> DataFrame:
    """Return each node's ``top_k`` pairs. ``close`` holds the score from non-hub neighbours."""
    unlinked_pairs = materialize(
        pairs.filter("id != candidate")
        .groupBy("id", "candidate")
        .agg(F.sum("close").alias("close"))
        .join(edges.toDF("id", "candidate"), ["id", "candidate"], "left_anti")
    )
    hub_score_expr = "aggregate(array_intersect(own_hubs, candidate_hubs), 0D, (s, h) -> s + 1 / h.size)"
    score = (
        F.col("close")
        + F.expr(hub_score_expr)
        + POPULARITY_WEIGHT * F.log("candidate_degree")
    )
    # The filter below lets Spark keep each node's top k per partition before the shuffle.
    position = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("score"), "candidate")
    )
    return (
        join_node_attributes(
            unlinked_pairs.withColumn("own", F.col("id")), nodes, "candidate", "own"
        )
        .withColumn("score", score)
        .select("id", position.alias("position"), "candidate", "score", "close")
        .filter(F.col("position") <= top_k)
    )


def _extend_walks(
    scans: DataFrame, ranked_members: DataFrame, kth_candidates: DataFrame
) -> DataFrame:
    """Return the next rank range of each scan whose next member could beat the k-th best score."""
    next_members = ranked_members.selectExpr("circle", "rank - 1 AS last", "degree")
    upper_bound = F.col("weight") + POPULARITY_WEIGHT * F.log("degree")
    return (
        lookup_join(scans.filter("weight > 0"), next_members, ["circle", "last"])
        .join(kth_candidates.select("id", "score"), "id")
        .filter(upper_bound > F.col("score") + _EPSILON)
        .selectExpr(
            "id",
            "circle",
            "weight",
            "last + 1 AS first",
            f"{_DEPTH_GROWTH_FACTOR} * last AS last",
        )
    )
