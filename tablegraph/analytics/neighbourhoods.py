"""Two-hop neighbourhood metrics, computed without enumerating the neighbour pairs of hubs.

All functions take an undirected graph as a materialized table with every edge in both directions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.analytics.adjacency import out_degrees, join_node_attributes
from tablegraph.operators.joins import lookup_join, tiled_join
from tablegraph.scratch import materialize

# 2^11 buckets give a standard error of 2.3 %; small sets are counted almost exactly.
_HLL_BITS = 11

# Number of hash buckets used to break ties between neighbours of equal degree.
_FREQUENCY_BUCKETS = 16


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return ``id``, ``degree``, ``n_triangles`` and the local ``clustering`` coefficient.

    Each edge is oriented towards its higher-degree endpoint. With ``m`` edges, a node then has at
    most ``sqrt(2m)`` successors regardless of its degree, and each triangle is found exactly once
    by intersecting the successor lists of an edge's endpoints.
    """
    degrees = materialize(out_degrees(edges))
    oriented_edges = materialize(
        join_node_attributes(edges, degrees, "src", "dst")
        .filter("src_degree < dst_degree OR (src_degree = dst_degree AND src < dst)")
        .select("src", "dst")
    )
    successors = oriented_edges.groupBy(F.col("src").alias("id")).agg(
        F.collect_list("dst").alias("next")
    )
    counts = (
        join_node_attributes(oriented_edges, successors, "src", "dst")
        .selectExpr(
            "src", "dst", "explode(array_intersect(src_next, dst_next)) AS third"
        )
        .selectExpr("stack(3, src, dst, third) AS id")
        .groupBy("id")
        .agg(F.count("*").alias("n_triangles"))
    )
    clustering = (
        "if(degree = 1, 0D, 2D * n_triangles / (double(degree) * (degree - 1)))"
    )
    return (
        degrees.join(counts, "id", "left")
        .fillna(0)
        .withColumn("clustering", F.expr(clustering))
    )


def find_similar_pairs(
    edges: DataFrame, threshold: float = 0.5, min_degree: int = 3
) -> DataFrame:
    """Return pairs ``start_id < end_id`` whose neighbour sets have ``jaccard >= threshold``.

    Uses prefix filtering: with neighbours sorted by ascending frequency, two sufficiently similar
    sets must share a prefix element (Xiao et al., "Efficient similarity joins for near duplicate
    detection", 2008). Hubs sort last, so they rarely generate candidates, and no pair is missed.
    Each candidate is then verified against both full sets to compute ``n_common``.
    """
    degrees = materialize(out_degrees(edges))
    frequency_rank = F.col("dst_degree") * _FREQUENCY_BUCKETS + F.pmod(
        F.hash("dst"), F.lit(_FREQUENCY_BUCKETS)
    )
    ranked = materialize(
        join_node_attributes(edges, degrees, "src", "dst")
        .filter(F.col("src_degree") >= min_degree)
        .select(
            "src",
            "dst",
            F.col("src_degree").alias("degree"),
            frequency_rank.alias("rarity"),
        )
    )

    # The window runs over a node's distinct frequency ranks, which are few even for a hub.
    n_preceding = F.sum("count").over(
        Window.partitionBy("src").orderBy("rarity")
    ) - F.col("count")

    def prefix_cutoff(overlap_ratio: float) -> Column:
        min_overlap = F.ceil(F.col("degree") * overlap_ratio - 1e-9)
        return F.max(
            F.when(F.col("rarer") <= F.col("degree") - min_overlap, F.col("rarity"))
        )

    cutoffs = (
        ranked.groupBy("src", "degree", "rarity")
        .count()
        .withColumn("rarer", n_preceding)
        .groupBy("src")
        .agg(
            prefix_cutoff(threshold).alias("as_larger"),
            prefix_cutoff(2 * threshold / (1 + threshold)).alias("as_smaller"),
        )
    )
    prefixes = materialize(
        lookup_join(ranked, cutoffs, "src").filter("rarity <= as_larger")
    )
    index_prefixes = prefixes.filter("rarity <= as_smaller").selectExpr(
        "dst", "src AS a", "degree AS n_a"
    )
    probe_prefixes = prefixes.selectExpr("dst", "src AS b", "degree AS n_b")
    candidates = materialize(
        tiled_join(index_prefixes, probe_prefixes, "dst")
        .filter(f"(n_a < n_b OR (n_a = n_b AND a < b)) AND n_a / n_b >= {threshold}D")
        .select("a", "b", "n_a", "n_b")
        .distinct()
    )
    return (
        tiled_join(candidates, edges.toDF("a", "common"), "a")
        .join(edges.toDF("b", "common"), ["b", "common"], "left_semi")
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.count("*").alias("n_common"))
        .selectExpr(
            "least(a, b) AS start_id",
            "greatest(a, b) AS end_id",
            "n_common",
            "n_common / (n_a + n_b - n_common) AS jaccard",
        )
        .filter(F.col("jaccard") >= threshold)
    )


def estimate_two_hop_reach(edges: DataFrame) -> DataFrame:
    """Return ``id``, ``degree`` and ``reach``, the estimated number of other nodes within two hops.

    Each node builds a bounded-size HyperLogLog sketch of itself and its neighbours and sends it to
    those neighbours, so the cost is one sketch per edge even for hubs.
    """
    neighbourhoods = edges.selectExpr("src AS id", "explode(array(src, dst)) AS member")
    sketch_agg = F.hll_sketch_agg(F.xxhash64("member"), _HLL_BITS)
    sketches = neighbourhoods.groupBy("id").agg(sketch_agg.alias("near"))
    estimated_reach = F.hll_sketch_estimate(F.hll_union_agg("dst_near")) - 1
    return (
        join_node_attributes(edges, sketches, "dst")
        .groupBy(F.col("src").alias("id"))
        .agg(
            F.count("*").alias("degree"),
            F.greatest(estimated_reach, F.count("*")).alias("reach"),
        )
    )
