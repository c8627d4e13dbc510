"""Export a graph that is too large for one database as several self-contained import sets."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.analytics.adjacency import join_node_attributes
from tablegraph.analytics.partitioning import partition_graph
from tablegraph.importset import ImportSet, ImportSetWriter
from tablegraph.operators.frames import union_all
from tablegraph.plans.specs import END, START, NodeSpec, RelSpec
from tablegraph.scratch import materialize, scratch_scope
from tablegraph.session import run_concurrently
from tablegraph.storage import StoragePath

HOME_SHARD_COLUMN = "home_shard"


def export_sharded(
    edges: DataFrame,
    node_spec: NodeSpec,
    rel_spec: RelSpec,
    root: StoragePath,
    n_shards: int,
) -> list[ImportSet]:
    """Partition a single-label graph into the import sets ``shard_0``, ``shard_1``, etc.

    Each node is assigned one ``home_shard`` so that shards are balanced and few edges are cut.
    A shard contains its own nodes, their outgoing edges, and a stub for each destination node in
    another shard, so there are no dangling edges and each edge is exported exactly once.
    """
    spark = edges.sparkSession
    shard_node_spec = replace(node_spec, properties=(HOME_SHARD_COLUMN,), distinct=True)
    with scratch_scope():
        projected_edges = materialize(
            rel_spec.project(edges).withColumnsRenamed({START: "src", END: "dst"})
        )
        assignments = partition_graph(projected_edges, n_shards)
        # Sort by shard so that each shard's scan can skip the other shards' rows.
        sharded_edges = materialize(
            join_node_attributes(
                projected_edges, assignments, "src", "dst"
            ).sortWithinPartitions("src_part")
        )
        stubs = (
            sharded_edges.filter("src_part != dst_part")
            .select("src_part", "dst", "dst_part")
            .distinct()
        )
        sharded_nodes = assignments.select(
            F.col("part").alias("shard"), "id", "part"
        ).union(stubs)
        sharded_nodes = materialize(
            sharded_nodes.toDF(
                "shard", node_spec.key, HOME_SHARD_COLUMN
            ).sortWithinPartitions("shard")
        )

        def export_shard(shard: int) -> ImportSet:
            writer = ImportSetWriter(spark, root, f"shard_{shard}")
            outgoing_edges = sharded_edges.filter(F.col("src_part") == shard)
            outgoing_edges = outgoing_edges.withColumnsRenamed(
                {"src": rel_spec.start_key, "dst": rel_spec.end_key}
            )
            writer.write_graph(
                {
                    shard_node_spec: sharded_nodes.filter(F.col("shard") == shard),
                    rel_spec: outgoing_edges,
                }
            )
            return writer.import_set

        return run_concurrently(spark, export_shard, range(n_shards))


def summarize_shards(
    import_sets: list[ImportSet], node_spec: NodeSpec, rel_spec: RelSpec
) -> DataFrame:
    """Read the shards and return each node's ``shard``, ``n_edges``, ``n_cut`` and ``n_stubs``."""

    def read_all_shards(folder: str) -> DataFrame:
        return union_all(
            s.read(folder).withColumn("set", F.lit(i))
            for i, s in enumerate(import_sets)
        )

    nodes = materialize(
        read_all_shards(node_spec.folder)
        .groupBy(F.col(node_spec.key).alias("id"))
        .agg(
            F.min(HOME_SHARD_COLUMN).alias("shard"),
            F.count_if(F.col("set") != F.col(HOME_SHARD_COLUMN)).alias("n_stubs"),
        )
    )
    edges = read_all_shards(rel_spec.folder).selectExpr(
        f"{START} AS src", f"{END} AS dst", "set"
    )
    edge_counts = (
        join_node_attributes(edges, nodes.select("id", "shard"), "dst")
        .groupBy(F.col("src").alias("id"))
        .agg(
            F.count("*").alias("n_edges"),
            F.count_if(F.col("set") != F.col("dst_shard")).alias("n_cut"),
        )
    )
    return (
        nodes.join(edge_counts, "id", "left")
        .fillna(0, ["n_edges", "n_cut"])
        .select(
            F.col("id").alias(node_spec.key),
            "shard",
            "n_edges",
            "n_cut",
            F.col("n_stubs").cast("int"),
        )
    )
