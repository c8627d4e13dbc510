"""Source-to-graph row count reconciliation and node degree statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.columns import any_null, column
from tablegraph.operators.endpoints import resolved_edges
from tablegraph.operators.frames import union_all
from tablegraph.plans.specs import END, START, NodeSpec, RelSpec, TableSpec


def reconcile_row_counts(source_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Break down the source row count into null-key, duplicate and exported rows per table."""

    def build_counts(spec: TableSpec):
        n_null_key = F.count_if(any_null(spec.source_keys))
        n_keyed = F.count("*") - n_null_key
        n_exported = (
            F.count_distinct(column(spec.key))
            if isinstance(spec, NodeSpec)
            else n_keyed
        )
        return F.struct(
            F.lit(spec.folder).alias("folder"),
            F.count("*").alias("n_source"),
            n_null_key.alias("n_null_key"),
            (n_keyed - n_exported).alias("n_duplicate"),
            n_exported.alias("n_exported"),
        )

    return source_df.agg(F.array(*map(build_counts, specs)).alias("tables")).select(
        F.inline("tables")
    )


def find_null_key_rows(source_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return rows with a null key, once for each table (``folder``) that drops them."""
    keys = list(dict.fromkeys(key for spec in specs for key in spec.source_keys))
    folders = F.array(
        *(F.when(any_null(spec.source_keys), spec.folder) for spec in specs)
    )
    return source_df.filter(any_null(keys)).select(
        F.explode(F.array_compact(folders)).alias("folder"), "*"
    )


def node_degrees(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return the ``label``, string ``node_id`` and degree (``n_edges``) of every node.

    ``tables`` must have their export schemas but may contain duplicate nodes. Edge endpoints are
    unioned with the nodes instead of joined to them, so high-degree nodes are partially aggregated
    before the shuffle.
    """

    def compute_label_degrees(node_spec: NodeSpec) -> DataFrame:
        id_dfs = [
            tables[node_spec].select(
                column(node_spec.key).alias("id"), F.lit(0).alias("is_end")
            )
        ]
        for rel_spec, edges_df in tables.items():
            if isinstance(rel_spec, RelSpec):
                endpoint_labels = {START: rel_spec.start_label, END: rel_spec.end_label}
                id_dfs += [
                    edges_df.select(
                        F.col(endpoint).alias("id"), F.lit(1).alias("is_end")
                    )
                    for endpoint, label in endpoint_labels.items()
                    if label == node_spec.label
                ]
        if len({df.dtypes[0] for df in id_dfs}) > 1:
            id_dfs = [df.withColumn("id", F.col("id").cast("string")) for df in id_dfs]
        return (
            union_all(id_dfs)
            .groupBy("id")
            .agg(
                F.sum("is_end").alias("n_edges"),
                (F.min("is_end") == 0).alias("is_node"),
            )
            .filter("is_node")
            .select(
                F.lit(node_spec.label).alias("label"),
                F.expr("string(id) AS node_id"),
                "n_edges",
            )
        )

    return union_all(
        compute_label_degrees(spec) for spec in tables if isinstance(spec, NodeSpec)
    )


def degree_distribution(ids_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Count the nodes with each in- and out-degree, giving the smallest id as an example.

    ``ids_df`` must have one column. An edge is counted only if both endpoints are in ``ids_df``.
    """
    nodes_df = ids_df.toDF("id").dropna()
    resolved_df = resolved_edges(
        edges_df.select(START, END), START, nodes_df, END, nodes_df
    )
    endpoints_df = resolved_df.selectExpr(
        f"stack(2, {START}, 1, 0, {END}, 0, 1) AS (id, `out`, `in`)"
    )
    return (
        endpoints_df.union(nodes_df.select("id", F.lit(0), F.lit(0)))
        .groupBy("id")
        .agg(F.sum("out").alias("out"), F.sum("in").alias("in"))
        .unpivot("id", ["out", "in"], "direction", "degree")
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("n_nodes"), F.min("id").alias("example_id"))
    )
