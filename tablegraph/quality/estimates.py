"""Graph size estimates from mergeable sketches, which need one scan and minimal shuffling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.columns import column
from tablegraph.operators.frames import literal_table, union_all
from tablegraph.plans.specs import END, Graph, NodeSpec

ALL_PERIODS = "all"
UNKNOWN_PERIOD = "unknown"

# 2^14 buckets give a standard error of 0.8 %.
_HLL_BITS = 14

# A frequent-items sketch that tracks k items has a maximum error of about this factor * total / k.
_FREQUENCY_ERROR = 3.5

# Partial sketches are first merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 64


def estimate_node_counts(
    source_df: DataFrame, node_specs: Sequence[NodeSpec], period: Column
) -> DataFrame:
    """Return exact ``n_rows`` and estimated ``n_nodes`` per label and period, including ``all``."""
    label_aggs = []
    for spec in node_specs:
        key = column(spec.key)
        # Hash first so that the sketch accepts keys of any type, including empty strings.
        sketch = F.hll_sketch_agg(F.when(key.isNotNull(), F.xxhash64(key)), _HLL_BITS)
        label_aggs.append(
            F.struct(
                F.lit(spec.label).alias("label"),
                F.count(key).alias("n_rows"),
                sketch.alias("keys"),
            )
        )
    period_name = F.coalesce(F.col("period").cast("string"), F.lit(UNKNOWN_PERIOD))
    sketches_df = (
        source_df.groupBy(period.alias("period"))
        .agg(F.array(*label_aggs).alias("labels"))
        .select(
            F.explode(F.array(period_name, F.lit(ALL_PERIODS))).alias("period"),
            "labels",
        )
        .select("period", F.inline("labels"))
    )
    # Add zero-count rows so that every label has a total even when the source is empty.
    zero_totals = [(spec.label, ALL_PERIODS, 0) for spec in node_specs]
    defaults_df = literal_table(
        source_df.sparkSession,
        zero_totals,
        "label string, period string, n_rows bigint",
    )
    return (
        sketches_df.unionByName(defaults_df, allowMissingColumns=True)
        .groupBy("label", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("keys")).alias("n_nodes"),
        )
    )


def find_supernodes(relationships: Graph, share: float = 0.01) -> DataFrame:
    """Find end nodes with at least ``share`` of a type's edges and estimate their in-degrees.

    There are no false negatives, and no node below ``share / 2`` is reported. The in-degree error
    is less than ``share / 4`` of the type's total edge count.
    """
    max_items_tracked = math.ceil(4 * _FREQUENCY_ERROR / share)
    top_k = math.ceil(2 / share)
    end_ids_df = union_all(
        spec.project(df).select(
            F.lit(spec.name).alias("rel_type"), F.col(END).cast("string")
        )
        for spec, df in relationships.items()
    )
    return (
        end_ids_df.groupBy(
            "rel_type", (F.spark_partition_id() % _MERGE_GROUPS).alias("group")
        )
        .agg(
            F.expr(f"approx_top_k_accumulate({END}, {max_items_tracked}) AS sketch"),
            F.count("*").alias("n_edges"),
        )
        .groupBy("rel_type")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("n_edges").alias("n_edges"),
        )
        .selectExpr(
            "rel_type", "n_edges", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(F.col("count") >= 0.75 * share * F.col("n_edges"))
        .selectExpr("rel_type", "item AS node_id", "count AS in_degree", "n_edges")
    )
