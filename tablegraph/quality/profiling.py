"""Exact profiles of source columns and of relationships, for choosing keys and labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.columns import column, quoted
from tablegraph.functions.keys import fingerprint
from tablegraph.importset.dialect import encode
from tablegraph.operators.frames import literal_table, union_all
from tablegraph.operators.joins import lookup_join
from tablegraph.plans.specs import END, START, Graph, NodeSpec

# Usable bits per bigint bitmask word; each compared column takes one bit.
_WORD_BITS = 63


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, distinct count, top frequency and candidate key flag."""
    column_names = df.columns
    is_not_null = ~F.col("is_null")
    stats_df = (
        _count_column_values(df, column_names)
        .groupBy("position")
        .agg(
            F.sum(F.when(F.col("is_null"), F.col("count"))).alias("n_null"),
            F.count_if(is_not_null).alias("n_distinct"),
            F.max(F.when(is_not_null, F.col("count"))).alias("max_repeat"),
        )
    )
    names_df = literal_table(
        df.sparkSession, enumerate(column_names), "position int, column_name string"
    )
    return (
        names_df.join(stats_df, "position", "left")
        .drop("position")
        .fillna(0)
        .withColumn("is_key", (F.col("n_null") == 0) & (F.col("max_repeat") <= 1))
    )


def find_property_conflicts(spec: NodeSpec, source_df: DataFrame) -> DataFrame:
    """Find node properties with conflicting values for one key, which an export would drop.

    Null counts as a value. A first pass compares row fingerprints to find the few keys with
    conflicting rows, and only those keys are compared property by property.
    """
    nodes_df = spec.project(source_df)
    encoded_values = [
        encode(column(name), nodes_df.schema[name].dataType) for name in spec.properties
    ]
    row_hash = fingerprint(*encoded_values)
    conflicting_keys_df = (
        nodes_df.groupBy(quoted(spec.key))
        .agg((F.min(row_hash) != F.max(row_hash)).alias("_differs"))
        .filter("_differs")
        .drop("_differs")
    )
    conflicts_df = lookup_join(nodes_df, conflicting_keys_df, spec.key, "left_semi")
    return (
        _count_column_values(
            conflicts_df, spec.properties, column(spec.key).alias("node_id")
        )
        .groupBy("node_id", "position")
        .agg(F.count("*").alias("n_values"), F.bool_or("is_null").alias("has_null"))
        .filter("n_values > 1")
        .select(
            F.lit(spec.label).alias("label"),
            F.col("node_id").cast("string"),
            F.get(F.lit(list(spec.properties)), "position").alias("property"),
            "n_values",
            "has_null",
        )
    )


def profile_relationship_cardinality(relationships: Graph) -> DataFrame:
    """Profile each relationship's parallel edges, fan-out, fan-in and cardinality (e.g. N:1)."""
    return union_all(
        _compute_cardinality(spec.name, spec.project(df))
        for spec, df in relationships.items()
    )


def compute_containment(
    foreign_keys: Mapping[str, DataFrame], keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the fraction of each foreign key's distinct values found in each key column.

    Both arguments map a name to a single-column DataFrame. All pairs are measured with one
    shuffle: each distinct value gets a bitmask of the columns it occurs in, and the values are
    then counted by bitmask.
    """
    column_dfs = {**foreign_keys, **keys}
    bit_positions = {
        name: divmod(index, _WORD_BITS) for index, name in enumerate(column_dfs)
    }
    mask_columns = [f"bits{word}" for word in range(len(column_dfs) // _WORD_BITS + 1)]
    dtypes = {df.dtypes[0][1] for df in column_dfs.values()}
    value_type = dtypes.pop() if len(dtypes) == 1 else "string"

    def with_bitmask(name: str) -> DataFrame:
        word, bit = bit_positions[name]
        mask_exprs = (
            f"{(index == word) << bit}L AS {alias}"
            for index, alias in enumerate(mask_columns)
        )
        return (
            column_dfs[name]
            .toDF("value")
            .selectExpr(f"CAST(value AS {value_type})", *mask_exprs)
        )

    mask_counts_df = (
        union_all(map(with_bitmask, column_dfs))
        .filter("value IS NOT NULL")
        .groupBy("value")
        .agg(
            *(F.bit_or(mask_column).alias(mask_column) for mask_column in mask_columns)
        )
        .groupBy(*mask_columns)
        .count()
    )

    def build_count_sql(*names: str) -> str:
        predicate = " AND ".join(
            "bit_get(bits{}, {}) = 1".format(*bit_positions[name]) for name in names
        )
        return f"coalesce(sum(if({predicate}, count, 0)), 0)"

    pair_aggs = [
        F.struct(
            F.lit(source).alias("from_column"),
            F.lit(target).alias("to_column"),
            F.expr(f"{build_count_sql(source)} AS n_values"),
            F.expr(f"{build_count_sql(target)} AS n_keys"),
            F.expr(f"{build_count_sql(source, target)} AS n_shared"),
        )
        for source in foreign_keys
        for target in keys
    ]
    return (
        mask_counts_df.agg(F.array(*pair_aggs).alias("pairs"))
        .select(F.inline("pairs"))
        .withColumn("containment", F.try_divide("n_shared", "n_values"))
    )


def _compute_cardinality(rel_type: str, edges_df: DataFrame) -> DataFrame:
    pairs_df = edges_df.groupBy(START, END).agg(F.count("*").alias("n_edges"))
    is_outgoing = F.col("outgoing")
    degrees_df = (
        pairs_df.withColumn("outgoing", F.explode(F.lit([True, False])))
        .groupBy(
            "outgoing",
            F.when(is_outgoing, F.col(START)),
            F.when(~is_outgoing, F.col(END)),
        )
        .agg(F.sum("n_edges").alias("n_edges"), F.count("*").alias("degree"))
    )

    def classify_degree(degree_column: str) -> Column:
        return F.when(F.col(degree_column) > 1, "N").otherwise("1")

    return (
        degrees_df.agg(
            F.lit(rel_type).alias("rel_type"),
            F.sum(F.when(is_outgoing, F.col("n_edges"))).alias("n_edges"),
            F.sum(F.when(is_outgoing, F.col("degree"))).alias("n_pairs"),
            F.count_if(is_outgoing).alias("n_starts"),
            F.count_if(~is_outgoing).alias("n_ends"),
            F.max(F.when(is_outgoing, F.col("degree"))).alias("max_out"),
            F.max(F.when(~is_outgoing, F.col("degree"))).alias("max_in"),
        )
        .fillna(0)
        .withColumn(
            "cardinality",
            F.concat_ws(":", classify_degree("max_in"), classify_degree("max_out")),
        )
    )


def _count_column_values(
    df: DataFrame, column_names: Sequence[str], *group_by: Column
) -> DataFrame:
    """Count occurrences of each value per column, identified by ``position`` in ``column_names``.

    All columns share one scan and one shuffle. Values are unpivoted into one slot column per data
    type, so numbers are compared by value and need no cast to string.
    """
    encoded_values = [
        encode(column(name), df.schema[name].dataType) for name in column_names
    ]
    encoded_df = df.select(
        *group_by,
        *(value.alias(f"_value{i}") for i, value in enumerate(encoded_values)),
    )
    dtypes = [dtype for _, dtype in encoded_df.dtypes[len(group_by) :]]
    slot_types = list(dict.fromkeys(dtypes))

    def build_struct_sql(position: int) -> str:
        value_column = f"_value{position}"
        slot_exprs = [
            f"{value_column if dtype == dtypes[position] else f'CAST(NULL AS {dtype})'} AS _slot{index}"
            for index, dtype in enumerate(slot_types)
        ]
        return f"struct({position} AS position, {value_column} IS NULL AS is_null, {', '.join(slot_exprs)})"

    group_columns = encoded_df.columns[: len(group_by)]
    unpivoted_df = encoded_df.selectExpr(
        *group_columns,
        f"inline(array({', '.join(map(build_struct_sql, range(len(column_names))))}))",
    )
    return unpivoted_df.groupBy(*unpivoted_df.columns).count()
