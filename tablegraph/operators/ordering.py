"""Window-style operators that avoid sorting a whole table or a hot group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.operators.frames import literal_table
from tablegraph.operators.joins import lookup_join
from tablegraph.operators.skew import find_hot_keys, is_small
from tablegraph.scratch import materialize
from tablegraph.settings import HOT_KEY_ROWS

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_INDEX_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start``, sorted by ``order_by``, which must have no ties.

    Rows are range-partitioned, sorted and materialized with their index within the partition. The
    row number is that index plus the row counts of the preceding partitions. Materializing first is
    required: range bounds are sampled, so re-evaluating the plan could partition rows differently.
    """
    indexed_df = materialize(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_col = F.shiftright("_id", _INDEX_BITS).alias("_partition")
    local_index = F.col("_id").bitwiseAND((1 << _INDEX_BITS) - 1)

    # One row per partition regardless of data size, so it is safe to collect and broadcast.
    offsets = []
    for partition_id, row_count in sorted(
        indexed_df.groupBy(partition_col).count().collect()
    ):
        offsets.append((partition_id, start))
        start += row_count
    offsets_df = literal_table(
        df.sparkSession, offsets, "_partition bigint, _offset bigint"
    )
    return (
        indexed_df.select("*", partition_col)
        .join(F.broadcast(offsets_df), "_partition")
        .select(*df.columns, (F.col("_offset") + local_index).alias(output_col))
    )


def with_group_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number``, for groups of any size.

    ``group_col`` must not be null and ``order_by`` must have no ties within a group.
    """
    if is_small(df):
        row_number = F.row_number().over(
            Window.partitionBy(group_col).orderBy(*order_by)
        )
        return df.withColumn(output_col, row_number.cast("bigint"))
    numbered_df = with_global_row_number(df, [group_col, *order_by], "_position")
    group_starts = numbered_df.groupBy(group_col).agg(
        F.min("_position").alias("_first")
    )
    row_number = F.col("_position") - F.col("_first") + 1
    return lookup_join(numbered_df, group_starts, group_col).select(
        *df.columns, row_number.alias(output_col)
    )


def with_offset(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    size_col: str,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``size_col`` over a group's preceding rows, for groups of any size.

    ``group_col`` must not be null and ``order_by`` must have no ties within a group.
    """

    def sum_preceding(
        value_col: str, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        return F.sum(value_col).over(
            Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        ) - F.col(value_col)

    if is_small(df):
        return df.withColumn(output_col, sum_preceding(size_col, [group_col], order_by))
    sorted_df = materialize(
        df.orderBy(group_col, *order_by).withColumn("_run", F.spark_partition_id())
    )
    partition_totals = sorted_df.groupBy(group_col, "_run").agg(
        F.sum(size_col).alias("_total")
    )
    base_offsets = partition_totals.select(
        group_col, "_run", sum_preceding("_total", [group_col], ["_run"]).alias("_base")
    )
    offset = F.col("_base") + sum_preceding(size_col, [group_col, "_run"], order_by)
    return sorted_df.join(base_offsets, [group_col, "_run"]).select(
        *df.columns, offset.alias(output_col)
    )


def with_lag(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    column_map: Mapping[str, str],
) -> DataFrame:
    """Add values from the previous row in the group, like ``lag``.

    ``column_map`` maps each output column name to its source column. ``group_col`` must not be null
    and ``order_by`` must have no ties within a group.
    """
    return _with_adjacent(df, group_col, [F.asc(name) for name in order_by], column_map)


def with_lead(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    column_map: Mapping[str, str],
) -> DataFrame:
    """Like :func:`with_lag`, but add values from the next row in the group."""
    return _with_adjacent(
        df, group_col, [F.desc(name) for name in order_by], column_map
    )


def _with_adjacent(
    df: DataFrame, group_col: str, order_by: list[Column], column_map: Mapping[str, str]
) -> DataFrame:
    def apply_lag(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_by)
        return input_df.withColumns(
            {name: F.lag(source).over(window) for name, source in column_map.items()}
        )

    if is_small(df):
        return apply_lag(df, group_col)
    df = materialize(df)
    hot_keys = find_hot_keys(df, [group_col])
    if not hot_keys:
        return apply_lag(df, group_col)

    # Split each hot group into chunks of consecutive rows. The last row of each chunk is also
    # copied into the next chunk, whose first row needs it for the lag.
    chunk_size = HOT_KEY_ROWS.get(df.sparkSession)
    numbered_df = with_global_row_number(
        df.filter(hot_keys.contains([group_col])), [group_col, *order_by], "_position"
    )
    chunk_id = F.expr(f"_position DIV {chunk_size}")
    chunked_df = numbered_df.withColumn(
        "_run",
        F.explode(F.sequence(chunk_id, F.expr(f"(_position + 1) DIV {chunk_size}"))),
    )
    # Rows of one group compress so well that adaptive execution would coalesce too many chunks.
    chunked_df = chunked_df.repartition(hot_keys.lanes, group_col, "_run")
    hot_df = (
        apply_lag(chunked_df, group_col, "_run")
        .filter(F.col("_run") == chunk_id)
        .drop("_position", "_run")
    )
    return apply_lag(df.filter(~hot_keys.contains([group_col])), group_col).unionByName(
        hot_df
    )
