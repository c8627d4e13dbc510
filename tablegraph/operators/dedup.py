"""Deduplicate a DataFrame to one complete row per key.

These operators use aggregations rather than window functions. Partial aggregation reduces each key
to one row per input partition before the shuffle, so a hot key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.columns import as_names, quoted


def min_row_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[str | Column] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Return the minimum row per key, sorting by ``order_by``, then by each column, nulls first.

    The result is independent of input order, so it is deterministic across reruns and task retries.
    ``extra_aggs`` are additional aggregates computed over all rows of the key.
    """
    return _extreme_per_key(df, as_names(key), order_by, F.min, extra_aggs)


def max_row_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order_by: Sequence[str | Column] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Return the maximum row per key. See :func:`min_row_per_key` for details."""
    return _extreme_per_key(df, as_names(key), order_by, F.max, extra_aggs)


def most_frequent_per_key(
    df: DataFrame, key: str | Sequence[str], value_col: str
) -> DataFrame:
    """Return the most frequent ``value_col`` per key, breaking ties by the smallest value.

    Adds ``n_votes`` (rows with that value), ``n_total`` (rows with the key) and ``n_values``
    (distinct values for the key).
    """
    counts_df = df.groupBy(*as_names(key), value_col).agg(F.count("*").alias("n_votes"))
    return min_row_per_key(
        counts_df,
        key,
        [-F.col("n_votes")],
        n_total=F.sum("n_votes"),
        n_values=F.count("*"),
    )


def _extreme_per_key(
    df: DataFrame,
    keys: list[str],
    order_by: Sequence[str | Column],
    agg_func: Callable[[Column], Column],
    extra_aggs: dict[str, Column],
) -> DataFrame:
    columns = df.columns
    value_cols = [name for name in columns if name not in keys]
    if not value_cols and not extra_aggs:
        return df.distinct()
    sort_cols = [
        (F.col(c) if isinstance(c, str) else c).alias(f"_by{i}")
        for i, c in enumerate(order_by)
    ]
    aggregates = [agg.alias(name) for name, agg in extra_aggs.items()]
    if value_cols:
        aggregates.append(
            agg_func(F.struct(*sort_cols, *map(quoted, value_cols))).alias("_row")
        )
    output_cols = [
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in columns
    ]
    return (
        df.groupBy(*map(quoted, keys))
        .agg(*aggregates)
        .select(*output_cols, *extra_aggs)
    )
