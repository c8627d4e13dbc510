"""Skew-aware joins that distribute the rows of a hot key across multiple tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.errors import PlanError
from tablegraph.functions.columns import any_null, as_names, quoted
from tablegraph.operators.skew import (
    find_hot_keys,
    fits_broadcast,
    is_small,
    partitions_for,
)
from tablegraph.scratch import save
from tablegraph.settings import TILE_ROWS

_SALT_COLUMN = "_lane"
_SIDE_COLUMNS = ("_left", "_right")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with one or a few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If ``df`` is small or Spark
    will broadcast ``lookup_df``, this is a plain join. Otherwise hot and null keys are salted, and
    the lookup rows for the hot keys are replicated for each salt value. Adaptive query execution
    (AQE) cannot handle this skew when ``lookup_df`` comes directly from an aggregation on the key.

    ``like`` is a DataFrame with the same key distribution as ``df`` that is cheaper to sample, such
    as the input to a chain of lookups.
    """
    keys = as_names(on)
    sample_source = df if like is None else like
    if is_small(sample_source) or fits_broadcast(lookup_df):
        return df.join(lookup_df, keys, how)
    _require_same_key_types(keys, df, lookup_df, sample_source)
    hot_keys = find_hot_keys(sample_source, keys)
    # Derive the salt from the input partition ID: it separates identical rows and, unlike a random
    # salt, stays the same when a failed task is retried.
    salt = F.when(
        hot_keys.contains(keys) | any_null(keys),
        F.spark_partition_id() % hot_keys.lanes,
    )
    salted_df = df.withColumn(_SALT_COLUMN, salt.otherwise(0))
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), hot_keys.last_lane(keys)))
    )
    return salted_df.join(replicated_df, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def prefilter_by_keys(df: DataFrame, batch_df: DataFrame, on: str) -> DataFrame:
    """Filter a large ``df`` to the join keys present in a small ``batch_df``, without a shuffle.

    This is only a pre-join optimization: ``df`` is returned unfiltered if the batch is too large to
    broadcast, or if ``df`` is small enough to be broadcast itself.
    """
    batch_keys = batch_df.select(quoted(on))
    if fits_broadcast(df) or not fits_broadcast(batch_keys):
        return df
    return df.join(batch_keys, on, "left_semi")


def tiled_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key.

    The rows of a hot key are split into blocks on each side, and every pair of blocks forms a tile
    that can be joined in any task. The partition count is based on the number of matches rather
    than the much smaller input. Both inputs are read twice and should have distinct rows.
    """
    keys = as_names(on)
    spark = left.sparkSession
    tile_rows = TILE_ROWS.get(spark)
    key_counts = (
        left.select(*keys, F.lit(1).alias("_left"), F.lit(0).alias("_right"))
        .union(right.select(*keys, F.lit(0), F.lit(1)))
        .groupBy(*keys)
        .agg(*(F.sum(side).alias(side) for side in _SIDE_COLUMNS))
        .filter(f"least(_left, _right) > 0 AND greatest(_left, _right) > {tile_rows}")
    )
    hot_keys = save(
        key_counts, matches=F.sum(F.col("_left").cast("double") * F.col("_right"))
    )
    if not hot_keys.count:
        hot_keys.discard()
        n_partitions = partitions_for(spark, 0)
        return _repartition_unless_broadcast(left, keys, n_partitions).join(
            _repartition_unless_broadcast(right, keys, n_partitions), keys
        )

    block_counts = hot_keys.rows.select(
        *keys, *(F.ceil(F.col(s) / tile_rows).alias(s) for s in _SIDE_COLUMNS)
    )
    n_partitions = partitions_for(spark, hot_keys.figures["matches"])
    tile_keys = [*keys, *_SIDE_COLUMNS]
    left_tiles = _replicate_to_tiles(
        left, block_counts, keys, own="_left", other="_right"
    ).repartition(n_partitions, *tile_keys)
    right_tiles = _replicate_to_tiles(
        right, block_counts, keys, own="_right", other="_left"
    ).repartition(n_partitions, *tile_keys)
    return left_tiles.join(right_tiles, tile_keys).drop(*_SIDE_COLUMNS)


def _repartition_unless_broadcast(
    df: DataFrame, keys: Sequence[str], n_partitions: int
) -> DataFrame:
    # An explicit partition count stops AQE from coalescing the inputs of a high fan-out join.
    return df if fits_broadcast(df) else df.repartition(n_partitions, *keys)


def _replicate_to_tiles(
    df: DataFrame, block_counts: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    """Hash each row to one block on its own side and replicate it for each block on the other."""

    def n_blocks(side: str) -> Column:
        return F.coalesce(F.col(side), F.lit(1))

    return (
        lookup_join(df, block_counts, keys, "left")
        .withColumn(own, F.pmod(F.xxhash64(*map(quoted, df.columns)), n_blocks(own)))
        .withColumn(other, F.explode(F.sequence(F.lit(0), n_blocks(other) - 1)))
    )


def _require_same_key_types(keys: Sequence[str], *dfs: DataFrame) -> None:
    # Equal values of different types hash differently and would get mismatched salts.
    for key in keys:
        types = {df.schema[key].dataType.simpleString() for df in dfs}
        if len(types) > 1:
            raise PlanError(f"join key {key!r} has different types: {sorted(types)}")
