"""Generate pairs of related rows by shared group membership or by spatial proximity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.geo import cartesian_m, great_circle_m
from tablegraph.operators.joins import lookup_join, tiled_join
from tablegraph.scratch import materialize


def project_memberships(
    memberships: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Project a bipartite graph onto its members, as pairs ``first < second`` that share a group.

    ``n_groups`` counts a pair's shared groups. ``strength`` sums ``1 / (k - 1)`` over them,
    where ``k`` is the group size, so large groups carry less weight. Duplicate memberships and
    those containing a null are ignored.

    The output is quadratic in the group size. Large groups are split into tiles to distribute
    the work across the cluster, and pairs are partially aggregated before the shuffle.
    """
    members = materialize(
        memberships.select(
            F.col(group_col).alias("group"), F.col(member_col).alias("first")
        )
        .dropna()
        .distinct()
    )
    group_sizes = members.groupBy("group").count().filter("count > 1")
    weights = group_sizes.select("group", (1 / (F.col("count") - 1)).alias("weight"))
    weighted_members = materialize(lookup_join(members, weights, "group"))
    co_members = weighted_members.select("group", F.col("first").alias("second"))
    return (
        tiled_join(weighted_members, co_members, "group")
        .filter(F.col("first") < F.col("second"))
        .groupBy("first", "second")
        .agg(F.count("*").alias("n_groups"), F.sum("weight").alias("strength"))
    )


def pairs_within_distance(points: DataFrame, radius_m: float) -> DataFrame:
    """Return pairs ``start_id < end_id`` at most ``radius_m`` metres apart, with ``distance_m``.

    ``points`` has one row per ``id``, with ``latitude`` and ``longitude``. Points are bucketed
    into a 3D Cartesian grid, which avoids special cases for the poles and the date line. Each
    cell is twice as wide as the search radius, so a point's neighbours lie in its own cell or
    in the seven cells that touch its nearest corner.
    """
    # The margin prevents floating-point error from excluding a neighbour exactly at the radius.
    cell_size = 2 * radius_m + 1e-3
    axes = dict(zip("xyz", cartesian_m(F.col("latitude"), F.col("longitude"))))
    grid_df = materialize(
        points.withColumns({axis: coord / cell_size for axis, coord in axes.items()})
    )
    bucketed_df = grid_df.selectExpr(
        "id AS end_id",
        "latitude AS end_latitude",
        "longitude AS end_longitude",
        *(f"floor({axis}) AS {axis}" for axis in axes),
    )
    probe_df = grid_df
    for axis in axes:
        lower_cell = F.floor(F.col(axis) - 0.5)
        probe_df = probe_df.withColumn(
            axis, F.explode(F.array(lower_cell, lower_cell + 1))
        )
    coordinate_cols = ("latitude", "longitude", "end_latitude", "end_longitude")
    distance = great_circle_m(*map(F.col, coordinate_cols))
    return (
        tiled_join(probe_df, bucketed_df, list(axes))
        .filter(F.col("id") < F.col("end_id"))
        .select(F.col("id").alias("start_id"), "end_id", distance.alias("distance_m"))
        .filter(F.col("distance_m") <= radius_m)
    )
