"""Build ``src``/``dst`` edge lists without null endpoints, self-loops or parallel edges."""

from __future__ import annotations

from pyspark.sql import DataFrame


def directed_edges(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return the distinct directed edges, excluding self-loops and null endpoints."""
    return (
        df.selectExpr(f"{start_col} AS src", f"{end_col} AS dst")
        .filter("src != dst")
        .distinct()
    )


def undirected_edges(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Like :func:`directed_edges`, but return every edge in both directions."""
    both_directions = (
        f"stack(2, {start_col}, {end_col}, {end_col}, {start_col}) AS (src, dst)"
    )
    return df.filter(f"{start_col} != {end_col}").selectExpr(both_directions).distinct()
