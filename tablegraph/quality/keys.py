"""Node key audits: key collisions and spelling variants of the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.columns import quoted
from tablegraph.functions.keys import framed_key
from tablegraph.functions.text import normalize_key
from tablegraph.operators.dedup import most_frequent_per_key


def find_key_collisions(
    df: DataFrame, key: str, natural_key_columns: Sequence[str]
) -> DataFrame:
    """Find keys shared by multiple distinct natural key tuples, counted in ``n_tuples``."""
    return (
        df.groupBy(quoted(key), *map(quoted, natural_key_columns))
        .agg(F.count("*").alias("n_rows"))
        .groupBy(quoted(key))
        .agg(F.count("*").alias("n_tuples"), F.sum("n_rows").alias("n_rows"))
        .filter("n_tuples > 1")
    )


def build_framed_key_map(
    df: DataFrame, key: str, natural_key_columns: Sequence[str]
) -> DataFrame:
    """Map each collision-free ``framed_id`` to the ``key`` it replaces, to migrate stored ids."""
    framed_id = framed_key(*natural_key_columns).alias("framed_id")
    return df.groupBy(framed_id, quoted(key)).agg(F.count("*").alias("n_rows"))


def find_spelling_variants(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Find string values that differ only in ASCII case or leading and trailing spaces.

    Such values create duplicate nodes, or collide if a writer trims them. ``preferred`` is the
    most frequent spelling.
    """
    spellings_df = (
        df.unpivot(
            [], [quoted(name) for name in column_names], "column_name", "preferred"
        )
        .filter("preferred IS NOT NULL")
        .withColumn("clean_key", normalize_key(F.col("preferred")))
    )
    return (
        most_frequent_per_key(spellings_df, ["column_name", "clean_key"], "preferred")
        .filter("n_values > 1")
        .selectExpr(
            "column_name",
            "clean_key",
            "n_values AS n_spellings",
            "n_total AS n_rows",
            "preferred",
        )
    )
