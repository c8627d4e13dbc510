"""Count the nodes reachable from each category node in one and two hops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.keys import pack_keys
from tablegraph.operators.joins import lookup_join
from tablegraph.operators.ordering import with_global_row_number

_WORD_BITS = 64


def count_reachable(
    categories: DataFrame, memberships: DataFrame, target_edges: DataFrame
) -> DataFrame:
    """Count each ``category``'s distinct members (``n_members``) and their targets (``n_targets``).

    ``memberships`` has ``category`` and ``member``, and ``target_edges`` has ``member`` and
    ``target``; both may contain duplicates. A node's categories are encoded as 64-bit bitmasks, so
    a member with many categories and many targets does not produce a row for every combination.
    """
    indexed_df = with_global_row_number(
        categories.select("category"), ["category"], "index"
    )
    category_bit = F.expr(f"shiftleft(1L, int(index % {_WORD_BITS}))")
    member_masks = (
        lookup_join(memberships.dropna(), indexed_df, "category")
        .groupBy("member", F.expr(f"index DIV {_WORD_BITS}").alias("word"))
        .agg(F.bit_or(category_bit).alias("bits"))
    )
    target_masks = (
        lookup_join(pack_keys(target_edges, ["target"]), member_masks, "member")
        .groupBy("target", "word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    return (
        indexed_df.join(_count_bits(member_masks, "n_members"), "index", "left")
        .join(_count_bits(target_masks, "n_targets"), "index", "left")
        .drop("index")
        .fillna(0, ["n_members", "n_targets"])
    )


def _count_bits(masks_df: DataFrame, output_col: str) -> DataFrame:
    """For each ``index``, count the rows that have the corresponding bit set."""
    return (
        masks_df.groupBy("word", "bits")
        .count()
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))))
        .filter("bit_get(bits, bit) = 1")
        .groupBy((F.col("word") * _WORD_BITS + F.col("bit")).alias("index"))
        .agg(F.sum("count").alias(output_col))
    )
