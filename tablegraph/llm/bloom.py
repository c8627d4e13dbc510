"""Bloom filter pre-filtering, to avoid shuffling rows that cannot match a set of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.scratch import materialize

# The filter is broadcast, so cap it at this many 64-bit words regardless of the key count.
_FILTER_WORDS = 1 << 22
_KEYS_PER_WORD = 4


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those that may match one of the ``keys`` and those that cannot.

    ``keys`` has a single column, which must also exist in ``rows``. Every row is in exactly one
    output, and rows with equal keys are in the same one. An undersized filter only adds false
    positives to the first output.
    """
    flagged = flag_by_bloom_filter(rows, keys, n_keys, "_suspected")
    candidates = flagged.filter("_suspected")
    non_matches = flagged.filter("NOT _suspected")
    return candidates.select(*rows.columns), non_matches.select(*rows.columns)


def flag_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, n_keys: int, name: str
) -> DataFrame:
    """Add a boolean column ``name`` flagging possible matches. See :func:`split_by_bloom_filter`."""
    (key_col,) = keys.columns
    n_words = min(_FILTER_WORDS, n_keys // _KEYS_PER_WORD + 1)
    word_index = F.expr(f"pmod(xxhash64({key_col}), {n_words}) AS word")
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, hash({seed}, {key_col}))" for seed in range(3))
    )
    bloom_filter = materialize(
        keys.groupBy(word_index).agg(F.bit_or(bitmask).alias("bits"))
    )
    probed = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "word", "left"
    )
    might_contain = F.col("bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.select(*rows.columns, might_contain.alias(name))
