"""Per-language vocabulary divergence between sources, and each source's most distinctive terms.

Each source is modeled as a smoothed distribution over its language's vocabulary, in integer parts
per billion. A term with probabilities ``p`` and ``q`` contributes ``(p - q) ** 2 // (p + q)``, and
the sum over all terms is the triangular discrimination. Integer arithmetic keeps the results
independent of aggregation order.

Texts are scanned once and only counts are shuffled. Sources are compared as matrices, one tile of
sources and terms at a time, which avoids materializing source pairs per term. A source's most
distinctive terms are ranked using only its dominance skyband.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.errors import PlanError
from tablegraph.llm.arrays import factorize, split_words, to_utf8_bytes
from tablegraph.llm.columns import ColumnOrName, column
from tablegraph.llm.skyband import skyband
from tablegraph.llm.workers import Chunk, Columns, map_chunks
from tablegraph.operators.joins import lookup_join
from tablegraph.operators.ordering import with_global_row_number
from tablegraph.operators.skew import partitions_for
from tablegraph.scratch import materialize, save

PAIR, TERM = "pair", "term"

_FIXED_POINT_SCALE = 1_000_000_000
_SMOOTHING_PRIOR = 2

# A tile holds the probabilities of two blocks of sources for roughly _TILE_TERMS terms.
_TILE_SOURCES = 64
_TILE_TERMS = 8192

# Each task buffers partial counts until it has _MAX_PENDING_ROWS rows, then aggregates and flushes.
_CHUNK_BYTES = 4 << 20
_MAX_PENDING_ROWS = 1_000_000

_GROUP_KEYS = ["lang", "source"]

# Terms are runs of ASCII letters and non-ASCII characters. Every other byte maps to a space.
_CASE_FOLD_TABLE = bytes(
    b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256)
).lower()


def audit_sources(
    docs: DataFrame,
    *,
    text: ColumnOrName = "text",
    language: ColumnOrName = "lang",
    source: ColumnOrName = "source",
    min_documents: int = 10,
    k: int = 10,
) -> DataFrame:
    """Rank each source's distances to other sources and its most distinctive terms.

    The output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A language's vocabulary consists of the terms found in at least ``min_documents`` of its
    documents. Part ``pair`` ranks every other source of the language by distance over that
    vocabulary; the distance is 0 if the vocabulary is empty. Part ``term`` lists the top ``k``
    terms that occur in the source and are most overrepresented relative to the whole language.
    Ranks start at 1, and ties are broken by the UTF-8 order of ``item``.

    Null texts, languages and sources are treated as empty strings, and sources with no terms are
    still compared. Texts are not truncated and duplicate rows are counted each time. Empty input
    returns no rows, and other columns are not read.
    """
    if min(min_documents, k) < 1:
        raise PlanError("min_documents and k must be positive")
    inputs = (
        F.nvl(column(value).cast("string"), F.lit(""))
        for value in (text, language, source)
    )
    input_df = docs.select(*inputs).toDF("text", *_GROUP_KEYS)
    counts = save(_count_vocabulary(input_df, min_documents))
    group_stats = _compute_group_stats(input_df, counts.rows)
    probs = lookup_join(counts.rows, group_stats, _GROUP_KEYS).withColumn(
        "p", _smoothed_probability("count", "total")
    )

    overrepresented = probs.withColumn(
        "q", _smoothed_probability("overall", "lang_total")
    ).filter("p > q")
    candidates = skyband(
        overrepresented.select("group", "term", "count", "overall", "p", "q"),
        k,
        partitions_for(docs.sparkSession, counts.count),
    )
    term_scores = candidates.selectExpr(
        "group", "term AS item", "(p - q) * (p - q) DIV (p + q) AS value"
    )
    findings = _rank_findings(
        _pairwise_distances(probs, group_stats), PAIR
    ).unionByName(_rank_findings(term_scores, TERM).filter(F.col("rank") <= k))
    return findings.join(group_stats, "group").select(
        *_GROUP_KEYS, "part", "item", "value", "rank"
    )


def _count_vocabulary(df: DataFrame, min_documents: int) -> DataFrame:
    """Count each vocabulary term per source (``count``) and per language (``overall``).

    ``leads`` is true for exactly one row per language and term.
    """
    schema = "lang string, source string, term string, count bigint, documents bigint"
    term_window = Window.partitionBy("lang", "term")
    return (
        map_chunks(df, _count_terms, schema, _CHUNK_BYTES)
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
        .select(
            *_GROUP_KEYS,
            "term",
            "count",
            F.sum("count").over(term_window).alias("overall"),
            F.sum("documents").over(term_window).alias("documents"),
            (F.col("source") == F.min("source").over(term_window)).alias("leads"),
        )
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )


def _compute_group_stats(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the group ID, ``total`` and language-level statistics for each (language, source)."""
    zero_counts = df.select(
        *_GROUP_KEYS, F.lit(0).alias("count"), F.lit(False).alias("leads")
    )
    totals = (
        counts.select(zero_counts.columns)
        .union(zero_counts)
        .groupBy(*_GROUP_KEYS)
        .agg(F.sum("count").alias("total"), F.count_if("leads").alias("led"))
    )
    numbered = with_global_row_number(totals, _GROUP_KEYS, "group")
    language_stats = numbered.groupBy("lang").agg(
        F.sum("total").alias("lang_total"),
        F.sum("led").alias("n_terms"),
        F.min("group").alias("first_group"),
        F.max("group").alias("last_group"),
    )
    return materialize(lookup_join(numbered, language_stats, "lang"))


def _smoothed_probability(count_col: str, total_col: str) -> Column:
    scaled = (
        f"CAST({count_col} + {_SMOOTHING_PRIOR} AS decimal(19)) * {_FIXED_POINT_SCALE}"
    )
    return F.expr(f"1 + ({scaled}) DIV ({total_col} + {_SMOOTHING_PRIOR} * n_terms)")


def _rank_findings(findings: DataFrame, part: str) -> DataFrame:
    rank_window = Window.partitionBy("group").orderBy(F.desc("value"), "item")
    return findings.withColumns(
        {"part": F.lit(part), "rank": F.row_number().over(rank_window)}
    )


def _pairwise_distances(probs: DataFrame, group_stats: DataFrame) -> DataFrame:
    """Return the distance (``value``) from each ``group`` to each other same-language source (``item``)."""
    n_buckets = F.greatest(F.ceil(F.col("n_terms") / _TILE_TERMS), F.lit(1))
    term_bucket = F.pmod(F.xxhash64("term"), n_buckets)
    term_rows = probs.withColumn("lane", term_bucket).drop("source", "n_terms")
    # Rows with a null term list the tile's sources, each with its probability for unseen terms.
    source_rows = group_stats.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    ).withColumn(
        "p",
        F.when(F.col("n_terms") > 0, _smoothed_probability("0", "total")).otherwise(1),
    )
    block = F.expr(f"(group - first_group) DIV {_TILE_SOURCES}")
    last_block = F.expr(f"(last_group - first_group) DIV {_TILE_SOURCES}")
    tile_columns = {
        "low": F.least(block, "other"),
        "high": F.greatest(block, "other"),
        "block": block,
    }
    return (
        term_rows.unionByName(source_rows, allowMissingColumns=True)
        .withColumn("other", F.explode(F.sequence(F.lit(0), last_block)))
        .withColumns(tile_columns)
        .select(
            "lang", "lane", *tile_columns, "group", "term", "p", "source", "n_terms"
        )
        .groupBy("lang", "lane", "low", "high")
        .applyInArrow(
            _compute_tile_distances, "group bigint, item string, value bigint"
        )
        .groupBy("group", "item")
        .agg(F.sum("value").alias("value"))
    )


def _triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute the partial distances between the sources in a tile's two blocks."""
    has_term = tile["term"].is_valid()
    term_rows = tile.filter(has_term)
    source_rows = tile.filter(tile["term"].is_null()).sort_by("group")
    groups, unseen_probs, blocks = (
        source_rows[name].to_numpy() for name in ("group", "p", "block")
    )
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    probs = np.repeat(unseen_probs[:, None], len(terms.dictionary), axis=1)
    indices = (
        np.searchsorted(groups, term_rows["group"].to_numpy()),
        terms.indices.to_numpy(),
    )
    probs[indices] = term_rows["p"].to_numpy()

    # Term bucket (``lane``) 0 adds a baseline that treats every term as unseen in both sources.
    # Each bucket then replaces that baseline with the actual contribution of the terms it holds.
    bucket, low, high, n_terms = (
        source_rows[n][0].as_py() for n in ("lane", "low", "high", "n_terms")
    )
    n_unseen = (n_terms if bucket == 0 else 0) - probs.shape[1]
    distances = np.zeros((len(groups), len(groups)), np.int64)
    pair_mask = np.triu(np.outer(blocks == low, blocks == high), 1)
    for row, cols in enumerate(pair_mask):
        distances[row, cols] = _triangular_discrimination(probs[row], probs[cols]).sum(
            axis=1
        )
        distances[row, cols] += n_unseen * _triangular_discrimination(
            unseen_probs[row], unseen_probs[cols]
        )
    rows, cols = np.nonzero(pair_mask | pair_mask.T)
    items = source_rows["source"].take(cols)
    symmetric = distances + distances.T
    return pa.table(
        {"group": groups[rows], "item": items, "value": symmetric[rows, cols]}
    )


def _count_terms(chunks: Iterator[Chunk]) -> Iterator[Columns]:
    pending: list[pa.Table] = []

    def flush() -> Columns:
        keys = [*_GROUP_KEYS, "term"]
        metrics = ("count", "documents")
        grouped = pa.concat_tables(pending).group_by(keys, use_threads=False)
        sums = grouped.aggregate([(name, "sum") for name in metrics])
        pending.clear()
        return {
            n.removesuffix("_sum"): sums[n].combine_chunks() for n in sums.column_names
        }

    for chunk in chunks:
        pending.append(_count_chunk_terms(*chunk))
        if sum(map(len, pending)) >= _MAX_PENDING_ROWS:
            yield flush()
    if pending:
        yield flush()


def _count_chunk_terms(
    texts: pa.Array, languages: pa.Array, sources: pa.Array
) -> pa.Table:
    data, lengths = to_utf8_bytes(texts)
    buffers = np.append(0, np.cumsum(lengths)), data.tobytes().translate(
        _CASE_FOLD_TABLE
    )
    words = split_words(
        pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))
    )

    # Make each group's texts contiguous so a single sort orders the words by term, group and text.
    lang_ids, source_ids = (
        names.dictionary_encode().indices.to_numpy() for names in (languages, sources)
    )
    group_ids = factorize(lang_ids.astype(np.int64) << 32 | source_ids)[1]
    doc_order = np.argsort(group_ids, kind="stable")
    occurrences = np.sort(
        words.ids.astype(np.int64) << 32 | np.argsort(doc_order)[words.owners]
    )
    doc_starts = np.flatnonzero(np.diff(occurrences, prepend=-1))
    term_ids = occurrences[doc_starts] >> 32
    doc_ids = doc_order[occurrences[doc_starts] & 0xFFFFFFFF]
    group_starts = np.flatnonzero(
        np.diff(term_ids << 32 | group_ids[doc_ids], prepend=-1)
    )
    return pa.table(
        {
            "lang": languages.take(doc_ids[group_starts]),
            "source": sources.take(doc_ids[group_starts]),
            "term": words.vocabulary.take(term_ids[group_starts]).cast(pa.string()),
            "count": np.diff(doc_starts[group_starts], append=len(occurrences)),
            "documents": np.diff(group_starts, append=len(doc_starts)),
        }
    )
