"""Per-language byte n-gram models with interpolated modified Kneser-Ney smoothing, trained on Spark.

Smoothing follows Chen and Goodman, "An empirical study of smoothing techniques for language
modeling", 1998. All n-grams are counted without pruning, and working on bytes removes the need for
a vocabulary or tokenizer.

Weights are stored so that a text's log-probability is a simple sum: each known context adds the
log of its back-off mass, and each known n-gram adds the log ratio of its probability to the
back-off estimate. Any shard of the model can therefore be applied independently. Executors write
the sorted arrays to the shared folder, one file per hash range, and scoring tasks read them there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.errors import PlanError
from tablegraph.files import TaskFolder
from tablegraph.llm.arrays import (
    byte_ngrams,
    factorize,
    low_bytes_mask,
    splitmix64,
    run_offsets,
    to_utf8_bytes,
)
from tablegraph.llm.bloom import split_by_bloom_filter
from tablegraph.llm.columns import AliasedTable, ColumnOrName, column
from tablegraph.llm.workers import Chunk, Columns, make_batch_udf, map_chunks
from tablegraph.operators.frames import union_all
from tablegraph.operators.joins import lookup_join
from tablegraph.scratch import materialize, save, create_scratch_folder

_ALPHABET_SIZE = 256
_CHUNK_BYTES = 4 << 20
_BLOCK_ENTRIES = 4096

# Blocks per file (about 12 MB). If files cannot be memory-mapped, each worker caches a few.
_FILE_BLOCKS = 256
_MAX_OPEN_FILES = 16

# An entry is a packed n-gram with its order in the top byte. Context entries also set a flag there.
_TAG_SHIFT = 56
_CONTEXT_ENTRY_FLAG = 8

# Fallback discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class NgramModel:
    """A trained byte n-gram model.

    ``blocks`` has columns ``block``, ``hashes`` and ``weights``, sorted by hash within and across
    rows. The same arrays are stored in ``n_files`` files under ``folder``, and are never collected
    to the driver.
    """

    order: int
    blocks: DataFrame
    n_entries: int
    folder: TaskFolder
    n_files: int

    def score(
        self,
        docs: DataFrame,
        text: ColumnOrName = "text",
        language: ColumnOrName = "lang",
    ) -> DataFrame:
        """Add per-byte ``perplexity`` under each row's language, including the end-of-text marker.

        Texts are scanned once regardless of model size. Null texts are treated as empty, and
        languages missing from the model get the uniform-distribution perplexity of 256.
        """
        aliased = AliasedTable(docs, text=text, language=_language_key(language))
        kernel = partial(_sum_weights, self.folder, self.n_files, self.order)
        sum_weights_udf = make_batch_udf(
            docs.sparkSession, kernel, "sum double", _CHUNK_BYTES
        )
        n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
        perplexity = _ALPHABET_SIZE * F.exp(
            -sum_weights_udf("text", "language")["sum"] / n_bytes
        )
        return aliased.restore(aliased.rows, perplexity=perplexity)


def train_ngram_model(
    docs: DataFrame,
    text: ColumnOrName = "text",
    language: ColumnOrName = "lang",
    order: int = 5,
) -> NgramModel:
    """Train a model by counting the n-grams of all texts and smoothing the counts.

    A null language is treated as a separate language, and null texts as empty. Texts are
    deduplicated at any corpus size to prevent memorization. Empty input produces a model with no
    entries.
    """
    if not 1 <= order <= 7:
        raise PlanError("the order of a byte n-gram model must be from 1 to 7")
    texts = docs.select(
        column(text).alias("text"), _language_key(language).alias("language")
    )
    schema = "language bigint, gram bigint, count bigint"
    kernel = partial(_count_ngrams, order)
    partial_counts = map_chunks(_deduplicate_texts(texts), kernel, schema, _CHUNK_BYTES)
    top_order_counts = save(
        partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))
    )
    counts = save(_with_continuation_counts(top_order_counts.rows, order))
    top_order_counts.discard()
    terms = save(_apply_discounts(counts.rows))
    counts.discard()

    n_blocks = 1 << math.ceil(math.log2(max(1, terms.count / _BLOCK_ENTRIES)))
    hash_udf = make_batch_udf(docs.sparkSession, _hash_entries, "hash bigint")
    entries = _compute_weights(terms.rows, order).select(
        hash_udf("language", "entry")["hash"], "weight"
    )
    block_id = (
        F.shiftright(F.shiftright("hash", 1), 64 - n_blocks.bit_length())
        + n_blocks // 2
    )
    blocks = save(
        entries.toDF("hash", "weight")
        .groupBy((block_id if n_blocks > 1 else F.lit(0)).cast("int").alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("hash", "weight"))).alias("sorted"))
        .selectExpr("block", "sorted.hash AS hashes", "sorted.weight AS weights"),
        entries=F.sum(F.size("hashes")),
    )
    terms.discard()

    folder = TaskFolder.of(create_scratch_folder(docs.sparkSession))
    n_files = -(-n_blocks // _FILE_BLOCKS)
    file_ids = docs.sparkSession.range(n_files).selectExpr("int(id) AS file")
    sorted_blocks = (
        blocks.rows.selectExpr(f"int(block DIV {_FILE_BLOCKS}) AS file", "*")
        .unionByName(file_ids, allowMissingColumns=True)
        .repartitionById(n_files, "file")
        .sortWithinPartitions("block")
        .select("hashes", "weights")
    )
    save(
        map_chunks(
            sorted_blocks, partial(_write_weights_file, folder), "n_bytes bigint"
        )
    ).discard()
    return NgramModel(
        order, blocks.rows, blocks.figures["entries"] or 0, folder, n_files
    )


def _language_key(language: ColumnOrName) -> Column:
    return F.xxhash64(column(language).cast("string"))


def _deduplicate_texts(texts: DataFrame) -> DataFrame:
    """Deduplicate texts per language by hash, shuffling only the texts that may be duplicates."""
    keyed = texts.withColumn(
        "key", F.xxhash64("language", F.coalesce("text", F.lit("")))
    )
    duplicate_keys = save(
        keyed.groupBy("key").count().filter("count > 1").select("key")
    )
    candidates, unique_texts = split_by_bloom_filter(
        keyed, duplicate_keys.rows, duplicate_keys.count
    )
    duplicate_keys.discard()
    return unique_texts.union(candidates.dropDuplicates(["key"])).select(*texts.columns)


def _with_continuation_counts(top_order_counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order continuation counts: the number of distinct bytes preceding each n-gram."""
    counts = top_order_counts.withColumn("order", F.lit(order))
    if order == 1:
        return counts
    extensions = (
        top_order_counts.withColumn(
            "order", F.explode(F.sequence(F.lit(1), F.lit(order - 1)))
        )
        .selectExpr(
            "language", "order", "gram & (shiftleft(1L, 8 * order + 8) - 1) AS longer"
        )
        .distinct()
    )
    suffix = F.expr("longer & (shiftleft(1L, 8 * order) - 1) AS gram")
    return counts.unionByName(extensions.groupBy("language", "order", suffix).count())


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and its context's ``backoff`` mass."""
    n = {k: F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)}
    y = F.try_divide(n[1], n[1] + 2 * n[2])
    estimates = []
    for k, default in enumerate(_DEFAULT_DISCOUNTS, 1):
        estimate = k - (k + 1) * y * F.try_divide(n[k + 1], n[k])
        estimates.append(
            F.when((estimate > 0) & (estimate < k), estimate).otherwise(default)
        )
    discounts = counts.groupBy("language", "order").agg(
        F.array(*estimates).alias("discounts")
    )

    # A context has at most 256 continuations, so window partitions stay small at any scale.
    context_window = Window.partitionBy("language", "order", "context")
    total = F.sum("count").over(context_window)
    return (
        lookup_join(counts, materialize(discounts), ["language", "order"])
        .withColumn("context", F.shiftright("gram", 8))
        .withColumn("discount", F.expr("discounts[least(count, 3) - 1]"))
        .select(
            "language",
            "order",
            "gram",
            ((F.col("count") - F.col("discount")) / total).alias("own"),
            (F.sum("discount").over(context_window) / total).alias("backoff"),
            (F.col("gram") == F.min("gram").over(context_window)).alias("leads"),
        )
    )


def _compute_weights(terms: DataFrame, order: int) -> DataFrame:
    """Return ``language``, ``entry`` and ``weight`` for every n-gram and every context."""
    context_tag = f"shiftleft(bigint(order + {_CONTEXT_ENTRY_FLAG}), {_TAG_SHIFT})"
    weight_dfs = [
        terms.filter("leads").selectExpr(
            "language",
            f"{context_tag} | shiftright(gram, 8) AS entry",
            "float(ln(backoff)) AS weight",
        )
    ]
    lower_order_probs = None
    for length in range(1, order + 1):
        ngrams = terms.filter(F.col("order") == length)
        if lower_order_probs is None:
            ngrams = ngrams.withColumn("lower", F.lit(1 / _ALPHABET_SIZE))
        else:
            suffix = F.col("gram").bitwiseAND(low_bytes_mask(length - 1))
            ngrams = ngrams.withColumn("suffix", suffix).join(
                lower_order_probs, ["language", "suffix"]
            )
        lower_order_probs = ngrams.selectExpr(
            "language", "gram AS suffix", "own + backoff * lower AS lower"
        )
        entry_expr = f"{length << _TAG_SHIFT}L | gram AS entry"
        weight_expr = "float(log1p(own / (backoff * lower))) AS weight"
        weight_dfs.append(ngrams.selectExpr("language", entry_expr, weight_expr))
    return union_all(weight_dfs)


def _group_by_language(
    texts: pa.Array, languages: pa.Array
) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
    keys = languages.to_numpy()
    for key in np.unique(keys):
        row_indices = np.flatnonzero(keys == key)
        yield key, row_indices, texts.take(row_indices)


def _count_ngrams(order: int, chunks: Iterator[Chunk]) -> Iterator[Columns]:
    for texts, languages in chunks:
        for language, _, language_texts in _group_by_language(texts, languages):
            grams, counts = np.unique(
                byte_ngrams(language_texts, order)[0], return_counts=True
            )
            yield {
                "language": np.full(len(grams), language),
                "gram": grams,
                "count": counts,
            }


def _hash_entries(languages: pa.Array, entries: pa.Array) -> Columns:
    return {"hash": splitmix64(languages.to_numpy() ^ entries.to_numpy())}


def _write_weights_file(
    folder: TaskFolder, chunks: Iterator[Chunk]
) -> Iterator[Columns]:
    """Write the partition's hashes followed by its weights to one file, even if it is empty."""
    arrays = [[values.flatten().to_numpy() for values in chunk] for chunk in chunks]
    parts = (part.tobytes() for column_parts in zip(*arrays) for part in column_parts)
    yield {"n_bytes": [folder.publish(f"{TaskContext.get().partitionId()}.bin", parts)]}


@lru_cache(maxsize=_MAX_OPEN_FILES)
def _read_weights_file(
    folder: TaskFolder, number: int
) -> tuple[np.ndarray, np.ndarray]:
    data = folder.mapped(f"{number}.bin")
    count = len(data) // 12
    return np.frombuffer(data, np.int64, count), np.frombuffer(
        data, np.float32, count, 8 * count
    )


def _lookup_weights(
    folder: TaskFolder, n_files: int, query_hashes: np.ndarray
) -> np.ndarray:
    """Look up the weights of sorted hashes (0 if missing), accessing each file at most once."""
    file_ids = (
        query_hashes >> 1 >> 64 - n_files.bit_length()
    ) + n_files // 2 & n_files - 1
    result = np.zeros(len(query_hashes), np.float32)
    starts = np.flatnonzero(np.diff(file_ids, prepend=-1))
    for start, queries in zip(starts, np.split(query_hashes, starts[1:])):
        hashes, weights = _read_weights_file(folder, int(file_ids[start]))
        if len(hashes):
            indices = np.minimum(np.searchsorted(hashes, queries), len(hashes) - 1)
            result[start : start + len(queries)] = np.where(
                hashes[indices] == queries, weights[indices], 0
            )
    return result


def _sum_weights(
    folder: TaskFolder, n_files: int, order: int, texts: pa.Array, languages: pa.Array
) -> Columns:
    sums = np.zeros(len(texts))
    for language, row_indices, language_texts in _group_by_language(texts, languages):
        # Derive each order's distinct n-grams and contexts from the next higher order.
        grams = byte_ngrams(language_texts, order)[0]
        entries = []
        inverse_indices = []
        for length in range(order, 0, -1):
            grams, gram_inverse = factorize(grams & low_bytes_mask(length))
            contexts, context_inverse = factorize(grams >> 8)
            entries.append(length << _TAG_SHIFT | grams)
            entries.append(length + _CONTEXT_ENTRY_FLAG << _TAG_SHIFT | contexts)
            inverse_indices.append((context_inverse, gram_inverse))
        query_hashes = splitmix64(language ^ np.concatenate(entries))
        sort_order = np.argsort(query_hashes)
        weights = np.empty(len(query_hashes))
        weights[sort_order] = _lookup_weights(folder, n_files, query_hashes[sort_order])

        parts = np.split(weights, np.cumsum(list(map(len, entries)))[:-1])
        totals = 0
        for context_inverse, gram_inverse in reversed(inverse_indices):
            totals = (totals + parts.pop()[context_inverse] + parts.pop())[gram_inverse]
        sums[row_indices] = np.add.reduceat(
            totals, run_offsets(to_utf8_bytes(language_texts)[1] + 1)
        )
    return {"sum": sums}
