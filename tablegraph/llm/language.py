"""Language identification for documents that may mix languages.

Each language is modeled as a distribution over byte n-grams, which assigns a likelihood to every
word. A document is a mixture in which each word is drawn from one language.
Expectation-maximisation estimates the mixture weights, and a language is added to a document's set
only if it improves the log-likelihood by more than a penalty (based on Lui, Lau and Baldwin,
"Automatic detection and language identification of multilingual documents", 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.llm.arrays import (
    byte_ngrams,
    low_bytes_mask,
    run_ids,
    split_words,
    run_offsets,
)
from tablegraph.llm.columns import AliasedTable, ColumnOrName, column
from tablegraph.llm.workers import (
    CHUNK_BYTES,
    Chunk,
    Columns,
    make_batch_udf,
    map_chunks,
)

UNDETERMINED = "und"

_NGRAM_ORDERS = (1, 2, 4)
_SMOOTHING = 0.01

# Cap on one word's evidence against a language, in nats. Names and loanwords occur in any language.
_MAX_EVIDENCE = 12.0

# EM converges once every weight changes by less than this in one step. There is no iteration limit.
_CONVERGENCE_TOLERANCE = 2e-3

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """The non-empty n-gram hash ``buckets`` of each language, and their ``gains``.

    A gain is a log-likelihood relative to the unseen n-gram baseline, which all languages share.
    """

    languages: tuple[str, ...]
    bucket_bits: int
    buckets: tuple[np.ndarray, ...]
    gains: tuple[np.ndarray, ...]


def train_language_model(
    docs: DataFrame,
    text: ColumnOrName = "text",
    language: ColumnOrName = "lang",
    bucket_bits: int = 17,
) -> LanguageModel:
    """Train a model on the n-grams of all rows with a non-null language and at least one letter.

    Duplicate rows are counted each time. Each language has ``2 ** bucket_bits`` buckets and only
    non-empty ones are stored, so model size is bounded by the number of languages regardless of
    corpus size. If no rows qualify, the model has no languages and labels every text undetermined.
    """
    labeled_df = docs.select(column(text), column(language).cast("string")).toDF(
        "text", "language"
    )
    labeled_df = labeled_df.filter("language IS NOT NULL")
    names = sorted(
        name for (name,) in labeled_df.select("language").distinct().collect()
    )
    kernel = partial(_count_ngrams, names, bucket_bits)
    partial_counts = map_chunks(labeled_df, kernel, "cell bigint, count double")
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("cell")
    )
    cells = totals["cell"].to_numpy()
    counts = totals["count"].to_numpy()
    lang_ids, starts = np.unique(cells >> bucket_bits, return_index=True)
    buckets = np.split((cells & (1 << bucket_bits) - 1).astype(np.int32), starts)[1:]
    # Smooth relative frequencies rather than raw counts so that unseen n-grams do not favour
    # low-resource languages.
    odds = (1 - _SMOOTHING) / _SMOOTHING * (1 << bucket_bits)
    gains = [
        np.log1p(odds * freqs / freqs.sum(), dtype="f4")
        for freqs in np.split(counts, starts)[1:]
    ]
    return LanguageModel(
        tuple(names[i] for i in lang_ids), bucket_bits, tuple(buckets), tuple(gains)
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: ColumnOrName = "text",
    penalty: float = 8.0,
) -> DataFrame:
    """Add ``languages`` with their word shares, the primary language ``lang_pred`` and its ``score``.

    Each additional language must improve the text's log-likelihood by more than ``penalty`` plus
    half the log of the word count. The score ranges from 0 to 1. For multilingual texts it is the
    primary language's share; for monolingual texts it is that language's posterior probability,
    which is low when there is little evidence.

    Null texts and texts with no letters are labeled ``und``, with score 0 and no languages. Ties
    are broken by language sort order. The result depends only on the text, so duplicate rows get
    the same result. Long texts are not truncated, and empty input returns no rows.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    chunk_bytes = CHUNK_BYTES * 4 // max(len(model.languages), 4)
    identify_udf = make_batch_udf(
        spark,
        partial(_identify_batch, broadcast_model, penalty),
        _RESULT_SCHEMA,
        chunk_bytes,
    )
    aliased = AliasedTable(docs, text=text)
    result_df = aliased.rows.withColumn("result", identify_udf("text"))
    output_names = ("lang_pred", "score", "languages")
    return aliased.restore(
        result_df, **{name: f"result.{name}" for name in output_names}
    )


def _extract_words_with_letters(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased vocabulary, plus the ID and text index of each word with a letter."""
    words = split_words(texts)
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    word_mask = has_letter[words.ids]
    return (
        pc.utf8_lower(words.vocabulary),
        words.ids[word_mask],
        words.owners[word_mask],
    )


def _hash_ngrams_to_buckets(grams: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    for order in _NGRAM_ORDERS:
        tagged = (grams & low_bytes_mask(order) | order << 56).view(np.uint64)
        yield (tagged * np.uint64(0x9E3779B97F4A7C15) >> 64 - bits).view(np.int64)


def _count_ngrams(
    names: list[str], bits: int, chunks: Iterator[Chunk]
) -> Iterator[Columns]:
    counts: dict[int, np.ndarray] = {}
    for texts, languages in chunks:
        lang_ids = pc.index_in(languages, pa.array(names, languages.type)).to_numpy()
        for lang_id in np.unique(lang_ids).tolist():
            vocabulary, word_ids, _ = _extract_words_with_letters(
                texts.filter(lang_ids == lang_id)
            )
            grams, sizes = byte_ngrams(vocabulary, max(_NGRAM_ORDERS))
            weights = np.repeat(
                np.bincount(word_ids, minlength=len(sizes)).astype(float), sizes
            )
            bucket_counts = counts.setdefault(lang_id, np.zeros(1 << bits))
            for buckets in _hash_ngrams_to_buckets(grams, bits):
                bucket_counts += np.bincount(buckets, weights, 1 << bits)
    for lang_id, bucket_counts in counts.items():
        seen_buckets = np.flatnonzero(bucket_counts)
        yield {
            "cell": lang_id << bits | seen_buckets,
            "count": bucket_counts[seen_buckets],
        }


def _word_log_likelihoods(vocabulary: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return each word's log-likelihood per language, relative to its most likely language."""
    grams, sizes = byte_ngrams(vocabulary, max(_NGRAM_ORDERS))
    buckets_by_order = list(_hash_ngrams_to_buckets(grams, model.bucket_bits))
    starts = run_offsets(sizes)
    sums = np.empty((len(model.languages), len(sizes)), np.float32)
    for lang_id, (seen_buckets, gains) in enumerate(zip(model.buckets, model.gains)):
        dense_gains = np.zeros(1 << model.bucket_bits, np.float32)
        dense_gains[seen_buckets] = gains
        sums[lang_id] = np.add.reduceat(
            sum(dense_gains.take(buckets) for buckets in buckets_by_order), starts
        )
    # All n-gram orders cover the same bytes, so average their evidence instead of summing it.
    return np.maximum((sums - sums.max(axis=0)) / len(_NGRAM_ORDERS), -_MAX_EVIDENCE)


def _fit_mixtures(
    likelihoods: np.ndarray, word_counts: np.ndarray, initial_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return each document's mixture weights and log-likelihood.

    ``likelihoods`` has one row per language and one column per word, and ``word_counts`` gives the
    number of words per document. A language with an initial weight of 0 stays at 0. Convergence is
    checked per document, so a result does not depend on the other documents in the batch.
    """
    weights = initial_weights / initial_weights.sum(axis=0)
    scores = np.zeros(len(word_counts))
    active = np.arange(len(word_counts))
    unconverged = np.ones(len(word_counts), bool)
    while True:
        joint = np.repeat(weights[:, active].astype(np.float32), word_counts, axis=1)
        joint *= likelihoods
        marginal = joint.sum(axis=0)
        starts = run_offsets(word_counts)
        joint /= marginal
        updated = np.add.reduceat(joint, starts, axis=1) / word_counts
        max_change = np.abs(updated - weights[:, active]).max(axis=0)
        newly_converged = unconverged & (max_change < _CONVERGENCE_TOLERANCE)
        if newly_converged.any():
            scores[active[newly_converged]] = np.add.reduceat(np.log(marginal), starts)[
                newly_converged
            ]
        unconverged &= ~newly_converged
        weights[:, active[unconverged]] = updated[:, unconverged]
        if not unconverged.any():
            return weights, scores
        if 2 * word_counts[unconverged].sum() < len(marginal):
            likelihoods = likelihoods.compress(
                np.repeat(unconverged, word_counts), axis=1
            )
            active = active[unconverged]
            word_counts = word_counts[unconverged]
            unconverged = unconverged[unconverged]


def _select_languages(
    log_likelihoods: np.ndarray,
    word_ids: np.ndarray,
    word_counts: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mixture weights and confidence of each document's best-scoring language set."""
    n_languages = len(log_likelihoods)
    doc_ids = np.arange(len(word_counts))
    monolingual_scores = np.array(
        [
            np.add.reduceat(row.take(word_ids), run_offsets(word_counts))
            for row in log_likelihoods
        ],
        float,
    )
    best_scores = monolingual_scores.max(axis=0)
    posterior = 1 / np.exp(monolingual_scores - best_scores).sum(axis=0)
    best_weights = np.zeros_like(monolingual_scores)
    best_weights[monolingual_scores.argmax(axis=0), doc_ids] = 1

    likelihoods = np.exp(log_likelihoods).take(word_ids, axis=1)
    # Initialising from the single-language posterior saves most iterations for monolingual texts.
    full_weights, upper_bound = _fit_mixtures(
        likelihoods, word_counts, np.exp(monolingual_scores - best_scores) + 0.02
    )
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    language_penalty = penalty + np.log(word_counts) / 2
    for set_size in range(2, n_languages + 1):
        # No subset can outscore the mixture of all languages, so this bound prunes most documents.
        can_improve = upper_bound - (set_size - 1) * language_penalty > best_scores
        if not can_improve.any():
            break
        candidate_likelihoods = likelihoods.compress(
            np.repeat(can_improve, word_counts), axis=1
        )
        weights, scores = _fit_mixtures(
            candidate_likelihoods,
            word_counts[can_improve],
            (full_weights * (ranks < set_size))[:, can_improve],
        )
        scores -= (set_size - 1) * language_penalty[can_improve]
        improved = scores > best_scores[can_improve]
        improved_ids = doc_ids[can_improve][improved]
        best_weights[:, improved_ids], best_scores[improved_ids] = (
            weights[:, improved],
            scores[improved],
        )
    is_multilingual = np.count_nonzero(best_weights, axis=0) > 1
    return best_weights, np.where(is_multilingual, best_weights.max(axis=0), posterior)


def _identify_batch(model: Broadcast, penalty: float, texts: pa.Array) -> Columns:
    names = model.value.languages
    vocabulary, word_ids, doc_ids = _extract_words_with_letters(texts)
    word_counts = np.bincount(doc_ids, minlength=len(texts))
    shares = np.zeros((len(texts), len(names)))
    scores = np.zeros(len(texts))
    if names and len(word_ids):
        log_likelihoods = _word_log_likelihoods(vocabulary, model.value)
        weights, scores[word_counts > 0] = _select_languages(
            log_likelihoods, word_ids, word_counts[word_counts > 0], penalty
        )
        shares[word_counts > 0] = weights.T

    n_detected = np.count_nonzero(shares, axis=1)
    row_indices = run_ids(n_detected)
    lang_ids = np.nonzero(shares)[1]
    lang_ids = lang_ids[np.lexsort((-shares[row_indices, lang_ids], row_indices))]
    labels = pa.array([*names, UNDETERMINED])
    language_shares = pa.StructArray.from_arrays(
        [labels.take(lang_ids), shares[row_indices, lang_ids]], ["lang", "share"]
    )
    primary_ids = np.full(len(texts), len(names))
    primary_ids[n_detected > 0] = lang_ids[run_offsets(n_detected)[n_detected > 0]]
    offsets = np.append(0, np.cumsum(n_detected)).astype(np.int32)
    return {
        "lang_pred": labels.take(primary_ids),
        "score": np.clip(scores, 0, 1),
        "languages": pa.ListArray.from_arrays(offsets, language_shares),
    }
