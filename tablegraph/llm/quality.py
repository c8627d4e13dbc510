"""Text quality filters: word, symbol and repetition counts, and per-language perplexity bands."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.llm.arrays import (
    TokenizedTexts,
    factorize,
    run_ids,
    split_words,
    to_utf8_bytes,
)
from tablegraph.llm.columns import AliasedTable, ColumnOrName
from tablegraph.llm.kneser_ney import NgramModel, train_ngram_model
from tablegraph.llm.workers import Columns, make_batch_udf
from tablegraph.operators.joins import lookup_join
from tablegraph.scratch import materialize

SYMBOLS = b"#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_WORDS = 3

# Round log-perplexity so that exact quartiles only have to track a few thousand distinct values.
_DECIMALS = 3


def with_text_statistics(docs: DataFrame, text: ColumnOrName = "text") -> DataFrame:
    """Add statistics computed over the full text. All are 0 for null or empty text.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by a trigram that occurs more than once).
    """
    aliased = AliasedTable(docs, text=text)
    schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    statistics_udf = make_batch_udf(docs.sparkSession, _compute_statistics, schema)
    counts_df = aliased.rows.withColumn("counts", statistics_udf("text"))
    return aliased.restore(counts_df, **{name: f"counts.{name}" for name in STATISTICS})


def evaluate_quality(
    docs: DataFrame,
    model: NgramModel | None = None,
    *,
    text: str = "text",
    language: str = "lang",
    keep: Sequence[str] = ("doc_id",),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    band_width: float = 2.5,
    min_spread: float = 0.02,
) -> DataFrame:
    """Return the ``keep`` columns, text statistics and quality filter results for each row.

    ``base_failed`` flags texts that are too short or too repetitive. Other texts are ``kept`` if
    their ``perplexity`` is between ``band_low`` and ``band_high``; higher values indicate noise and
    lower values indicate filler. Each language's band extends ``band_width`` times the
    interquartile range of log-perplexity (floored at ``min_spread``) beyond the quartiles.
    Quartiles are computed over the distinct texts that pass the base rules. As a result, a clean
    corpus loses very few rows and duplicates cannot skew the band.

    If ``model`` is omitted, one is trained on ``docs``. Null and empty texts fail the base rules. A
    null language gets its own model and band. Duplicate rows get the same result, and the band is
    null for a language in which every text fails. Empty input produces no rows.
    """
    model = model or train_ngram_model(docs, text, language)
    aliased = AliasedTable(docs, text=text, language=language)
    scored_df = with_text_statistics(model.score(aliased.rows, "text", "language"))
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    aliases = dict(zip(docs.columns, aliased.columns))
    metrics_df = materialize(
        scored_df.select(
            *(aliases[name] for name in keep),
            *STATISTICS,
            "perplexity",
            F.xxhash64("language").alias("language"),
            F.xxhash64("text").alias("text_key"),
            ((F.col("n_words") < min_words) | too_repetitive).alias("base_failed"),
        )
    )
    log_perplexity = F.round(F.min(F.log("perplexity")), _DECIMALS).alias("level")
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    margin = band_width * F.greatest(q3 - q1, F.lit(min_spread))
    bands_df = (
        metrics_df.filter("NOT base_failed")
        .groupBy("language", "text_key")
        .agg(log_perplexity)
        .groupBy("language")
        .agg(F.percentile("level", [0.25, 0.75]).alias("quartiles"))
        .select(
            "language",
            F.exp(q1 - margin).alias("low"),
            F.exp(q3 + margin).alias("high"),
        )
    )
    joined_df = lookup_join(metrics_df, materialize(bands_df), "language", "left")
    outputs = {
        **{name: F.col(name) for name in (*STATISTICS, "base_failed")},
        "kept": F.expr("NOT base_failed AND perplexity BETWEEN low AND high"),
        "perplexity": F.col("perplexity"),
        "band_low": F.col("low"),
        "band_high": F.col("high"),
    }
    passthrough = {
        name: F.col(aliases[name]) for name in keep if name.lower() not in outputs
    }
    return joined_df.select(
        *(value.alias(name) for name, value in (passthrough | outputs).items())
    )


def _compute_statistics(texts: pa.Array) -> Columns:
    words = split_words(texts)
    vocab_bytes, lengths = to_utf8_bytes(words.vocabulary)
    is_symbol = np.isin(vocab_bytes, np.frombuffer(SYMBOLS, np.uint8), kind="table")
    symbol_counts = np.bincount(run_ids(lengths)[is_symbol], minlength=len(lengths))

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, word_values[words.ids], len(texts)).astype(
            np.int64
        )

    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary).to_numpy()),
        "n_symbols": sum_per_text(symbol_counts),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = line_lists.flatten().dictionary_encode()
    line_ids = lines.indices.to_numpy()
    non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )[line_ids]
    keys = np.sort(
        (run_ids(pc.list_value_length(line_lists).to_numpy()) << 32 | line_ids)[
            non_blank
        ]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words covered by a repeated n-gram in each text.

    Candidates are pruned one word at a time, keeping those whose prefix repeats within the text.
    """
    max_offset = _WINDOW_WORDS - 1
    starts = np.flatnonzero(
        words.owners[max_offset:] == words.owners[: max(len(words.ids) - max_offset, 0)]
    )
    prefix_ids = words.owners[starts]
    for offset in range(_WINDOW_WORDS):
        prefix_ids = factorize(prefix_ids << 32 | words.ids[starts + offset])[1].astype(
            np.int64
        )
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    is_covered = np.zeros(len(words.ids), bool)
    is_covered[starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return np.bincount(words.owners[is_covered], minlength=len(words.counts))
