"""Test text statistics and the n-gram model against Python references, and bands against labels."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tablegraph.llm import bloom, kneser_ney
from tablegraph.llm.kneser_ney import train_ngram_model
from tablegraph.llm.quality import evaluate_quality, with_text_statistics
from tests.conftest import count_jobs
from tests.llm.conftest import generate_text, split_words

TEXT_SCHEMA = "doc_id int, text string, lang string"


def reference_text_stats(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return (*counts, len(words) < 50 or 2 * len(repeated) > len(words))


def extract_ngrams(text: str | None, order: int) -> list[bytes]:
    padded = b"\xfe" * (order - 1) + (text or "").encode() + b"\xff"
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def reference_kneser_ney_model(texts: list[str | None], order: int):
    """Return the recursive probability function for interpolated modified Kneser-Ney smoothing."""
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    discounts = {}
    counts_by_context = defaultdict(list)
    for length, ngrams in counts.items():
        n = Counter(ngrams.values())
        for k, default in ((1, 0.5), (2, 1.0), (3, 1.5)):
            can_estimate = n[k] and n[1] + n[2]
            estimate = (
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                if can_estimate
                else 0
            )
            discounts[length, k] = estimate if 0 < estimate < k else default
        for ngram, count in ngrams.items():
            counts_by_context[ngram[:-1]].append(count)

    def probability(ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        if not (context_counts := counts_by_context.get(ngram[:-1])):
            return probability(ngram[1:])
        count = counts[len(ngram)][ngram]
        discounted_count = count - discounts[len(ngram), min(count, 3)] if count else 0
        backoff_mass = sum(
            discounts[len(ngram), min(other, 3)] for other in context_counts
        )
        return (discounted_count + backoff_mass * probability(ngram[1:])) / sum(
            context_counts
        )

    return probability


@pytest.mark.parametrize("order, file_blocks", [(1, 256), (3, 256), (5, 2)])
def test_perplexity_matches_reference_model(
    spark, table, monkeypatch, order, file_blocks
):
    monkeypatch.setattr(kneser_ney, "_FILE_BLOCKS", file_blocks)
    monkeypatch.setattr(kneser_ney, "_BLOCK_ENTRIES", 200)
    training_texts = {
        "xa": [generate_text(1, 200), generate_text(2, 50), "", None],
        None: [generate_text(3, 90, "xb")] * 2,
    }
    rows = [(0, text, lang) for lang, texts in training_texts.items() for text in texts]
    unseen_rows = [
        (0, text, lang)
        for text in ("kalo zzz é", generate_text(9, 20, "xb"))
        for lang in ("xa", None, "zz")
    ]
    model = train_ngram_model(table(rows, TEXT_SCHEMA), order=order)

    with count_jobs(spark) as started_jobs:
        scored_rows = model.score(table(rows + unseen_rows, TEXT_SCHEMA)).collect()

    assert len(started_jobs) == 1 and (model.n_files > 1) == (file_blocks == 2)
    hashes = [
        value for row in model.blocks.orderBy("block").collect() for value in row.hashes
    ]
    assert hashes == sorted(set(hashes))
    assert len(scored_rows) == len(rows + unseen_rows)
    for row in scored_rows:
        distinct_texts = {text or "" for text in training_texts.get(row.lang, [])}
        probability = reference_kneser_ney_model(list(distinct_texts), order)
        ngrams = extract_ngrams(row.text, order)
        loss = -sum(math.log(probability(ngram)) for ngram in ngrams) / len(ngrams)
        assert row.perplexity == pytest.approx(math.exp(loss), rel=1e-4)


@pytest.mark.parametrize("filter_words", [1, 1 << 22])
def test_duplicates_do_not_affect_counts_in_large_corpus(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(bloom, "_FILTER_WORDS", filter_words)
    unique_df = spark.range(250_000).selectExpr(
        "id", "hex(id * id) AS text", "'xa' AS lang"
    )
    duplicated_df = unique_df.union(unique_df.filter("id % 1000 = 0"))
    expected, actual = (
        train_ngram_model(df, order=2).blocks.collect()
        for df in (unique_df, duplicated_df)
    )
    assert [row.hashes for row in actual] == [row.hashes for row in expected]
    assert actual[0].weights == pytest.approx(expected[0].weights, abs=1e-6)


def test_perplexity_bands_reject_noise_and_filler_but_keep_duplicates(table):
    clean = [
        (n, generate_text(n, 200, lang), lang)
        for n in range(40)
        for lang in ("xa", "xb")
    ]
    duplicates = [(50, generate_text(0, 200), "xa")] * 30
    # Synthetic low-quality documents: random letters and a single repeated syllable.
    noise = (90, "".join(random.Random(0).choices("kalomituren  ", k=1500)), "xa")
    filler = (91, " ".join("ka" * (n + 20) for n in range(60)), "xa")
    rows = evaluate_quality(
        table([*clean, *duplicates, noise, filler], TEXT_SCHEMA)
    ).collect()
    assert {row.doc_id for row in rows if not row.kept} == {90, 91}
    is_above_band = {
        row.doc_id: row.perplexity > row.band_high for row in rows if not row.kept
    }
    assert is_above_band == {90: True, 91: False}


def test_output_column_replaces_input_column_with_same_name(table):
    stats_df = with_text_statistics(
        table([("a b", "old", 1)], "text string, N_WORDS string, `a.b` int")
    )
    assert stats_df.columns[:3] == ["text", "a.b", "n_words"]
    assert stats_df.first().n_words == 2
