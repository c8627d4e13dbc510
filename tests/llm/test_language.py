"""Tests for language identification on held-out, mixed-language and unidentifiable text."""

from __future__ import annotations

import math
import zlib
from itertools import combinations

import numpy as np
import pytest

from tablegraph.llm import language
from tablegraph.llm.language import identify_languages, train_language_model
from tests.comparison import assert_rows_equal
from tests.llm.conftest import generate_text

TEXT_SCHEMA = "text string, lang string"


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture
def model(table):
    rows = [
        (generate_text(n, 200, lang), lang) for n in range(5) for lang in ("xa", "xb")
    ]
    return train_language_model(
        table([*rows, ("123", "digits"), (None, "none"), ("kalo", None)], TEXT_SCHEMA)
    )


def test_estimates_mixture_proportions(table, model):
    shares = [0, 0.1, 0.3, 0.8, 1]
    texts = [
        f"{generate_text(7, round(400 * share), 'xb')} {generate_text(8, round(400 * (1 - share)))}"
        for share in shares
    ]
    rows = identify_languages(
        table(list(zip(texts, shares)), "text string, share double"), model
    ).collect()
    for row in rows:
        expected = {
            lang: share
            for lang, share in (("xb", row.share), ("xa", 1 - row.share))
            if share
        }
        assert dict(row.languages) == pytest.approx(expected, abs=0.02)
        assert row.lang_pred == row.languages[0].lang == max(expected, key=expected.get)
        assert row.score == pytest.approx(max(expected.values()), abs=0.02)


def test_penalty_prevents_single_word_from_adding_language(table, model):
    docs_df = table([(generate_text(1, 300) + " schöpurz", None)], TEXT_SCHEMA)
    assert [
        len(identify_languages(docs_df, model, penalty=p).first().languages)
        for p in (8, 0)
    ] == [1, 2]


def test_training_ignores_unlabelled_and_non_alphabetic_text(table, model):
    assert model.languages == ("xa", "xb")
    empty_model = train_language_model(table([("kalo", None)], TEXT_SCHEMA))
    assert_rows_equal(
        identify_languages(table([("kalo", "xa")], TEXT_SCHEMA), empty_model),
        [("kalo", "xa", "und", 0.0, [])],
    )


def test_breaks_ties_alphabetically(table):
    tied_model = train_language_model(
        table([("kalo mi", "b"), ("kalo mi", "a")], TEXT_SCHEMA)
    )
    row = identify_languages(table([("kalo", None)], TEXT_SCHEMA), tied_model).first()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_hash_bucket_count_is_independent_of_language_count(table):
    rows = [
        (chr(0x4E00 + n) * 3 + " " + generate_text(n, 5), f"l{n:03}")
        for n in range(300)
    ]
    small_model, large_model = (
        train_language_model(table(subset, TEXT_SCHEMA)) for subset in (rows[:2], rows)
    )
    assert (
        len(large_model.languages) == 300
        and large_model.bucket_bits == small_model.bucket_bits
    )
    assert large_model.buckets[1].tolist() == small_model.buckets[1].tolist()
    predictions = identify_languages(table(rows, TEXT_SCHEMA), large_model).collect()
    assert all(row.lang_pred == row.lang for row in predictions)


def reference_mixture_em(
    likelihoods: list[list[float]], weights: list[float], tol: float
) -> tuple:
    """Run EM on per-word likelihoods and return (weights, log-likelihood, iteration count)."""
    n_iter = 0
    while n_iter := n_iter + 1:
        totals = [
            sum(w * value for w, value in zip(weights, word)) for word in likelihoods
        ]
        new_weights = [
            sum(weight * word[n] / total for word, total in zip(likelihoods, totals))
            / len(likelihoods)
            for n, weight in enumerate(weights)
        ]
        if max(abs(new - old) for new, old in zip(new_weights, weights)) < tol:
            return weights, sum(map(math.log, totals)), n_iter
        weights = new_weights


def test_slowly_converging_mixture_matches_reference_em():
    documents = [[[1.0, 0.95]] * 9, [[1.0, 0.01]] * 3 + [[0.02, 1.0]] * 7]
    likelihoods = np.array(sum(documents, []), np.float32).T
    weights, scores = language._fit_mixtures(
        likelihoods, np.array([9, 10]), np.ones((2, 2))
    )
    expected = [
        reference_mixture_em(words, [0.5, 0.5], language._CONVERGENCE_TOLERANCE)
        for words in documents
    ]
    assert expected[0][2] > 50
    for i, (expected_weights, score, _) in enumerate(expected):
        assert [*weights[:, i], scores[i]] == pytest.approx(
            [*expected_weights, score], abs=1e-4
        )


@pytest.mark.parametrize("seed", range(20))
def test_language_selection_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    n_words = 80
    penalty = 8.0
    log_likelihoods = rng.uniform(-6, -5, (4, n_words)).astype(np.float32)
    log_likelihoods[
        rng.choice(4, n_words, p=rng.dirichlet([0.5] * 4)), range(n_words)
    ] = 0

    def penalised_score(subset: tuple[int, ...]) -> float:
        likelihoods = np.exp(log_likelihoods[list(subset)]).T.tolist()
        _, score, _ = reference_mixture_em(
            likelihoods, [1 / len(subset)] * len(subset), 1e-6
        )
        return score - (len(subset) - 1) * (penalty + math.log(n_words) / 2)

    doc_lengths = np.array([n_words])
    selected, _ = language._select_languages(
        log_likelihoods, np.arange(n_words), doc_lengths, penalty
    )
    subsets = (
        subset for size in range(1, 5) for subset in combinations(range(4), size)
    )
    assert tuple(np.flatnonzero(selected)) == max(subsets, key=penalised_score)
