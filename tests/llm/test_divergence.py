"""Tests for the source divergence audit and the k-skyband filter."""

from __future__ import annotations

import random

import pytest

from tablegraph.llm import divergence, skyband
from tablegraph.llm.divergence import audit_sources
from tests.comparison import assert_rows_equal
from tests.llm.conftest import generate_text


@pytest.mark.parametrize("k, width", [(1, 1), (4, 5000)])
def test_skyband_keeps_terms_with_fewer_than_k_dominators(table, k, width):
    rng = random.Random(k)
    rows = [
        (group, f"t{n:04}", count, count + rng.randrange(spread))
        for group, size, spread in ((0, 3, 2), (1, 2_000, 40), (2, 300, 1))
        for n in range(size)
        for count in [1 + rng.randrange(spread)]
    ]

    def count_dominators(row: tuple) -> int:
        group, term, count, overall = row
        return sum(
            g == group and t < term and c >= count and o <= overall
            for g, t, c, o in rows
        )

    terms_df = table(rows, "group bigint, term string, count bigint, overall bigint")
    expected = [row for row in rows if count_dominators(row) < k]
    assert_rows_equal(
        skyband.skyband(terms_df, k, width).select(terms_df.columns), expected
    )
    assert len(expected) < len(rows) / 3


def test_smoothed_probability_is_exact_when_products_exceed_int64(table):
    count = 9 * 10**14 + 1
    total = 27 * 10**14 + 3
    n_terms = 3
    counts_df = table(
        [(count, total, n_terms)], "count bigint, total bigint, n_terms bigint"
    )
    probability = counts_df.select(
        divergence._smoothed_probability("count", "total")
    ).first()[0]
    assert probability == 1 + 10**9 * (count + 2) // (total + 2 * n_terms)


def test_injected_term_ranks_first_for_its_source(table):
    rows = [
        (generate_text(n, 60) + " casino" * 9 * (n % 3 == 0), "xa", f"s{n % 3}")
        for n in range(30)
    ]
    docs_df = table(rows, "body string, tongue string, site string")
    report = audit_sources(
        docs_df, text="body", language="tongue", source="site", k=1
    ).collect()
    top_items = {(row.source, row.part): row.item for row in report if row.rank == 1}
    assert (
        top_items["s0", "term"] == "casino"
        and top_items["s1", "pair"] == top_items["s2", "pair"] == "s0"
    )
