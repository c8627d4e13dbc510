"""Tests for data mixing targets and the underlying min-cost max-flow solver."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tablegraph.llm.flow import min_cost_max_flow, allocate_budget
from tablegraph.llm.mixing import plan_mix
from tests.comparison import assert_rows_equal

PATTERNS = [("a",), ("a", "b"), ("b", "c")]


def reference_budget_allocation(budget: float, weights: dict, limits: dict) -> dict:
    capped: dict = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            over_limit := {
                source: limits[source]
                for source in uncapped
                if shares[source] > limits[source]
            }
        ):
            return shares | capped
        capped |= over_limit


def test_overlapping_sources_meet_targets_without_duplicates(table):
    memberships = (
        [["a"]] * 100 + [["a", "b"], ["b", "a", "a"]] * 100 + [["c"], None, []] * 10
    )
    schema = "doc_id int, sources array<string>, size int, key string"
    docs_df = table(
        [(i, sources, 10, "mine") for i, sources in enumerate(memberships)], schema
    )
    options = {
        "sources": "sources",
        "size": "size",
        "identity": ["doc_id"],
        "budget_share": 300 / 330,
    }
    plan = plan_mix(docs_df, {"a": 1, "b": 2}, **options)

    mix = plan.take(docs_df).collect()

    assert Counter(row.mix_source for row in mix) == {"a": 100, "b": 200}
    assert sorted(row.doc_id for row in mix) == list(range(300))
    assert all(row.mix_source in row.sources and row.key == "mine" for row in mix)
    assert_rows_equal(
        plan.sources, [("a", 3000, 1000.0, 1000), ("b", 2000, 2000.0, 2000)]
    )


def test_sampling_depends_on_seed_but_not_partitioning(table):
    docs_df = table(
        [(i, "w " * (i % 7), "ab"[i % 2]) for i in range(300)],
        "doc_id int, text string, source string",
    )

    def sample(df, seed):
        return sorted(plan_mix(df, {"a": 1, "b": 4}, seed=seed).take(df).collect())

    assert sample(docs_df, 1) == sample(docs_df.repartition(5), 1) != sample(docs_df, 2)


def test_redistributes_budget_from_exhausted_sources():
    targets = allocate_budget(
        100, {"a": 1, "b": 1, "c": 2, "d": 0}, {"a": 90, "b": 28, "c": 10, "d": 50}
    )
    assert targets == {"a": 62, "b": 28, "c": 10, "d": 0}


@given(
    st.lists(st.integers(0, 2), min_size=3, max_size=3),
    st.lists(st.integers(0, 4), min_size=3, max_size=3),
)
def test_min_cost_max_flow_matches_brute_force(pattern_sizes, source_quotas):
    sizes = dict(zip(PATTERNS, pattern_sizes))
    quotas = dict(zip("abc", source_quotas))
    arcs = [(pattern, source) for pattern in PATTERNS for source in pattern]

    def score_flow(flow: dict) -> tuple[float, float]:
        outflow = {p: sum(flow[p, s] for s in p) for p in PATTERNS}
        feasible = all(outflow[p] <= 2 * sizes[p] for p in PATTERNS) and all(
            sum(amount for (_, s), amount in flow.items() if s == source) <= quota
            for source, quota in quotas.items()
        )
        repeats = sum(max(0, outflow[p] - sizes[p]) for p in PATTERNS)
        return (sum(flow.values()), -repeats) if feasible else (-1, 0)

    solution = min_cost_max_flow(sizes, quotas, max_epochs=2, steps=1)
    candidates = product(*(range(min(quotas[s], 2 * sizes[p]) + 1) for p, s in arcs))
    best_score = max(score_flow(dict(zip(arcs, amounts))) for amounts in candidates)
    assert score_flow({(p, s): solution[p][s] for p, s in arcs}) == pytest.approx(
        best_score
    )
