"""Tests for community detection sweeps that only process nodes near a recent move."""

from __future__ import annotations

import random
from functools import partial
from itertools import combinations

import pytest

from tablegraph.analytics import communities
from tablegraph.analytics.adjacency import PartitionedAdjacency
from tablegraph.analytics.choices import choose_at_once
from tablegraph.session import session_settings
from tests.conftest import count_shuffled_bytes

STATE_SCHEMA = (
    "id bigint, strength double, community bigint, links double, sweep int, gain double,"
    " moved boolean"
)


def ring_of_cliques(n_cliques: int, size: int) -> dict[tuple[int, int], float]:
    """Return edge weights for a ring of cliques, with node 0 as a hub linked to every clique."""
    rng = random.Random(0)
    start_ids = range(0, n_cliques * size, size)
    pairs = [
        pair
        for start in start_ids
        for pair in combinations(range(start, start + size), 2)
    ]
    weights = {pair: float(rng.randint(5, 9)) for pair in pairs}
    weights |= {
        (start + 1, (start + size + 2) % (n_cliques * size)): 1.0 for start in start_ids
    }
    weights |= {(0, start): 1.0 for start in start_ids[1:]}
    return weights | {(b, a): weight for (a, b), weight in weights.items()}


def test_active_sweep_gathers_fewer_messages_and_matches_full_sweep(table, either_size):
    weights = ring_of_cliques(8, 5)
    strength = {n: sum(w for (a, _), w in weights.items() if a == n) for n in range(40)}
    before = {node: node // 5 for node in strength}
    # Node 5 has just left its clique; node 22 had a positive gain but its move was blocked.
    after = before | {5: 0}
    rows = []
    for node in strength:
        links = sum(
            w for (a, b), w in weights.items() if a == node and before[b] == before[a]
        )
        gain = float(node in (5, 22))
        rows.append((node, strength[node], after[node], links, 3, gain, node == 5))
    state = table(rows, STATE_SCHEMA)
    edges = table(
        [(a, b, weight, strength[b]) for (a, b), weight in weights.items()],
        "src bigint, dst bigint, weight double, dst_strength double",
    )

    with PartitionedAdjacency(edges) as graph:
        gather_active = partial(communities._gather_active_messages, graph, state)
        gather_all = partial(communities._gather_all_messages, graph, state)
        recipient_ids = [
            row.id for row in gather_active(state).filter("NOT own").collect()
        ]
        active_rows, full_rows = (
            sorted(
                communities._run_sweep(
                    gather, 1 / sum(strength.values()), 0, state
                ).collect()
            )
            for gather in (gather_active, gather_all)
        )

    active_ids = {5, 22} | {b for a, b in weights if a == 5}
    assert sorted(recipient_ids) == sorted(a for a, _ in weights if a in active_ids)
    assert [tuple(row) for row in active_rows] == [tuple(row) for row in full_rows]
    assert [row.id for row in active_rows if row.gain > 0] == [5]


@pytest.mark.parametrize("calm_share", [0, 2])
def test_detects_cliques_with_and_without_active_sweeps(table, monkeypatch, calm_share):
    monkeypatch.setattr(communities, "_CALM_SHARE", calm_share)
    rows = [(*pair, weight) for pair, weight in ring_of_cliques(8, 5).items()]
    edges = table(rows, "src bigint, dst bigint, weight double")
    levels = communities.modularity_communities(edges).orderBy("level").collect()
    assert {row.id: row.community_id for row in levels} == {
        n: n - n % 5 for n in range(40)
    }


@pytest.mark.parametrize(
    "hear", [communities._gather_all_messages, communities._gather_active_messages]
)
@pytest.mark.parametrize("kind, name", [("bigint", int), ("string", str)])
def test_sweep_without_hubs_matches_baseline_with_less_shuffle(
    spark, table, hear, kind, name
):
    rng = random.Random(1)
    pairs = {pair for _ in range(400) for pair in [tuple(rng.sample(range(100), 2))]}
    pairs |= {(b, a) for a, b in pairs}
    # Equal weights produce many ties, and node 100 is isolated.
    strength = {n: float(sum(a == n for a, _ in pairs)) for n in range(101)}
    rows = [
        (name(n), strength[n], name(n % 70), 1.0, 2, float(n % 9 == 0), n % 30 == 0)
        for n in strength
    ]
    state = table(rows, STATE_SCHEMA.replace("bigint", kind))
    edges = table(
        [(name(a), name(b), 1.0, strength[b]) for a, b in pairs],
        f"src {kind}, dst {kind}, weight double, dst_strength double",
    )
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}

    with PartitionedAdjacency(edges, few_hubs=True) as graph, session_settings(
        spark, small_batch_conf
    ):
        sweep = partial(
            communities._run_sweep,
            partial(hear, graph, state),
            1 / len(pairs),
            0,
            state,
        )
        with count_shuffled_bytes(spark) as baseline_bytes:
            expected = sorted(sweep().collect())
        with count_shuffled_bytes(spark) as single_pass_bytes:
            assert sorted(sweep(partial(choose_at_once, graph)).collect()) == expected

    assert len(expected) == 101 and any(row.moved for row in expected)
    assert sum(single_pass_bytes) < sum(baseline_bytes)
