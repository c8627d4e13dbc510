"""Test computing each node's move gain from a pre-partitioned edge table."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tablegraph.analytics import partitioning
from tablegraph.analytics.adjacency import PartitionedAdjacency
from tests.comparison import assert_rows_equal


@pytest.mark.parametrize("few_hubs", [False, True])
def test_move_gains_match_python_reference(table, as_if_large, few_hubs):
    rng = random.Random(0)
    pairs = [
        *(rng.sample(range(40), 2) for _ in range(80)),
        *((0, n) for n in range(1, 30)),
    ]
    weights = Counter(pair for a, b in pairs for pair in ((a, b), (b, a)))
    part_by_node = {node: rng.randrange(4) for node in range(41)}
    expected = []
    for node in {a for a, _ in weights}:
        weight_by_part = Counter(
            part_by_node[b] for a, b in weights.elements() if a == node
        )
        max_weight, target_part = max(
            (weight, part) for part, weight in weight_by_part.items()
        )
        internal_weight = weight_by_part[part_by_node[node]]
        expected.append(
            (
                node,
                target_part,
                max_weight - internal_weight,
                weight_by_part.total() - internal_weight,
            )
        )

    edges = table(
        [(*pair, n) for pair, n in weights.items()], "src long, dst long, weight long"
    )
    with PartitionedAdjacency(edges, few_hubs) as graph:
        assert graph.has_hubs != few_hubs
        gains_df = partitioning._compute_move_gains(
            graph, table(list(part_by_node.items()), "id long, part int")
        )
    assert_rows_equal(gains_df, expected)
