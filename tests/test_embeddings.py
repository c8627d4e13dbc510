"""Tests for node embeddings: parity with a NumPy reference, and shuffle size."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tablegraph.analytics.adjacency import PartitionedAdjacency
from tablegraph.learning.embeddings import embed_nodes
from tests.conftest import count_shuffled_bytes

N_NODES = 300


@pytest.fixture
def pairs() -> list[tuple[int, int]]:
    rng = random.Random(0)
    sampled = [
        (n, m) for n in range(N_NODES) for m in rng.sample(range(N_NODES), 4) if n != m
    ]
    return sorted({pair for a, b in sampled for pair in ((a, b), (b, a))})


@pytest.mark.parametrize("n_steps", [1, 3])
def test_each_step_sums_neighbour_embeddings(table, pairs, either_size, n_steps):
    with PartitionedAdjacency(table(pairs, "src long, dst long")) as graph:
        expected, actual = (
            np.array(
                [row.embedding for row in sorted(embed_nodes(graph, 4, n).collect())]
            )
            for n in (0, n_steps)
        )
    adjacency = np.eye(N_NODES)
    adjacency[tuple(zip(*pairs))] = 1
    for _ in range(n_steps):
        expected = adjacency @ (
            expected / np.sqrt(adjacency.sum(axis=1, keepdims=True) - 1)
        )
        expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    assert np.allclose(actual, expected, atol=1e-5)


def test_first_step_does_not_shuffle_embeddings(spark, table, pairs, as_if_large):
    with PartitionedAdjacency(
        table(pairs, "src long, dst long"), few_hubs=True
    ) as graph:
        with count_shuffled_bytes(spark) as shuffled_bytes:
            assert embed_nodes(graph, 64, n_steps=1).count() == N_NODES
    assert 0 < sum(shuffled_bytes) < N_NODES * 64 * 8
