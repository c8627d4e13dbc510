"""Test exact top-k search against brute-force scoring of every pair."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException

from tablegraph.llm import search
from tablegraph.llm.search import top_k_search
from tests.comparison import assert_rows_equal

VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>, score string, id string"


def reference_top_k(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    expected = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return expected


@pytest.mark.parametrize("magnitude", [1, 100, 10**5, 3 * 10**8])
def test_pruned_search_matches_brute_force_at_any_magnitude(table, magnitude):
    rng = random.Random(magnitude)

    def random_vector(length: int = 30) -> list[int]:
        return [
            rng.randint(-magnitude, magnitude) // (1 + i // 8) for i in range(length)
        ]

    rows = [(vec_id, random_vector()) for vec_id in range(900)] + [
        (vec_id, random_vector(vec_id % 40)) for vec_id in range(900, 960)
    ]
    rows += [(vec_id, rows[0][1]) for vec_id in range(1000, 1300)] + [
        rows[20],
        (2000, [0] * 30),
    ]
    queries = list(
        {vec_id: vector for vec_id, vector in rows if vec_id % 20 == 0}.items()
    )
    invalid_rows = [(None, random_vector()), (3000, None), (3020, [1, None])]
    vectors_df = table(
        [(*row, "mine", "mine") for row in rows + invalid_rows], VECTOR_SCHEMA
    )
    result_df = top_k_search(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        5,
        block_rows=200,
        query_rows=30,
    )
    assert_rows_equal(result_df, reference_top_k(rows, queries, 5))


def test_int64_overflow_raises_only_for_top_k_scores(table):
    large_value = 2**62
    rows = [
        (0, [large_value, *[0] * 9, large_value, 1]),
        (1, [large_value, *[0] * 9, -large_value, 7]),
        (2, [1]),
        (3, [-large_value]),
    ]
    vectors_df = table([(*row, None, None) for row in rows], VECTOR_SCHEMA)
    query_df = vectors_df.filter("vec_id = 0")
    assert_rows_equal(
        top_k_search(vectors_df, query_df, 2), [(0, 1, 2, large_value), (0, 2, 1, 7)]
    )
    with pytest.raises(PySparkException, match="0 and 3 does not fit 64 bits"):
        top_k_search(vectors_df, query_df, 3).collect()


def test_shuffled_candidate_count_is_independent_of_query_count(table, monkeypatch):
    vectors_df = table(
        [(vec_id, [vec_id, 1], None, None) for vec_id in range(600)], VECTOR_SCHEMA
    )
    original_map_chunks = search.map_chunks
    candidate_counts = []

    def spy_map_chunks(df, *args):
        if "is_query" in df.columns:
            candidate_counts.append(
                sum(len(row.ids) // 8 for row in df.collect() if not row.is_query)
            )
        return original_map_chunks(df, *args)

    monkeypatch.setattr(search, "map_chunks", spy_map_chunks)
    for n_queries in (20, 200):
        top_k_search(
            vectors_df, vectors_df.filter(f"vec_id < {n_queries}"), 1, query_rows=5
        )
    assert candidate_counts == [600, 600]
