"""Test SimHash fingerprints, links and clusters against brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest
from tablegraph.llm.simhash import drop_near_duplicates, fingerprint_links
from tests.comparison import assert_rows_equal
from tests.llm.conftest import read_documents, split_words


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_by_hamming_distance(fingerprints, max_distance: int = 4) -> dict:
    fingerprints = set(fingerprints)
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (a ^ b).bit_count() <= max_distance
        ),
    )


def reference_canonical_ids(docs: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text, *_ in docs]
    clusters = cluster_by_hamming_distance(fingerprints)
    min_ids: dict = {}
    for (doc_id, *_), fingerprint in zip(docs, fingerprints):
        if doc_id is not None:
            min_ids[clusters[fingerprint]] = min(
                doc_id, min_ids.get(clusters[fingerprint], doc_id)
            )
    return [
        (doc[0], fingerprint, min_ids.get(clusters[fingerprint]), clusters[fingerprint])
        for doc, fingerprint in zip(docs, fingerprints)
    ]


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    canonical_ids = {
        cluster: doc_id
        for *_, doc_id, cluster in reference_canonical_ids(read_documents(corpus))
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    rows = deduplicated_df.collect()
    assert_rows_equal(
        [(row.doc_id,) for row in rows],
        [(doc_id,) for doc_id in canonical_ids.values()],
    )
    assert set(rows) <= set(docs_df.collect())


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_linked_components_match_brute_force_for_dense_clusters_and_chains(
    table, distance
):
    rng = random.Random(distance)

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [flip_random_bits(0, rng.randrange(5)) for _ in range(200)] + [
        2**64 - 1
    ]
    for _ in range(200):
        fingerprints.append(flip_random_bits(fingerprints[-1], rng.randrange(1, 7)))
    signed_rows = [(value - (value >> 63 << 64),) for value in set(fingerprints)]
    links = fingerprint_links(
        table(signed_rows, "fingerprint bigint"), len(signed_rows), distance
    ).collect()
    edges = [(src % 2**64, dst % 2**64) for src, dst in links]
    assert find_connected_components(
        set(fingerprints), edges
    ) == cluster_by_hamming_distance(fingerprints, distance)


def test_reference_shingle_hash_matches_spark_xxhash64(spark):
    spark_hash = spark.range(1).select(F.xxhash64(F.lit("a b é d"))).first()[0]
    assert reference_simhash("A  b\né D") == spark_hash % 2**64
