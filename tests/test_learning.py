"""Tests that evaluate the machine learning jobs against held-out data and simple baselines."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest

from tablegraph import ImportSet
from tablegraph.learning import jobs
from tablegraph.learning.classification import classify_naive_bayes, propagate_labels
from tablegraph.learning.clustering import cluster_by_category_shares
from tests import brute_force
from tests.comparison import assert_rows_equal, get_test_data_dir, fetch_sql_rows
from tests.conftest import write_parquet


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request) -> str:
    return get_test_data_dir(request.param)


def is_held_out(key: int) -> bool:
    return sha256(str(key).encode()).hexdigest()[0] in "012"


def assert_classifier_results(rows, labels: dict, margin: float, report_path) -> None:
    train_label_counts = Counter(
        v for k, v in labels.items() if v is not None and not is_held_out(k)
    )
    targets = {k: v for k, v in labels.items() if v is None or is_held_out(k)}
    assert_rows_equal([row[:2] for row in rows], targets.items())
    assert {row.predicted for row in rows} <= train_label_counts.keys()
    test_rows = [row for row in rows if row.actual is not None]
    accuracy = sum(row.predicted == row.actual for row in test_rows) / len(test_rows)
    baseline = sum(
        row.actual == train_label_counts.most_common(1)[0][0] for row in test_rows
    ) / len(test_rows)
    assert accuracy >= baseline + margin
    assert json.loads(report_path.read_text())["accuracy"] == pytest.approx(accuracy)


def test_job_names_are_predicted_from_links(spark, data_dir, tmp_path):
    rows = jobs.job_name_classification(spark, data_dir, str(tmp_path)).collect()
    labels_sql = "SELECT person_id, min(job_name) FROM person_jobs WHERE person_id NOT NULL GROUP BY 1"
    assert_classifier_results(
        rows,
        dict(fetch_sql_rows(data_dir, labels_sql)),
        0.25,
        tmp_path / "accuracy.json",
    )


def test_case_types_are_imputed_and_exported(spark, data_dir, tmp_path):
    rows = jobs.case_type_imputation(spark, data_dir, str(tmp_path)).collect()
    from_clause = "FROM crime_reports WHERE unique_key NOT NULL"
    labels_sql = f"SELECT unique_key, min(primary_type) {from_clause} GROUP BY 1"
    assert_classifier_results(
        rows,
        dict(fetch_sql_rows(data_dir, labels_sql)),
        0.2,
        tmp_path / "accuracy.json",
    )
    assert all(0 <= row.confidence <= 1 for row in rows)
    edges_df = ImportSet(spark, str(tmp_path / "predicted")).read(
        "rel_Case_TYPE_CaseType"
    )
    imputed_edges = [
        (r.unique_key, r.predicted, True, r.confidence)
        for r in rows
        if r.actual is None
    ]
    assert_rows_equal(edges_df, imputed_edges)


@pytest.mark.parametrize(
    "labels, expected", [([], (None, 0.0)), (["A", "A"], ("A", 1.0))]
)
def test_classifier_handles_fewer_than_two_classes(table, labels, expected):
    train_df = table(
        [(label, ["x"]) for label in labels], "label string, words array<string>"
    )
    test_df = table([(1, ["y"])], "id int, words array<string>")
    assert_rows_equal(
        classify_naive_bayes(train_df, test_df).select("predicted", "confidence"),
        [expected],
    )


def test_link_prediction_beats_popularity_baseline(spark, data_dir, tmp_path):
    links_sql = (
        "SELECT source_id, target_id FROM person_links WHERE linked_at {} '2024-01-01'"
    )
    train_graph = brute_force.build_adjacency_list(
        fetch_sql_rows(data_dir, links_sql.format("<"))
    )
    test_graph = brute_force.build_adjacency_list(
        fetch_sql_rows(data_dir, links_sql.format(">="))
    )
    new_links = {
        (a, b)
        for a in test_graph.keys() & train_graph
        for b in test_graph[a] & train_graph.keys() - train_graph[a]
    }
    nodes_by_degree = sorted(
        train_graph, key=lambda node: (-len(train_graph[node]), node)
    )
    non_neighbors = {
        a: [n for n in nodes_by_degree if n != a and n not in train_graph[a]]
        for a in train_graph
    }
    baseline = {(a, b) for a in train_graph for b in non_neighbors[a][:10]}

    rows = jobs.link_prediction(spark, data_dir, str(tmp_path)).collect()

    predicted_links = {(row.person_id, row.candidate_id) for row in rows}
    assert len(predicted_links) == len(rows) == 10 * len(train_graph)
    assert all(
        a != b and b in train_graph and b not in train_graph[a]
        for a, b in predicted_links
    )
    assert len(predicted_links & new_links) >= 3 * len(baseline & new_links)
    recall = json.loads((tmp_path / "recall.json").read_text())["recall"]
    assert recall == pytest.approx(len(predicted_links & new_links) / len(new_links))


def test_location_clusters_explain_variance_in_case_type_shares(
    spark, data_dir, tmp_path
):
    counts = defaultdict(Counter)
    location_id_sql = "sha256(concat_ws(',', block, latitude, longitude))"
    query = f"SELECT {location_id_sql}, primary_type FROM crime_reports"
    for location, case_type in fetch_sql_rows(
        data_dir, f"{query} WHERE primary_type NOT NULL"
    ):
        counts[location][case_type] += 1
    case_types = sorted(
        {case_type for type_counts in counts.values() for case_type in type_counts}
    )

    rows = jobs.location_clusters(spark, data_dir, str(tmp_path)).collect()

    eligible_locations = [
        (key, type_counts.total())
        for key, type_counts in counts.items()
        if type_counts.total() >= 10
    ]
    assert_rows_equal([row[:2] for row in rows], eligible_locations)
    profiles = np.array(
        [
            [counts[r.location_id][case_type] / r.n_rows for case_type in case_types]
            for r in rows
        ]
    )
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) <= set(range(6))
    centroids = {
        cluster: profiles[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    within_cluster_sse = sum(
        np.sum((p - centroids[c]) ** 2) for p, c in zip(profiles, clusters)
    )
    assert within_cluster_sse <= 0.6 * np.sum((profiles - profiles.mean(axis=0)) ** 2)
    for row in spark.read.parquet(str(tmp_path / "cluster_profiles")).collect():
        assert row.share == pytest.approx(
            centroids[row.cluster][case_types.index(row.primary_type)]
        )


@pytest.mark.parametrize("n_ids", [0, 1, 3])
def test_clustering_with_fewer_profiles_than_clusters(table, n_ids):
    df = table(
        [(i, category) for i in range(n_ids) for category in "aab"],
        "id int, category string",
    )
    members = cluster_by_category_shares(df, k=6, min_rows=3).members.collect()
    assert len(members) == n_ids
    assert len({row.cluster for row in members}) <= 1


def test_clustering_distinguishes_hundreds_of_categories(table):
    rows = [(i, f"type{i % 2 * 256}") for i in range(80) for _ in range(3)]
    rows += [(100 + n, f"type{n}") for n in range(1, 300) if n != 256]
    members_df = cluster_by_category_shares(
        table(rows, "id int, category string"), k=2, min_rows=3
    ).members
    assert len({(row.id % 2, row.cluster) for row in members_df.collect()}) == 2
    assert members_df.select("cluster").distinct().count() == 2


def test_classifier_distinguishes_thousands_of_labels_and_words(table, either_size):
    rows = [(f"L{n}", [f"a{n}", f"b{n}", "common"]) for n in range(3_000)]
    train_df = table([*rows, ("L7", ["c"])], "label string, words array<string>")
    test_rows = [(f"L{n}", [f"b{n}", "common"]) for n in range(0, 3_000, 100)] + [
        ("L7", ["unseen"]),
        ("L7", []),
    ]
    predictions_df = classify_naive_bayes(
        train_df, table(test_rows, "actual string, words array<string>")
    )
    assert_rows_equal(
        predictions_df.select("actual", "predicted"),
        [(label, label) for label, _ in test_rows],
    )


def test_label_propagation_has_no_hop_limit(table):
    graph = brute_force.build_adjacency_list([*pairwise(range(22)), (50, 51)])
    edges_df = table(
        [(a, b) for a in graph for b in graph[a]], "src bigint, dst bigint"
    )
    seed_labels_df = table([(0, "left"), (21, "right")], "id bigint, label string")
    assert_rows_equal(
        propagate_labels(edges_df, seed_labels_df),
        [(n, "left" if n <= 10 else "right") for n in range(22)],
    )


def test_imputation_uses_words_from_all_reports_of_a_case(spark, tmp_path):
    labeled_rows = [
        (key, word, word)
        for key in range(1, 60)
        for word in ["FIRE" if key % 3 else "THEFT"]
    ]
    rows = [
        (*row, None, None, None)
        for row in [*labeled_rows, (99, "THEFT", None), (99, "ZZZ", None)]
    ]
    schema = (
        "unique_key bigint, description string, primary_type string, premises string"
    )
    schema += ", arrest boolean, date timestamp_ntz"
    write_parquet(tmp_path / "crime_reports.parquet", rows, schema)
    assert (
        jobs.case_type_imputation(spark, str(tmp_path))
        .filter("unique_key = 99")
        .first()
        .predicted
        == "THEFT"
    )
