"""Tests that every batch job with a reference SQL query returns the same rows as DuckDB."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablegraph.quality import jobs as quality
from tablegraph.registry import get_batch_jobs
from tests.comparison import (
    assert_matches_sql,
    get_test_data_dir,
    get_sql_path,
    fetch_sql_rows,
)

JOBS = {
    name: job for name, job in get_batch_jobs().items() if get_sql_path(job).exists()
}

LOCATION_ID_SQL = "sha256(concat_ws(',', block, latitude, longitude))"


def check(spark, job_name: str, data_dir: str) -> None:
    job = JOBS[job_name]
    assert_matches_sql(job(spark, data_dir), data_dir, get_sql_path(job).read_text())


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory) -> str:
    """Return a data directory in which every table except ``import_headers`` is empty."""
    folder = tmp_path_factory.mktemp("empty")
    for file in Path(get_test_data_dir("sf0.001")).glob("*.parquet"):
        arrow_table = pq.read_table(file)
        pq.write_table(
            arrow_table if file.stem == "import_headers" else arrow_table[:0],
            folder / file.name,
        )
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_with_nulls_and_duplicates(spark, name):
    check(spark, name, get_test_data_dir("odd"))


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_large_input_code_paths(spark, as_if_large, name):
    check(spark, name, get_test_data_dir("sf0.001"))


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_empty_tables(spark, empty_tables, name):
    check(spark, name, empty_tables)


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_approx_node_counts_are_within_tolerance(spark, name):
    exact_counts = fetch_sql_rows(
        get_test_data_dir(name),
        f"""
        SELECT label, period, count(key), count(DISTINCT key)
        FROM (SELECT unnest([coalesce(year::VARCHAR, 'unknown'), 'all']) AS period,
                     unique_key::VARCHAR AS "Case", {LOCATION_ID_SQL} AS "Location",
                     primary_type AS "CaseType"
              FROM crime_reports)
        UNPIVOT INCLUDE NULLS (key FOR label IN ("Case", "Location", "CaseType"))
        GROUP BY ALL
        """,
    )
    estimates = {
        row[:2]: row
        for row in quality.approx_graph_size(spark, get_test_data_dir(name)).collect()
    }
    assert len(estimates) == len(exact_counts)
    for label, period, n_rows, n_nodes in exact_counts:
        assert estimates[label, period].n_rows == n_rows
        assert abs(estimates[label, period].n_nodes - n_nodes) <= max(2, 0.05 * n_nodes)


def test_approx_node_counts_are_zero_for_empty_table(spark, empty_tables):
    rows = quality.approx_graph_size(spark, empty_tables).collect()
    assert sorted(rows) == [
        (label, "all", 0, 0) for label in ("Case", "CaseType", "Location")
    ]


@pytest.mark.parametrize("name", ["sf0.001", "odd", "sf0.1"])
def test_approx_supernodes_has_no_false_negatives_or_positives(spark, name):
    exact_degrees = fetch_sql_rows(
        get_test_data_dir(name),
        f"""
        WITH edges(rel_type, start, node_id) AS (
            SELECT 'AT', unique_key, {LOCATION_ID_SQL} FROM crime_reports
            UNION ALL SELECT 'TYPE', unique_key, primary_type FROM crime_reports
            UNION ALL SELECT 'LINKED', source_id, target_id::VARCHAR FROM person_links)
        SELECT rel_type, node_id, count(*), sum(count(*)) OVER (PARTITION BY rel_type)
        FROM edges WHERE start NOT NULL AND node_id NOT NULL GROUP BY rel_type, node_id
        """,
    )
    supernodes = {
        row[:2]: row
        for row in quality.approx_supernodes(spark, get_test_data_dir(name)).collect()
    }
    for rel_type, node_id, degree, total in exact_degrees:
        if row := supernodes.pop((rel_type, node_id), None):
            assert degree >= 0.005 * total
            assert abs(row.in_degree - degree) <= 0.005 * total
            assert row.n_edges == total
        else:
            assert degree < 0.01 * total
    assert not supernodes
