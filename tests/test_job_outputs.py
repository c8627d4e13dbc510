"""Tests for the side output files of jobs, using small tables with hand-written expected results."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from tablegraph import ImportSet, PlanError
from tablegraph.derived import edges, nodes, subgraphs
from tablegraph.exporting import jobs as exporting
from tablegraph.loading import jobs as loading
from tablegraph.quality import jobs as quality
from tablegraph.quality.profiling import compute_containment
from tablegraph.streaming.sources import LINK_SCHEMA
from tests.comparison import assert_rows_equal, get_test_data_dir, fetch_sql_rows
from tests.conftest import write_parquet
from tests.test_export import REPORT_SCHEMA, REPORTS, STAFF_SCHEMA

LATER_REPORT = (
    9,
    "HX9",
    datetime(2021, 6, 1),
    "x",
    2021,
    "009",
    1.5,
    2.5,
    911,
    9,
    19,
    "ARSON",
)

# Only the hashes of IDs 4 and 8 start with a hex digit below 5.
STAFF = [
    (1, "Ada", 5, "Pilot"),
    (4, "Bo", 6, "Cook"),
    (8, "Cy", 5, "Pilot"),
    (None, "Di", 7, "Vet"),
]


@pytest.fixture
def data_dir(tmp_path) -> str:
    tables = {
        "crime_reports": ([*REPORTS, LATER_REPORT], REPORT_SCHEMA),
        "person_jobs": (STAFF, STAFF_SCHEMA.replace(" int", " bigint")),
        "person_links": (
            [(1, 4, 8, "KNOWS", 1, None), (2, 1, 4, "KNOWS", 1, None)],
            LINK_SCHEMA,
        ),
        "case_persons": (
            [(1, 9, "witness", None), (4, 1, "suspect", None)],
            "person_id bigint, unique_key bigint, involvement string, recorded_at timestamp_ntz",
        ),
        "exhibits": (
            [(1, " hx1 ", ["a", None, "b", "a"]), (2, "HX5", ["b"]), (3, None, None)],
            "exhibit_id bigint, case_number string, tags array<string>",
        ),
    }
    for name, (rows, schema) in tables.items():
        write_parquet(tmp_path / "tables" / f"{name}.parquet", rows, schema)
    return str(tmp_path / "tables")


@pytest.fixture
def exported(spark, tmp_path) -> ImportSet:
    return ImportSet(spark, str(tmp_path / "mydataset"))


@pytest.mark.parametrize("root", [None, "", " "])
@pytest.mark.parametrize(
    "job",
    [
        exporting.crime_graph_export,
        exporting.person_job_graph_export,
        loading.bulk_load_handover,
    ],
)
def test_rejects_missing_output_root(spark, data_dir, job, root):
    with pytest.raises(PlanError):
        job(spark, data_dir, root)


def test_rows_with_null_keys_are_quarantined(spark, data_dir, tmp_path):
    quality.export_row_accounting(spark, data_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "null_key_rows")).select(
        "case_number", "folder"
    )
    null_case_key_rows = [
        ("HX5", folder)
        for folder in ("node_Case", "rel_Case_AT_Location", "rel_Case_TYPE_CaseType")
    ]
    assert_rows_equal(
        quarantined_df,
        [
            *null_case_key_rows,
            ("HX4", "node_CaseType"),
            ("HX4", "rel_Case_TYPE_CaseType"),
        ],
    )


def test_edges_are_remapped_to_dense_ids(spark, data_dir, tmp_path):
    nodes.dense_node_ids(spark, data_dir, str(tmp_path))
    # The six cases get IDs 0-5, jobs 5, 6 and 7 get IDs 6-8, and the persons get IDs 9-11.
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "rel_Person_HAS_Job")),
        [(9, 6), (10, 7), (11, 6)],
    )


def test_exports_edges_only_for_exhibits_matched_to_a_case(
    spark, data_dir, tmp_path, exported
):
    edges.alternate_key_edges(spark, data_dir, str(tmp_path))
    assert_rows_equal(exported.read("rel_Exhibit_FILED_UNDER_Case"), [(1, 1)])


def test_exports_tags_as_nodes(spark, data_dir, tmp_path, exported):
    assert_rows_equal(
        edges.tag_graph_export(spark, data_dir, str(tmp_path)),
        [(1, "a", 1), (1, "b", 3), (2, "b", 1)],
    )
    assert_rows_equal(exported.read("node_Tag"), [("a",), ("b",)])


def test_exports_areas_as_nodes(spark, data_dir, tmp_path, exported):
    edges.area_hierarchy_export(spark, data_dir, str(tmp_path))
    expected = {
        "Beat": [111, 112, 211, 311, 911],
        "District": [1, 2, 3, 9],
        "Ward": [4, 7, 9, 19],
    }
    for label, ids in expected.items():
        assert_rows_equal(exported.read(f"node_{label}"), [(key,) for key in ids])


def test_graph_sample_exports_sampled_nodes(spark, data_dir, tmp_path, exported):
    assert_rows_equal(
        subgraphs.graph_sample(spark, data_dir, str(tmp_path), sixteenths=5),
        [(1, 4, 8)],
    )
    assert_rows_equal(exported.read("node_Person"), [(4, "Bo"), (8, "Cy")])


def test_period_subgraph_accepts_custom_date_range(spark, data_dir, tmp_path, exported):
    subgraphs.period_subgraph_export(
        spark, data_dir, str(tmp_path), "2021-06-01", "2021-06-02"
    )
    assert_rows_equal(exported.read("node_Case").select("unique_key"), [(9,)])
    assert_rows_equal(exported.read("node_Person"), [(1, "Ada")])


def test_containment_supports_more_than_64_columns(spark):
    referencing_columns = {f"c{n}": spark.range(n + 1) for n in range(70)}
    overlap_df = compute_containment(
        referencing_columns, {"key": spark.range(66)}
    ).select("from_column", "n_shared")
    assert_rows_equal(overlap_df, [(f"c{n}", min(n + 1, 66)) for n in range(70)])


@pytest.mark.parametrize("name, n_shards", [("sf0.01", 8), (None, 3)])
def test_shards_are_balanced_and_self_contained_with_low_edge_cut(
    spark, tmp_path, name, n_shards
):
    data_dir = get_test_data_dir(name) if name else str(tmp_path)
    edge_case_links = [
        (1, 1, 1, None, None, None),
        (2, 1, 2, None, None, None),
        (3, None, 3, None, None, None),
    ]
    write_parquet(tmp_path / "person_links.parquet", edge_case_links * 2, LINK_SCHEMA)
    distinct_links = fetch_sql_rows(
        data_dir, "SELECT DISTINCT link_id, source_id, target_id FROM person_links"
    )
    links = [link for link in distinct_links if None not in link]

    rows = exporting.sharded_graph_export(
        spark, data_dir, str(tmp_path), n_shards
    ).collect()

    shard_by_node = {row.person_id: row.shard for row in rows}
    assert shard_by_node.keys() == {
        node for _, *endpoints in links for node in endpoints
    }
    assert (
        max(Counter(shard_by_node.values()).values())
        <= 1.1 * len(shard_by_node) / n_shards + 1
    )
    cut_edges = [(a, b) for _, a, b in links if shard_by_node[a] != shard_by_node[b]]
    assert not name or len(cut_edges) <= 0.3 * len(links)
    stubs = {(shard_by_node[a], b) for a, b in cut_edges}
    counts = [
        Counter(a for _, a, _ in links),
        Counter(a for a, _ in cut_edges),
        Counter(b for _, b in stubs),
    ]
    assert_rows_equal(
        rows,
        [
            (key, shard, *(count[key] for count in counts))
            for key, shard in shard_by_node.items()
        ],
    )
    for shard in range(n_shards):
        shard_set = ImportSet(spark, str(tmp_path / f"shard_{shard}"))
        expected_nodes = [
            (key, owner)
            for key, owner in shard_by_node.items()
            if owner == shard or (shard, key) in stubs
        ]
        assert_rows_equal(shard_set.read("node_Person"), expected_nodes)
        edges_df = shard_set.read("rel_Person_LINKED_Person").select(
            "link_id", "start_id", "end_id"
        )
        assert_rows_equal(
            edges_df, [link for link in links if shard_by_node[link[1]] == shard]
        )
