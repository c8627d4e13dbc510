"""Tests for reading, validating and loading file-based import sets."""

from __future__ import annotations

import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tablegraph import (
    SPARK_DEFAULTS,
    DataError,
    GraphStore,
    ImportSet,
    ImportSetWriter,
    LayoutError,
    load_import_set,
)
from tablegraph.functions.csv_fields import parse_field, split_fields
from tablegraph.importset.headers import Header
from tablegraph.loading import catalog, checks, jobs
from tablegraph.loading.handover import loader_arguments
from tablegraph.loading.loader import stored_row_counts
from tablegraph.loading.merging import merge_import_sets
from tablegraph.plans import people
from tablegraph.session import session_settings
from tablegraph.storage import StoragePath
from tests.comparison import assert_rows_equal, get_test_data_dir
from tests.test_export import EDGE_CASE_TEXTS, STAFF, STAFF_SCHEMA

# A small synthetic shop dataset with deliberately corrupted lines and unrelated files.
SHOP_FILES = {
    "node_Customer/headers/h.csv": "name:String,id:ID(Party),age:Int\n",
    "node_Customer/a.csv": 'Ann,7,30\n"Bo, Jr",8,x\n"cut,9,1\nCy,,2\n\nAnn,7,31\n',
    "node_Customer/b c+d.csv": '"say ""hi""",07,\r\nDi,10,1,extra\r\n',
    "node_Customer/b.csv.tmp": "No,99,1\n",
    "node_Customer/k=v/c.csv": "No,98,1\n",
    "node_inode_x/headers/h.csv": ":ID(Party)\n",
    "node_inode_x/a.csv": "firm\n",
    "node_Voucher/headers/h.csv": "code:ID(Voucher)\n",
    "rel_Barrel_PAID_Party/headers/h.csv": "note,:END_ID(Party),:START_ID(Party)\n",
    "rel_Barrel_PAID_Party/a.csv": 'x,firm,7\nx,firm,7\n,8,07\n"a=b",9,007\ny,"",7\n',
    "rel_USES/headers/h.csv": ":START_ID(Party),:END_ID(Coupon)\n",
    "rel_USES/a.csv": "7,7\n",
    "archive/a.csv": "1\n",
}


def create_import_set(spark, folder: Path, files: dict[str, str]) -> ImportSet:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return ImportSet(spark, str(folder))


@pytest.fixture
def shop(spark, tmp_path) -> ImportSet:
    return create_import_set(spark, tmp_path / "shop", SHOP_FILES)


@pytest.fixture
def store(spark, tmp_path) -> GraphStore:
    return GraphStore(spark, str(tmp_path / "store"))


@pytest.fixture
def exported(spark, table, tmp_path) -> ImportSetWriter:
    writer = ImportSetWriter(spark, str(tmp_path))
    writer.write_graph(people.STAFF_PLAN.apply(table(STAFF, STAFF_SCHEMA)))
    return writer


def test_split_fields_enforces_strict_quoting(table):
    long_field = 'ab""' * 100_000
    cases = {
        "": [""],
        ",": ["", ""],
        " a , b": [" a ", " b"],
        '"a,b","","""",c': ["a,b", "", '"', "c"],
        '"""a""",""""""': ['"a"', '""'],
        '"a,b",,"c"': ["a,b", "", "c"],
        '"a\\",b': ["a\\", "b"],
        f'"{long_field}",x': ['ab"' * 100_000, "x"],
        '"x",' * 50_000: ["x"] * 50_000 + [""],
        **dict.fromkeys(
            ['"open', '"a"b', 'a"b', ' "a"', '"a" ,b', '"a""', f'"{long_field}']
        ),
    }
    df = table([(line,) for line in cases], "line string")
    assert dict(df.select("line", split_fields(df.line)).collect()) == cases


@pytest.mark.parametrize(
    "spark_type, cases",
    [
        (
            "int",
            {
                "+07": 7,
                "-2147483648": -(2**31),
                "2147483648": None,
                " 1": None,
                "1.0": None,
            },
        ),
        (
            "bigint",
            {"9223372036854775807": 2**63 - 1, "9" * 30: None, "١": None, "1\n": None},
        ),
        (
            "double",
            {"1e3": 1e3, "-.5": -0.5, "2.": 2.0, "NaN": None, "1d": None, ".": None},
        ),
        ("string", {"": None, " ": " "}),
    ],
)
def test_parse_field_casts_strictly(table, spark_type, cases):
    df = table([(text,) for text in cases], "text string")
    assert dict(df.select("text", parse_field(df.text, spark_type)).collect()) == cases


@pytest.mark.parametrize(
    "folder, text",
    [
        ("node_A", ""),
        ("node_A", "a:String"),
        ("node_A", "a:ID(A),b:ID(A)"),
        ("node_A", "a:ID(A),A:Int"),
        ("node_A", "a:ID(A)\n1"),
        ("node_A", 'a:ID(A),"b'),
        ("rel_A", ":START_ID(A),note"),
    ],
)
def test_rejects_invalid_headers(folder, text):
    with pytest.raises(LayoutError):
        Header.parse(folder, text)


def test_read_nodes_applies_header_schema(shop):
    rows = [
        ("Ann", "7", 30),
        ("Bo, Jr", "8", None),
        ("Ann", "7", 31),
        ('say "hi"', "07", None),
    ]
    assert_rows_equal(
        jobs.read_nodes(shop, "Customer"), [("Customer", *row) for row in rows]
    )
    assert shop.read("node_Voucher").collect() == []


def test_edge_list_unions_all_relationship_tables(shop):
    paid_edges = [("7", "firm", ["note=x"])] * 2 + [
        ("07", "8", []),
        ("007", "9", ["note=a=b"]),
    ]
    expected = [
        ("Barrel_PAID_Party", "Party", a, "Party", b, properties)
        for a, b, properties in paid_edges
    ]
    assert_rows_equal(
        jobs.read_edge_list(shop),
        [*expected, ("USES", "Party", "7", "Coupon", "7", [])],
    )


def test_content_checks_report_file_and_line_number(spark, shop, either_size):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 16}):
        errors = checks.run_content_checks(shop)
    assert_rows_equal(
        errors["bad_lines"].select("path", "line_no", "reason"),
        [
            ("node_Customer/a.csv", 3, "quoting"),
            ("node_Customer/a.csv", 4, "empty_id"),
            ("node_Customer/a.csv", 5, "field_count"),
            ("node_Customer/b c+d.csv", 2, "field_count"),
            ("rel_Barrel_PAID_Party/a.csv", 5, "empty_id"),
        ],
    )
    assert_rows_equal(
        errors["invalid_values"], [("node_Customer", 3, "age:Int", "Int", 1, 1)]
    )
    assert_rows_equal(errors["duplicate_ids"], [("Party", "7", 2, 1, True)])
    assert_rows_equal(
        errors["dangling_edges"],
        [
            ("rel_Barrel_PAID_Party/a.csv", 4, "007", "9", True, True),
            ("rel_USES/a.csv", 1, "7", "7", False, True),
        ],
    )


def test_exported_set_passes_content_checks(exported):
    assert not any(
        df.count() for df in checks.run_content_checks(exported.import_set).values()
    )


def test_load_quarantines_invalid_records(shop, store, either_size):
    report = load_import_set(shop, store, quarantine=True)

    assert_rows_equal(
        report.as_table(),
        [
            ("node", "Customer", 8, 4, 1, 3),
            ("node", "Voucher", 0, 0, 0, 0),
            ("node", "inode_x", 1, 0, 0, 1),
            ("rel", "Barrel_PAID_Party", 5, 1, 1, 3),
            ("rel", "USES", 1, 0, 1, 0),
        ],
    )
    expected_dtypes = [("name", "string"), ("id", "string"), ("age", "int")]
    assert store.read("node_Customer").dtypes == expected_dtypes
    assert_rows_equal(
        store.read("rel_Barrel_PAID_Party"),
        [("x", "firm", "7")] * 2 + [(None, "8", "07")],
    )
    assert_rows_equal(
        store.read("dangling_rel_Barrel_PAID_Party"), [("a=b", "9", "007")]
    )
    assert store.read("bad_lines").count() == 5


def test_repaired_set_passes_content_checks_and_loads_without_quarantine(
    spark, shop, store, tmp_path
):
    writer = ImportSetWriter(spark, str(tmp_path), "repaired")
    row_counts = jobs.repair_import_set(shop, writer, store)

    node_counts = [("node_Customer", 3), ("node_Voucher", 0), ("node_inode_x", 1)]
    assert_rows_equal(
        row_counts, [*node_counts, ("rel_Barrel_PAID_Party", 3), ("rel_USES", 0)]
    )
    repaired = writer.import_set
    for folder in ("node_Customer", "rel_Barrel_PAID_Party"):
        assert repaired.table(folder).header == shop.table(folder).header
    assert not any(df.count() for df in checks.run_content_checks(repaired).values())
    customers = store.read("node_Customer").collect()
    assert_rows_equal(
        load_import_set(repaired, store).graph.read("node_Customer"), customers
    )


def test_load_overwrites_entire_graph(shop, exported, store):
    load_import_set(shop, store, quarantine=True)
    graph = load_import_set(exported.import_set, store).graph
    counts = [("node_Job", 2), ("node_Person", 2), ("rel_Person_HAS_Job", 2)]
    assert_rows_equal(stored_row_counts(store.current()), counts)
    assert graph.tables["rel_Person_HAS_Job"].role["type"] == "HAS"
    assert graph.read("node_Job").dtypes == [("job_id", "int"), ("job_name", "string")]


@pytest.mark.parametrize(
    "files, error, message",
    [
        (SHOP_FILES, DataError, "bad lines"),
        (
            {k: v for k, v in SHOP_FILES.items() if "USES" in k or "inode" in k},
            DataError,
            "dangling",
        ),
        (
            {**SHOP_FILES, "node_Voucher/headers/2.csv": "x:ID(V)"},
            LayoutError,
            "2 header files",
        ),
        ({**SHOP_FILES, "rel_X/a.csv": "1,2"}, LayoutError, "0 header files"),
        (
            {k: v for k, v in SHOP_FILES.items() if k.startswith("rel_")},
            LayoutError,
            "no node table",
        ),
        ({}, LayoutError, "no node table"),
    ],
)
def test_failed_load_preserves_previous_graph_version(
    spark, exported, store, tmp_path, files, error, message
):
    load_import_set(exported.import_set, store)
    with pytest.raises(error, match=message):
        load_import_set(create_import_set(spark, tmp_path / "faulty", files), store)
    assert store.current().version == 1
    assert store.read("node_Person").count() == 2


def test_load_detects_duplicated_data_file(exported, store):
    folder = Path(str(exported.import_set.path), "node_Job")
    shutil.copy(
        max(folder.glob("*.csv"), key=lambda f: f.stat().st_size), folder / "copy.csv"
    )
    with pytest.raises(DataError, match="32 bytes, but 16 were exported"):
        load_import_set(exported.import_set, store)
    metadata_path = exported.import_set.path / "node_Job/_table.json"
    metadata_path.write_json({**metadata_path.read_json(), "bytes": None})
    with pytest.raises(DataError, match="4 records, but 2 were exported"):
        load_import_set(exported.import_set, store)


def test_string_endpoints_require_exact_match_with_numeric_ids(table, exported, store):
    edges_df = table([("1", 5), ("01", 5), ("x", 5)], "person string, job bigint")
    exported.write_rels(edges_df, "Person", "person", "HAS", "Job", "job")
    load_import_set(exported.import_set, store, quarantine=True)
    assert_rows_equal(store.read("rel_Person_HAS_Job"), [("1", 5)])


def test_catalog_builds_manifest_and_validates_files_on_disk(shop, exported):
    manifest = (
        catalog.build_load_manifest(catalog.list_files(shop))
        .orderBy("position")
        .collect()
    )
    assert [row.argument for row in manifest[:3]] == [
        "--nodes=Customer=shop/node_Customer/headers/h.csv,shop/node_Customer/a.csv,"
        "shop/node_Customer/b c+d.csv",
        "--nodes=Voucher=shop/node_Voucher/headers/h.csv",
        "--nodes=inode_x=shop/node_inode_x/headers/h.csv,shop/node_inode_x/a.csv",
    ]
    assert manifest[3].argument.startswith("--relationships=Barrel_PAID_Party=")
    exported_files_df = catalog.list_files(exported.import_set)
    assert catalog.find_suspect_tables(exported_files_df).collect() == []
    assert catalog.find_layout_errors(exported_files_df).collect() == []


def test_catalog_handles_edge_case_paths(table):
    now = datetime(2024, 1, 2)
    age_hours_by_path = {
        "loose.csv": 0,
        "a/node_": 0,
        "a/Node_X/x.csv": 0,
        "b/node_X/": 24,
        "b/rel_Y/headers/.csv": 0,
        "b/rel_Y/headers/2.csv": 0,
        "b/rel_Z/headers/deep/1.csv": 25,
        "b/rel_Z/headers/1.csv\n": 25,
    }
    rows = [
        (path, 1, now - timedelta(hours=age)) for path, age in age_hours_by_path.items()
    ]
    listing_df = table(
        rows, "path string, size_bytes bigint, modified_at timestamp_ntz"
    )
    assert_rows_equal(
        catalog.find_layout_errors(listing_df),
        [
            ("a", ".", "no_node_tables"),
            ("b", "node_X", "missing_header"),
            ("b", "rel_Y", "multiple_headers"),
            ("b", "rel_Z", "missing_header"),
        ],
    )
    staleness_df = catalog.find_suspect_tables(listing_df).select("folder", "stale")
    assert_rows_equal(
        staleness_df, [("node_X", False), ("rel_Y", False), ("rel_Z", True)]
    )


def test_reads_files_spark_treats_as_hidden(spark, store, tmp_path):
    files = {
        "node_A/headers/h.csv": "id:ID(A)",
        "node_A/_x.csv": "1\n",
        "node_A/.x.csv": "2\n\n",
        "rel_R/headers/_h.csv": ":START_ID(A),:END_ID(A)",
        "rel_R/_x.csv": "1,2\n",
    }
    import_set = create_import_set(spark, tmp_path / "hidden", files)
    assert_rows_equal(jobs.read_nodes(import_set, "A"), [("A", "1"), ("A", "2")])
    assert_rows_equal(jobs.read_edge_list(import_set), [("R", "A", "1", "A", "2", [])])
    graph = load_import_set(import_set, store, quarantine=True).graph
    assert_rows_equal(stored_row_counts(graph), [("node_A", 2), ("rel_R", 1)])
    assert_rows_equal(graph.read("bad_lines").select("path"), [("node_A/.x.csv",)])


def test_edge_list_preserves_multiline_records(spark, table, tmp_path):
    writer = ImportSetWriter(spark, str(tmp_path))
    notes = ["one", "two\nlines", 'a "b"\r\n']
    writer.write_rels(
        table([(1, 2, n) for n in notes], "a int, b int, note string"),
        "A",
        "a",
        "R",
        "A",
        "b",
    )
    assert_rows_equal(
        jobs.read_edge_list(writer.import_set).select("properties"),
        [([f"note={n}"],) for n in notes],
    )


def test_loads_spark_default_dialect_without_data_loss(spark, table, store, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "back\\slash", 'both \\ and "', "ends,\\\\"]
    notes_df = table(list(enumerate(texts)), "id int, note string")
    notes_df.write.csv(str(tmp_path / "set" / "node_A"))
    # Synthetic invalid records: one with a missing ID and one with an extra field.
    create_import_set(
        spark,
        tmp_path / "set",
        {
            "node_A/headers/h.csv": "id:ID(A),note:String",
            "node_A/_x.csv": ",a\n1,b,c\n",
        },
    )

    external_set = ImportSet(spark, str(tmp_path / "set"), SPARK_DEFAULTS)
    graph = load_import_set(external_set, store, quarantine=True).graph

    trimmed_chars = "".join(map(chr, range(0x21)))
    assert_rows_equal(
        graph.read("node_A"),
        [
            (str(n), (text or "").strip(trimmed_chars) or None)
            for n, text in enumerate(texts)
        ],
    )
    assert_rows_equal(
        graph.read("bad_lines").select("path", "reason"),
        [("node_A/_x.csv", r) for r in ("empty_id", "field_count")],
    )
    assert checks.run_content_checks(external_set)["bad_lines"].count() == 2


def test_tables_without_multiline_fields_are_splittable(spark, tmp_path):
    writer = ImportSetWriter(spark, str(tmp_path))
    for label, text in (("Plain", "a b"), ("Broken", "a\nb")):
        writer.write_nodes(
            spark.range(500).selectExpr("id", f"'{text}' AS text").coalesce(1),
            label,
            "id",
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        single_line_df, multiline_df = (
            writer.import_set.read(f"node_{label}") for label in ("Plain", "Broken")
        )
        assert (
            single_line_df.rdd.getNumPartitions()
            > multiline_df.rdd.getNumPartitions()
            == 1
        )
        assert (
            single_line_df.distinct().count() == multiline_df.distinct().count() == 500
        )


def test_large_set_produces_valid_loader_arguments_and_small_query_plan(
    spark, tmp_path
):
    files = {f"node_A/{n}.csv": "" for n in range(10_000)}
    large_set = create_import_set(
        spark, tmp_path / "large", {**files, "node_A/headers/h.csv": "id:ID(A)"}
    )
    nodes_arg, multiline_arg = loader_arguments(large_set)
    header_path, *data_paths = map(
        Path, nodes_arg.removeprefix("--nodes=A=").split(",")
    )
    assert header_path == tmp_path / "large/node_A/headers/h.csv"
    assert sorted(data_paths) == sorted(tmp_path / "large" / name for name in files)
    assert multiline_arg == "--multiline-fields=false"
    listing_df = catalog.list_files(large_set)
    assert listing_df.count() == 10_001
    assert "9999.csv" not in listing_df._jdf.queryExecution().toString()


def test_bulk_load_arguments_list_all_files_in_load_order(spark, tmp_path):
    rows = sorted(
        jobs.bulk_load_handover(
            spark, get_test_data_dir("odd"), str(tmp_path), "crime"
        ).collect()
    )
    *arguments, multiline_arg = (
        (tmp_path / "crime" / "loader_arguments.txt").read_text().splitlines()
    )
    assert (
        multiline_arg
        == f"--multiline-fields={str(any(row.multiline for row in rows)).lower()}"
    )
    assert len(arguments) == len(rows) == 5
    for row, argument in zip(rows, arguments):
        folder = tmp_path / "crime" / row.folder
        files = [folder / "headers" / "header.csv", *sorted(folder.glob("*.csv"))]
        assert argument == f"{row.option}={','.join(map(str, files))}"


def test_merge_resolves_values_by_source_precedence(spark, shop, tmp_path):
    newer_files = {
        "node_Customer/headers/h.csv": "key:ID(Party),age:Int,city:String",
        "node_Customer/a.csv": "7,,Rome\n8,41,\n9,1,Oslo\n007,,\n",
    }
    writer = ImportSetWriter(spark, str(tmp_path), "merged")
    import_sets = [create_import_set(spark, tmp_path / "newer", newer_files), shop]

    merge_import_sets(import_sets, writer, StoragePath(spark, tmp_path / "report"))

    merged = writer.import_set
    assert merged.folders() == shop.folders()
    assert (
        merged.table("node_Customer").header.line
        == "key:ID(Party),age:Int,city:String,name:String"
    )
    assert {row.age for row in merged.read("node_Customer").collect()} == {
        None,
        1,
        30,
        41,
    }
    customers = {
        "7": ["age=30", "city=Rome", "name=Ann"],
        "8": ["age=41", "name=Bo, Jr"],
        "9": ["age=1", "city=Oslo"],
        "07": ['name=say "hi"'],
        "007": [],
    }
    paid_edges = [("7", "firm", ["note=x"])] * 2 + [
        ("07", "8", []),
        ("007", "9", ["note=a=b"]),
    ]
    assert_rows_equal(
        jobs.list_all_records(merged),
        [
            *(
                ("node_Customer", key, None, values)
                for key, values in customers.items()
            ),
            ("node_inode_x", "firm", None, []),
            *(("rel_Barrel_PAID_Party", *edge) for edge in paid_edges),
        ],
    )
    assert spark.read.parquet(str(tmp_path / "report" / "dropped_lines")).count() == 5
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "report" / "dangling_edges")),
        [("rel_USES", "7", "7", False, True)],
    )
    with pytest.raises(LayoutError):
        merge_import_sets([merged], writer, StoragePath(spark, tmp_path / "report"))
