"""Tests for writing import sets: layout, headers, round trips, validation and resuming."""

from __future__ import annotations

import csv
import logging
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tablegraph import (
    SPARK_DEFAULTS,
    DataError,
    EntityTable,
    ImportSetWriter,
    JoinTable,
    LayoutError,
    NodeSpec,
    PlanError,
    RelSpec,
    decompose,
    framed_key,
    hash_key,
    reconcile,
    relational_graph,
)
from tablegraph.exporting.by_type import export_by_type, read_by_type
from tablegraph.plans import crime, people
from tablegraph.session import session_settings
from tablegraph.settings import CONCURRENT_WRITES
from tablegraph.storage import StoragePath
from tests.comparison import assert_rows_equal
from tests.conftest import count_jobs

REPORT_SCHEMA = (
    "unique_key bigint, case_number string, date timestamp_ntz, description string, year bigint, "
    "block string, latitude double, longitude double, beat bigint, district bigint, ward bigint, "
    "primary_type string"
)
DAY = datetime(2020, 1, 1, 10)
REPORTS = [
    (1, "HX1", DAY, "SIMPLE", 2020, "001 N A ST", 41.5, -87.5, 111, 1, 4, "BATTERY"),
    (2, "HX2", DAY, "RETAIL", 2020, "001 N A ST", 41.5, -87.5, 112, 1, 4, "THEFT"),
    (2, "HX2", DAY, "RETAIL", 2020, "001 N A ST", 41.5, -87.5, 112, 1, 4, "THEFT"),
    (3, "HX3", DAY, "BAG, WALLET", 2020, "002 W B ST", 41.75, None, 211, 2, 7, "THEFT"),
    (4, "HX4", DAY, "UNKNOWN", 2020, "002 W B ST", None, 41.75, 211, 2, 7, None),
    (
        None,
        "HX5",
        DAY,
        "BY FIRE",
        2020,
        "003 S C ST",
        41.25,
        -87.25,
        311,
        3,
        9,
        "ARSON",
    ),
    (5, "HX6", DAY, "SIMPLE", 2020, None, None, None, None, None, None, "BATTERY"),
]
STAFF = [(1, "Ada", 5, "Pilot"), (2, "Bo", 6, "Pilot")]
STAFF_SCHEMA = "person_id int, name string, job_id int, job_name string"

# Synthetic strings that exercise CSV quoting, escaping and encoding edge cases.
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "  pad  ",
        "\t",
        "a,b",
        ",",
        '"',
        '""',
        'say "hi"',
        '"a","b"',
        "end,\\",
        '\\"',
    ),
    *(
        "\n",
        "\r",
        "\r\n",
        "l1\r\nl2\nl3\rl4",
        "\n\n",
        "x\r",
        "#note",
        "NULL",
        "null",
        "\\N",
    ),
    *("\x00", "a\x00b", "\x01", "\x1a", "\ufeffmark", "\u2028", "é日😀", "e\u0301"),
    *("x" * 70_000, '"\x00', '\x00"', 'a,"\x00"b'),
]


@pytest.fixture
def writer(spark, tmp_path) -> ImportSetWriter:
    return ImportSetWriter(spark, str(tmp_path))


@pytest.fixture
def staff(table):
    return table(STAFF, STAFF_SCHEMA)


def read_header(path: str) -> str:
    (header_file,) = Path(path, "headers").glob("*.csv")
    return header_file.read_text()


def read_csv_records(path: str) -> list[list[str]]:
    """Read the records with Python's CSV parser, independently of Spark."""
    records = []
    for file in Path(path).glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as stream:
            records += csv.reader(stream, strict=True)
    return records


def test_wide_table_is_decomposed_into_five_tables(table, writer, tmp_path):
    report = writer.write_graph(crime.CRIME_PLAN.apply(table(REPORTS, REPORT_SCHEMA)))

    assert {t.folder: (t.n_rows, read_header(t.path)) for t in report.tables} == {
        "node_Case": (
            5,
            "unique_key:ID(Case),case_number:String,date:string,description:String,year:Long\n",
        ),
        "node_Location": (
            4,
            "location_id:ID(Location),block:String,latitude:Double,longitude:Double,"
            "beat:Long,district:Long,ward:Long\n",
        ),
        "node_CaseType": (3, "primary_type:ID(CaseType)\n"),
        "rel_Case_AT_Location": (6, ":START_ID(Case),:END_ID(Location)\n"),
        "rel_Case_TYPE_CaseType": (5, ":START_ID(Case),:END_ID(CaseType)\n"),
    }
    for exported in report.tables:
        assert exported.path == f"{tmp_path}/mydataset/{exported.folder}"
        assert len(read_csv_records(exported.path)) == exported.n_rows
    beats = {row.block: row.beat for row in writer.read_back(crime.LOCATION).collect()}
    assert beats["001 N A ST"] == 111


@pytest.mark.parametrize(
    "parts, plain, framed",
    [
        (("A", None, 1.5), "A,1.5", "1:A,~,3:1.5"),
        ((None, None, None), "", "~,~,~"),
        (("é😀", 41.0, 0.0001), "é😀,41.0,1.0E-4", "2:é😀,4:41.0,6:1.0E-4"),
        (("", -0.0, 1e7), ",-0.0,1.0E7", "0:,4:-0.0,5:1.0E7"),
    ],
)
def test_surrogate_keys(table, parts, plain, framed):
    df = table([parts], "a string, b double, c double")
    keys_df = df.select(hash_key(*"abc"), framed_key(*"abc"))
    assert_rows_equal(
        keys_df, [[sha256(text.encode()).hexdigest() for text in (plain, framed)]]
    )


def test_preserves_column_order_and_special_characters_in_names(table, writer):
    df = table([("x", 1, 2.5)], '`a.b` string, id int, `c,"d"` double')
    exported = writer.write_nodes(df, "T", "id")
    assert exported.header == 'a.b:String,id:ID(T),"c,""d"":Double"'
    assert exported.columns == {
        "a.b": "a.b:String",
        "id": "id:ID(T)",
        'c,"d"': 'c,"d":Double',
    }
    assert_rows_equal(writer.import_set.read("node_T"), [("x", 1, 2.5)])


def test_writes_edge_properties_and_endpoints(spark, table, writer, tmp_path):
    df = table(
        [(2020, 5, 1), (2020, 5, 1), (2021, None, 2)], "since int, job int, person int"
    )
    exported = writer.write_rels(df, "Person", "person", "HAS", "Job", "job")
    assert exported.header == "since,:END_ID(Job),:START_ID(Person)"
    assert read_csv_records(exported.path) == [["2020", "5", "1"]] * 2
    assert writer.import_set.table(exported.folder).name == "HAS"

    typed_writer = ImportSetWriter(spark, str(tmp_path), "typed", typed_edges=True)
    self_loops = typed_writer.write_rels(
        df.drop("job"), "Person", "person", "IS", "Person", "person"
    )
    assert self_loops.header == "since:Int,:START_ID(Person),:END_ID(Person)"
    assert self_loops.n_rows == 3


def test_all_data_types_round_trip(table, writer, caplog):
    schema = (
        "id bigint, s string, i int, f float, d double, b boolean, ti tinyint, si smallint, "
        "dec decimal(38,18), dt date, ts timestamp, ntz timestamp_ntz, iv interval day to second, "
        "bin binary, arr array<string>, m map<int,binary>, st struct<a:int,t:timestamp_ntz>"
    )
    timestamp = datetime(2021, 3, 14, 2, 30, 0, 123456)
    populated_row = (
        *(2**63 - 1, "x", -(2**31), 0.1, 5e-324, True, -128, 32767, Decimal("1E-18")),
        *(
            date(1500, 2, 28),
            timestamp.replace(tzinfo=timezone.utc),
            timestamp,
            timedelta(-3, 5, 7),
        ),
        *(
            bytes(range(256)),
            ["a", None, '"\n'],
            {7: b"\x00"},
            {"a": None, "t": timestamp},
        ),
    )
    edge_case_row = (
        2,
        "",
        0,
        float("nan"),
        float("-inf"),
        False,
        0,
        0,
        Decimal(0),
        date.max,
        None,
    )
    edge_case_row += (datetime.min, timedelta(0), b"", [], {}, {"a": None, "t": None})
    df = table([populated_row, edge_case_row, (3, *[None] * 16)], schema)

    with caplog.at_level(logging.WARNING):
        exported = writer.write_nodes(df, "T", "id")

    tokens = [field.partition(":")[2] for field in exported.columns.values()]
    assert tokens == ["ID(T)", "String", "Int", "Float", "Double", *["string"] * 12]
    assert sum("no type token" in message for message in caplog.messages) == 12
    actual_df = writer.import_set.read("node_T")
    assert actual_df.dtypes == df.dtypes
    assert_rows_equal(actual_df, df.collect())


@pytest.mark.parametrize("file_rows", [1, 1000])
def test_edge_case_text_round_trips_as_key_and_property(
    spark, table, tmp_path, file_rows
):
    writer = ImportSetWriter(spark, str(tmp_path), file_rows=file_rows)
    df = table(
        [(text, text) for text in EDGE_CASE_TEXTS] + [("none", None)],
        "k string, v string",
    )
    for label, nodes_df in (("Pair", df), ("Alone", df.select("k"))):
        exported = writer.write_nodes(nodes_df, label, "k")
        assert_rows_equal(writer.import_set.read(exported.folder), nodes_df.collect())
        assert {record[0] for record in read_csv_records(exported.path)} == {
            *EDGE_CASE_TEXTS,
            "none",
        }


TEXT_STRATEGY = st.none() | st.text(
    st.sampled_from(' ,"\\\n\r\t#a\x00é') | st.characters(codec="utf-8")
)


@settings(
    max_examples=8,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    database=None,
)
@given(
    st.lists(
        st.tuples(TEXT_STRATEGY, TEXT_STRATEGY, st.none() | st.floats()),
        min_size=30,
        max_size=80,
    )
)
def test_arbitrary_edges_round_trip(table, writer, rows):
    source_df = table(rows, "a string, note string, x double")
    exported = writer.write_rels(source_df, "A", "a", "R", "A", "a")
    expected = [(a, a, note, x) for a, note, x in rows if a is not None]
    assert_rows_equal(writer.import_set.read(exported.folder), expected)


def test_spark_dialect_trims_and_escapes_with_a_backslash(spark, table, tmp_path):
    writer = ImportSetWriter(spark, str(tmp_path), dialect=SPARK_DEFAULTS)
    exported = writer.write_nodes(
        table([(1, ' say "hi" ')], "id int, v string"), "T", "id"
    )
    assert (
        "".join(f.read_text() for f in Path(exported.path).glob("*.csv"))
        == '1,"say \\"hi\\""\n'
    )
    assert_rows_equal(writer.import_set.read("node_T"), [(1, 'say "hi"')])


@pytest.mark.parametrize("line", ["x,Cy\n", "3\n", "3,Cy,extra\n"])
def test_read_fails_on_malformed_record(staff, writer, line):
    exported = writer.write_table(people.PERSON, staff)
    # Simulate a corrupt data file.
    Path(exported.path, "extra.csv").write_text(line)
    with pytest.raises(DataError, match="were exported"):
        writer.read_back(people.PERSON)
    with pytest.raises((PySparkException, Py4JJavaError)):
        writer.import_set.table(people.PERSON.folder).read(verified=False).collect()


@pytest.mark.parametrize(
    "root, dataset",
    [
        (None, "d"),
        (" ", "d"),
        *(("r", name) for name in ("", "/abs", "../up", "a/./b", "s3://b")),
    ],
)
def test_rejects_unsafe_output_paths(spark, root, dataset):
    with pytest.raises(PlanError):
        ImportSetWriter(spark, root, dataset)


@pytest.mark.parametrize(
    "attempt",
    [
        lambda w, df: w.write_nodes(df, "Person", "PERSON_ID"),
        lambda w, df: w.write_nodes(df, "../x", "person_id"),
        lambda w, df: w.write_nodes(df, "Person\n", "person_id"),
        lambda w, df: w.write_nodes(
            df.withColumnRenamed("name", "a:b"), "P", "person_id"
        ),
        lambda w, df: w.write_rels(df, "P", "person_id", "HAS A", "J", "job_id"),
        lambda w, df: w.write_graph(
            {people.JOB: df, NodeSpec("P", "name", ["age"]): df}
        ),
        lambda w, df: w.write_graph(
            decompose(
                df,
                [
                    RelSpec("A_B", "person_id", "C", "D", "job_id"),
                    RelSpec("A", "person_id", "B_C", "D", "job_id"),
                ],
            )
        ),
    ],
)
def test_invalid_plans_write_nothing(staff, writer, tmp_path, attempt):
    with pytest.raises(PlanError):
        attempt(writer, staff)
    assert not list(tmp_path.iterdir())


def test_paths_with_glob_characters(spark, staff, tmp_path):
    writer = ImportSetWriter(spark, str(tmp_path / "a [1] {x,y}*"), "b%20c")
    writer.write_table(people.PERSON, staff)
    assert_rows_equal(writer.read_back(people.PERSON), [(1, "Ada"), (2, "Bo")])


def test_second_export_overwrites_its_tables_and_reports_stale_ones(staff, writer):
    writer.write_graph(people.STAFF_PLAN.apply(staff))
    second_graph = decompose(staff.filter("person_id = 2"), [people.PERSON, people.HAS])
    report = writer.write_graph(second_graph)
    assert report.leftovers == ["node_Job"]
    counts_df = writer.import_set.inventory().select(
        "folder", "n_header_files", "n_rows"
    )
    assert_rows_equal(
        counts_df,
        [("node_Job", 1, 2), ("node_Person", 1, 1), ("rel_Person_HAS_Job", 1, 1)],
    )


def test_interrupted_export_resumes_and_skips_completed_tables(
    spark, staff, writer, monkeypatch
):
    graph = people.STAFF_PLAN.apply(staff)
    writer.write_graph(people.STAFF_PLAN.apply(staff.limit(1)))
    write_header = writer.write_header

    def fail_on_job_table(table, *args):
        if table.folder == people.JOB.folder:
            raise InterruptedError
        return write_header(table, *args)

    with monkeypatch.context() as patch, session_settings(
        spark, {CONCURRENT_WRITES.name: 1}
    ):
        patch.setattr(writer, "write_header", fail_on_job_table)
        with pytest.raises(InterruptedError):
            writer.write_graph(graph, resume=True)
    with pytest.raises(
        LayoutError, match="did not finish.*node_Job has 0 header files"
    ):
        writer.import_set.tables()

    report = writer.write_graph(graph, resume=True)

    assert report.kept == ["node_Person"]
    assert [row.n_rows for row in writer.import_set.inventory().collect()] == [2, 2, 2]
    assert writer.write_graph(graph, resume=True).kept == []


def test_export_by_type_writes_or_quarantines_every_row(spark, table, writer, tmp_path):
    valid_rows = [
        (1, 2, "KNOWS"),
        (1, 2, "KNOWS"),
        (1, 1, "knows"),
        (3, 4, "NaN"),
        (3, 4, "true"),
    ]
    invalid_types = (None, "", "0", "A B", "KNOWS\n", "../x", "É")
    invalid_rows = [(1, 2, name) for name in invalid_types] + [(None, 2, "KNOWS")]
    edges_df = table(valid_rows + invalid_rows, "a int, b int, kind string")
    quarantine = StoragePath(spark, tmp_path / "rejected")

    report = export_by_type(
        writer, edges_df, RelSpec("P", "a", "ANY", "P", "b"), "kind", quarantine
    )

    counts = {exported.folder: exported.n_rows for exported in report.tables}
    assert counts == {
        "rel_P_KNOWS_P": 2,
        "rel_P_knows_P": 1,
        "rel_P_NaN_P": 1,
        "rel_P_true_P": 1,
    }
    expected = [
        (*row, "null_end" if row[0] is None else "unusable_type")
        for row in invalid_rows
    ]
    assert_rows_equal(spark.read.parquet(str(quarantine)), expected)


def test_export_by_type_job_count_is_independent_of_type_count(spark, writer, tmp_path):
    job_counts = []
    template = RelSpec("P", "a", "ANY", "P", "b")
    for n_types in (4, 500):
        edges_df = spark.range(3_000, numPartitions=1).selectExpr(
            "id AS a", "1L AS b", f"'T' || id % {n_types} AS kind"
        )
        with count_jobs(spark) as started_jobs:
            report = export_by_type(
                writer,
                edges_df,
                template,
                "kind",
                StoragePath(spark, tmp_path / "rejected"),
            )
        job_counts.append(len(started_jobs))
        expected = [(f"rel_P_T{n % n_types}_P", n, 1) for n in range(3_000)]
        assert_rows_equal(
            read_by_type(writer, report, template.project(edges_df)), expected
        )
    assert job_counts[0] == job_counts[1]
    assert_rows_equal(
        writer.import_set.read("rel_P_T1_P"), [(n, 1) for n in range(1, 3_000, 500)]
    )


def test_reconciliation_counts_missing_changed_and_duplicate_records(
    spark, table, tmp_path
):
    def build_graph(rows):
        edges_df = table(rows, "a int, b int, x string, y string")
        return {RelSpec("N", "a", "R", "N", "b", ["x", "y"]): edges_df}

    source_rows = [
        (1, 2, "v", None),
        (1, 2, "v", None),
        (3, 4, "", None),
        (5, 6, None, None),
    ]
    written_rows = [(1, 2, "v", None), (3, 4, None, ""), *[(5, 6, None, None)] * 3]
    writer = ImportSetWriter(spark, str(tmp_path))
    writer.write_graph(build_graph(written_rows))
    assert_rows_equal(
        reconcile(build_graph(written_rows), writer), [("rel_N_R_N", 5, 5, 0, 0)]
    )
    assert_rows_equal(
        reconcile(build_graph(source_rows), writer), [("rel_N_R_N", 4, 5, 2, 3)]
    )


def test_foreign_keys_become_edges(spark, table, tmp_path):
    sources = {
        "staff": table(
            [(1, "Ann", None), (2, "Bo", 1)], "id int, name string, boss int"
        ),
        "calls": table(
            [(9, 2, 1), (9, 2, 1), (3, None, 1)], "minutes int, a int, b int"
        ),
    }
    staff = EntityTable("staff", "Person", "id", {"boss": ("UNDER", "Person")})
    calls = JoinTable("calls", ("a", "Person"), "CALLED", ("b", "Person"))
    writer = ImportSetWriter(spark, str(tmp_path))
    writer.write_graph(relational_graph([staff, calls], sources))
    assert_rows_equal(writer.import_set.read("node_Person"), [(1, "Ann"), (2, "Bo")])
    assert_rows_equal(writer.import_set.read("rel_Person_UNDER_Person"), [(2, 1)])
    assert_rows_equal(
        writer.import_set.read("rel_Person_CALLED_Person"), [(2, 1, 9)] * 2
    )
    with pytest.raises(PlanError, match="no table provides"):
        relational_graph([calls], sources)
