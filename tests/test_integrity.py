"""Tests for checksums and byte-range reads of exported tables. All corruption here is synthetic."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablegraph import (
    LOSSLESS,
    SPARK_DEFAULTS,
    DataError,
    GraphStore,
    ImportSet,
    ImportSetWriter,
    NodeSpec,
    RelSpec,
    load_import_set,
    repack_import_set,
)
from tablegraph.cli import main
from tablegraph.exporting.by_type import export_by_type
from tablegraph.loading.checks import run_content_checks
from tablegraph.loading.integrity import audit_integrity
from tablegraph.session import session_settings
from tablegraph.settings import (
    BUCKET_BYTES,
    CONCURRENT_WRITES,
    RANGE_BYTES,
    WHOLE_FILE_BYTES,
)
from tests.comparison import assert_rows_equal
from tests.test_load import create_import_set

NODES = NodeSpec("A", "id", ["note", "tag"])
EDGES = RelSpec("A", "id", "R", "A", "id", ["note"])
SCHEMA = "id int, note string, tag string"
ROWS = [(n, "two\nlines" if n == 2 else f"note{n}", None) for n in range(1, 10)]
RANGE_READ_SETTINGS = {WHOLE_FILE_BYTES.name: 10, RANGE_BYTES.name: 2_000}

EDGE_CASE_SCHEMA = (
    "id int, path string, x double, y float, fee decimal(30,10), day date, at timestamp,"
    " local timestamp_ntz, flag boolean, raw binary, tags array<string>, record string"
)


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    parts = [
        "a",
        "é",
        " ",
        ",",
        "\n",
        "\r",
        "\r\n",
        '"',
        "\\",
        "\t",
        "\ufeff",
        "\0",
        "#",
        "😀",
    ]
    timestamp = datetime(2024, 2, 29, 1, 2, 3, 456789)
    choices = [
        [0.1, -0.0, 1e300, float("nan"), float("-inf")],
        [0.1, 3e38, float("inf")],
        [Decimal("1E-10"), Decimal(0), Decimal("-12345678901234567890.5")],
        [date(1900, 1, 1), date(9999, 12, 31)],
        [timestamp.replace(tzinfo=UTC)],
        [timestamp],
        [True, False],
        [b"", b"\xff\n"],
        [[], ['"', None, "\n"]],
    ]

    def random_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(parts, k=rng.randrange(5)))] * 9]
        )

    return [
        (n, random_text(), *(rng.choice([None, *c]) for c in choices), random_text())
        for n in range(600)
    ]


@pytest.fixture
def store(spark, tmp_path) -> GraphStore:
    return GraphStore(spark, str(tmp_path / "store"))


@pytest.fixture
def exported(spark, table, tmp_path) -> ImportSet:
    writer = ImportSetWriter(spark, str(tmp_path), "set")
    writer.write_graph(dict.fromkeys([NODES, EDGES], table(ROWS, SCHEMA)))
    return writer.import_set


def replace_in_data_file(
    import_set: ImportSet, folder: str, old: str, new: str
) -> None:
    assert len(old) == len(new)
    (file,) = (
        f for f in (import_set.path / folder).glob("*.csv") if old in f.read_text()
    )
    file.write_text(file.read_text().replace(old, new))


def get_audit_verdicts(import_set: ImportSet) -> list[str]:
    return [row.verdict for row in sorted(audit_integrity(import_set).collect())]


@pytest.mark.parametrize("quarantine", [False, True])
@pytest.mark.parametrize("folder", [NODES.folder, EDGES.folder])
def test_load_fails_on_modified_value(exported, store, folder, quarantine):
    load_import_set(exported, store, quarantine=quarantine)
    replace_in_data_file(exported, folder, "note5", "nose5")
    with pytest.raises(DataError, match=f"{folder} has other records"):
        load_import_set(exported, store, quarantine=quarantine)
    assert store.current().version == 1
    assert_rows_equal(store.read(NODES.folder), ROWS)


@pytest.mark.parametrize(
    "old, new, n_found, n_broken",
    [
        ("5,note5,", "5,,note5", 9, 0),
        ("5,note5", "x,note5", 9, 0),
        ('lines"', "liness", 8, 2),
    ],
    ids=["moved", "mistyped", "unclosed"],
)
@pytest.mark.parametrize("settings", [{}, RANGE_READ_SETTINGS], ids=["whole", "ranges"])
def test_audit_reports_modified_table(
    spark, exported, settings, old, new, n_found, n_broken
):
    replace_in_data_file(exported, NODES.folder, old, new)
    with session_settings(spark, settings):
        audit_df = audit_integrity(exported)
    changed_row = (NODES.folder, "content_changed", 9, n_found, n_broken)
    assert_rows_equal(audit_df, [changed_row, (EDGES.folder, "intact", 9, 9, 0)])


def test_content_checks_locate_corruption_when_file_size_is_unchanged(exported):
    assert main(["verify", str(exported.path), "--strict"]) == 0
    replace_in_data_file(exported, NODES.folder, "5,note5", '5,"ote5')
    errors = dict(run_content_checks(exported)["bad_lines"]["reason", "line"].collect())
    assert (
        errors.keys() == {"content_changed", "quoting"}
        and errors["quoting"] == '5,"ote5,'
    )
    assert main(["verify", str(exported.path)]) == 1


def test_tables_without_checksum_are_unverified(spark, table, store, tmp_path):
    external_set = create_import_set(
        spark, tmp_path / "set", {"node_B/headers/h.csv": "id:ID(B)"}
    )
    writer = ImportSetWriter(spark, str(tmp_path), "set", dialect=SPARK_DEFAULTS)
    writer.write_table(NODES, table([(1, " trimmed ", None)], SCHEMA))
    assert get_audit_verdicts(external_set) == ["unverified"] * 2
    assert [
        main(["verify", str(external_set.path), *flags]) for flags in ([], ["--strict"])
    ] == [0, 1]
    assert load_import_set(external_set, store).graph.version == 1


def test_checksums_stay_valid_after_slicing_file_splitting_repacking_and_bucketing(
    spark, table, store, tmp_path
):
    df = table(make_edge_case_rows(), EDGE_CASE_SCHEMA).withColumn(
        "latin", F.lit(b"caf\xe9").cast("string")
    )
    writer = ImportSetWriter(spark, str(tmp_path), "set", file_bytes=4_000)
    node_spec = NodeSpec("A", "id", df.columns[1:])
    writer.write_graph(
        {node_spec: df, NodeSpec("Empty", "id"): df.filter("id < 0")}, slices=2
    )
    repacked = repack_import_set(
        writer.import_set, writer.import_set.path.parent / "repacked"
    )

    assert get_audit_verdicts(repacked) == ["intact"] * 2
    with session_settings(spark, {BUCKET_BYTES.name: 10_000}):
        graph = load_import_set(repacked, store).graph
    assert graph.tables[node_spec.folder].n_buckets > 1
    assert graph.read(node_spec.folder).columns == df.columns


@pytest.mark.parametrize("settings", [{}, RANGE_READ_SETTINGS], ids=["whole", "ranges"])
def test_round_trip_preserves_timezone_offset_seconds(spark, store, tmp_path, settings):
    writer = ImportSetWriter(spark, str(tmp_path), "set")
    with session_settings(
        spark, {"spark.sql.session.timeZone": "America/Chicago", **settings}
    ):
        df = spark.sql(
            r"SELECT 1 AS id, '\n' AS note, timestamp_seconds(-3786825600) AS at"
        )
        writer.write_nodes(df.withColumn("all", F.array("at")), "A", "id")
        stored_df = load_import_set(writer.import_set, store).graph.read("node_A")
    assert_rows_equal(
        stored_df.selectExpr("unix_seconds(at)", "unix_seconds(all[0])"),
        [[-3786825600] * 2],
    )


def test_tables_exported_by_type_have_checksums(spark, table, tmp_path):
    writer = ImportSetWriter(spark, str(tmp_path), "set")
    df = table([(1, "note1", "X"), (2, "note2", "Y")], SCHEMA)
    writer.write_table(NODES, df)
    export_by_type(
        writer, df, EDGES, "tag", writer.import_set.path.parent / "quarantine"
    )
    replace_in_data_file(writer.import_set, "rel_A_Y_A", "note2", "nose2")
    assert get_audit_verdicts(writer.import_set) == [
        "intact",
        "intact",
        "content_changed",
    ]


@pytest.mark.parametrize(
    "dialect", [LOSSLESS, SPARK_DEFAULTS], ids=lambda dialect: dialect.name
)
def test_large_exported_file_is_read_in_multiple_partitions(
    spark, table, tmp_path, dialect
):
    writer = ImportSetWriter(spark, str(tmp_path), "set", dialect=dialect)
    writer.write_nodes(table(make_edge_case_rows(), EDGE_CASE_SCHEMA), "A", "id")
    assert (writer.import_set.path / "node_A").count("*.csv") == 1
    whole_file_table, range_read_table = (
        writer.import_set.table("node_A") for _ in range(2)
    )

    with session_settings(spark, RANGE_READ_SETTINGS):
        df = range_read_table.read()
        checked_df = range_read_table.checked_records()

    assert df.dtypes == whole_file_table.read().dtypes
    assert_rows_equal(df, whole_file_table.read().collect())
    assert_rows_equal(checked_df, whole_file_table.checked_records().collect())
    assert df.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("new", ['5,"ote5', "x,note5"])
def test_range_read_fails_at_corrupt_line(spark, exported, new):
    replace_in_data_file(exported, NODES.folder, "5,note5", new)
    with session_settings(spark, RANGE_READ_SETTINGS), pytest.raises(
        Exception, match=r"csv:\d+ is not as"
    ):
        exported.read(NODES.folder).collect()


class SimulatedCrash(Exception):
    pass


class CrashingWriter(ImportSetWriter):
    """Writer that raises SimulatedCrash on the second slice of the edge table."""

    def write_records(self, records, folder, like=None):
        if EDGES.folder in str(folder) and folder.name == "1":
            raise SimulatedCrash
        return super().write_records(records, folder, like)


def test_export_without_fingerprint_resumes_using_checksums(spark, table, tmp_path):
    df = table(ROWS, SCHEMA)
    graph = dict.fromkeys([NODES, EDGES], df)
    writer = ImportSetWriter(spark, str(tmp_path))
    with session_settings(spark, {CONCURRENT_WRITES.name: 1}), pytest.raises(
        SimulatedCrash
    ):
        CrashingWriter(spark, str(tmp_path)).write_graph(graph, slices=2)
    completed_files = set(tmp_path.glob("*/*/*.csv"))

    modified_graph = dict.fromkeys(graph, df.withColumn("note", F.upper("note")))
    with pytest.raises(DataError, match="node_A.*rel_A_R_A/0.* has changed"):
        writer.write_graph(modified_graph, resume=True, slices=2)
    report = writer.write_graph(graph, resume=True, slices=2)

    assert report.kept == [NODES.folder] and completed_files <= set(
        tmp_path.glob("*/*/*.csv")
    )
    assert_rows_equal(writer.read_back(EDGES), [(n, n, note) for n, note, _ in ROWS])
    assert get_audit_verdicts(writer.import_set) == ["intact"] * 2
