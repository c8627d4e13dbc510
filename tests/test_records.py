"""Test parallel reads of multiline CSV files. All corrupt files here are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablegraph import (
    LOSSLESS,
    SPARK_DEFAULTS,
    DataError,
    GraphStore,
    ImportSet,
    ImportSetWriter,
    PlanError,
    load_import_set,
    repack_import_set,
    salvage_table,
)
from tablegraph.cli import main
from tablegraph.importset import TableFolder
from tablegraph.loading.checks import run_content_checks
from tablegraph.loading.merging import merge_import_sets
from tablegraph.session import session_settings
from tablegraph.settings import DIRECT_FILE_ACCESS, RANGE_BYTES
from tests.comparison import assert_rows_equal
from tests.test_load import create_import_set

NOTE_HEADER_FILES = {"node_A/headers/h.csv": "id:ID(A),note:String"}
TRUNCATED_CSV = "".join(
    '2,"cut off\n' if n == 2 else f"{n},note\n" for n in range(1, 101)
)


@pytest.fixture
def store(spark, tmp_path) -> GraphStore:
    return GraphStore(spark, str(tmp_path / "store"))


def create_external_import_set(
    spark, folder, files, dialect=SPARK_DEFAULTS
) -> ImportSet:
    return ImportSet(spark, create_import_set(spark, folder, files).path, dialect)


def parse_record_at(text: str, pos: int, escape: str) -> tuple[list, int] | None:
    """Parse the record at ``pos`` character by character.

    Return its fields and end offset, or None if its quoting is invalid.
    """
    fields = []
    terminators = ("\n", "\r\n") if escape == '"' else ("\n",)
    while True:
        value = ""
        if is_quoted := text.startswith('"', pos):
            pos += 1
            while not text.startswith('"', pos) or text.startswith(escape + '"', pos):
                if pos >= len(text):
                    return None
                pos += text.startswith((escape + '"', escape * 2), pos)
                value, pos = value + text[pos], pos + 1
            pos += 1
        else:
            while pos < len(text) and not text.startswith((*',"', *terminators), pos):
                value, pos = value + text[pos], pos + 1
        fields.append(value if value or is_quoted else None)
        if pos == len(text) or text.startswith(terminators, pos):
            return fields, text.find("\n", pos) + 1 or pos
        if text[pos] != ",":
            return None
        pos += 1


def parse_sequentially(text: str, n_fields: int, escape: str) -> list[tuple]:
    records, pos = [], 0
    while pos < len(text):
        fields, end = parse_record_at(text, pos, escape) or ([], 0)
        if is_malformed := len(fields) != n_fields:
            fields = [None] * n_fields
            end = text.find("\n", pos) + 1 or len(text)
        records.append(
            (
                text.count("\n", 0, pos) + 1,
                len(text[pos:end].encode()),
                is_malformed,
                fields,
            )
        )
        pos = end
    return records


def generate_malformed_csv(seed: int, escape: str) -> str:
    """Generate records with embedded quotes, commas and newlines, truncating about 20% of them."""
    rng = random.Random(seed)
    tokens = ["a", "é", ",", "\n", "\n", "\r\n", escape + '"', "\\\\", "1,2,3\n", "\\n"]

    def generate_field() -> str:
        quoted = (
            '"' + "".join(rng.choices(tokens, k=rng.choice([0, 1, 2, 4, 30]))) + '"'
        )
        return rng.choice(["", "7", "b\\", quoted, quoted, quoted])

    records = [",".join(generate_field() for _ in range(3)) for _ in range(40)]
    output_records = [
        r[: rng.randrange(len(r))] if rng.random() < 0.2 else r for r in records
    ]
    return "".join(r + rng.choice(["\n"] * 9 + ["\r\n"]) for r in output_records)[
        : -1 if seed % 2 else None
    ]


@pytest.mark.parametrize(
    "dialect", [SPARK_DEFAULTS, LOSSLESS], ids=lambda dialect: dialect.name
)
@pytest.mark.parametrize("range_bytes", [3, 37, 10**6])
def test_parallel_read_matches_sequential_parser_for_any_split_size(
    spark, tmp_path, dialect, range_bytes
):
    files = {
        f"rel_R/{seed}.csv": generate_malformed_csv(seed, dialect.escape)
        for seed in range(40)
    }
    files |= {
        "rel_R/empty.csv": "",
        "rel_R/_break.csv": "\n",
        "rel_R/.open.csv": '1,2,"\\',
    }
    header = {"rel_R/headers/h.csv": ":START_ID(A),:END_ID(A),note"}
    table = create_external_import_set(spark, tmp_path, files | header, dialect).table(
        "rel_R"
    )

    with session_settings(spark, {RANGE_BYTES.name: range_bytes}):
        actual_df = table.cut_records().select(
            "path", "line_no", "n_bytes", "broken", "fields"
        )

    expected = {
        path: parse_sequentially(text, 3, dialect.escape)
        for path, text in files.items()
    }
    assert_rows_equal(
        actual_df, [(path, *record) for path in files for record in expected[path]]
    )


def test_single_file_is_read_by_multiple_tasks(spark, tmp_path):
    edges = [(str(n), str(n + 1), f"line\n{n},{n},inside\n") for n in range(3_000)]
    text = "".join(f'{start},{end},"{note}"\n' for start, end, note in edges)
    files = {"rel_R/headers/h.csv": ":START_ID(A),:END_ID(A),note", "rel_R/a.csv": text}
    with session_settings(spark, {RANGE_BYTES.name: 4_000}):
        df = create_external_import_set(spark, tmp_path, files).read("rel_R")
    assert_rows_equal(df, edges)
    assert df.select(F.spark_partition_id()).distinct().count() > 4


@pytest.mark.parametrize("direct", [1, 0])
def test_truncated_record_quarantines_only_one_line(spark, store, tmp_path, direct):
    corrupt_set = create_external_import_set(
        spark, tmp_path / "set", NOTE_HEADER_FILES | {"node_A/a.csv": TRUNCATED_CSV}
    )
    with session_settings(spark, {DIRECT_FILE_ACCESS.name: direct}):
        report = load_import_set(corrupt_set, store, quarantine=True)
        with pytest.raises(DataError, match="bad lines"):
            load_import_set(corrupt_set, store)

    assert store.current().version == 1 and store.read("node_A").count() == 99
    assert_rows_equal(
        store.read("bad_lines"),
        [("node_A/a.csv", 2, '2,"cut off', "node_A", "quoting")],
    )
    size = len(TRUNCATED_CSV)
    assert_rows_equal(report.ledger, [("node_A/a.csv", size, 99, size - 11, 1, 11, 0)])


@pytest.mark.parametrize("dialect", [None, LOSSLESS], ids=["lines", "records"])
def test_load_accounts_for_boms_and_missing_trailing_newlines(
    spark, store, tmp_path, dialect
):
    contents = ["\ufeff1,a\r\n2,b", '\ufeff"3",c\n', "4,d", "\ufeff", ""]
    files = NOTE_HEADER_FILES | {
        f"node_A/{n}.csv": text for n, text in enumerate(contents)
    }
    report = load_import_set(
        create_external_import_set(spark, tmp_path / "set", files, dialect), store
    )
    assert_rows_equal(store.read("node_A"), zip("1234", "abcd"))
    assert report.ledger.count() == len(contents)


@pytest.mark.parametrize("lost", ["path != 'node_A/b.csv'", "line != '3,'"])
def test_load_fails_when_reader_drops_input(spark, store, tmp_path, monkeypatch, lost):
    files = NOTE_HEADER_FILES | {"node_A/a.csv": "1,a\n", "node_A/b.csv": "2,b\n3,\n"}
    original_read = TableFolder.checked_records
    monkeypatch.setattr(
        TableFolder, "checked_records", lambda table: original_read(table).filter(lost)
    )
    with pytest.raises(DataError, match="unaccounted for.*b.csv"):
        load_import_set(create_import_set(spark, tmp_path / "set", files), store)
    assert store.current().version == 0


def test_load_fails_on_truncated_export_file(spark, table, store, tmp_path):
    writer = ImportSetWriter(spark, str(tmp_path), "set")
    writer.write_nodes(table([(1, "a long note")], "id int, note string"), "A", "id")
    (file,) = (tmp_path / "set/node_A").glob("*.csv")
    (writer.import_set.path / "node_A" / file.name).write_text("1,a lo")
    with pytest.raises(DataError, match="6 bytes, but 14 were exported"):
        load_import_set(writer.import_set, store)


@pytest.fixture
def cut_export(spark, table, tmp_path) -> ImportSet:
    """Export ten nodes, then truncate the second node's note in the CSV file."""
    notes = [(n, "two\nlines" if n == 2 else "note") for n in range(1, 11)]
    writer = ImportSetWriter(spark, str(tmp_path), "set")
    writer.write_nodes(table(notes, "id int, note string"), "A", "id")
    (file,) = (writer.import_set.path / "node_A").glob("*.csv")
    file.write_text(file.read_text().replace('\nlines"', ""))
    return writer.import_set


@pytest.mark.parametrize("older_readers", ["csv,parquet", "parquet"])
def test_read_rejects_truncated_export(spark, cut_export, older_readers):
    with session_settings(spark, {"spark.sql.sources.useV1SourceList": older_readers}):
        with pytest.raises(DataError, match="71 bytes, but 78 were exported"):
            cut_export.read("node_A")


def test_merge_keeps_valid_records_from_truncated_export(spark, cut_export, tmp_path):
    writer = ImportSetWriter(spark, str(tmp_path), "merged")
    report_path = cut_export.path.parent / "r"
    merge_import_sets([cut_export], writer, report_path)

    assert_rows_equal(
        writer.import_set.read("node_A"), [(str(n), "note") for n in (1, *range(3, 11))]
    )
    dropped_lines = dict(
        spark.read.parquet(str(report_path / "dropped_lines"))[
            "reason", "line"
        ].collect()
    )
    assert (
        dropped_lines.keys() == {"quoting", "size_changed"}
        and dropped_lines["quoting"] == '2,"two'
    )
    with pytest.raises(DataError):
        repack_import_set(cut_export, cut_export.path.parent / "repacked")


def test_content_checks_detect_missing_exported_records(spark, table, tmp_path):
    writer = ImportSetWriter(spark, str(tmp_path), "set", file_rows=1)
    writer.write_nodes(table([(1, "a"), (2, "b")], "id int, note string"), "A", "id")
    (writer.import_set.path / "node_A").glob("*.csv")[0].write_text("")
    invalid_lines_df = run_content_checks(writer.import_set)["bad_lines"]
    assert_rows_equal(
        invalid_lines_df.select("path", "reason"), [("node_A", "size_changed")]
    )


def test_salvage_keeps_valid_records_and_quarantines_malformed_lines(
    spark, store, tmp_path
):
    text = '1,,5\n2,"",x\n3,"cut\n4,"a\\"\r\n\\\\",\n5,6\n'
    files = {"node_A/headers/h.csv": "id:ID(A),note:String,n:Int", "node_A/a.csv": text}
    corrupt_set = create_external_import_set(spark, tmp_path / "set", files)

    result_df = salvage_table(corrupt_set, "node_A", store)

    valid_records = [
        (1, 5, "1", None, 5),
        (2, 7, "2", "", None),
        (4, 13, "4", 'a"\r\n\\', None),
    ]
    malformed_lines = [("a.csv", 3, 7, '3,"cut'), ("a.csv", 6, 4, "5,6")]
    expected = [
        ("a.csv", n, size, False, *values) for n, size, *values in valid_records
    ]
    assert_rows_equal(
        result_df,
        expected + [(*line[:3], True, None, None, None) for line in malformed_lines],
    )
    assert_rows_equal(store.read("broken_node_A"), malformed_lines)
    command = [
        "salvage",
        str(corrupt_set.path),
        "node_A",
        str(store.path),
        "--dialect",
        "spark",
    ]
    assert main([*command, "--strict"]) == 1
    assert store.current().version == 1 and store.read("salvaged_node_A").count() == 3
    with pytest.raises(PlanError, match="dialect"):
        salvage_table(ImportSet(spark, corrupt_set.path), "node_A", store)


def test_cli_merges_external_import_sets(spark, tmp_path):
    files = NOTE_HEADER_FILES | {"node_A/a.csv": '1,"two\nlines \\"q\\""\n1,later\n'}
    source_path = str(create_import_set(spark, tmp_path / "set", files).path)
    report_path = str(tmp_path / "report")
    output_args = [
        "--root",
        str(tmp_path),
        "--dataset",
        "merged",
        "--report",
        report_path,
    ]
    assert main(["merge", source_path, "--from-dialect", "spark", *output_args]) == 0
    merged = ImportSet(spark, str(tmp_path / "merged"))
    assert_rows_equal(merged.read("node_A"), [("1", 'two\nlines "q"')])


@pytest.mark.parametrize("dialect", [None, SPARK_DEFAULTS], ids=["lines", "records"])
def test_load_handles_empty_tables_and_special_characters_in_paths(
    spark, store, tmp_path, dialect
):
    nested_files = {"node_A/k=v/a.csv": "9,no\n", "node_A/x/k=v/a.csv": "9,no\n"}
    edge_files = {
        "rel_R/headers/h.csv": ":START_ID(A),:END_ID(A)",
        "rel_R/x/k=v/a.csv": "9,9\n",
    }
    node_b_files = {
        "node_B/headers/h.csv": "id:ID(B)",
        "node_B/_a=b.csv": "1\n",
        "node_B/.csv": "2\n",
    }
    files = NOTE_HEADER_FILES | nested_files | edge_files | node_b_files
    report = load_import_set(
        create_external_import_set(spark, tmp_path / "a [1] é%20*", files, dialect),
        store,
    )
    assert [counts.n_lines for counts in report.counts] == [0, 2, 0]
    assert {row.path for row in report.ledger.collect()} == {
        "node_B/_a=b.csv",
        "node_B/.csv",
    }
