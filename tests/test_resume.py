"""Test resuming an interrupted table export from its last completed slice."""

from __future__ import annotations

from collections.abc import Iterator

import pytest

from tablegraph import (
    DataError,
    GraphStore,
    ImportSetWriter,
    StoragePath,
    load_import_set,
)
from tablegraph.importset.slices import fingerprints, get_table_slice
from tablegraph.plans import people
from tablegraph.session import session_settings
from tablegraph.settings import CONCURRENT_WRITES
from tests.comparison import assert_rows_equal
from tests.conftest import write_parquet
from tests.test_export import STAFF_SCHEMA

# Synthetic staff data with two rows per person.
STAFF = [(n // 2, f"person {n // 2}", n % 7, "Pilot") for n in range(80)]


def build_staff_graph(staff_df) -> dict:
    return {people.PERSON: staff_df, people.HAS: staff_df}


@pytest.fixture
def writer(spark, tmp_path) -> Iterator[ImportSetWriter]:
    with session_settings(spark, {CONCURRENT_WRITES.name: 1}):
        yield ImportSetWriter(spark, str(tmp_path), file_rows=4)


def crash_during_slice_commit(
    writer, staff_df, monkeypatch, resume: bool = True
) -> None:
    """Simulate a crash after the first table's second slice is written and one file is committed."""
    original_move, csv_paths = StoragePath.move_to, []

    def fail_on_second_csv_move(path: StoragePath, target: StoragePath) -> None:
        csv_paths.extend([path] * path.name.endswith(".csv"))
        if len(csv_paths) > 1:
            raise InterruptedError
        original_move(path, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "move_to", fail_on_second_csv_move)
        writer.write_graph(build_staff_graph(staff_df), resume, slices=3)


def spy_on_writes(writer, monkeypatch) -> list:
    original_write = writer.write_records
    write_calls = []
    monkeypatch.setattr(
        writer,
        "write_records",
        lambda *args: write_calls.append(args) or original_write(*args),
    )
    return write_calls


def test_resume_skips_completed_slices(spark, table, writer, monkeypatch, tmp_path):
    staff_df = table(STAFF, STAFF_SCHEMA)
    crash_during_slice_commit(writer, staff_df, monkeypatch)
    write_calls = spy_on_writes(writer, monkeypatch)

    writer.write_graph(build_staff_graph(staff_df), resume=True, slices=3)

    assert len(write_calls) == 6 - 2
    store = GraphStore(spark, str(tmp_path / "store"))
    writer.write_table(people.JOB, staff_df)
    graph = load_import_set(writer.import_set, store).graph
    assert_rows_equal(graph.read(people.PERSON.folder), {row[:2] for row in STAFF})
    assert_rows_equal(
        graph.read(people.HAS.folder), [(row[0], row[2]) for row in STAFF]
    )


def test_resume_rejects_changed_source(table, writer, monkeypatch):
    crash_during_slice_commit(writer, table(STAFF, STAFF_SCHEMA), monkeypatch)
    changed_graph = build_staff_graph(
        table([(0, "renamed", 0, "Pilot"), *STAFF[1:]], STAFF_SCHEMA)
    )

    with pytest.raises(DataError, match="node_Person.*has changed"):
        writer.write_graph(changed_graph, resume=True, slices=3)

    assert [table.n_rows for table in writer.write_graph(changed_graph).tables] == [
        40,
        80,
    ]


def test_resume_reuses_slices_from_run_without_fingerprints(table, writer, monkeypatch):
    staff_df = table(STAFF, STAFF_SCHEMA)
    crash_during_slice_commit(writer, staff_df, monkeypatch, resume=False)
    write_calls = spy_on_writes(writer, monkeypatch)
    writer.write_graph(build_staff_graph(staff_df), resume=True, slices=3)
    assert len(write_calls) == 6 - 2 and writer.read_back(people.PERSON).count() == 40


def test_file_backed_edges_are_sliced_by_file_and_others_by_value(spark, tmp_path):
    source_df = spark.range(0, 120, numPartitions=12).selectExpr(
        "id", "id DIV 10 AS file"
    )
    source_df.write.parquet(str(tmp_path / "edges"))
    edges = spark.read.parquet(str(tmp_path / "edges")).select("id", "file")
    for df, sliced_by_file in ((edges, True), (edges.distinct(), False)):
        slices = [get_table_slice(df, None, index, 3).collect() for index in range(3)]
        assert_rows_equal(sum(slices, []), source_df.collect())
        assert (
            sum(len({row.file for row in slice_rows}) for slice_rows in slices) == 12
        ) is sliced_by_file


def test_fingerprints_depend_on_content_but_not_row_order(table):
    rows = [("a", None), ("b", "c"), ("b", "c")]
    variants = [rows, rows[::-1], [(None, "a"), *rows[1:]], rows[:1], rows[:1] * 3, []]
    actual = fingerprints(
        {str(n): table(v, "x string, y string") for n, v in enumerate(variants)}
    )
    assert actual["0"] == actual["1"] and len(set(actual.values())) == len(variants) - 1


def test_slicing_by_file_handles_special_characters_in_file_names(spark, tmp_path):
    file_names = [f"day={n % 2}/é {n}%20+#.parquet" for n in range(9)]
    for index, file_name in enumerate(file_names):
        write_parquet(tmp_path / "edges" / file_name, [(index,)], "id int")
    edges = spark.read.parquet(str(tmp_path / "edges")).select("id", "day")
    slices = [get_table_slice(edges, None, index, 4).collect() for index in range(4)]
    assert_rows_equal(sum(slices, []), [(n, n % 2) for n in range(9)])
