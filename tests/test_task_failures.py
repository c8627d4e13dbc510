"""Test that results and row counts are unaffected by task failures and retries."""

from __future__ import annotations

import csv
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tablegraph import (
    GraphStore,
    ImportSet,
    ImportSetWriter,
    StoragePath,
    load_import_set,
    repack_import_set,
    stage_import_set,
    workers,
)
from tablegraph.operators.joins import lookup_join
from tablegraph.operators.ordering import with_global_row_number
from tablegraph.plans import people
from tests.comparison import assert_rows_equal

# Synthetic staff data, skewed so that half the rows share one job ID.
STAFF = [(n, f"person {n}", n % 2 * n, "Pilot", 2020) for n in range(60)]
STAFF_SCHEMA = (
    "person_id bigint, name string, job_id bigint, job_name string, since int"
)


@pytest.fixture
def staff(table, tmp_path_factory) -> Iterator[DataFrame]:
    """Yield a staff DataFrame whose tasks emit their rows and then fail on the first attempt."""
    failure_marker_dir = tmp_path_factory.mktemp("deaths")

    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (failure_marker_dir / str(task_context.taskAttemptId())).touch()
            raise OSError("the executor was lost")

    yield table(STAFF, STAFF_SCHEMA).mapInArrow(fail_first_attempt, STAFF_SCHEMA)
    assert any(failure_marker_dir.iterdir()), "no task was run again"


def test_export_writes_and_counts_each_row_exactly_once(spark, staff, tmp_path):
    writer = ImportSetWriter(spark, str(tmp_path), file_rows=7)
    report = writer.write_graph(people.STAFF_PLAN.apply(staff))

    expected = {"node_Person": 60, "node_Job": 31, "rel_Person_HAS_Job": 60}
    assert {table.folder: table.n_rows for table in report.tables} == expected
    files = Path(tmp_path, "mydataset", "rel_Person_HAS_Job").glob("*.csv")
    records = [
        record for file in files for record in csv.reader(file.read_text().splitlines())
    ]
    assert_rows_equal(
        (map(int, record[:2]) for record in records),
        [(row[0], row[2]) for row in STAFF],
    )
    graph = load_import_set(
        writer.import_set, GraphStore(spark, str(tmp_path / "store"))
    ).graph
    assert {name: graph.read(name).count() for name in graph.tables} == expected


def test_salted_join_matches_each_row_exactly_once(as_if_large, staff, table):
    jobs_df = table([(n, -n) for n in range(60)], "job_id bigint, grade bigint")
    joined_df = lookup_join(staff, jobs_df, "job_id").select("person_id", "grade")
    assert_rows_equal(joined_df, [(row[0], -row[2]) for row in STAFF])


def test_global_row_numbers_have_no_gaps_or_duplicates(as_if_large, staff):
    numbered_df = with_global_row_number(staff, ["person_id"], "position")
    assert_rows_equal(
        numbered_df.select("person_id", "position"), [(n, n) for n in range(60)]
    )


def test_file_split_repack_and_staging_are_idempotent_on_retry(
    spark, table, tmp_path, monkeypatch
):
    original_map = workers.map_items_to_columns

    def map_with_injected_failure(df, func, schema):
        def fail_first_attempt(items):
            yield from func(items)
            if (
                TaskContext.get().attemptNumber()
                == TaskContext.get().partitionId()
                == 0
            ):
                raise OSError("the executor was lost")

        return original_map(df, fail_first_attempt, schema)

    monkeypatch.setattr(workers, "map_items_to_columns", map_with_injected_failure)
    root = StoragePath(spark, tmp_path)
    store = GraphStore(spark, str(tmp_path / "store"))
    writer = ImportSetWriter(spark, root, "set", file_bytes=200)
    writer.write_nodes(table(STAFF, STAFF_SCHEMA).distinct(), "Person", "person_id")

    stage_import_set(
        repack_import_set(writer.import_set, root / "even", 500), root / "staging"
    )

    load_import_set(ImportSet(spark, root / "staging/even"), store)
    assert_rows_equal(store.read("node_Person"), STAFF)
