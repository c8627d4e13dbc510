"""Test exactly-once stream processing under restarts, replays and out-of-order input."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from tablegraph import GraphStore, ImportSetWriter, LayoutError
from tablegraph.importset.headers import Header
from tablegraph.plans import people
from tablegraph.session import session_settings, split_broadcast_threshold
from tablegraph.storage import StoragePath
from tablegraph.streaming import jobs, sources
from tests.comparison import assert_rows_equal
from tests.conftest import write_parquet

JAN = datetime(2024, 1, 1, 23, 59)
FEB = datetime(2024, 2, 1)
FIRST_LINKS = [
    (5, 1, 2, " x ", 3, FEB),
    (5, 1, 2, " x ", 3, FEB),
    (6, None, 2, None, 1, FEB),
]
LATER_LINKS = [
    (5, 1, 2, " x ", 3, FEB),
    (1, 1, 1, None, None, JAN),
    (2, 1, 9, None, 1, FEB),
]
LAST_LINKS = [(1, 1, 1, None, None, JAN), (3, 1, 2, "", 1, None)]


@pytest.fixture
def store(spark, tmp_path) -> GraphStore:
    return GraphStore(spark, str(tmp_path / "target"))


@pytest.fixture
def deliver(spark, tmp_path) -> Callable:
    """Return a helper that writes rows to a new input file and runs the query until it catches up."""
    file_numbers = count()

    def run(start_query: Callable, schema: str, rows: list | None = None) -> None:
        if rows is not None:
            write_parquet(
                tmp_path / "inbox" / f"{next(file_numbers)}.parquet", rows, schema
            )
        start_query(
            sources.read_parquet_stream(spark, str(tmp_path / "inbox"), schema)
        ).awaitTermination()

    return run


@pytest.fixture
def crash_after(monkeypatch, deliver) -> Callable:
    """Like ``deliver``, but fail the query right after a storage operation and then restart it."""

    def run(operation: str, start_query: Callable, schema: str, rows: list) -> None:
        original = getattr(StoragePath, operation)

        def call_then_fail(*args):
            original(*args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(StoragePath, operation, call_then_fail)
            deliver(start_query, schema, rows)
        deliver(start_query, schema)

    return run


def deliver_links(deliver, crash_after, operation: str, start_query: Callable) -> None:
    deliver(start_query, sources.LINK_SCHEMA, FIRST_LINKS)
    crash_after(operation, start_query, sources.LINK_SCHEMA, LATER_LINKS)
    deliver(start_query, sources.LINK_SCHEMA, LAST_LINKS)


@pytest.mark.parametrize("operation", ["move_to", "write_text"])
def test_links_are_exported_exactly_once(
    spark, deliver, crash_after, tmp_path, operation
):
    writer = ImportSetWriter(spark, str(tmp_path), file_rows=1)
    deliver_links(
        deliver, crash_after, operation, lambda links: jobs.export_links(links, writer)
    )
    expected = [
        (1, 2, 5, " x ", 3),
        (1, 1, 1, None, None),
        (1, 9, 2, None, 1),
        (1, 2, 3, "", 1),
    ]
    assert_rows_equal(writer.read_back(people.LINKED), expected)
    (header,) = Path(tmp_path, "mydataset", people.LINKED.folder, "headers").glob(
        "*.csv"
    )
    assert (
        header.read_text()
        == ":START_ID(Person),:END_ID(Person),link_id,link_type,weight\n"
    )


def test_state_store_contains_only_keys(spark, deliver, store, tmp_path):
    deliver(
        lambda links: jobs.count_degrees(links, store), sources.LINK_SCHEMA, FIRST_LINKS
    )
    checkpoint = tmp_path / "target" / "_streams" / jobs.DEGREES_TABLE / "checkpoint"
    state_df = spark.read.format("statestore").load(str(checkpoint))
    assert [row.key.asDict() for row in state_df.collect()] == [{"link_id": 5}]
    assert not any(value for row in state_df.collect() for value in row.value or ())


def test_hot_key_is_deduplicated_in_salt_buckets(spark, tmp_path):
    for file_index in range(6):
        write_parquet(
            tmp_path / "inbox" / f"{file_index}.parquet",
            [(0,)] * 50 + [(file_index,)],
            "key int",
        )
    stream_df = sources.read_parquet_stream(spark, str(tmp_path / "inbox"), "key int")
    output_rows = []
    with session_settings(spark, {"spark.sql.files.minPartitionNum": 6}):
        query = (
            sources.deduplicate_stream(stream_df, "key", lanes=3)
            .writeStream.foreachBatch(
                lambda batch_df, _: output_rows.extend(batch_df.collect())
            )
            .option("checkpointLocation", str(tmp_path / "checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    assert_rows_equal(output_rows, [(key,) for key in range(6)])
    state_row_counts = [
        operator["numRowsUpdated"]
        for operator in query.recentProgress[0]["stateOperators"]
    ]
    assert sorted(state_row_counts) == [6, 5 + 3]


def test_redelivered_rows_are_deduplicated_within_arrow_batches(table):
    rows = (
        [(7, "again")] * 9_000
        + [(None, "unnamed")] * 30
        + [(n, "once") for n in range(10, 40)]
    )
    deduplicated = sources.deduplicate_within_arrow_batches(
        table(rows, "key bigint, note string"), "key"
    ).collect()
    assert (
        set(map(tuple, deduplicated)) == set(rows) and len(deduplicated) <= 30 + 2 * 3
    )


def test_stream_cannot_append_to_batch_export(spark, table, deliver, tmp_path):
    writer = ImportSetWriter(spark, str(tmp_path))
    writer.write_table(people.LINKED, table(FIRST_LINKS, sources.LINK_SCHEMA))
    with pytest.raises(LayoutError):
        deliver(
            lambda links: jobs.export_links(links, writer),
            sources.LINK_SCHEMA,
            FIRST_LINKS,
        )


def test_degree_counts_are_idempotent_on_batch_replay(deliver, crash_after, store):
    deliver_links(
        deliver, crash_after, "publish_text", lambda s: jobs.count_degrees(s, store)
    )
    assert_rows_equal(
        store.read(jobs.DEGREES_TABLE), [(1, 4, 1, FEB), (2, 0, 2, FEB), (9, 0, 1, FEB)]
    )


def test_late_links_are_counted_by_event_date(
    table, deliver, crash_after, store, either_size
):
    ids = table([(1,), (1,), (2,), (None,)], "person_id bigint")
    deliver_links(
        deliver,
        crash_after,
        "write_text",
        lambda s: jobs.count_daily_links(s, ids, store),
    )
    assert_rows_equal(
        store.read(jobs.DAILY_LINKS_TABLE),
        [
            (date(2024, 1, 1), None, 1, 0, 0),
            (date(2024, 2, 1), " x ", 1, 0, 0),
            (date(2024, 2, 1), None, 0, 1, 1),
        ],
    )


def test_late_update_does_not_restore_deleted_case(deliver, crash_after, store):
    def make_change(change_id, op, timestamp, key):
        return (change_id, op, timestamp, FEB, key, f"N{change_id}", *[None] * 10)

    def start_query(changes):
        return jobs.upsert_cases(changes, store)

    first_batch = [make_change(1, "delete", FEB, 1), make_change(3, "insert", JAN, 2)]
    second_batch = [
        make_change(9, "update", JAN, 1),
        make_change(4, "update", JAN, 2),
        make_change(5, "insert", JAN, None),
    ]
    deliver(start_query, sources.CHANGE_SCHEMA, first_batch)
    crash_after(
        "publish_text", start_query, sources.CHANGE_SCHEMA, second_batch + first_batch
    )
    cases_df = store.read("node_Case").select(
        "unique_key", "change_id", "deleted", "case_number"
    )
    assert_rows_equal(cases_df, [(1, 1, True, None), (2, 4, False, "N4")])


def test_location_is_inserted_only_when_first_seen(deliver, crash_after, store):
    def make_report(block, latitude, longitude):
        return (*[None] * 5, block, latitude, longitude, *[None] * 7)

    def start_query(reports):
        return jobs.add_new_locations(reports, store)

    deliver(start_query, sources.REPORT_SCHEMA, [make_report("A", 1.5, None)] * 3)
    second_batch = [make_report("A", None, 1.5), make_report(None, None, None)]
    crash_after("publish_text", start_query, sources.REPORT_SCHEMA, second_batch)
    deliver(start_query, sources.REPORT_SCHEMA, [make_report(*[None] * 3)])
    assert_rows_equal(
        store.read("node_Location").drop("location_id"), [("A", 1.5, None), (None,) * 3]
    )


def test_dangling_edges_are_resolved_when_their_nodes_arrive(
    deliver, crash_after, store
):
    header_lines = {"node_A": "id:ID(A),n:Int", "rel_R": ":START_ID(A),:END_ID(A)"}
    headers = {
        folder: Header.parse(folder, line) for folder, line in header_lines.items()
    }

    def start_query(stream_df):
        return jobs.load_streaming_import_set(stream_df, headers, store)

    edge_rows = [
        ("rel_R/1.csv", n, line)
        for n, line in enumerate(["1,2", "1,2", "1,03", "1"], 1)
    ]
    other_rows = [("node_A/1.csv", 1, "1,5"), ("rel_X/1.csv", 1, "1,1")]
    deliver(start_query, sources.LINE_SCHEMA, edge_rows + other_rows)
    assert_rows_equal(jobs.get_edge_load_progress(store.current()), [("rel_R", 0, 3)])

    node_rows = [
        ("node_A/2.csv", n, line)
        for n, line in enumerate(["1,4", "2,", "2,", "3,x"], 1)
    ]
    crash_after("publish_text", start_query, sources.LINE_SCHEMA, node_rows)

    assert_rows_equal(store.read("node_A"), [("1", 5), ("2", None), ("3", None)])
    assert_rows_equal(store.read("rel_R"), [("1", "2")] * 2)
    assert_rows_equal(store.read("dangling_rel_R"), [("1", "03")])
    assert_rows_equal(
        store.read("bad_lines").select("reason"), [("field_count",), ("no_header",)]
    )


def test_broadcast_threshold_is_split_across_micro_batch_joins(
    spark, deliver, store, monkeypatch
):
    header_lines = {"node_A": "id:ID(A)", "rel_R": ":START_ID(A),:END_ID(A)"}
    headers = {
        folder: Header.parse(folder, line) for folder, line in header_lines.items()
    }
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    tile_rows_key = "spark.tablegraph.tileRows"
    observed_configs = []
    original_resolve = jobs.resolve_edges

    def spy_resolve_edges(draft, folder, edges):
        for df in (edges, draft.read("node_A")):
            observed_configs.append(
                [
                    df.sparkSession.conf.get(key)
                    for key in (threshold_key, tile_rows_key)
                ]
            )
        return original_resolve(draft, folder, edges)

    monkeypatch.setattr(jobs, "resolve_edges", spy_resolve_edges)
    rows = [
        ("node_A/1.csv", 1, "1"),
        ("rel_R/1.csv", 1, "1,1"),
        ("rel_R/1.csv", 2, "1,2"),
    ]
    with session_settings(spark, {threshold_key: 14_000, tile_rows_key: 9}):
        deliver(
            lambda s: jobs.load_streaming_import_set(s, headers, store),
            sources.LINE_SCHEMA,
            rows,
        )
        assert spark.conf.get(threshold_key) == "14000"
    assert observed_configs == [["1000", "9"]] * 2
    assert_rows_equal(jobs.get_edge_load_progress(store.current()), [("rel_R", 1, 1)])


def test_split_broadcast_threshold_preserves_caller_checkpoint_dir(spark, tmp_path):
    options = {"spark.checkpoint.dir": str(tmp_path)}
    caller_session = SparkSession(
        spark.sparkContext, spark.newSession()._jsparkSession, options
    )
    assert split_broadcast_threshold(caller_session, 2).conf.get(
        "spark.checkpoint.dir"
    ) == str(tmp_path)


def test_dangling_edges_are_not_rewritten(deliver, store):
    header_lines = {"node_A": "id:ID(A)", "rel_R": ":START_ID(A),:END_ID(A)"}
    headers = {
        folder: Header.parse(folder, line) for folder, line in header_lines.items()
    }

    def ingest_and_get_dangling_writes(path: str, *lines: str) -> set[str]:
        rows = [(path, line_no, line) for line_no, line in enumerate(lines, 1)]
        deliver(
            lambda s: jobs.load_streaming_import_set(s, headers, store),
            sources.LINE_SCHEMA,
            rows,
        )
        return set(store.current().tables["dangling_rel_R"].writes)

    first_writes = ingest_and_get_dangling_writes(
        "rel_R/1.csv", *(f"1,{n}" for n in range(20))
    )
    second_writes = ingest_and_get_dangling_writes("rel_R/2.csv", "1,2")
    third_writes = ingest_and_get_dangling_writes("node_A/1.csv", "1", "2")
    assert (
        first_writes
        < second_writes
        == third_writes
        == ingest_and_get_dangling_writes("rel_R/3.csv", "2,1")
    )
    assert_rows_equal(
        store.read("rel_R"), [("1", "1"), ("1", "2"), ("1", "2"), ("2", "1")]
    )
    assert_rows_equal(jobs.get_edge_load_progress(store.current()), [("rel_R", 4, 18)])
