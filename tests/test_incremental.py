"""Tests for the graph store and the incremental merges, deletes and ID maps built on it."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablegraph import (
    GraphStore,
    ImportSet,
    NodeSpec,
    RelSpec,
    StoreError,
    decompose,
    store_graph,
)
from tablegraph.incremental import jobs
from tablegraph.incremental.feed import ChangeFeed
from tablegraph.incremental.merge import delete_nodes, extend_id_map, merge_changes
from tablegraph.store import Transaction
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    get_test_data_dir,
    get_sql_path,
)

FEED = ChangeFeed("k")
FEED_SCHEMA = "change_id int, changed_at timestamp_ntz, op string, k int, place string"
ITEM_NODE = NodeSpec("Item", "k", ["place"])
PLACE_NODE = NodeSpec("Place", "place")
IN = RelSpec("Item", "k", "IN", "Place", "place")
SPECS = [ITEM_NODE, PLACE_NODE, IN]


def day(day_of_month: int) -> datetime:
    return datetime(2025, 1, day_of_month)


@pytest.fixture
def store(spark, tmp_path) -> GraphStore:
    return GraphStore(spark, str(tmp_path / "store"))


@pytest.fixture
def items(table, store) -> GraphStore:
    df = table(
        [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (None, "c")], "k int, place string"
    )
    store_graph(decompose(df, SPECS), store)
    return store


def test_transaction_is_not_visible_until_committed(spark, store):
    txn = store.edit()
    txn.put("t", spark.range(3))
    with pytest.raises(StoreError):
        store.read("t")
    assert store.unused_files()
    txn.commit()
    assert store.read("t").count() == 3
    assert store.unused_files() == []


def test_second_concurrent_commit_fails(store):
    first_txn, second_txn = store.edit(), store.edit()
    first_txn.commit()
    with pytest.raises(StoreError, match="another writer"):
        second_txn.commit()


def test_append_rejects_schema_mismatch(spark, store):
    txn = store.edit()
    txn.put("t", spark.range(3))
    with pytest.raises(StoreError):
        txn.append("t", spark.range(3).selectExpr("string(id) AS id"))


def test_sparse_updates_do_not_rewrite_existing_files(spark, store, either_size):
    txn = store.edit()
    txn.put("t", spark.range(4_000).selectExpr("id", "0L AS n").repartition(8, "id"))
    before = txn.commit()
    changed_keys_df = spark.range(0, 4_000, 20)
    for _ in range(2):
        txn = store.edit()
        txn.rewrite("t", changed_keys_df, lambda df: df.withColumn("n", F.col("n") + 1))
        txn.rewrite("t", spark.range(20, 22))
        after = txn.commit()

    assert set(before.read("t").inputFiles()) <= set(after.read("t").inputFiles())
    assert after.tables["t"].n_written == 4_000 + 200 + 199
    assert store.unused_files() == []
    expected = [(n, 0 if n % 20 else 2) for n in range(4_000) if n not in (20, 21)]
    assert_rows_equal(store.read("t"), expected)
    assert before.read("t").filter("n = 0").count() == 4_000


def test_table_is_compacted_when_changes_exceed_threshold(spark, store):
    txn = store.edit()
    txn.put("t", spark.range(10))
    txn.rewrite("t", spark.range(3))
    txn.append("t", spark.range(1))
    assert txn.tables["t"].tombstones
    txn.rewrite("t", spark.range(3, 7))
    assert not txn.tables["t"].tombstones
    assert_rows_equal(txn.commit().read("t"), [(0,), (7,), (8,), (9,)])


def test_merge_is_null_safe_on_composite_key(table, store, either_size):
    def sum_by_key(df):
        return df.groupBy("a", "b").agg(F.sum("n").alias("n"))

    txn = store.edit()
    for rows in ([(1, None, 1), (1, "x", 1)], [(1, None, 2), (None, None, 5)], []):
        txn.merge("t", table(rows, "a int, b string, n bigint"), ["a", "b"], sum_by_key)
    txn.compact("t")
    assert_rows_equal(txn.read("t"), [(1, None, 3), (1, "x", 1), (None, None, 5)])


def test_merge_handles_late_and_replayed_changes(table, items, either_size):
    first_batch = [
        (2, day(5), "delete", 1, None),
        (3, day(5), "update", 2, "new"),
        (4, day(5), "update", None, "x"),
    ]
    late_batch = [
        (9, day(4), "update", 1, "zombie"),
        (1, day(5), "update", 2, "old"),
        (10, day(1), "insert", 7, "b"),
    ]
    for changes in (first_batch, late_batch):
        merge_changes(items, FEED, table(changes, FEED_SCHEMA), SPECS)
    version = items.current().version

    graph = merge_changes(
        items, FEED, table(first_batch + late_batch, FEED_SCHEMA), SPECS
    )

    assert graph.version == version
    assert_rows_equal(graph.read(ITEM_NODE.folder), [(2, "new"), (3, "b"), (7, "b")])
    assert_rows_equal(graph.read(IN.folder), [(2, "new"), (3, "b"), (7, "b")])
    assert_rows_equal(graph.read(PLACE_NODE.folder), [("a",), ("b",), ("c",), ("new",)])


def test_interrupted_merge_can_be_retried(table, items, monkeypatch):
    changes_df = table([(1, day(1), "update", 1, "z")], FEED_SCHEMA)

    def fail_commit(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Transaction, "commit", fail_commit)
        merge_changes(items, FEED, changes_df, SPECS)
    assert items.read(IN.folder).count() == 4
    graph = merge_changes(items, FEED, changes_df, SPECS)
    assert_rows_equal(graph.read(IN.folder), [(1, "z"), (2, "a"), (3, "b")])


def test_delete_nodes_cascades_to_edges_and_orphans(table, store, either_size):
    rows = [(1, "a", 2), (1, "a", 1), (2, "a", 3), (3, "b", 2), (None, "c", None)]
    df = table(rows, "k int, place string, next int")
    next_rel = RelSpec("Item", "k", "NEXT", "Item", "next")
    store_graph(decompose(df, [*SPECS, next_rel]), store)

    deleted_df = delete_nodes(
        store,
        ITEM_NODE.folder,
        table([(1,), (3,), (9,)], "key int"),
        [PLACE_NODE.folder],
    )

    assert_rows_equal(
        deleted_df, [("Item", "1", 4), ("Item", "3", 3), ("Place", "b", 1)]
    )
    assert_rows_equal(store.read(ITEM_NODE.folder), [(2, "a")])
    assert_rows_equal(store.read(PLACE_NODE.folder), [("a",), ("c",)])
    assert_rows_equal(store.read(IN.folder), [(2, "a")])
    assert store.read(next_rel.folder).collect() == []


def test_extend_id_map_preserves_existing_ids(table, store, either_size):
    added_counts = [
        extend_id_map(
            store, "ids", table([(key,) for key in keys], "key string"), origin
        )
        for origin, keys in (
            ("one", "mxm"),
            ("two", ["z", "a", "m", None]),
            ("three", "az"),
        )
    ]
    assert added_counts == [2, 2, 0]
    expected = [("m", 0, "one"), ("x", 1, "one"), ("a", 2, "two"), ("z", 3, "two")]
    assert_rows_equal(store.read("ids"), expected)


def test_history_handles_skewed_key(table, either_size):
    places = ["a"] * 9 + ["b"] * 3 + [None] + ["b"] * 7 + ["a", "b"] * 4
    changes = [
        (n, day(n), "update", 1, place) for n, place in enumerate(places, start=1)
    ]
    changes += [(0, day(3), "update", 1, "overruled"), (99, day(30), "delete", 1, "b")]
    expected = [("a", 1, 10), ("b", 10, 13), ("b", 14, 21), ("b", 28, 30)]
    expected += [("ab"[(n - 21) % 2], n, n + 1) for n in range(21, 28)]
    history_df = FEED.history(table(changes * 2, FEED_SCHEMA), "place")
    assert_rows_equal(
        history_df, [(1, place, day(start), day(end)) for place, start, end in expected]
    )


@pytest.mark.parametrize(
    "job", [jobs.case_node_upsert, jobs.case_edge_upsert, jobs.stable_node_ids]
)
def test_job_is_idempotent(spark, store, job):
    data_dir = get_test_data_dir("sf0.001")
    job(spark, data_dir, str(store.path))
    version = store.current().version
    assert_matches_sql(
        job(spark, data_dir, str(store.path)), data_dir, get_sql_path(job).read_text()
    )
    assert store.current().version == version


@pytest.mark.parametrize("job", [jobs.case_edge_upsert, jobs.deleted_case_cascade])
def test_job_leaves_no_dangling_edges(spark, store, job):
    job(spark, get_test_data_dir("odd"), str(store.path))
    graph = store.current()
    ids_by_space = {
        stored_table.role["id_space"]: graph.read(name).select(stored_table.role["key"])
        for name, stored_table in graph.tables.items()
        if "key" in stored_table.role
    }
    for name, stored_table in graph.tables.items():
        for endpoint in ("start", "end"):
            if (
                node_ids_df := ids_by_space.get(
                    stored_table.role.get(f"{endpoint}_space")
                )
            ) is not None:
                assert (
                    graph.read(name)
                    .select(f"{endpoint}_id")
                    .subtract(node_ids_df)
                    .count()
                    == 0
                )


def test_delta_is_written_as_two_import_sets(spark, tmp_path):
    delta_df = jobs.graph_delta_export(
        spark, get_test_data_dir("sf0.01"), str(tmp_path)
    )
    counts = {
        row[:2]: row[2]
        for row in delta_df.groupBy("action", "element").count().collect()
    }
    for action in ("added", "removed"):
        for exported in ImportSet(spark, str(tmp_path / action)).tables():
            assert exported.read().count() == counts.get((action, exported.name), 0)
    assert (
        "description"
        in ImportSet(spark, str(tmp_path / "added")).read("node_Case").columns
    )
