"""Test that bucketing limits the files a small change reads without affecting the results."""

from __future__ import annotations

import json
import random
from collections import Counter
from collections.abc import Iterator

import pytest
from pyspark.sql import functions as F

from tablegraph import GraphStore, StoreError, load_import_set
from tablegraph.incremental import jobs
from tablegraph.session import session_settings
from tablegraph.settings import BUCKET_BYTES
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    get_test_data_dir,
    get_sql_path,
)
from tests.test_load import SHOP_FILES, create_import_set


@pytest.fixture
def store(spark, tmp_path) -> Iterator[GraphStore]:
    with session_settings(spark, {BUCKET_BYTES.name: 1_000}):
        yield GraphStore(spark, str(tmp_path / "store"))


def totals(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_small_merge_reads_only_affected_buckets(spark, store):
    draft, scanned_files = store.edit(), []
    draft.merge("t", spark.range(4_000).selectExpr("id", "1L AS n"), ["id"], totals)
    assert draft.tables["t"].n_buckets == len(draft.read("t").inputFiles()) == 32

    def spy_totals(rows):
        scanned_files.extend(file for file in rows.inputFiles() if "/store/" in file)
        return totals(rows)

    draft.merge(
        "t", spark.range(3_998, 4_001).selectExpr("id", "5L AS n"), ["id"], spy_totals
    )

    assert 1 <= len(scanned_files) <= 3
    changed_df = draft.commit().read("t").filter("n > 1")
    assert_rows_equal(changed_df, [(3_998, 6), (3_999, 6), (4_000, 5)])
    assert store.read("t").count() == 4_001 and store.unused_files() == []


def test_mixed_size_writes_produce_correct_rows(spark, table, store):
    rng, draft = random.Random(0), store.edit()
    expected = Counter(range(2_000))
    draft.put("t", spark.range(2_000).selectExpr("id", "1L AS n"))
    for size in (400, 2, 90):
        keys = rng.sample(range(2_200), size)
        expected.update(keys)
        draft.merge(
            "t",
            table([(key, 1) for key in keys], "id bigint, n bigint"),
            ["id"],
            totals,
        )
    assert draft.tables["t"].n_buckets > 1 and draft.tables["t"].tombstones

    bucket_rows = draft.read("t", near=table([(keys[0],)], "id int")).collect()
    assert keys[0] in dict(bucket_rows) and len(bucket_rows) < len(expected)
    assert_rows_equal(
        bucket_rows, {key: expected[key] for key, _ in bucket_rows}.items()
    )
    draft.compact("t")
    assert_rows_equal(draft.read("t"), expected.items())


def test_manifest_size_does_not_grow_with_file_count(spark, store, tmp_path):
    for n_rows in (10, 8_000):
        draft = store.replace_all()
        draft.put("t", spark.range(n_rows, numPartitions=1), key="id")
        draft.commit()
    small_size, large_size = (
        file.stat().st_size for file in sorted(tmp_path.glob("store/versions/0*"))
    )
    assert len(store.read("t").inputFiles()) == 64 and large_size < small_size + 10
    assert store.read("t").count() == 8_000 and len(store.unused_files()) == 1


@pytest.mark.parametrize("accident", ["emptied", "copied"])
def test_read_raises_when_data_files_were_modified(spark, store, accident):
    draft = store.edit()
    draft.put("t", spark.range(500), key="id")
    file = draft.commit().path.glob("data/t/*/*/*.parquet")[0]
    if accident == "emptied":
        file.write_bytes(b"")
    else:
        file.copy_to(file.parent / "again.parquet")
    with pytest.raises(StoreError, match="were stored"):
        store.read("t")


def test_reads_legacy_manifest_listing_individual_files(spark, table, store, tmp_path):
    def merge_and_commit(rows):
        draft = store.edit()
        draft.merge("t", rows, ["id"], totals)
        draft.commit()

    def list_data_files(writes):
        files = (
            file for path, *_ in writes for file in (root / path).rglob("*.parquet")
        )
        return [str(file.relative_to(root)) for file in files]

    root = tmp_path / "store"
    update_df = table([(3, 1)], "id bigint, n bigint")
    merge_and_commit(spark.range(500).selectExpr("id", "1L AS n"))
    merge_and_commit(update_df)
    manifest = json.loads((root / f"versions/{2:012}.json").read_text())
    entry = manifest["tables"]["t"]
    entry["files"] = list_data_files(entry.pop("writes"))
    entry["tombstones"] = {
        key: list_data_files(writes) for key, writes in entry["tombstones"].items()
    }
    (root / f"versions/{3:012}.json").write_text(json.dumps(manifest))

    merge_and_commit(update_df)

    assert_rows_equal(store.read("t"), [(n, 3 if n == 3 else 1) for n in range(500)])
    assert store.unused_files() == []


def test_load_buckets_node_and_edge_tables(spark, store, tmp_path):
    with session_settings(spark, {BUCKET_BYTES.name: 100}):
        graph = load_import_set(
            create_import_set(spark, tmp_path / "s", SHOP_FILES), store, quarantine=True
        ).graph
    for name, key in (("node_Customer", "id"), ("rel_Barrel_PAID_Party", "start_id")):
        assert graph.tables[name].bucket_key == key and graph.tables[name].n_buckets > 1
        assert graph.read(name).count() == 3


@pytest.mark.parametrize("job", [jobs.merged_graph_export, jobs.deleted_case_cascade])
def test_change_feed_jobs_match_reference_sql_when_bucketed(spark, job):
    with session_settings(spark, {BUCKET_BYTES.name: 20_000}):
        data_dir = get_test_data_dir("odd")
        assert_matches_sql(
            job(spark, data_dir), data_dir, get_sql_path(job).read_text()
        )
