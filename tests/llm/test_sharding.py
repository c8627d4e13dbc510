"""Test that shards are balanced and have no gaps, and that resharding moves few records."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from tablegraph import PlanError
from tablegraph.llm.sharding import (
    SlotMap,
    assign_shards,
    find_moved_records,
    write_shards,
)
from tablegraph.storage import StoragePath
from tests.comparison import assert_rows_equal


def compute_shard_loads(rows) -> list[int]:
    loads = Counter()
    for row in rows:
        loads[row.shard] += row.size
    return list(loads.values())


def test_slot_map_is_reused_and_rebalanced_when_shard_count_changes(spark, tmp_path):
    map_dir = StoragePath(spark, str(tmp_path / "map"))
    records_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "id % 97 AS size", "'mine' AS key0"
    )

    def assign(df, n_shards: int):
        return assign_shards(df, n_shards, map_dir, size="size", n_slots=4096)

    initial_rows = assign(records_df, 8).collect()
    assert sorted(assign(records_df.repartition(3), 8).collect()) == sorted(
        initial_rows
    )
    assert SlotMap.load(map_dir).version == 1

    for version, n_shards in ((2, 9), (3, 7)):
        old_map, before = (
            SlotMap.load(map_dir),
            assign(records_df, SlotMap.load(map_dir).n_shards).collect(),
        )
        after = assign(records_df, n_shards).collect()
        new_map = SlotMap.load(map_dir)
        assert (new_map.version, SlotMap.load(map_dir, version - 1)) == (
            version,
            old_map,
        )
        assert len(compute_shard_loads(after)) == n_shards
        assert max(compute_shard_loads(after)) <= 1.02 * min(compute_shard_loads(after))
        moved_ids = {
            row.doc_id
            for row in find_moved_records(records_df, old_map, new_map).collect()
        }
        assert moved_ids == {
            a.doc_id
            for a, b in zip(sorted(before), sorted(after))
            if a.shard != b.shard
        }
        ideal_moved_fraction = abs(n_shards - old_map.n_shards) / max(
            n_shards, old_map.n_shards
        )
        assert sum(
            row.size for row in after if row.doc_id in moved_ids
        ) <= 1.1 * ideal_moved_fraction * sum(compute_shard_loads(after))
    with pytest.raises(PlanError):
        assign_shards(records_df, 7, map_dir, size="size", n_slots=1024)


def test_initial_slot_map_matches_greedy_assignment(spark, tmp_path):
    map_dir = StoragePath(spark, str(tmp_path / "map"))
    sizes = [n * n % 89 + 1 for n in range(900)]
    records_df = spark.range(900).selectExpr("id AS doc_id", "id * id % 89 + 1 AS size")
    rows = assign_shards(
        records_df, 5, map_dir, size="size", n_slots=64, tolerance=1
    ).collect()

    slots = [xxh64_intdigest(n.to_bytes(8, "little"), 42) % 64 for n in range(900)]
    weights = [
        sum(size for size, record_slot in zip(sizes, slots) if record_slot == slot)
        for slot in range(64)
    ]
    loads, shards = [0] * 5, [0] * 64
    for weight, slot in sorted(zip(weights, range(64)), reverse=True):
        shards[slot] = loads.index(min(loads))
        loads[shards[slot]] += weight
    assert list(SlotMap.load(map_dir).shards) == shards
    assignments = [(row.virtual_slot, row.shard) for row in sorted(rows)]
    assert assignments == [(slot, shards[slot]) for slot in slots]


def test_write_shards_preserves_all_rows(spark, table, tmp_path):
    records_df = table(
        [(n or None, n - 2 if n % 5 else None) for n in range(50)],
        "doc_id int, size int",
    )
    assigned_df = assign_shards(
        records_df, 3, StoragePath(spark, str(tmp_path / "map")), size="size"
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(*assigned_df.columns),
        assigned_df.collect(),
    )
