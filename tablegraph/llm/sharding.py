"""Assign records to shards of near-equal byte size using a fixed set of virtual slots.

Each record is hashed to a permanent virtual slot, and a small, versioned map assigns each slot to a
shard. When the corpus or the number of shards changes, the map is rebalanced and only the records
in reassigned slots have to be rewritten. Rows are processed only with built-in DataFrame functions.
"""

from __future__ import annotations

import heapq
import json
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.errors import PlanError, StoreError
from tablegraph.llm.columns import AliasedTable, ColumnOrName, column
from tablegraph.storage import StoragePath


@dataclass(frozen=True)
class SlotMap:
    """A mapping from virtual slot to shard, for records hashed by the ``key`` columns."""

    key: tuple[str, ...]
    n_shards: int
    shards: tuple[int, ...]
    version: int = 1

    def virtual_slot(self) -> Column:
        return _virtual_slot(self.key, len(self.shards))

    def shard(self) -> Column:
        return _literal_array(self.shards, "int")[self.virtual_slot()]

    def save(self, folder: StoragePath) -> None:
        """Publish this version as a new file, retaining earlier versions."""
        try:
            (folder / f"slots-{self.version:08d}.json").publish_text(
                json.dumps(asdict(self))
            )
        except FileExistsError as error:
            raise StoreError(
                f"version {self.version} of {folder} exists already"
            ) from error

    @staticmethod
    def load(folder: StoragePath, version: int | None = None) -> SlotMap | None:
        """Load the given version, or the latest by default. Return ``None`` if not found."""
        files = folder.glob(
            "slots-*.json" if version is None else f"slots-{version:08d}.json"
        )
        if not files:
            return None
        payload = files[-1].read_json()
        return SlotMap(
            **payload | {name: tuple(payload[name]) for name in ("key", "shards")}
        )


def assign_shards(
    records: DataFrame,
    n_shards: int,
    map_folder: StoragePath,
    *,
    size: ColumnOrName,
    key: Sequence[str] = ("doc_id",),
    n_slots: int = 16_384,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and a contiguous, 0-based ``position`` within the shard.

    The first call saves a slot map in ``map_folder``. Later calls reuse it as long as the largest
    and smallest shards differ by at most ``tolerance`` times the mean size; otherwise they save a
    new version that moves only a few slots. Each slot is sorted by a single task, so choose
    ``n_slots`` for the largest expected corpus.

    Null keys are hashed like any other value, and a null or negative size counts as 0. Rows with
    equal keys share a slot and get consecutive positions. Empty input returns no rows but still
    produces a valid map.
    """
    if not 1 <= n_shards <= n_slots:
        raise PlanError(
            "there must be at least one shard, and no more shards than slots"
        )
    stored_map = SlotMap.load(map_folder)
    if stored_map and (stored_map.key, len(stored_map.shards)) != (tuple(key), n_slots):
        raise PlanError(
            f"the map in {map_folder} is for another key or number of slots"
        )
    key_aliases = {f"key{index}": name for index, name in enumerate(key)}
    aliased = AliasedTable(
        records, virtual_slot=_virtual_slot(key, n_slots), size=size, **key_aliases
    )

    # Safe to collect: at most one row per slot, regardless of corpus size.
    slot_stats = aliased.rows.groupBy("virtual_slot").agg(
        F.sum(F.greatest(F.col("size").cast("long"), F.lit(0))), F.count("*")
    )
    slot_bytes = [0] * n_slots
    slot_rows = [0] * n_slots
    for slot, n_bytes, n_rows in slot_stats.collect():
        slot_bytes[slot], slot_rows[slot] = n_bytes, n_rows

    initial_map = stored_map or SlotMap(
        tuple(key), n_shards, (n_shards,) * n_slots, version=0
    )
    slot_map = rebalance(initial_map, slot_bytes, n_shards, tolerance)
    if slot_map != stored_map:
        slot_map.save(map_folder)

    shard_rows, offsets = [0] * n_shards, []
    for shard, n_rows in zip(slot_map.shards, slot_rows):
        offsets.append(shard_rows[shard])
        shard_rows[shard] += n_rows
    slot = F.col("virtual_slot")
    slot_row_number = F.row_number().over(
        Window.partitionBy(slot).orderBy(*key_aliases, "size")
    )
    return aliased.restore(
        aliased.rows,
        virtual_slot=slot,
        shard=_literal_array(slot_map.shards, "int")[slot],
        position=_literal_array(offsets, "bigint")[slot] + slot_row_number - 1,
    )


def write_shards(assigned_df: DataFrame, output_path: str) -> None:
    """Write the result of :func:`assign_shards` in parallel as Parquet, partitioned by shard."""
    assigned_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(output_path)


def find_moved_records(
    records: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return the records that change shard between two maps, with ``old_shard`` and ``shard``."""
    aliased = AliasedTable(records, old=old_map.shard(), new=new_map.shard())
    return aliased.restore(
        aliased.rows.filter("old != new"), old_shard="old", shard="new"
    )


def rebalance(
    slot_map: SlotMap, slot_bytes: Sequence[int], n_shards: int, tolerance: float = 0.01
) -> SlotMap:
    """Return the next map version for these sizes and shard count, or the same map if unchanged.

    Slots whose shard no longer exists are assigned to the least-loaded shard, largest first. Then
    the most-loaded shard with a suitable slot moves the one that best reduces its gap to the
    least-loaded shard. This repeats until the loads are within ``tolerance`` or no move helps.
    """
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
    unassigned = []
    for entry in sorted(zip(slot_bytes, range(len(slot_bytes)))):
        shard = slot_map.shards[entry[1]]
        (slots_by_shard[shard] if shard < n_shards else unassigned).append(entry)
    loads = [sum(n_bytes for n_bytes, _ in slots) for slots in slots_by_shard]

    load_heap = sorted(zip(loads, range(n_shards)))
    for n_bytes, slot in reversed(unassigned):
        # Assign empty slots round-robin so that future records are distributed evenly.
        shard = load_heap[0][1] if n_bytes else slot % n_shards
        insort(slots_by_shard[shard], (n_bytes, slot))
        loads[shard] += n_bytes
        if n_bytes:
            heapq.heapreplace(load_heap, (loads[shard], shard))

    while move := _find_best_move(
        slots_by_shard, loads, tolerance * sum(loads) / n_shards
    ):
        source, target, index = move
        entry = slots_by_shard[source].pop(index)
        insort(slots_by_shard[target], entry)
        loads[source] -= entry[0]
        loads[target] += entry[0]

    shard_by_slot = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for _, slot in slots
    }
    new_map = replace(
        slot_map,
        n_shards=n_shards,
        shards=tuple(map(shard_by_slot.get, sorted(shard_by_slot))),
    )
    return (
        slot_map
        if new_map == slot_map
        else replace(new_map, version=slot_map.version + 1)
    )


def _find_best_move(
    slots_by_shard: list[list[tuple[int, int]]], loads: list[int], allowed_gap: float
) -> tuple[int, int, int] | None:
    """Return the best move as (source shard, target shard, index in the source), or ``None``.

    Every move reduces the load variance, so rebalancing always terminates.
    """
    target = loads.index(min(loads))
    mean_load = sum(loads) / len(loads)
    for source in sorted(range(len(loads)), key=loads.__getitem__, reverse=True):
        gap = loads[source] - loads[target]
        if gap <= allowed_gap:
            break
        ideal_bytes = max(1, min(gap / 2, max(loads[source] - mean_load, allowed_gap)))
        insertion_point = bisect_left(slots_by_shard[source], (ideal_bytes,))
        candidates = [
            i
            for i in (insertion_point - 1, insertion_point)
            if 0 <= i < len(slots_by_shard[source])
        ]
        if candidates := [
            i for i in candidates if 0 < slots_by_shard[source][i][0] < gap
        ]:
            return (
                source,
                target,
                min(
                    candidates,
                    key=lambda i: abs(slots_by_shard[source][i][0] - ideal_bytes),
                ),
            )
    return None


def _virtual_slot(key: Sequence[str], n_slots: int) -> Column:
    return F.pmod(F.xxhash64(*map(column, key)), F.lit(n_slots)).cast("int")


def _literal_array(values: Sequence[int], element_type: str) -> Column:
    """Build an array that the optimizer constant-folds into one literal, so lookups need no join."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
