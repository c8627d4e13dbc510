"""Updates to a stored graph. Each is a single commit, so an interrupted job is safe to rerun."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.errors import PlanError
from tablegraph.functions.columns import column
from tablegraph.incremental.feed import ChangeFeed
from tablegraph.operators.frames import empty_table, union_all
from tablegraph.operators.joins import prefilter_by_keys
from tablegraph.operators.ordering import with_global_row_number
from tablegraph.plans.specs import END, START, RelSpec, TableSpec
from tablegraph.scratch import materialize, save
from tablegraph.session import run_concurrently, run_steps
from tablegraph.store import Transaction, GraphStore, Snapshot

# Table that tracks the version of the last change applied to each key, including deletes.
APPLIED_CHANGES = "applied_changes"


def merge_changes(
    store: GraphStore, feed: ChangeFeed, changes: DataFrame, specs: Sequence[TableSpec]
) -> Snapshot:
    """Merge a change feed into the stored tables of ``specs``; use the same specs for every batch.

    Each key's latest change is applied as an upsert or delete to the node table for the feed's key
    and to its outgoing edges. Newly referenced nodes are inserted into the other node tables to
    avoid dangling edges. Changes no newer than the last applied version are skipped, which makes
    redelivery idempotent and prevents a late update from restoring a deleted node.
    """
    for spec in specs:
        if isinstance(spec, RelSpec) and spec.start_key != feed.key:
            raise PlanError(
                f"{spec.folder} does not start at the feed's key {feed.key!r}"
            )
    txn = store.edit()
    pending = save(_filter_unapplied_changes(txn, feed, feed.last_changes(changes)))
    if not pending.count:
        pending.discard()
        return store.current()
    changed_keys = pending.rows.select(feed.key)
    upserts_df = pending.rows.filter(~feed.is_delete())

    def merge_table(spec: TableSpec) -> None:
        if isinstance(spec, RelSpec):
            txn.rewrite(
                spec.folder,
                changed_keys.toDF(START),
                lambda _: spec.project(upserts_df),
            )
        elif spec.key == feed.key:
            txn.rewrite(spec.folder, changed_keys, lambda _: spec.project(upserts_df))
        else:
            txn.append_new(spec.folder, spec.table(upserts_df), spec.key)

    def record_versions() -> None:
        versions_df = pending.rows.select(feed.key, *feed.version)
        if APPLIED_CHANGES not in txn.tables:
            txn.declare(APPLIED_CHANGES, versions_df.schema)
        txn.rewrite(APPLIED_CHANGES, changed_keys, lambda _: versions_df)

    run_steps(
        store.spark, record_versions, *(partial(merge_table, spec) for spec in specs)
    )
    pending.discard()
    return txn.commit()


def delete_nodes(
    store: GraphStore, folder: str, keys: DataFrame, prune: Sequence[str] = ()
) -> DataFrame:
    """Delete the nodes matching ``keys`` from a node table, along with all their incident edges.

    Nodes in the ``prune`` tables are also deleted if they had edges and lose all of them. Returns
    the ``label``, ``node_id`` (as a string) and previous ``n_edges`` of each deleted node.
    """
    snapshot, txn = store.current(), store.edit()
    key = snapshot.tables[folder].role["key"]
    stored_keys = snapshot.read(folder, near=keys.toDF(key)).select(column(key))
    keys_to_delete = materialize(stored_keys.join(keys.toDF(key), key, "semi"))

    def delete_from(name: str) -> None:
        for id_column in [key] if name == folder else endpoint_cols[name]:
            txn.rewrite(name, keys_to_delete.toDF(id_column))

    endpoint_cols = _find_referencing_tables(snapshot, folder)
    run_concurrently(store.spark, delete_from, [folder, *endpoint_cols])

    degrees = _count_incident_edges(snapshot, folder)
    removed = {
        folder: keys_to_delete.toDF("id")
        .join(degrees, "id", "left")
        .fillna(0, "n_edges")
    }
    for name in prune:
        orphans = _count_incident_edges(snapshot, name).join(
            _count_incident_edges(txn, name), "id", "left_anti"
        )
        removed[name] = materialize(orphans)
        txn.rewrite(
            name, removed[name].select("id").toDF(snapshot.tables[name].role["key"])
        )
    txn.commit()
    return union_all(
        df.select(
            F.lit(snapshot.tables[name].role["label"]).alias("label"),
            F.col("id").cast("string").alias("node_id"),
            "n_edges",
        )
        for name, df in removed.items()
    )


def extend_id_map(store: GraphStore, name: str, keys: DataFrame, origin: str) -> int:
    """Assign the next available ``node_id`` values, in key order, to ``keys`` not yet in an ID map.

    ``keys`` must have a single column. Existing IDs never change, and new rows are tagged with
    ``origin``. Returns the number of keys added.
    """
    key = keys.columns[0]
    txn = store.edit()
    new_keys, n_existing = keys.dropna().distinct(), 0
    if name in txn.tables:
        existing_df = txn.read(name)
        new_keys = new_keys.join(
            prefilter_by_keys(existing_df.select(column(key)), keys, key),
            key,
            "left_anti",
        )
        n_existing = existing_df.count()
    numbered_df = with_global_row_number(
        new_keys, [column(key)], "node_id", start=n_existing
    )
    n_added = txn.append(name, numbered_df.withColumn("origin", F.lit(origin)))
    if n_added or not n_existing:
        txn.commit()
    return n_added


def _filter_unapplied_changes(
    txn: Transaction, feed: ChangeFeed, latest_df: DataFrame
) -> DataFrame:
    if APPLIED_CHANGES not in txn.tables:
        return latest_df
    version = F.struct(*feed.version)
    stored_df = txn.read(APPLIED_CHANGES, near=latest_df.select(feed.key))
    applied_df = stored_df.select(feed.key, version.alias("_applied"))
    return (
        latest_df.join(applied_df, feed.key, "left")
        .filter(F.col("_applied").isNull() | (version > F.col("_applied")))
        .drop("_applied")
    )


def _find_referencing_tables(graph: Snapshot, folder: str) -> dict[str, list[str]]:
    """Map each relationship table that references a node table to its referencing columns."""
    id_space = graph.tables[folder].role["id_space"]
    role_keys = {START: "start_space", END: "end_space"}
    endpoint_cols = {
        name: [
            col
            for col, role_key in role_keys.items()
            if table.role.get(role_key) == id_space
        ]
        for name, table in graph.tables.items()
    }
    return {name: columns for name, columns in endpoint_cols.items() if columns}


def _count_incident_edges(graph: Snapshot, folder: str) -> DataFrame:
    """Return ``id`` and ``n_edges`` for each node in ``folder`` that has at least one edge."""
    ids_df = graph.read(folder).select(
        column(graph.tables[folder].role["key"]).alias("id")
    )
    endpoint_dfs = [
        graph.read(name).select(
            F.explode(F.array_distinct(F.array(*columns))).alias("id")
        )
        for name, columns in _find_referencing_tables(graph, folder).items()
    ]
    all_endpoints_df = union_all(
        [empty_table(graph.path.spark, ids_df.schema), *endpoint_dfs]
    )
    return all_endpoints_df.groupBy("id").agg(F.count("*").alias("n_edges"))
