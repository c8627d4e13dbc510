"""Jobs that consume the crime change feed.

Jobs that use a stored graph keep it under ``output``. They build it from the reports if it does
not exist yet and otherwise only apply the feed, so reruns are idempotent.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.derived.nodes import get_latest_versions
from tablegraph.exporting.stored import export_stored_graph
from tablegraph.importset import ImportSetWriter
from tablegraph.incremental.delta import ADDED, REMOVED, compute_graph_delta
from tablegraph.incremental.feed import ChangeFeed
from tablegraph.incremental.merge import delete_nodes, extend_id_map, merge_changes
from tablegraph.loading.loader import store_graph
from tablegraph.operators.joins import lookup_join
from tablegraph.plans import Graph, crime, decompose
from tablegraph.scratch import resolve_output_folder
from tablegraph.session import run_steps
from tablegraph.sources import read_table
from tablegraph.store import GraphStore

CASE_FEED = ChangeFeed(crime.CASE.key)

# Case node spec that also stores the ID of the change that produced each row.
TRACKED_CASE = replace(
    crime.CASE, properties=(*crime.CASE.properties, CASE_FEED.sequence)
)

LOCATION_IDS = "location_ids"


def case_node_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed into the stored Case nodes, initialized from each report's latest version."""
    latest_df = get_latest_versions(
        crime.CASE, read_table(spark, data_dir, "crime_reports"), "updated_on"
    )
    initial_df = latest_df.withColumn(CASE_FEED.sequence, F.lit(None).cast("bigint"))
    store = _open_store(spark, output, {TRACKED_CASE: initial_df})
    columns = (
        TRACKED_CASE.key,
        *TRACKED_CASE.properties,
        CASE_FEED.time,
        CASE_FEED.operation,
    )
    changes = read_table(spark, data_dir, "crime_changes").select(*columns)
    return merge_changes(store, CASE_FEED, changes, [TRACKED_CASE]).read(
        TRACKED_CASE.folder
    )


def case_edge_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the AT edges of changed cases, drop those of deleted cases, and add new locations."""
    specs = [crime.LOCATION, crime.AT]
    store = _open_store(
        spark, output, decompose(crime.read_reports(spark, data_dir), specs)
    )
    columns = (
        CASE_FEED.key,
        *CASE_FEED.version,
        CASE_FEED.operation,
        *crime.LOCATION.properties,
    )
    changes = crime.read_changes(spark, data_dir).select(*columns, crime.LOCATION.key)
    return merge_changes(store, CASE_FEED, changes, specs).read(crime.AT.folder)


def merged_graph_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed into the full stored crime graph and export it for a fresh bulk load.

    The graph is stored in the ``graph`` subfolder. Returns the row count of each exported table.
    """
    root = resolve_output_folder(spark, output)
    initial = crime.CRIME_PLAN.apply(read_table(spark, data_dir, "crime_reports"))
    store = _open_store(spark, str(root / "graph"), initial)
    merged = merge_changes(
        store, CASE_FEED, crime.read_changes(spark, data_dir), list(initial)
    )
    writer = ImportSetWriter(spark, root)
    export_stored_graph(merged, writer)
    return writer.import_set.inventory().select("folder", "n_rows")


def deleted_case_cascade(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Remove deleted cases from the stored graph, cascading to their edges and orphaned locations.

    Returns the removed nodes with their edge counts before deletion.
    """
    reports = crime.read_reports(spark, data_dir)
    case_keys = reports.select(crime.CASE.key).distinct()
    involvements = read_table(spark, data_dir, "case_persons")
    graph = {
        **decompose(reports, [crime.CASE, crime.LOCATION, crime.AT]),
        crime.INVOLVED_IN: lookup_join(
            involvements, case_keys, crime.CASE.key, "left_semi"
        ),
    }
    store = _open_store(spark, output, graph)
    columns = (CASE_FEED.key, *CASE_FEED.version, CASE_FEED.operation)
    latest_df = CASE_FEED.last_changes(
        read_table(spark, data_dir, "crime_changes").select(*columns)
    )
    deleted_keys = latest_df.filter(CASE_FEED.is_delete()).select(CASE_FEED.key)
    return delete_nodes(
        store, crime.CASE.folder, deleted_keys, prune=[crime.LOCATION.folder]
    )


def graph_delta_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the feed's changes to the crime graph as ``added`` and ``removed`` import sets.

    Returns one row per added or removed node or edge.
    """
    root = resolve_output_folder(spark, output)
    reports = crime.read_reports(spark, data_dir)
    changes = crime.read_changes(spark, data_dir)
    delta = compute_graph_delta(reports, CASE_FEED, changes, crime.CRIME_PLAN.tables)
    run_steps(
        spark,
        lambda: ImportSetWriter(spark, root, ADDED).write_graph(delta.added()),
        lambda: ImportSetWriter(spark, root, REMOVED).write_graph(delta.removed()),
    )
    return delta.elements


def case_type_edge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build TYPE edges with validity intervals from the feed, for point-in-time queries."""
    return CASE_FEED.history(
        read_table(spark, data_dir, "crime_changes"), crime.CASE_TYPE.key
    )


def stable_node_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign stable surrogate IDs to the reports' locations, then to new locations in the feed."""
    store = GraphStore(spark, resolve_output_folder(spark, output))
    key = crime.LOCATION.key
    extend_id_map(
        store, LOCATION_IDS, crime.read_reports(spark, data_dir).select(key), "reports"
    )
    upserts = crime.read_changes(spark, data_dir).filter(~CASE_FEED.is_delete())
    extend_id_map(store, LOCATION_IDS, upserts.select(key), "changes")
    return store.read(LOCATION_IDS).selectExpr(
        key, "node_id", "origin = 'changes' AS is_new"
    )


def _open_store(spark: SparkSession, output: str | None, initial: Graph) -> GraphStore:
    store = GraphStore(spark, resolve_output_folder(spark, output))
    if not store.current().tables:
        store_graph(initial, store)
    return store
