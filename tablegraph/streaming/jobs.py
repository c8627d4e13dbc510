"""Streaming jobs for the crime and people graphs, and for loading import sets incrementally."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablegraph.importset import ImportSetWriter, layout
from tablegraph.importset.lines import (
    Headers,
    bad_lines,
    validate_lines,
    filter_table_lines,
    parse_table_rows,
)
from tablegraph.incremental.jobs import CASE_FEED
from tablegraph.loading.loader import (
    BAD_LINES,
    dangling_table_name,
    promote_resolved_edges,
    resolve_edges,
    table_metadata,
)
from tablegraph.operators.dedup import min_row_per_key
from tablegraph.operators.endpoints import flag_missing_endpoints, has_missing_endpoint
from tablegraph.operators.frames import union_all
from tablegraph.operators.joins import prefilter_by_keys
from tablegraph.plans import crime, people
from tablegraph.scratch import MaterializedTable, save
from tablegraph.session import run_concurrently, run_steps, split_broadcast_threshold
from tablegraph.store import Transaction, GraphStore, Snapshot
from tablegraph.streaming.sinks import append_to_import_set, write_to_store
from tablegraph.streaming.sources import deduplicate_stream

DEGREES_TABLE = "person_degrees"
DAILY_LINKS_TABLE = "daily_link_counts"

_ENDPOINT_COLUMNS = list(people.LINKED.source_keys)

# Maximum joins per node table and per edge table in one micro-batch of an import set.
_NODE_JOINS, _REL_JOINS = 2, 12


def export_links(
    links: DataFrame, writer: ImportSetWriter, interval: str | None = None
) -> StreamingQuery:
    """Append links with non-null endpoints to the LINKED table, dropping even late duplicates."""
    valid_df = links.select(*_ENDPOINT_COLUMNS, *people.LINKED.properties).dropna(
        subset=_ENDPOINT_COLUMNS
    )
    deduplicated_df = deduplicate_stream(valid_df, "link_id")
    return append_to_import_set(deduplicated_df, writer, people.LINKED, interval)


def upsert_cases(
    changes_df: DataFrame, store: GraphStore, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest change per key into the Case table, regardless of arrival order.

    Cases are soft-deleted with a ``deleted`` flag so that a late update cannot restore them.
    """
    is_deleted = CASE_FEED.is_delete()
    versions_df = changes_df.select(
        CASE_FEED.key,
        *CASE_FEED.version,
        is_deleted.alias("deleted"),
        *(
            F.when(~is_deleted, F.col(name)).alias(name)
            for name in crime.CASE.properties
        ),
    )

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.merge(crime.CASE.folder, batch_df, [CASE_FEED.key], CASE_FEED.last_changes)

    return write_to_store(versions_df, store, "cases", merge_batch, interval)


def add_new_locations(
    reports_df: DataFrame,
    store: GraphStore,
    interval: str | None = None,
    lanes: int = 32,
) -> StreamingQuery:
    """Append each Location to the store in the micro-batch where it first appears.

    One location can dominate a batch, so its reports are spread over ``lanes`` tasks to limit skew.
    """
    locations_df = crime.with_location_id(reports_df).select(
        crime.LOCATION.key, *crime.LOCATION_KEY_COLUMNS
    )

    def append_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(crime.LOCATION.folder, batch_df)

    deduplicated_df = deduplicate_stream(locations_df, crime.LOCATION.key, lanes)
    return write_to_store(deduplicated_df, store, "locations", append_batch, interval)


def count_degrees(
    links: DataFrame, store: GraphStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain each person's in-degree, out-degree and latest link time to detect growing hubs."""

    def aggregate_degrees(df: DataFrame) -> DataFrame:
        return df.groupBy("person_id").agg(
            F.sum("out_degree").alias("out_degree"),
            F.sum("in_degree").alias("in_degree"),
            F.max("last_linked_at").alias("last_linked_at"),
        )

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        endpoints_df = batch_df.selectExpr(
            "stack(2, source_id, 1L, 0L, target_id, 0L, 1L) AS (person_id, out_degree, in_degree)",
            "linked_at AS last_linked_at",
        )
        txn.merge(DEGREES_TABLE, endpoints_df, ["person_id"], aggregate_degrees)

    valid_df = links.select("link_id", *_ENDPOINT_COLUMNS, "linked_at").dropna(
        subset=_ENDPOINT_COLUMNS
    )
    return write_to_store(
        deduplicate_stream(valid_df, "link_id"),
        store,
        DEGREES_TABLE,
        merge_batch,
        interval,
    )


def count_daily_links(
    links: DataFrame,
    person_ids_df: DataFrame,
    store: GraphStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Count resolved, dangling and null-endpoint links by event date and link type.

    ``person_ids_df`` is a static single-column DataFrame. Late links count towards their event date.
    """
    group_keys = ["link_day", "link_type"]
    has_null_endpoint = F.col("source_id").isNull() | F.col("target_id").isNull()
    count_conditions = {
        "n_resolved": ~has_missing_endpoint(),
        "n_dangling": has_missing_endpoint() & ~has_null_endpoint,
        "n_null_end": has_null_endpoint,
    }

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            *(F.sum(name).alias(name) for name in count_conditions)
        )

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        source_ids_df, target_ids_df = (
            prefilter_by_keys(person_ids_df.toDF(key), batch_df, key)
            for key in _ENDPOINT_COLUMNS
        )
        flagged_df = flag_missing_endpoints(
            batch_df, "source_id", source_ids_df, "target_id", target_ids_df
        )
        indicators = [
            condition.cast("bigint").alias(name)
            for name, condition in count_conditions.items()
        ]
        txn.merge(
            DAILY_LINKS_TABLE,
            flagged_df.select(*group_keys, *indicators),
            group_keys,
            sum_counts,
        )

    dated_df = links.dropna(subset="linked_at").select(
        "link_id",
        *_ENDPOINT_COLUMNS,
        "link_type",
        F.col("linked_at").cast("date").alias("link_day"),
    )
    return write_to_store(
        deduplicate_stream(dated_df, "link_id"),
        store,
        DAILY_LINKS_TABLE,
        merge_batch,
        interval,
    )


def load_streaming_import_set(
    lines: DataFrame, headers: Headers, store: GraphStore, interval: str | None = None
) -> StreamingQuery:
    """Load an import set from a stream of lines, deferring each edge until both endpoints exist.

    Pending edges are stored in a table committed together with the nodes, so they survive restarts
    and readers never see an edge without its nodes. A batch checks pending edges only if it adds
    new nodes, and promotes only those it resolves. For duplicate node IDs, the first line is kept.

    The joins in a batch share the session's broadcast threshold, so the data passing through the
    driver does not grow with the batch or the store. IDs from a small batch are still broadcast.
    """
    node_folders = [
        folder for folder in headers if layout.folder_kind(folder) == layout.NODE
    ]
    rel_folders = [
        folder for folder in headers if layout.folder_kind(folder) == layout.REL
    ]
    n_joins = max(1, _NODE_JOINS * len(node_folders) + _REL_JOINS * len(rel_folders))
    store = GraphStore(split_broadcast_threshold(store.spark, n_joins), str(store.path))

    def load_batch(txn: Transaction, batch_df: DataFrame) -> None:
        parsed_dfs = {
            folder: parse_table_rows(
                filter_table_lines(batch_df, folder), folder, header
            )
            for folder, header in headers.items()
        }
        for folder, df in parsed_dfs.items():
            if folder not in txn.tables:
                metadata = table_metadata(
                    folder, layout.strip_folder_prefix(folder), headers[folder]
                )
                txn.declare(folder, df.schema, **metadata)
                if folder in rel_folders:
                    txn.declare(dangling_table_name(folder), df.schema)

        def add_nodes(folder: str) -> MaterializedTable:
            key = txn.tables[folder].role["key"]
            new_nodes = save(
                txn.lacking(folder, min_row_per_key(parsed_dfs[folder], key), key)
            )
            if new_nodes.count:
                txn.append(folder, new_nodes.rows)
            return new_nodes

        def add_edges(folder: str) -> None:
            promote_resolved_edges(
                txn,
                folder,
                {
                    name: nodes.rows
                    for name, nodes in zip(node_folders, added_nodes)
                    if nodes.count
                },
            )
            resolve_edges(txn, folder, parsed_dfs[folder])

        quarantine_bad_lines = partial(
            txn.append, BAD_LINES, bad_lines(validate_lines(batch_df, headers))
        )
        _, *added_nodes = run_steps(
            store.spark,
            quarantine_bad_lines,
            *(partial(add_nodes, name) for name in node_folders),
        )
        run_concurrently(store.spark, add_edges, rel_folders)

    return write_to_store(lines, store, "import_set", load_batch, interval)


def get_edge_load_progress(snapshot: Snapshot) -> DataFrame:
    """Return the ``n_loaded`` and ``n_waiting`` edge counts for each relationship ``folder``."""
    return union_all(
        snapshot.read(folder)
        .select(F.lit(True).alias("loaded"))
        .union(snapshot.read(dangling_table_name(folder)).select(F.lit(False)))
        .agg(
            F.lit(folder).alias("folder"),
            F.count_if("loaded").alias("n_loaded"),
            F.count_if(~F.col("loaded")).alias("n_waiting"),
        )
        for folder in snapshot.tables
        if dangling_table_name(folder) in snapshot.tables
    )
