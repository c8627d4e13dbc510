"""Load an import set into a graph store.

Each table folder becomes a stored table of the same name. With quarantine enabled, rejected rows
go to separate tables: ``bad_lines``, and ``dangling_<folder>`` for edges with a missing endpoint.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from contextvars import copy_context
from dataclasses import astuple, dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegraph.errors import DataError
from tablegraph.functions.columns import column
from tablegraph.importset import LOSSLESS, ImportSet, TableFolder, layout
from tablegraph.importset.checksums import DIGEST_COLUMN, checksum
from tablegraph.importset.headers import END_ID, ID, START_ID, Header
from tablegraph.importset.lines import cast_fields
from tablegraph.loading.ledger import draw_up_ledger, require_bytes_reconciled
from tablegraph.operators.dedup import min_row_per_key
from tablegraph.operators.endpoints import (
    count_dangling_edges,
    flag_missing_endpoints,
    has_missing_endpoint,
)
from tablegraph.operators.frames import empty_table, literal_table, union_all
from tablegraph.operators.joins import lookup_join, prefilter_by_keys
from tablegraph.operators.skew import is_small
from tablegraph.plans.specs import END, START, Graph, NodeSpec, TableSpec
from tablegraph.scratch import materialize, save, scratch_scope
from tablegraph.session import run_concurrently, run_steps
from tablegraph.store import (
    Transaction,
    GraphStore,
    Snapshot,
    build_edge_metadata,
    build_node_metadata,
)

log = logging.getLogger(__name__)

BAD_LINES = "bad_lines"

_COUNTS_SCHEMA = "kind string, name string, n_lines bigint, n_bad bigint, n_dropped bigint, n_loaded bigint"


@dataclass(frozen=True)
class TableCounts:
    """Line counts for one table folder. ``n_dropped`` counts duplicate nodes and dangling edges."""

    kind: str
    name: str
    n_lines: int
    n_bad: int
    n_dropped: int
    n_loaded: int


@dataclass(frozen=True)
class LoadReport:
    """Result of a load: the new graph, per-table line counts and a per-file byte ``ledger``."""

    graph: Snapshot
    counts: list[TableCounts]
    ledger: DataFrame

    def as_table(self) -> DataFrame:
        return literal_table(
            self.graph.path.spark, map(astuple, self.counts), _COUNTS_SCHEMA
        )


def load_import_set(
    import_set: ImportSet, store: GraphStore, *, quarantine: bool = False
) -> LoadReport:
    """Replace the stored graph with the contents of ``import_set``.

    The layout is validated before anything is written, and the new graph is committed atomically,
    so a failed load leaves the previous version in place. Nodes are deduplicated by ID. Invalid
    lines and dangling edges fail the load unless ``quarantine`` is set. The load always fails if a
    data file has bytes that belong to neither a record nor an invalid line, or if an exported
    table's records do not match its checksum.
    """
    tables = import_set.tables()
    draft = store.replace_all()
    load_fn = _load_with_quarantine if quarantine else _load_strictly
    caller_context = copy_context()
    with scratch_scope():
        parsed_tables = run_concurrently(store.spark, _parse_table, tables)
        outcomes = [
            table.outcomes for table in parsed_tables if table.outcomes is not None
        ]
        # Build the ledger in the caller's context so that it outlives this scratch scope.
        build_ledger = partial(
            caller_context.run, draw_up_ledger, import_set, tables, outcomes
        )
        counts, ledger = run_steps(
            store.spark, partial(load_fn, draft, parsed_tables), build_ledger
        )
        require_bytes_reconciled(import_set, tables, ledger)
    graph = draft.commit()
    log.info(
        "loaded %s as version %d of %s", import_set.path, graph.version, store.path
    )
    return LoadReport(graph, counts, ledger.rows)


def store_graph(graph: Graph, store: GraphStore) -> Snapshot:
    """Replace the stored graph with ``graph``, skipping the CSV export and endpoint validation."""
    draft = store.replace_all()

    def store_table(spec: TableSpec) -> None:
        if isinstance(spec, NodeSpec):
            metadata = build_node_metadata(spec.label, spec.key, spec.label)
        else:
            metadata = build_edge_metadata(spec.type, spec.start_label, spec.end_label)
        draft.put(spec.folder, spec.table(graph[spec]), **metadata)

    run_concurrently(store.spark, store_table, graph)
    return draft.commit()


def dangling_table_name(folder: str) -> str:
    """Return the name of the quarantine table for a folder's dangling edges."""
    return f"dangling_{folder}"


def table_metadata(folder: str, name: str, header: Header) -> dict[str, str]:
    """Build store metadata: label, key and ID space for nodes, or type and ID spaces for edges."""
    if layout.folder_kind(folder) == layout.NODE:
        id_field = header.field(ID)
        return build_node_metadata(name, id_field.column, id_field.id_space)
    return build_edge_metadata(
        name, header.field(START_ID).id_space, header.field(END_ID).id_space
    )


def resolve_edges(draft: Transaction, folder: str, edges: DataFrame) -> tuple[int, int]:
    """Append the edges whose endpoints both exist, and quarantine the rest as dangling edges.

    Returns the number of resolved edges and the number of dangling edges.
    """
    if dangling_table_name(folder) not in draft.tables:
        draft.declare(dangling_table_name(folder), edges.schema)
    flagged_edges = _flag_dangling_edges(draft, folder, edges)
    return draft.append_either(
        flagged_edges, ~has_missing_endpoint(), folder, dangling_table_name(folder)
    )


def promote_resolved_edges(
    draft: Transaction, folder: str, new_nodes: Mapping[str, DataFrame]
) -> None:
    """Move the dangling edges resolved by ``new_nodes`` (keyed by table) into the edge table."""
    metadata = draft.tables[folder].role
    dangling_table = dangling_table_name(folder)
    new_id_dfs = [
        nodes.select(column(draft.tables[name].role["key"]).alias("_id"))
        for name, nodes in new_nodes.items()
        if draft.tables[name].role["id_space"]
        in (metadata["start_space"], metadata["end_space"])
    ]
    if not new_id_dfs or not draft.tables[dangling_table].writes:
        return
    endpoints = draft.read(dangling_table).withColumn(
        "_id", F.explode(F.array_distinct(F.array(START, END)))
    )
    candidate_pairs = materialize(
        lookup_join(endpoints, union_all(new_id_dfs), "_id", "left_semi")
        .select(START, END)
        .distinct()
    )
    resolved_pairs = save(
        _flag_dangling_edges(draft, folder, candidate_pairs)
        .filter(~has_missing_endpoint())
        .select(START, END)
    )
    if resolved_pairs.count:
        draft.append(
            folder,
            lookup_join(
                draft.read(dangling_table),
                resolved_pairs.rows,
                [START, END],
                "left_semi",
            ),
        )
        draft.rewrite(dangling_table, resolved_pairs.rows)


def stored_row_counts(graph: Snapshot) -> DataFrame:
    """Return ``folder`` and ``n_rows`` for each node and relationship table of a stored graph."""
    return union_all(
        graph.read(name).agg(F.lit(name).alias("folder"), F.count("*").alias("n_rows"))
        for name in graph.tables
        if layout.is_table_folder(name)
    )


@dataclass(frozen=True)
class _ParsedTable:
    """A table's valid ``records``, plus its ``bad`` lines and per-line parse ``outcomes``.

    ``bad`` and ``outcomes`` are only set for tables that can have invalid lines. If the table has a
    checksum, ``records`` includes a digest column.
    """

    table: TableFolder
    records: DataFrame
    bad: DataFrame | None = None
    n_bad: int = 0
    outcomes: DataFrame | None = None


def _parse_table(table: TableFolder) -> _ParsedTable:
    """Parse a table's files into valid records and invalid lines in a single pass."""
    if table.metadata:
        # An unreadable record in an exported table fails the load.
        return _ParsedTable(table, table.read(digests=table.checksum is not None))
    is_valid = F.col("reason").isNull()
    outcomes = save(
        table.checked_records().select(
            F.when(is_valid, F.struct(*cast_fields(table.header))).alias("record"),
            F.when(~is_valid, F.struct("line_no", "line", "folder", "reason")).alias(
                "fault"
            ),
            "path",
            "n_bytes",
            is_valid.alias("is_good"),
        ),
        n_bad=F.count_if(~F.col("is_good")),
    )
    records = outcomes.rows.filter("is_good").select("record.*")
    invalid_lines = outcomes.rows.filter("NOT is_good").select("path", "fault.*")
    return _ParsedTable(
        table, records, invalid_lines, outcomes.figures["n_bad"], outcomes.rows
    )


def _load_strictly(draft: Transaction, tables: list[_ParsedTable]) -> list[TableCounts]:
    """Write all tables concurrently, without shuffling edges, then validate the edge endpoints."""
    spark = draft.path.spark
    if invalid_counts := {
        parsed.table.folder: parsed.n_bad for parsed in tables if parsed.n_bad
    }:
        raise DataError(f"the set has bad lines: {invalid_counts}")
    counts = run_concurrently(spark, partial(_load_table, draft), tables)

    def require_no_dangling_edges(folder: str) -> None:
        edges = draft.read(folder).select(START, END)
        start_ids, end_ids = _get_endpoint_ids(draft, folder, edges)
        if n_dangling := count_dangling_edges(edges, START, start_ids, END, end_ids):
            raise DataError(f"{folder} has {n_dangling} dangling edges")

    rel_folders = (
        parsed.table.folder for parsed in tables if parsed.table.kind == layout.REL
    )
    run_concurrently(spark, require_no_dangling_edges, rel_folders)
    return counts


def _load_with_quarantine(
    draft: Transaction, tables: list[_ParsedTable]
) -> list[TableCounts]:
    """Write the nodes, then split the edges into resolved and dangling."""
    spark = draft.path.spark

    def quarantine_invalid_lines() -> None:
        if invalid_dfs := [parsed.bad for parsed in tables if parsed.bad is not None]:
            draft.put(BAD_LINES, union_all(invalid_dfs))

    def load_edges(parsed: _ParsedTable) -> TableCounts:
        edges = _create_target_table(draft, parsed)
        metrics = {}
        # Edges are read twice, so materialize them to avoid parsing the CSV again.
        if parsed.table.metadata:
            materialized = save(edges, **_write_metrics(edges))
            edges = materialized.rows.drop(DIGEST_COLUMN)
            metrics = materialized.figures
        return _build_verified_counts(
            parsed, *resolve_edges(draft, parsed.table.folder, edges), metrics
        )

    node_steps = (
        partial(_load_table, draft, p) for p in tables if p.table.kind == layout.NODE
    )
    _, *node_counts = run_steps(spark, quarantine_invalid_lines, *node_steps)
    return node_counts + run_concurrently(
        spark, load_edges, (p for p in tables if p.table.kind == layout.REL)
    )


def _create_target_table(draft: Transaction, parsed: _ParsedTable) -> DataFrame:
    """Create the empty target table in the store and return the records to load into it."""
    table = parsed.table
    metadata = table_metadata(table.folder, table.name, table.header)
    draft.declare(table.folder, parsed.records.drop(DIGEST_COLUMN).schema, **metadata)
    return parsed.records


def _load_table(draft: Transaction, parsed: _ParsedTable) -> TableCounts:
    """Write a table's records to the store, deduplicating nodes by ID."""
    table = parsed.table
    records = _create_target_table(draft, parsed)
    # A lossless export already has unique IDs, and its row count confirms that no file was added.
    is_lossless_export = table.metadata and table.metadata["dialect"] == LOSSLESS.name
    if is_lossless_export or table.kind == layout.REL:
        metrics = draft.append_measured(
            table.folder, records, **_write_metrics(records)
        )
        return _build_verified_counts(parsed, metrics["rows"], 0, metrics)
    deduplicated_nodes = min_row_per_key(
        records, table.header.field(ID).column, _copies=F.count("*")
    )
    metrics = draft.append_measured(
        table.folder, deduplicated_nodes, lines=F.sum("_copies")
    )
    return _build_verified_counts(
        parsed, metrics["rows"], (metrics["lines"] or 0) - metrics["rows"], metrics
    )


def _write_metrics(records: DataFrame) -> dict[str, Column]:
    """Return metrics to observe at write time; before a shuffle, task retries would double-count."""
    return (
        {"checksum": checksum(F.col(DIGEST_COLUMN))}
        if DIGEST_COLUMN in records.columns
        else {}
    )


def _flag_dangling_edges(graph: Snapshot, folder: str, edges: DataFrame) -> DataFrame:
    start_ids, end_ids = _get_endpoint_ids(graph, folder, edges)
    return flag_missing_endpoints(edges, START, start_ids, END, end_ids)


def _build_verified_counts(
    parsed: _ParsedTable, n_loaded: int, n_dropped: int, metrics: dict[str, Any]
) -> TableCounts:
    """Build a table's counts, verifying them and any checksum in ``metrics`` against the export."""
    table, n_bad = parsed.table, parsed.n_bad
    n_lines = n_bad + n_loaded + n_dropped
    n_exported = (table.metadata or {}).get("rows")
    if n_exported not in (None, n_lines):
        raise DataError(
            f"{table.folder} has {n_lines} records, but {n_exported} were exported"
        )
    if "checksum" in metrics and (
        change := table.content_change(int(metrics["checksum"]))
    ):
        raise DataError(change.description)
    name = layout.strip_folder_prefix(table.folder)
    return TableCounts(table.kind, name, n_lines, n_bad, n_dropped, n_loaded)


def _get_endpoint_ids(
    graph: Snapshot, folder: str, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored node IDs that the start and end columns of ``edges`` may reference."""
    metadata = graph.tables[folder].role

    def read_node_ids(table_name: str, key: str, endpoint_col: str) -> DataFrame:
        should_prune_buckets = graph.tables[table_name].n_buckets > 1 and is_small(
            edges
        )
        nodes = graph.read(
            table_name,
            near=(
                edges.select(column(endpoint_col).alias(key))
                if should_prune_buckets
                else None
            ),
        )
        return nodes.select(column(key).alias(endpoint_col))

    def get_ids_in_space(id_space: str, endpoint_col: str) -> DataFrame:
        # Multiple labels may share an ID space.
        id_dfs = [
            read_node_ids(name, table.role["key"], endpoint_col)
            for name, table in list(graph.tables.items())
            if table.role.get("id_space") == id_space
        ]
        if not id_dfs:
            return empty_table(
                edges.sparkSession, StructType([edges.schema[endpoint_col]])
            )
        if len({df.dtypes[0] for df in id_dfs}) > 1:
            id_dfs = [df.select(F.col(endpoint_col).cast("string")) for df in id_dfs]
        node_ids = union_all(id_dfs)
        types_match = (
            node_ids.schema[endpoint_col].dataType
            == edges.schema[endpoint_col].dataType
        )
        return (
            prefilter_by_keys(node_ids, edges, endpoint_col)
            if types_match
            else node_ids
        )

    return get_ids_in_space(metadata["start_space"], START), get_ids_in_space(
        metadata["end_space"], END
    )
