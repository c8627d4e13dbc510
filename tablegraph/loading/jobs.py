"""Jobs that inspect and load import sets.

Some jobs read a bucket listing (``bucket_objects``), and some read an import set whose files were
delivered as tables (``import_headers`` and ``import_lines``). The rest take an :class:`ImportSet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.errors import LayoutError
from tablegraph.exporting.stored import export_stored_graph
from tablegraph.importset import ImportSet, ImportSetWriter, layout
from tablegraph.importset.lines import (
    Headers,
    bad_lines,
    validate_lines,
    get_valid_lines,
    parse_headers,
)
from tablegraph.importset.writer import has_multiline_values
from tablegraph.loading import catalog, checks
from tablegraph.loading.handover import table_option, write_arguments
from tablegraph.loading.loader import LoadReport, load_import_set
from tablegraph.operators.frames import union_all
from tablegraph.operators.reach import count_reachable
from tablegraph.plans import Graph, GraphPlan, crime
from tablegraph.plans.specs import END, NODE_PREFIX, START
from tablegraph.scratch import (
    SCRATCH_PREFIX,
    materialize,
    resolve_output_folder,
    require_output_folder,
    scratch_scope,
    write_table,
)
from tablegraph.sources import read_table
from tablegraph.store import GraphStore, Snapshot


def import_table_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the node and relationship tables of every import set in the bucket."""
    return catalog.discover_tables(read_table(spark, data_dir, "bucket_objects"))


def import_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every layout error that would prevent an import set in the bucket from loading."""
    return catalog.find_layout_errors(read_table(spark, data_dir, "bucket_objects"))


def import_load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bulk loader arguments for each valid import set in the bucket."""
    return catalog.build_load_manifest(read_table(spark, data_dir, "bucket_objects"))


def import_suspect_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables in the bucket that are partially written or left over from an earlier export."""
    return catalog.find_suspect_tables(read_table(spark, data_dir, "bucket_objects"))


def import_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write invalid lines and their rejection reasons to the ``bad_lines`` table."""
    checked_lines, _ = _read_checked_lines(spark, data_dir)
    invalid_lines = bad_lines(checked_lines).select("path", "line_no", "reason", "line")
    return write_table(
        invalid_lines, resolve_output_folder(spark, output) / "bad_lines"
    )


def import_property_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per header field, the values that are empty or do not match the declared type."""
    return checks.count_property_errors(*_read_valid_records(spark, data_dir))


def import_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate node IDs within an ID space, which a bulk loader would reject."""
    return checks.duplicate_ids(*_read_valid_records(spark, data_dir))


def import_dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the edges whose start or end matches no node, with the file and line to fix."""
    return checks.find_dangling_lines(*_read_valid_records(spark, data_dir))


def read_nodes(import_set: ImportSet, label: str) -> DataFrame:
    """Read a node table using the types in its header, and prepend a ``label`` column."""
    return import_set.read(NODE_PREFIX + label).select(F.lit(label).alias("label"), "*")


def read_edge_list(import_set: ImportSet) -> DataFrame:
    """Read all relationship tables of an import set as a single edge list."""
    folders = [
        name for name in import_set.folders() if layout.folder_kind(name) == layout.REL
    ]
    if not folders:
        raise LayoutError(f"{import_set.path} has no relationship table")
    tables = [import_set.table(folder) for folder in folders]
    records = get_valid_lines(union_all(table.checked_records() for table in tables))
    return checks.build_edge_list(
        records, {table.folder: table.header for table in tables}
    )


def repair_import_set(
    import_set: ImportSet, writer: ImportSetWriter, store: GraphStore
) -> DataFrame:
    """Write a cleaned copy of an import set that a strict loader accepts; return table row counts.

    Nodes are deduplicated by ID and unparsable numbers are written as null. Invalid lines and
    dangling edges remain in the quarantine tables of ``store``.
    """
    export_stored_graph(
        load_import_set(import_set, store, quarantine=True).graph, writer
    )
    return writer.import_set.inventory().select("folder", "n_rows")


def list_all_records(import_set: ImportSet) -> DataFrame:
    """Return every valid record as ``folder``, ``id``, ``end_id`` and a ``properties`` array."""
    tables = import_set.tables()
    records = get_valid_lines(union_all(table.checked_records() for table in tables))
    return checks.build_record_list(
        records, {table.folder: table.header for table in tables}
    )


def export_with_loader_arguments(
    source: DataFrame, plan: GraphPlan, writer: ImportSetWriter, read_once: bool = True
) -> DataFrame:
    """Export ``source`` and write the bulk loader arguments to the import set, one per line.

    ``read_once`` materializes the source so that all tables come from the same snapshot, which
    helps when the source is slow or may change. Returns each table's ``position``, ``folder`` and
    ``option``, along with its row count and whether it contains multiline values.
    """
    with scratch_scope():
        report = writer.write_graph(
            plan.apply(materialize(source) if read_once else source)
        )
    folders = [table.folder for table in report.tables]
    write_arguments(writer.import_set, folders)

    def summarize_table(position: int, folder: str) -> DataFrame:
        table = writer.import_set.table(folder)
        records = table.read(decoded=False)
        return records.agg(
            F.lit(position).alias("position"),
            F.lit(folder).alias("folder"),
            F.lit(table_option(table)).alias("option"),
            F.count("*").alias("n_rows"),
            has_multiline_values(records).alias("multiline"),
        )

    return union_all(
        summarize_table(*indexed_folder)
        for indexed_folder in enumerate(folders, start=1)
    )


def bulk_load_handover(
    spark: SparkSession,
    data_dir: str,
    output: str = SCRATCH_PREFIX,
    dataset: str = layout.DEFAULT_DATASET,
) -> DataFrame:
    """Export the crime reports from a single read and write ready-to-use bulk loader arguments."""
    writer = ImportSetWriter(spark, require_output_folder(spark, output), dataset)
    columns = [
        name
        for spec in (crime.CASE, crime.CASE_TYPE)
        for name in (spec.key, *spec.properties)
    ]
    reports = read_table(spark, data_dir, "crime_reports")
    return export_with_loader_arguments(
        reports.select(*columns, *crime.LOCATION.properties), crime.CRIME_PLAN, writer
    )


def export_and_load(
    graph: Graph, writer: ImportSetWriter, store: GraphStore
) -> LoadReport:
    """Export a graph, then load it using only the exported files. Dangling edges fail the load."""
    writer.write_graph(graph)
    return load_import_set(ImportSet(store.spark, writer.import_set.path), store)


def crime_graph_export_and_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the crime reports as an import set, load it into the ``graph`` store and query it.

    Returns the edge, case and location counts for each case type.
    """
    root = resolve_output_folder(spark, output)
    graph = crime.CRIME_PLAN.apply(read_table(spark, data_dir, "crime_reports"))
    report = export_and_load(
        graph, ImportSetWriter(spark, root), GraphStore(spark, root / "graph")
    )
    return case_type_reach(report.graph)


def case_type_reach(graph: Snapshot) -> DataFrame:
    """Count each case type's TYPE edges, its cases, and the locations they reach via AT edges."""
    case_types = graph.read(crime.CASE_TYPE.folder).toDF("category")
    type_edges = graph.read(crime.TYPE.folder).selectExpr(
        f"{END} AS category", f"{START} AS member"
    )
    location_edges = graph.read(crime.AT.folder).selectExpr(
        f"{START} AS member", f"{END} AS target"
    )
    return (
        count_reachable(case_types, type_edges, location_edges)
        .join(type_edges.groupBy("category").count(), "category", "left")
        .selectExpr(
            "category AS primary_type",
            "coalesce(count, 0) AS n_edges",
            "n_members AS n_cases",
            "n_targets AS n_locations",
        )
    )


def _read_checked_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Headers]:
    """Return the import set's lines with their validation results, and its headers."""
    headers = parse_headers(read_table(spark, data_dir, "import_headers"))
    return validate_lines(read_table(spark, data_dir, "import_lines"), headers), headers


def _read_valid_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Headers]:
    checked_lines, headers = _read_checked_lines(spark, data_dir)
    return get_valid_lines(checked_lines), headers
