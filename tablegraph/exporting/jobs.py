"""Export jobs. Each writes an import set under ``output`` and returns the data read back."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.exporting.by_type import export_by_type, read_by_type
from tablegraph.exporting.reconcile import reconcile
from tablegraph.exporting.sharded import export_sharded, summarize_shards
from tablegraph.functions.columns import column
from tablegraph.importset import ImportSet, ImportSetWriter
from tablegraph.importset.headers import FALLBACK_TOKEN
from tablegraph.importset.layout import DEFAULT_DATASET
from tablegraph.importset.writer import export_graph, export_table, create_job_writer
from tablegraph.operators.dedup import min_row_per_key
from tablegraph.operators.frames import union_all
from tablegraph.plans import (
    commerce,
    crime,
    decompose,
    events,
    people,
    relational_graph,
)
from tablegraph.plans.specs import END, START, NodeSpec, RelSpec, TableSpec
from tablegraph.scratch import (
    SCRATCH_PREFIX,
    materialize,
    resolve_output_folder,
    require_output_folder,
)
from tablegraph.session import run_concurrently
from tablegraph.sources import Database, extract_sql, read_table

EXHIBIT_SCALAR_COLUMNS = (
    "note",
    "quantity",
    "weight_kg",
    "scan_bytes",
    "est_value",
    "sealed",
    "shelf",
    "room",
    "fee",
    "seized_on",
    "logged_at",
)
EXHIBIT_NESTED_COLUMNS = ("tags", "packaging", "seal_code")


def crime_graph_export(
    spark: SparkSession,
    data_dir: str,
    output: str = SCRATCH_PREFIX,
    dataset: str = DEFAULT_DATASET,
) -> DataFrame:
    """Export the crime reports as Case, Location and CaseType nodes and AT and TYPE edges.

    Returns each table's folder, header line and record count.
    """
    graph = crime.CRIME_PLAN.apply(read_table(spark, data_dir, "crime_reports"))
    writer = ImportSetWriter(spark, require_output_folder(spark, output), dataset)
    writer.write_graph(graph)
    return writer.import_set.inventory().select("folder", "header", "n_rows")


def export_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the crime graph and reconcile the exported records against the source reports."""
    graph = crime.CRIME_PLAN.apply(read_table(spark, data_dir, "crime_reports"))
    writer = create_job_writer(spark, output)
    writer.write_graph(graph)
    return reconcile(graph, writer)


def case_node_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export one Case node per report key, taking all its properties from a single report."""
    return export_table(
        crime.CASE, read_table(spark, data_dir, "crime_reports"), output
    )


def location_node_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export Location nodes, keyed by a hash of the location since they have no natural key."""
    return export_table(crime.LOCATION, crime.read_reports(spark, data_dir), output)


def case_type_node_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each distinct ``primary_type`` as a CaseType node."""
    return export_table(
        crime.CASE_TYPE, read_table(spark, data_dir, "crime_reports"), output
    )


def case_location_rel_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export one Case AT Location edge per report that has a key, including parallel edges."""
    return export_table(crime.AT, crime.read_reports(spark, data_dir), output)


def person_job_graph_export(
    spark: SparkSession, data_dir: str, output: str = SCRATCH_PREFIX
) -> DataFrame:
    """Export the staff table as Person and Job nodes and HAS edges, and return all records."""
    graph = people.STAFF_PLAN.apply(people.read_staff(spark, data_dir))
    import_set = export_graph(graph, str(require_output_folder(spark, output)))
    return list_records(import_set, people.STAFF_PLAN.tables, "name")


def sql_extract_graph_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    extractions: Mapping[TableSpec, str] = commerce.PURCHASE_GRAPH,
) -> DataFrame:
    """Export a graph whose tables are each defined by a SQL query over the order tables.

    Defaults to customers, parts and BOUGHT edges. Returns the last table's records.
    """
    sources = {
        name: read_table(spark, data_dir, name) for name in commerce.PURCHASE_SOURCES
    }
    graph = {
        spec: extract_sql(spark, query, sources) for spec, query in extractions.items()
    }
    return export_graph(graph, output).read(list(graph)[-1].folder)


def warehouse_graph_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all seven order tables as one graph, with an edge for every foreign key.

    Returns each table's folder and record count.
    """
    schema = commerce.WAREHOUSE_SCHEMA
    sources = {table.name: read_table(spark, data_dir, table.name) for table in schema}
    import_set = export_graph(relational_graph(schema, sources), output)
    return import_set.inventory().select("folder", "n_rows")


def export_orders_from_database(
    spark: SparkSession,
    database: Database,
    customer_table: str,
    order_table: str,
    output: str | None = None,
) -> DataFrame:
    """Export Customer and Order nodes and ORDERED edges from a database, and return all records.

    Each table is materialized once, which avoids a second database scan and ensures that its
    nodes and edges come from the same snapshot.
    """
    table_keys = [
        (customer_table, commerce.CUSTOMER.key),
        (order_table, commerce.ORDER.key),
    ]
    customers, orders = run_concurrently(
        spark,
        lambda table_key: materialize(database.read(spark, *table_key)),
        table_keys,
    )
    graph = {
        **decompose(customers, [commerce.CUSTOMER]),
        **decompose(orders, [commerce.ORDER, commerce.ORDERED]),
    }
    return list_records(export_graph(graph, output), tuple(graph), "property")


def event_graph_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the event log as a graph and return each Visit with its count of AT edges."""
    import_set = export_graph(
        events.EVENT_PLAN.apply(read_table(spark, data_dir, "events")), output
    )
    edges_by_visit = import_set.read(events.EVENT_AT.folder).groupBy(
        F.col(END).alias(events.VISIT.key)
    )
    return (
        import_set.read(events.VISIT.folder)
        .join(
            edges_by_visit.agg(F.count("*").alias("n_edges")), events.VISIT.key, "left"
        )
        .fillna(0, "n_edges")
    )


def refresh_staff_export(staff: DataFrame, writer: ImportSetWriter) -> DataFrame:
    """Overwrite Person and HAS in an existing import set, leaving its other tables unchanged.

    Returns each table's record count and whether it is a ``leftover`` from an earlier export.
    """
    report = writer.write_graph(decompose(staff, [people.PERSON, people.HAS]))
    is_leftover = F.col("folder").isin(*report.leftovers).alias("leftover")
    return writer.import_set.inventory().select("folder", "n_rows", is_leftover)


def typed_header_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all exhibit columns and return each header field with its non-null count."""
    writer = create_job_writer(spark, output)
    exhibits = read_table(spark, data_dir, "exhibits")
    table = writer.import_set.table(
        writer.write_nodes(exhibits, "Exhibit", "exhibit_id").folder
    )
    field_stats = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(field.column).alias("column_name"),
            F.lit(field.text).alias("header_field"),
            F.lit(field.token == FALLBACK_TOKEN).alias("fallback"),
            F.count(column(field.column)).alias("n_values"),
        )
        for position, field in enumerate(table.header.fields, start=1)
    ]
    stats_df = table.read(decoded=False).agg(F.array(*field_stats).alias("fields"))
    return stats_df.select(F.inline("fields"))


def property_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip the exhibits' free-text and scalar columns through CSV losslessly."""
    spec = NodeSpec("Exhibit", "exhibit_id", EXHIBIT_SCALAR_COLUMNS)
    return export_table(spec, read_table(spark, data_dir, "exhibits"), output)


def nested_property_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export array, struct and binary properties, and return their JSON and Base64 encodings."""
    spec = NodeSpec("Exhibit", "exhibit_id", EXHIBIT_NESTED_COLUMNS)
    writer = create_job_writer(spark, output)
    writer.write_table(spec, read_table(spark, data_dir, "exhibits"))
    return writer.import_set.table(spec.folder).read(decoded=False)


def link_rel_export_by_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export one Person-to-Person table per link type; invalid rows go to ``rejected_links``."""
    root = resolve_output_folder(spark, output)
    writer = ImportSetWriter(spark, root)
    links = people.read_links(spark, data_dir)
    template = replace(people.LINKED, properties=("weight", "linked_at"))
    report = export_by_type(
        writer, links, template, "link_type", root / "rejected_links"
    )
    return read_by_type(writer, report, template.project(links))


def sharded_graph_export(
    spark: SparkSession, data_dir: str, output: str | None = None, n_shards: int = 8
) -> DataFrame:
    """Partition the link graph into balanced, self-contained import sets with few cut edges.

    Returns each person's home shard and counts of outgoing edges, cut edges and stub nodes.
    """
    links = people.read_links(spark, data_dir).dropna(
        subset=list(people.LINKED.source_keys)
    )
    deduplicated_links = min_row_per_key(
        links.select(*people.LINKED.source_keys, *people.LINKED.properties), "link_id"
    )
    import_sets = export_sharded(
        deduplicated_links,
        people.PERSON,
        people.LINKED,
        resolve_output_folder(spark, output),
        n_shards,
    )
    return summarize_shards(import_sets, people.PERSON, people.LINKED)


def list_records(
    import_set: ImportSet, specs: tuple[TableSpec, ...], value: str
) -> DataFrame:
    """Union the tables' records as ``folder``, ``id``, ``end_id`` and the first node property."""

    def read_records(spec: TableSpec) -> DataFrame:
        if isinstance(spec, RelSpec):
            fields = (F.col(START), F.col(END), F.lit(None))
        else:
            fields = (column(spec.key), F.lit(None), column(spec.properties[0]))
        records_df = import_set.read(spec.folder).select(F.lit(spec.folder), *fields)
        return records_df.toDF("folder", "id", "end_id", value)

    return union_all(map(read_records, specs))
