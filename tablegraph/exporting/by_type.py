"""Split an edge table with mixed relationship types into one table per type."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.columns import any_null, column, require_columns
from tablegraph.importset import ExportedTable, ExportReport, ImportSetWriter, layout
from tablegraph.importset.checksums import checksum, record_digest
from tablegraph.importset.writer import PreparedTable, WriteStats, has_multiline_values
from tablegraph.operators.frames import empty_table
from tablegraph.plans.specs import SAFE_NAME, RelSpec
from tablegraph.scratch import write_table
from tablegraph.session import run_concurrently, run_steps
from tablegraph.storage import StoragePath, TemporaryFolder

_TYPE_COLUMN = "_type"


def export_by_type(
    writer: ImportSetWriter,
    edges: DataFrame,
    template: RelSpec,
    type_column: str,
    quarantine_path: StoragePath,
) -> ExportReport:
    """Export one table per value of ``type_column``, using ``template`` as the spec.

    Rows with a null endpoint, or with a type that is not a valid folder name, are written to
    ``quarantine_path`` with all their columns and a ``reason``. All types are staged in a single
    partitioned write without a shuffle, so a skewed type keeps its read parallelism. The partition
    folders are then moved to their final paths. An existing table of the same name is kept under
    ``_replaced`` in the import set.
    """
    spark = edges.sparkSession
    root = writer.import_set.path
    require_columns(edges, [type_column, *template.source_keys, *template.properties])
    is_valid_type = F.coalesce(
        column(type_column).rlike(rf"\A{SAFE_NAME}\z"), F.lit(False)
    )
    reason = F.when(any_null(template.source_keys), "null_end").when(
        ~is_valid_type, "unusable_type"
    )
    valid_edges = edges.filter(reason.isNull()).withColumn(
        _TYPE_COLUMN, column(type_column)
    )
    base_table = writer.prepare(template, valid_edges)
    typed_records = writer.prepare(
        replace(template, properties=(*template.properties, _TYPE_COLUMN)), valid_edges
    ).records

    staging = TemporaryFolder(root)
    csv_writer = writer.csv_writer(typed_records.write, base_table.source)
    aggregations = (
        F.count("*"),
        has_multiline_values(base_table.records),
        checksum(record_digest(base_table.records)),
    )
    try:
        stats_rows, *_ = run_steps(
            spark,
            typed_records.groupBy(_TYPE_COLUMN).agg(*aggregations).collect,
            lambda: csv_writer.partitionBy(_TYPE_COLUMN).save(str(staging)),
            lambda: write_table(
                edges.withColumn("reason", reason).dropna(subset="reason"),
                quarantine_path,
            ),
        )
        stats_by_type = {name: stats for name, *stats in sorted(stats_rows)}
        tables = [
            replace(base_table, folder=replace(template, type=n).folder, name=n)
            for n in stats_by_type
        ]

        def commit_table(table: PreparedTable, run_id: str) -> ExportedTable:
            staged_path = staging / f"{_TYPE_COLUMN}={table.name}"
            n_rows, multiline, table_checksum = stats_by_type[table.name]
            n_bytes = writer.even_out(staged_path, len(table.header.fields), multiline)
            (staged_path / layout.SUCCESS_FILE).write_text("")
            writer.import_set.put_in_place(staged_path, table.folder, run_id)
            return writer.write_header(
                table,
                WriteStats(n_rows, n_bytes, multiline, int(table_checksum)),
                run_id,
            )

        def commit_tables(
            run_id: str, _: bool
        ) -> tuple[list[ExportedTable], list[str]]:
            return (
                run_concurrently(
                    spark, lambda table: commit_table(table, run_id), tables
                ),
                [],
            )

        return writer.as_one_export(tables, commit_tables)
    finally:
        staging.remove()


def read_by_type(
    writer: ImportSetWriter, report: ExportReport, template_df: DataFrame
) -> DataFrame:
    """Read all exported types in one scan with the schema of ``template_df``, plus ``folder``."""
    spark = writer.spark
    if not report.tables:
        return empty_table(spark, template_df.schema).select(
            F.lit("").alias("folder"), "*"
        )
    options = {**writer.dialect.read_options, "pathGlobFilter": layout.CSV_FILES}
    folders = [StoragePath(spark, table.path).escaped for table in report.tables]
    records = spark.read.schema(template_df.schema).options(**options).csv(folders)
    return records.select(
        F.split("_metadata.file_path", "/").alias("_path"), "*"
    ).select(
        F.element_at("_path", -2).alias("folder"), *map(column, template_df.columns)
    )
