"""Merge import sets, since a bulk load accepts a single set and replaces the whole graph."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablegraph.errors import LayoutError
from tablegraph.functions.columns import column
from tablegraph.importset import (
    ExportReport,
    ImportSet,
    ImportSetWriter,
    TableFolder,
    layout,
)
from tablegraph.importset.headers import END_ID, ID, START_ID, Header, HeaderField
from tablegraph.importset.lines import bad_lines, field_at, get_valid_lines
from tablegraph.importset.writer import PreparedTable
from tablegraph.operators.endpoints import flag_missing_endpoints, has_missing_endpoint
from tablegraph.operators.frames import empty_table, union_all
from tablegraph.plans.specs import END, START
from tablegraph.scratch import materialize, scratch_scope, write_table
from tablegraph.session import run_concurrently, run_steps
from tablegraph.storage import StoragePath


def merge_import_sets(
    import_sets: Sequence[ImportSet], writer: ImportSetWriter, report_path: StoragePath
) -> ExportReport:
    """Merge all folders of ``import_sets`` into one import set, matching properties by name.

    IDs are compared as exact strings. Each node property takes the first non-null value in set,
    file and line order, and values are copied as strings. All edges whose endpoints exist are kept.
    Rejected rows go to the ``dropped_lines`` and ``dangling_edges`` tables under ``report_path``.
    """
    spark = writer.spark
    target_path = str(writer.import_set.path.absolute)
    if any(str(source.path.absolute) == target_path for source in import_sets):
        raise LayoutError("the merged set must not replace one of its sources")
    ranked_tables = [
        (rank, table)
        for rank, source in enumerate(import_sets)
        for table in source.tables()
    ]
    tables_by_folder: dict[str, list[TableFolder]] = defaultdict(list)
    for _, table in ranked_tables:
        tables_by_folder[table.folder].append(table)
    headers = {
        folder: _merge_headers(tables)
        for folder, tables in sorted(tables_by_folder.items())
    }

    def parse_table(ranked_table: tuple[int, TableFolder]) -> DataFrame:
        rank, table = ranked_table
        checked_df = table.checked_records(numbered=table.kind == layout.NODE)
        invalid_line = F.when(F.col("reason").isNotNull(), F.col("line"))
        return materialize(
            checked_df.withColumns({"line": invalid_line, "set": F.lit(rank)})
        )

    def union_valid_records(folder: str) -> DataFrame:
        """Union the folder's valid records in the merged schema, with precedence in ``_order``."""
        return union_all(
            get_valid_lines(df).select(
                F.struct("set", "path", "line_no").alias("_order"),
                *(
                    _field_value(table.header, field).alias(field.column)
                    for field in headers[folder].fields
                ),
            )
            for (_, table), df in zip(ranked_tables, parsed_dfs)
            if table.folder == folder
        )

    def merge_nodes(folder: str) -> DataFrame:
        id_col = headers[folder].field(ID).column
        first_values = [
            F.min(
                F.when(
                    column(name).isNotNull(),
                    F.struct("_order", column(name).alias("value")),
                )
            )
            .getField("value")
            .alias(name)
            for name in headers[folder].columns
            if name != id_col
        ]
        merged_df = (
            union_valid_records(folder)
            .groupBy(column(id_col))
            .agg(F.count("*").alias("_order"), *first_values)
        )
        return materialize(merged_df.select(*map(column, headers[folder].columns)))

    def get_node_ids(id_space: str) -> DataFrame:
        id_fields = {folder: headers[folder].field(ID) for folder in node_dfs}
        id_dfs = [
            node_dfs[folder].select(column(id_field.column).alias("id"))
            for folder, id_field in id_fields.items()
            if id_field.id_space == id_space
        ]
        return union_all(
            [empty_table(spark, StructType([StructField("id", StringType())])), *id_dfs]
        )

    def flag_edges(folder: str) -> DataFrame:
        start_ids, end_ids = (
            get_node_ids(headers[folder].field(token).id_space)
            for token in (START_ID, END_ID)
        )
        return flag_missing_endpoints(
            union_valid_records(folder).drop("_order"), START, start_ids, END, end_ids
        )

    with scratch_scope():
        parsed_dfs = run_concurrently(spark, parse_table, ranked_tables)
        node_folders = [
            folder for folder in headers if layout.folder_kind(folder) == layout.NODE
        ]
        node_dfs = dict(
            zip(node_folders, run_concurrently(spark, merge_nodes, node_folders))
        )
        edge_dfs = {
            folder: flag_edges(folder) for folder in headers if folder not in node_dfs
        }
        valid_dfs = node_dfs | {
            folder: df.filter(~has_missing_endpoint())
            for folder, df in edge_dfs.items()
        }
        tables = [
            PreparedTable.of(
                folder,
                tables_by_folder[folder][0].name,
                header,
                valid_dfs[folder].select(*map(column, header.columns)),
            )
            for folder, header in headers.items()
        ]
        dangling_dfs = [
            df.filter(has_missing_endpoint()).select(
                F.lit(folder).alias("folder"),
                START,
                END,
                "start_missing",
                "end_missing",
            )
            for folder, df in edge_dfs.items()
        ]
        export_report, *_ = run_steps(
            spark,
            lambda: writer.write_prepared(tables),
            lambda: write_table(
                bad_lines(union_all(parsed_dfs)), report_path / "dropped_lines"
            ),
            lambda: dangling_dfs
            and write_table(union_all(dangling_dfs), report_path / "dangling_edges"),
        )
    return export_report


def _merge_headers(tables: Sequence[TableFolder]) -> Header:
    """Return the union of the tables' header fields, using each field's first typed declaration."""
    fields: dict[str, HeaderField] = {}
    for table in tables:
        for field in table.header.fields:
            existing = fields.setdefault(_field_match_key(field), field)
            if existing.id_space != field.id_space:
                raise LayoutError(
                    f"{table.folder}: the sets disagree on the ID space of {field.text}"
                )
            if existing.token is None:
                fields[_field_match_key(field)] = field
    merged_header = Header(tuple(fields.values()))
    return Header.parse(tables[0].folder, merged_header.line)


def _field_match_key(field: HeaderField) -> str:
    """Return the key that matches fields across sets: the ID role or the property name."""
    return field.token if field.is_id else f":{field.name}"


def _field_value(header: Header, target_field: HeaderField) -> Column:
    """Return the string value of the field matching ``target_field``; null if empty or missing."""
    for position, field in enumerate(header.fields):
        if _field_match_key(field) == _field_match_key(target_field):
            return F.nullif(field_at(position), F.lit(""))
    return F.lit(None).cast("string")
