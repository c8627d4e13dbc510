"""Write node and relationship tables as an import set."""

from __future__ import annotations

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegraph.errors import DataError, LayoutError, PlanError
from tablegraph.files import supports_direct_access
from tablegraph.functions.columns import column, require_columns
from tablegraph.functions.keys import pack_keys, unpack_keys
from tablegraph.importset import layout, sizing
from tablegraph.importset.checksums import checksum, compute_checksums, record_digest
from tablegraph.importset.dialect import LOSSLESS, Dialect, encode
from tablegraph.importset.grammar import RecordGrammar
from tablegraph.importset.headers import FALLBACK_TOKEN, ID, Header
from tablegraph.importset.reader import ImportSet
from tablegraph.importset.slices import fingerprints, get_table_slice
from tablegraph.operators.dedup import min_row_per_key
from tablegraph.operators.skew import input_bytes, is_file_scan
from tablegraph.plans.specs import END, START, Graph, NodeSpec, RelSpec, TableSpec
from tablegraph.scratch import ObservedWrite, resolve_output_folder, scratch_scope
from tablegraph.session import run_concurrently
from tablegraph.storage import StoragePath

log = logging.getLogger(__name__)

# Maximum rows per file. The byte limit is reached first unless the rows are narrow.
DEFAULT_FILE_ROWS = 2_000_000

# CSV output rarely exceeds this multiple of the compressed source table's size.
_EXPANSION_FACTOR = 16


class WriteStats(NamedTuple):
    """Statistics for a set of data files. Totals are ``None`` while a table is still growing."""

    n_rows: int | None = None
    n_bytes: int | None = None
    multiline: bool = True
    checksum: int | None = None


@dataclass(frozen=True)
class ExportedTable:
    """The result of exporting one table. ``columns`` maps each column to its header field."""

    folder: str
    path: str
    header: str
    columns: dict[str, str]
    n_rows: int


@dataclass(frozen=True)
class ExportReport:
    """The result of a full graph export.

    ``kept`` lists the tables already completed by an interrupted export. ``leftovers`` lists
    stale table folders from an earlier export: they are left in place, so a loader will still
    pick them up.
    """

    tables: list[ExportedTable]
    kept: list[str]
    leftovers: list[str]


@dataclass(frozen=True)
class PreparedTable:
    """A validated table with CSV-encoded ``records``; ``schema`` has the original types.

    ``source`` holds the same rows before deduplication, so it can be read without a shuffle.
    """

    folder: str
    name: str
    header: Header
    schema: StructType
    records: DataFrame
    source: DataFrame

    @classmethod
    def of(cls, folder: str, name: str, header: Header, df: DataFrame) -> PreparedTable:
        encoded_cols = (
            encode(column(f.name), f.dataType).alias(f.name) for f in df.schema
        )
        records = df.select(*encoded_cols)
        return cls(folder, name, header, df.schema.toNullable(), records, records)

    def divided(self, n_slices: int) -> list[PreparedTable]:
        """Split the table into ``n_slices`` slices, with each node in exactly one slice."""
        if n_slices == 1:
            return [self]
        is_node = layout.folder_kind(self.folder) == layout.NODE
        key = self.header.field(ID).column if is_node else None
        return [
            replace(
                self,
                records=get_table_slice(self.records, key, slice_index, n_slices),
                source=get_table_slice(self.source, key, slice_index, n_slices),
            )
            for slice_index in range(n_slices)
        ]


@dataclass(frozen=True)
class _ResumeState:
    """State used to decide whether an interrupted export can be resumed.

    ``outdated`` takes a run ID and returns that run's completed tables and slices that no longer
    match the source.
    """

    slices: Sequence[str] = ()
    fingerprints: dict[str, str] | None = None
    outdated: Callable[[str], list[str]] | None = None

    def changed_since(self, state: dict[str, Any]) -> list[str]:
        if state["sources"] is None:
            return self.outdated(state["run"])
        return [
            name
            for name in self.slices
            if state["sources"][name] != self.fingerprints[name]
        ]


def has_multiline_values(records: DataFrame) -> Column:
    """Return an aggregate expression that is true if any string value contains a line break."""
    string_cols = [column(name) for name, dtype in records.dtypes if dtype == "string"]
    newline_checks = (col.contains(char) for col in string_cols for char in "\r\n")
    return F.count_if(reduce(Column.__or__, newline_checks, F.lit(False))) > 0


class ImportSetWriter:
    """Writes tables to ``<root>/<dataset>``, overwriting each table's existing files.

    The header is written last, so a missing header marks a table as incomplete. Data files have a
    target size of ``file_bytes`` and contain at most ``file_rows`` rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | StoragePath,
        dataset: str = layout.DEFAULT_DATASET,
        *,
        dialect: Dialect = LOSSLESS,
        typed_edges: bool = False,
        file_rows: int = DEFAULT_FILE_ROWS,
        file_bytes: int = sizing.DEFAULT_FILE_BYTES,
    ):
        if min(file_rows, file_bytes) < 1:
            raise PlanError("the rows and bytes of a file must be positive")
        if root is None or not str(root).strip():
            raise PlanError("an output root is required")
        segments = (dataset or "").split("/")
        if any(s.strip() in ("", ".", "..") or set(s) & set(":\\") for s in segments):
            raise PlanError(
                f"dataset {dataset!r} must be a relative path inside the output root"
            )
        self.spark = spark
        self.import_set = ImportSet(spark, StoragePath(spark, root) / dataset)
        self.dialect = dialect
        self.typed_edges = typed_edges
        self.file_rows = file_rows
        self.file_bytes = file_bytes

    def write_nodes(self, df: DataFrame, label: str, key: str) -> ExportedTable:
        """Export one node per non-null ``key``, with all other columns as properties."""
        require_columns(df, [key])
        spec = NodeSpec(label, key, [name for name in df.columns if name != key])
        return self._write(self.prepare(spec, df, order=df.columns))

    def write_rels(
        self,
        df: DataFrame,
        start_label: str,
        start_key: str,
        rel_type: str,
        end_label: str,
        end_key: str,
    ) -> ExportedTable:
        """Export one edge per row with both keys non-null, with all other columns as properties."""
        properties = [name for name in df.columns if name not in (start_key, end_key)]
        spec = RelSpec(start_label, start_key, rel_type, end_label, end_key, properties)
        order = []
        for name in df.columns:
            endpoint_cols = [
                col for col, key in ((START, start_key), (END, end_key)) if key == name
            ]
            order += endpoint_cols or [name]
        return self._write(self.prepare(spec, df, order=order))

    def write_table(self, spec: TableSpec, source: DataFrame) -> ExportedTable:
        """Export the columns of ``source`` listed in ``spec``."""
        return self._write(self.prepare(spec, source))

    def write_graph(
        self, graph: Graph, resume: bool = False, slices: int = 1
    ) -> ExportReport:
        """Validate all tables in ``graph``, then export them.

        Each table is committed in ``slices`` parts. With ``resume``, the source is fingerprinted
        first and an interrupted export of the same tables is resumed, skipping completed tables
        and slices. Resuming fails if the source has changed. An export started without ``resume``
        has no fingerprints, so the checksums of its completed output are compared with the
        current source instead.
        """
        tables = [self.prepare(*table) for table in graph.items()]
        return self.write_prepared(tables, resume, slices)

    def write_prepared(
        self, tables: list[PreparedTable], resume: bool = False, slices: int = 1
    ) -> ExportReport:
        """Export prepared tables whose records need no further cleaning."""
        if slices < 1:
            raise PlanError("a table needs at least one slice")
        table_slices = {table.folder: table.divided(slices) for table in tables}
        sources = {
            f"{folder}/{slice_index}": table_slice.source
            for folder in table_slices
            for slice_index, table_slice in enumerate(table_slices[folder])
        }

        def write_tables(
            run_id: str, is_resuming: bool
        ) -> tuple[list[ExportedTable], list[str]]:
            completed = self._completed(tables, run_id) if is_resuming else {}

            def export(table: PreparedTable) -> ExportedTable:
                return completed.get(table.folder) or self._write(
                    table, run_id, table_slices[table.folder]
                )

            return run_concurrently(self.spark, export, tables), list(completed)

        resume_state = _ResumeState(
            sorted(sources),
            fingerprints(sources) if resume else None,
            partial(self._outdated, tables, table_slices),
        )
        return self.as_one_export(tables, write_tables, resume_state)

    def as_one_export(
        self,
        tables: list[PreparedTable],
        write_tables: Callable[[str, bool], tuple[list[ExportedTable], list[str]]],
        resume_state: _ResumeState = _ResumeState(),
    ) -> ExportReport:
        """Run ``write_tables``, marking the import set as unfinished until it completes.

        ``write_tables`` receives the run ID and whether the run is being resumed, and returns the
        exported tables and the folders it reused. A run is resumed only if ``resume_state`` has
        fingerprints and shows that the source is unchanged.
        """
        headers = {table.folder: table.header.line for table in tables}
        counts = Counter(table.folder for table in tables)
        if duplicates := sorted(
            folder for folder, count in counts.items() if count > 1
        ):
            raise PlanError(f"several tables would be written to {duplicates}")

        plan = {
            "headers": headers,
            "dialect": self.dialect.name,
            "slices": list(resume_state.slices),
        }
        source_fingerprints = resume_state.fingerprints
        previous_state = (
            (self.import_set.export_state() or {}) if source_fingerprints else {}
        )
        is_resuming = {**plan, "finished": False}.items() <= previous_state.items()
        if is_resuming and (changed := resume_state.changed_since(previous_state)):
            raise DataError(
                f"the source of {changed} has changed; export it anew, without resume"
            )
        run_id = previous_state["run"] if is_resuming else uuid.uuid4().hex
        with self.import_set.unfinished(
            {**plan, "run": run_id, "sources": source_fingerprints}
        ):
            exported, reused_folders = write_tables(run_id, is_resuming)

        stale_folders = [
            folder for folder in self.import_set.folders() if folder not in headers
        ]
        if stale_folders:
            log.warning(
                "%s holds tables of an earlier export: %s",
                self.import_set.path,
                stale_folders,
            )
        return ExportReport(exported, reused_folders, stale_folders)

    def read_back(self, spec: TableSpec) -> DataFrame:
        """Read an exported table's records with their original types."""
        return self.import_set.read(spec.folder)

    def prepare(
        self, spec: TableSpec, source: DataFrame, order: list[str] | None = None
    ) -> PreparedTable:
        """Validate a table and build its records without triggering a Spark job.

        ID columns come first unless ``order`` specifies the column order.
        """
        df = spec.project(source)
        if order:
            df = df.select(*map(column, order))
        if isinstance(spec, RelSpec):
            id_spaces = (spec.start_label, spec.end_label)
            header = Header.for_edges(df.schema, *id_spaces, self.typed_edges)
            return PreparedTable.of(spec.folder, spec.name, header, df)
        header = Header.for_nodes(df.schema, spec.key, spec.label)
        table = PreparedTable.of(spec.folder, spec.name, header, df)
        if spec.distinct:
            return table
        deduped_df = min_row_per_key(pack_keys(table.records, [spec.key]), spec.key)
        return replace(
            table, records=unpack_keys(deduped_df, [spec.key], table.records)
        )

    def csv_writer(
        self, writer: DataFrameWriter, reference_df: DataFrame
    ) -> DataFrameWriter:
        """Configure ``writer`` for headerless CSV, sizing files by ``reference_df``'s row width.

        Row width is measured only if a file could be oversized and measuring needs just a scan.
        """
        max_rows = self.file_rows
        if _EXPANSION_FACTOR * input_bytes(
            reference_df
        ) > self.file_bytes and is_file_scan(reference_df):
            rows_per_file = self.file_bytes / sizing.mean_record_bytes(reference_df)
            max_rows = max(1, min(max_rows, int(rows_per_file)))
        options = {**self.dialect.write_options, "maxRecordsPerFile": max_rows}
        return writer.format("csv").options(header=False, **options)

    def write_records(
        self,
        records: DataFrame,
        folder: StoragePath,
        reference_df: DataFrame | None = None,
    ) -> WriteStats:
        """Overwrite ``folder`` with ``records`` as CSV data files."""
        checksum_col = checksum(record_digest(records))
        observed = ObservedWrite(
            records, multiline=has_multiline_values(records), checksum=checksum_col
        )
        writer = self.csv_writer(
            observed.writer, records if reference_df is None else reference_df
        )
        writer.mode("overwrite").save(str(folder))
        n_rows = observed.figures["rows"]
        multiline = observed.figures["multiline"]
        n_bytes = self.even_out(folder, len(records.columns), multiline)
        return WriteStats(n_rows, n_bytes, multiline, int(observed.figures["checksum"]))

    def even_out(self, folder: StoragePath, n_fields: int, multiline: bool) -> int:
        """Split oversized files in a folder that this writer has just written.

        Returns the total size of the folder's data files in bytes.
        """
        n_bytes = folder.size() - (folder / layout.SUCCESS_FILE).size()
        if (
            n_bytes > sizing.FILE_SIZE_TOLERANCE * self.file_bytes
            and supports_direct_access(folder)
        ):
            grammar = RecordGrammar(self.dialect, n_fields) if multiline else None
            with scratch_scope():
                for name in sizing.split_large_files(folder, grammar, self.file_bytes):
                    (folder / name).retract()
        return n_bytes

    def write_header(
        self,
        table: PreparedTable,
        stats: WriteStats = WriteStats(),
        run_id: str | None = None,
    ) -> ExportedTable:
        """Write the metadata and header that mark a table as complete.

        The totals in ``stats`` let a loader detect missing or modified files.
        """
        folder = self.import_set.path / table.folder
        metadata = {
            "name": table.name,
            "header": table.header.line,
            "schema": table.schema.jsonValue(),
            "dialect": self.dialect.name,
            "rows": stats.n_rows,
            "bytes": stats.n_bytes,
            "multiline": stats.multiline,
            "checksum": stats.checksum,
            "run": run_id,
        }
        (folder / layout.TABLE_METADATA_FILE).write_json(metadata)
        (folder / layout.HEADERS_FOLDER / "header.csv").publish_text(
            table.header.line + "\n"
        )
        (folder / layout.HEADERS_FOLDER / layout.SUCCESS_FILE).write_text("")
        return self._describe(table, stats.n_rows)

    def _write(
        self,
        table: PreparedTable,
        run_id: str | None = None,
        table_slices: Sequence[PreparedTable] = (),
    ) -> ExportedTable:
        folder = table.folder
        for field, header_field in zip(table.schema, table.header.fields):
            if header_field.token == FALLBACK_TOKEN:
                type_name = field.dataType.simpleString()
                log.warning(
                    "%s: %s (%s) has no type token; using text",
                    folder,
                    field.name,
                    type_name,
                )
        if len(table_slices) > 1:
            slice_stats = [
                self._write_slice(table_slice, i, run_id)
                for i, table_slice in enumerate(table_slices)
            ]
            n_rows, n_bytes, multiline, checksums = zip(*slice_stats)
            total_checksum = None if None in checksums else sum(checksums)
            stats = WriteStats(
                sum(n_rows), sum(n_bytes), any(multiline), total_checksum
            )
        else:
            stats = self.write_records(
                table.records, self.import_set.path / folder, table.source
            )
        exported = self.write_header(table, stats, run_id)
        log.info(
            "wrote %d rows to %s as %s", stats.n_rows, exported.path, exported.columns
        )
        return exported

    def _write_slice(
        self, table_slice: PreparedTable, slice_index: int, run_id: str
    ) -> WriteStats:
        """Commit one table slice, unless the run already did so before it was interrupted.

        The first slice overwrites the folder. Later slices are staged, marked as complete and only
        then moved into place, so an interruption at any point cannot lose or duplicate a file.
        """
        folder = self.import_set.path / table_slice.folder
        staging_dir = folder / layout.SLICES_FOLDER / str(slice_index)
        marker = self._marker(table_slice.folder, slice_index, run_id)
        if not marker.exists():
            stats = self.write_records(
                table_slice.records,
                staging_dir if slice_index else folder,
                table_slice.source,
            )
            marker.publish_text(json.dumps(stats))
        for file in staging_dir.glob(layout.CSV_FILES):
            file.move_to(folder / file.name)
        return WriteStats(*marker.read_json())

    def _marker(self, folder: str, slice_index: int, run_id: str) -> StoragePath:
        return (
            self.import_set.path
            / folder
            / layout.SLICES_FOLDER
            / f"{run_id}-{slice_index}.json"
        )

    def _outdated(
        self,
        tables: list[PreparedTable],
        table_slices: dict[str, list[PreparedTable]],
        run_id: str,
    ) -> list[str]:
        """Return the tables and slices completed by ``run_id`` whose records have since changed."""
        completed = self._completed(tables, run_id)
        records = {}
        stored_checksums = {}
        for table in tables:
            folder = table.folder
            if folder in completed:
                records[folder] = table.records
                stored_checksums[folder] = self.import_set.table(folder).metadata.get(
                    "checksum"
                )
                continue
            for slice_index, table_slice in enumerate(table_slices[folder]):
                if (marker := self._marker(folder, slice_index, run_id)).exists():
                    records[f"{folder}/{slice_index}"] = table_slice.records
                    stored_checksums[f"{folder}/{slice_index}"] = WriteStats(
                        *marker.read_json()
                    ).checksum
        return sorted(
            name
            for name, actual in compute_checksums(records).items()
            if actual != stored_checksums[name]
        )

    def _completed(
        self, tables: list[PreparedTable], run_id: str
    ) -> dict[str, ExportedTable]:
        """Return the tables completed by ``run_id``, keyed by folder."""
        completed = {}
        for table in tables:
            try:
                metadata = self.import_set.table(table.folder).metadata
            except LayoutError as error:
                log.info("incomplete, so written again: %s", error)
                continue
            if metadata and (metadata["run"], metadata["dialect"]) == (
                run_id,
                self.dialect.name,
            ):
                completed[table.folder] = self._describe(table, metadata["rows"])
        return completed

    def _describe(self, table: PreparedTable, n_rows: int) -> ExportedTable:
        folder = table.folder
        columns = {field.column: field.text for field in table.header.fields}
        path = str(self.import_set.path / folder)
        return ExportedTable(folder, path, table.header.line, columns, n_rows)


def create_job_writer(spark: SparkSession, output: str | None) -> ImportSetWriter:
    """Create a writer rooted at a job's ``output``, or at a new shared folder if it is unset."""
    return ImportSetWriter(spark, resolve_output_folder(spark, output))


def export_table(spec: TableSpec, source: DataFrame, output: str | None) -> DataFrame:
    """Export one table under a job's ``output`` and return the records read back."""
    writer = create_job_writer(source.sparkSession, output)
    writer.write_table(spec, source)
    return writer.read_back(spec)


def export_graph(graph: Graph, output: str | None) -> ImportSet:
    """Export a graph's tables under a job's ``output`` and return the resulting import set."""
    writer = create_job_writer(next(iter(graph.values())).sparkSession, output)
    writer.write_graph(graph)
    return writer.import_set
