"""Repack an import set into a small number of evenly sized files for bulk loading."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.errors import DataError, LayoutError, PlanError
from tablegraph.files import FileListing
from tablegraph.importset import ImportSet, TableFolder, layout
from tablegraph.importset.sizing import DEFAULT_FILE_BYTES, repack_files
from tablegraph.loading.handover import is_multiline, write_arguments
from tablegraph.operators.frames import union_all
from tablegraph.scratch import scratch_scope
from tablegraph.session import run_concurrently
from tablegraph.storage import StoragePath, TemporaryFolder

# Linux limit on the length of a single program argument, such as a command passed to a shell.
COMMAND_LINE_BYTES = 128 << 10

# Bytes reserved for a table's option and header, and for a data file name, excluding folder paths.
_TABLE_OVERHEAD = 512
_FILE_OVERHEAD = 24


def repack_import_set(
    import_set: ImportSet,
    output_path: StoragePath,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> ImportSet:
    """Write the set's tables to ``output_path`` in files of ``file_bytes``, with loader arguments.

    Small files are concatenated and large files are split at record boundaries. Record bytes and
    order are preserved, including malformed lines. A malformed line is rejected only in multiline
    tables, where it could pair with a quote in the next file. A table that already exists in
    ``output_path`` is moved to its ``_replaced`` folder. The source set is not modified.
    """
    if file_bytes < 1:
        raise PlanError("the size of a file must be positive")
    if import_set.path.overlaps(output_path):
        raise LayoutError("the repacked set and its source must not lie in one another")
    tables = import_set.tables()
    repacked_set = ImportSet(import_set.spark, output_path, import_set.dialect)
    multiline_tables = [table for table in tables if is_multiline(table)]
    staging = TemporaryFolder(output_path)
    run_id = uuid.uuid4().hex

    def finalize_table(table: TableFolder) -> None:
        (header_file,) = import_set.header_files(table.folder)
        header_file.copy_to(
            staging / table.folder / layout.HEADERS_FOLDER / header_file.name
        )
        if table.metadata:
            (staging / table.folder / layout.TABLE_METADATA_FILE).write_json(
                table.metadata
            )
        for folder in (table.folder, f"{table.folder}/{layout.HEADERS_FOLDER}"):
            (staging / folder / layout.SUCCESS_FILE).write_text("")
        repacked_set.put_in_place(staging / table.folder, table.folder, run_id)

    try:
        with scratch_scope():
            _require_intact(
                [table for table in multiline_tables if not table.is_as_exported]
            )
            files = FileListing.of(
                import_set.data_files([table.folder for table in tables])
            )
            grammars = {table.folder: table.grammar for table in multiline_tables}
            repack_files(import_set.path, files, grammars, staging, file_bytes)
        state = {
            "run": run_id,
            "headers": {table.folder: table.header.line for table in tables},
        }
        with repacked_set.unfinished(state):
            run_concurrently(import_set.spark, finalize_table, tables)
    finally:
        staging.remove()
    write_arguments(repacked_set, [table.folder for table in tables])
    return repacked_set


def fit_to_command_line(
    import_set: ImportSet, repack_path: StoragePath, max_bytes: int = COMMAND_LINE_BYTES
) -> ImportSet:
    """Return the set if its loader arguments fit ``max_bytes``, else repack to ``repack_path``."""
    folders = [table.folder for table in import_set.tables()]
    prefix_bytes = len(str(import_set.path.absolute).encode()) + len("/,")
    aggregates = (F.sum(F.octet_length("path") + prefix_bytes), F.sum("size_bytes"))
    path_bytes, data_bytes = (
        total or 0 for total in import_set.data_files(folders).agg(*aggregates).first()
    )

    def max_path_bytes(root: StoragePath) -> int:
        return len(
            str(root.absolute / max(folders, key=lambda f: len(f.encode()))).encode()
        )

    if (
        path_bytes
        + len(folders) * (2 * max_path_bytes(import_set.path) + _TABLE_OVERHEAD)
        <= max_bytes
    ):
        return import_set
    available_bytes = max_bytes - len(folders) * (
        2 * max_path_bytes(repack_path) + _TABLE_OVERHEAD
    )
    # Reserve one file per table, since each table's last file may be only partially filled.
    max_files = available_bytes // (max_path_bytes(repack_path) + _FILE_OVERHEAD) - len(
        folders
    )
    if max_files < 1:
        raise LayoutError(f"{len(folders)} tables cannot be named in {max_bytes} bytes")
    file_bytes = max(DEFAULT_FILE_BYTES, math.ceil(data_bytes / max_files))
    return repack_import_set(import_set, repack_path, file_bytes)


def read_raw_lines(import_set: ImportSet) -> DataFrame:
    """Return every raw data line with its ``folder``, ``file`` and ``file_bytes``."""
    return union_all(
        table.raw_lines().select(
            F.lit(table.folder).alias("folder"),
            F.col("value").alias("line"),
            F.substring_index("path", "/", -1).alias("file"),
            "file_bytes",
        )
        for table in import_set.tables()
    )


def _require_intact(tables: Sequence[TableFolder]) -> None:
    for table in tables:
        if (
            malformed := table.cut_records()
            .filter("broken")
            .select("path", "line_no")
            .first()
        ):
            raise DataError(
                f"{malformed.path}:{malformed.line_no} is broken; repair the set first"
            )
