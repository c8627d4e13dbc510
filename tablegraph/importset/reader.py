"""Read an import set from its files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablegraph.errors import DataError, LayoutError
from tablegraph.files import (
    TaskFolder,
    FileListing,
    copy_files,
    list_folders,
    supports_direct_access,
)
from tablegraph.functions.columns import column
from tablegraph.functions.csv_fields import parse_field
from tablegraph.importset import layout
from tablegraph.importset.boundaries import split_whole_files, read_records
from tablegraph.importset.checksums import (
    DIGEST_COLUMN,
    compute_checksums,
    record_digest,
)
from tablegraph.importset.dialect import (
    DIALECTS,
    LOSSLESS,
    Dialect,
    decode,
    csv_field_type,
)
from tablegraph.importset.grammar import RecordGrammar
from tablegraph.importset.headers import Header, HeaderField
from tablegraph.importset.lines import (
    COPY_PREFIX,
    validate_records,
    validate_table_lines,
    file_path,
    get_valid_lines,
    split_records,
    trim_lines,
    cast_fields,
    cast_records,
)
from tablegraph.operators.frames import literal_table, union_all
from tablegraph.operators.skew import listed_bytes
from tablegraph.scratch import create_scratch_folder
from tablegraph.settings import WHOLE_FILE_BYTES
from tablegraph.storage import StoragePath

_TEXT_SCHEMA = StructType([StructField("value", StringType())])
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class TableChange(NamedTuple):
    """A change detected in a table since it was exported."""

    reason: str
    description: str


@dataclass(frozen=True)
class TableFolder:
    """A node or relationship table with its parsed header.

    ``metadata`` is present for tables written by this library. It preserves the exact column types
    and enables multiline fields. Other tables take their types from the header alone, and are
    read line by line unless their ``dialect`` is known.
    """

    path: StoragePath
    header: Header
    metadata: dict[str, Any] | None
    dialect: Dialect | None = None

    @property
    def folder(self) -> str:
        return self.path.name

    @property
    def kind(self) -> str:
        return layout.folder_kind(self.folder)

    @property
    def name(self) -> str:
        """The node label or relationship type. Falls back to the folder name without metadata."""
        return (
            self.metadata["name"]
            if self.metadata
            else layout.strip_folder_prefix(self.folder)
        )

    @property
    def known_dialect(self) -> Dialect | None:
        """The dialect from the export metadata, falling back to the caller-supplied dialect."""
        return DIALECTS[self.metadata["dialect"]] if self.metadata else self.dialect

    @property
    def grammar(self) -> RecordGrammar:
        return RecordGrammar(self.known_dialect, len(self.header.fields))

    @property
    def is_as_exported(self) -> bool:
        """Whether this library wrote the table and its total file size is unchanged."""
        return bool(self.metadata) and not self._size_change(self._exported())

    @property
    def checksum(self) -> int | None:
        """The expected sum of the record digests. Only available for lossless exports."""
        is_lossless = self.metadata and self.known_dialect == LOSSLESS
        return self.metadata.get("checksum") if is_lossless else None

    @cached_property
    def change(self) -> TableChange | None:
        """The change since the export, if any. Files are only read if their total size matches."""
        if not self.metadata:
            return None
        scan_df = self._exported(strict=False)
        if (change := self._size_change(scan_df)) or self.checksum is None:
            return change
        (actual_checksum,) = compute_checksums(
            {self.folder: self._divided(scan_df, strict=False)}
        ).values()
        return self.content_change(actual_checksum)

    def content_change(self, actual_checksum: int) -> TableChange | None:
        """Return a change if ``actual_checksum`` differs from the exported checksum."""
        if actual_checksum == self.checksum:
            return None
        return TableChange(
            "content_changed", f"{self.folder} has other records than were exported"
        )

    def read(
        self, decoded: bool = True, verified: bool = True, digests: bool = False
    ) -> DataFrame:
        """Read the table's records. Relationship endpoints are named ``start_id`` and ``end_id``.

        With metadata, a malformed record fails the job, and ``decoded=False`` leaves nested and
        binary properties as encoded strings. If ``verified``, an error is raised when the total
        file size differs from the export. ``digests`` adds the per-record hashes that sum to
        :attr:`checksum`. Without metadata, only valid lines are returned.
        """
        if self.metadata is None:
            return get_valid_lines(self.checked_records()).select(
                *cast_fields(self.header)
            )
        schema = StructType.fromJson(self.metadata["schema"])
        scan_df = self._exported()
        if verified and (change := self._size_change(scan_df)):
            hint = "salvage the table to recover its intact records"
            raise DataError(f"{change.description}; {hint}")
        records_df = self._divided(scan_df)
        digest_cols = (
            [record_digest(records_df).alias(DIGEST_COLUMN)] if digests else []
        )
        if not decoded:
            return records_df.select("*", *digest_cols)

        def decode_column(field: StructField, header_field: HeaderField) -> Column:
            # Values copied as strings, as in a merged import set, are cast to their header type.
            if field.dataType == StringType() and header_field.spark_type != "string":
                return parse_field(column(field.name), header_field.spark_type).alias(
                    field.name
                )
            return decode(column(field.name), field.dataType).alias(field.name)

        return records_df.select(
            *map(decode_column, schema, self.header.fields), *digest_cols
        )

    def checked_records(self, numbered: bool = False) -> DataFrame:
        """Return each record's location, ``line``, ``folder``, ``fields`` and error ``reason``.

        The location columns are ``path``, ``line_no`` and ``n_bytes``. If the dialect is unknown,
        line numbers are only computed when ``numbered``. Exported tables only populate ``path``.

        A table modified since its export is parsed with the strict grammar instead, to locate each
        malformed line. It also gets an extra error row, ``size_changed`` or ``content_changed``,
        because a missing file or an altered value does not produce a malformed line.
        """
        if self.metadata:
            return self._checked_export()
        if self.dialect:
            return self._checked_strictly()
        lines_df = trim_lines(self.raw_lines(), numbered)
        return validate_table_lines(lines_df, self.folder, self.header)

    def cut_records(self) -> DataFrame:
        """Split the data files into records and ``broken`` lines using the table's dialect.

        Each row has its location, ``line`` and ``fields``. Large files are read by multiple tasks,
        unless they are only accessible through Spark's connectors.
        """
        root = self.path.parent
        if supports_direct_access(root):
            listing = FileListing.of(
                ImportSet(root.spark, root).data_files([self.folder])
            )
            records_df = read_records(TaskFolder.of(root), listing, self.grammar)
        else:
            reader = root.spark.read.format("binaryFile")
            files_df = self._scan(reader, StructType.fromDDL(_BINARY_FILE_SCHEMA))
            records_df = split_whole_files(
                files_df.select(file_path(self.folder), "content"), self.grammar
            )
        return split_records(records_df, self.header, self.known_dialect)

    def raw_lines(self) -> DataFrame:
        """Read each line as ``value``, along with its ``path``, ``split`` and ``file_bytes``."""
        reader = self.path.spark.read.format("text").option("lineSep", "\n")
        return self._scan(reader, _TEXT_SCHEMA).select(
            file_path(self.folder),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("_metadata.file_size").alias("file_bytes"),
            "value",
        )

    def _checked_strictly(self) -> DataFrame:
        return validate_records(
            self.cut_records(), self.folder, self.header, self.known_dialect
        )

    def _checked_export(self) -> DataFrame:
        if change := self.change:
            schema = "path string, folder string, line string, reason string"
            row = (self.folder, self.folder, change.description, change.reason)
            error_df = literal_table(self.path.spark, [row], schema)
            return self._checked_strictly().unionByName(
                error_df, allowMissingColumns=True
            )
        scan_df = self._exported()
        if self._needs_index(scan_df):
            records_df = cast_records(self.cut_records(), scan_df.schema, strict=True)
        else:
            records_df = scan_df.select(
                file_path(self.folder), F.struct("*").alias("record")
            )
        null_string = F.lit(None).cast("string")
        null_long = F.lit(None).cast("long")
        string_fields = (
            F.nvl(F.col("record")[name].cast("string"), F.lit(""))
            for name in self.header.columns
        )
        return records_df.select(
            "path",
            null_long.alias("line_no"),
            null_long.alias("n_bytes"),
            null_string.alias("line"),
            F.lit(self.folder).alias("folder"),
            F.array(*string_fields).alias("fields"),
            null_string.alias("reason"),
        )

    def _scan(self, reader: DataFrameReader, schema: StructType) -> DataFrame:
        """Load all data files by folder path, so the driver never handles individual files."""
        reader = reader.schema(schema).option(
            "pathGlobFilter", layout.VISIBLE_CSV_FILES
        )
        # Spark's partition discovery treats unrelated key=value folders as partitions, or fails.
        with suppress(PySparkException, Py4JJavaError):
            df = reader.load([self.path.escaped, *self._hidden_copies])
            if df.columns == schema.names and not self.path.count("*=*"):
                return df
        pattern = f"{self.path.escaped}/{layout.VISIBLE_CSV_FILES}"
        visible_paths = [pattern] if self.path.count(layout.VISIBLE_CSV_FILES) else []
        return reader.load([*visible_paths, *self._hidden_copies])

    @cached_property
    def _hidden_copies(self) -> list[str]:
        """Copy any hidden files that Spark skips to a scratch folder and return its path in a list."""
        if not self.path.count(layout.HIDDEN_CSV_FILES):
            return []
        scratch_folder = create_scratch_folder(self.path.spark)
        hidden_df = list_folders(self.path, [""]).filter(
            F.col("path").rlike(layout.HIDDEN_CSV_PATTERN)
        )
        renamed_df = hidden_df.withColumn(
            "new_path", F.concat(F.lit(COPY_PREFIX), "path")
        )
        copy_files(renamed_df, self.path, scratch_folder)
        return [scratch_folder.escaped]

    def _size_change(self, scan_df: DataFrame) -> TableChange | None:
        """Compare the total file size with the exported size, reusing the scan's file listing."""
        expected_bytes = self.metadata.get("bytes")
        if (
            expected_bytes is None
            or (actual_bytes := listed_bytes(scan_df)) == expected_bytes
        ):
            return None
        description = f"{self.folder} has {actual_bytes} bytes, but {expected_bytes} were exported"
        return TableChange("size_changed", description)

    @property
    def _is_splittable(self) -> bool:
        """Whether Spark can split the exported files at any line break.

        Spark skips whitespace-only lines in this mode, which could drop single-column records.
        """
        return not self.metadata.get("multiline", True) and len(self.header.fields) > 1

    def _needs_index(self, scan_df: DataFrame) -> bool:
        """Check whether the scan would assign an oversized file to one task, e.g. after a repack."""
        max_bytes = WHOLE_FILE_BYTES.get(self.path.spark)
        if (
            self._is_splittable
            or listed_bytes(scan_df) <= max_bytes
            or not supports_direct_access(self.path)
        ):
            return False
        return (
            not list_folders(self.path, [""])
            .filter(F.col("size_bytes") > max_bytes)
            .isEmpty()
        )

    def _divided(self, scan_df: DataFrame, strict: bool = True) -> DataFrame:
        """Return the scan's records, using the boundary index if a file is too large for one task."""
        if not self._needs_index(scan_df):
            return scan_df
        return cast_records(self.cut_records(), scan_df.schema, strict).select(
            "record.*"
        )

    def _exported(self, strict: bool = True) -> DataFrame:
        """Read a table using its metadata, leaving nested and binary values as encoded strings."""
        schema = StructType.fromJson(self.metadata["schema"])
        csv_schema = StructType(
            [StructField(f.name, csv_field_type(f.dataType)) for f in schema]
        )
        options = {
            **self.known_dialect.read_options,
            "multiLine": not self._is_splittable,
        }
        if not strict:
            options["mode"] = "PERMISSIVE"
        return self._scan(
            self.path.spark.read.format("csv").options(**options), csv_schema
        )


class ImportSet:
    """An import set stored in one folder. Only table folders and their CSV files are considered.

    ``dialect`` is the CSV dialect of externally produced tables, if known. ``SPARK_DEFAULTS`` reads
    the default output of Spark's CSV writer: backslash escapes and line breaks in quoted fields.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | StoragePath,
        dialect: Dialect | None = None,
    ):
        self.spark = spark
        self.dialect = dialect
        self.path = StoragePath(spark, path)

    def folders(self) -> list[str]:
        """List table folders in load order: nodes, then relationships, each sorted by name."""
        return [name for name in self.path.folders() if layout.is_table_folder(name)]

    def header_files(self, folder: str) -> list[StoragePath]:
        return (self.path / folder / layout.HEADERS_FOLDER).glob(layout.CSV_FILES)

    def data_files(self, folders: Sequence[str]) -> DataFrame:
        """Return ``path`` and ``size_bytes`` of the data files in ``folders``, listed on executors."""
        files_df = list_folders(self.path, folders)
        return files_df.filter(F.col("path").endswith(".csv")).select(
            "path", "size_bytes"
        )

    def put_in_place(self, staging_path: StoragePath, folder: str, run_id: str) -> None:
        """Publish a staged table, moving any existing one to a backup folder that loaders ignore."""
        if (self.path / folder).exists():
            backup_path = self.path / layout.REPLACED_FOLDER / run_id
            backup_path.make_folder()
            (self.path / folder).move_to(backup_path / folder)
        staging_path.move_to(self.path / folder)

    @contextmanager
    def unfinished(self, state: dict[str, Any]) -> Iterator[None]:
        """Write ``state`` and mark the export unfinished, so loads fail until the block succeeds."""
        (self.path / layout.EXPORT_STATE_FILE).write_json({**state, "finished": False})
        yield
        (self.path / layout.EXPORT_STATE_FILE).write_json({**state, "finished": True})

    def export_state(self) -> dict[str, Any] | None:
        """Return the state saved by this library's last full graph export, if any."""
        state_file = self.path / layout.EXPORT_STATE_FILE
        return state_file.read_json() if state_file.exists() else None

    def table(self, folder: str) -> TableFolder:
        """Open one table, which must have exactly one header file."""
        header_files = self.header_files(folder)
        if len(header_files) != 1:
            raise LayoutError(
                f"{folder} has {len(header_files)} header files and needs one"
            )
        header = Header.parse(folder, header_files[0].read_text())
        metadata_file = self.path / folder / layout.TABLE_METADATA_FILE
        metadata = metadata_file.read_json() if metadata_file.exists() else None
        if metadata and metadata["header"] != header.line:
            raise LayoutError(
                f"{folder}: the header differs from the one that was exported"
            )
        return TableFolder(self.path / folder, header, metadata, self.dialect)

    def tables(self) -> list[TableFolder]:
        """Open all tables for loading, or raise a single error listing every layout problem."""
        folders = self.folders()
        tables, errors = [], []
        if not any(layout.folder_kind(folder) == layout.NODE for folder in folders):
            errors.append("there is no node table")
        state = self.export_state()
        if state and not state["finished"]:
            errors.append(
                "the last export did not finish, so old and new tables may be mixed"
            )
        for folder in folders:
            try:
                tables.append(self.table(folder))
            except LayoutError as error:
                errors.append(str(error))
        if errors:
            raise LayoutError(f"cannot load {self.path}: {'; '.join(errors)}")
        return tables

    def read(self, folder: str) -> DataFrame:
        return self.table(folder).read()

    def inventory(self) -> DataFrame:
        """Read each table and return its ``folder``, ``header``, ``n_header_files`` and ``n_rows``."""
        tables = [self.table(folder) for folder in self.folders()]
        summary_rows = [
            (t.folder, t.header.line, len(self.header_files(t.folder))) for t in tables
        ]
        records_df = union_all(
            table.read().select(F.lit(table.folder).alias("folder")) for table in tables
        )
        counts_df = records_df.groupBy("folder").agg(F.count("*").alias("n_rows"))
        schema = "folder string, header string, n_header_files bigint"
        return (
            literal_table(self.spark, summary_rows, schema)
            .join(counts_df, "folder", "left")
            .fillna(0, "n_rows")
        )
