"""Versioned graph storage: Parquet tables with atomic multi-table commits.

::

    <store>/data/<table>/<write>/[_bucket=<n>/]*.parquet     immutable data files
    <store>/versions/<number>.json                           manifest of all tables in one version

A transaction writes new data files and then commits by publishing a small manifest. Until then
readers see the previous version, and a failed or cancelled job leaves only orphan files. A store
supports one writer at a time. This module never deletes files; :meth:`GraphStore.unused_files`
lists the ones that can be removed.

The manifest has one entry per write, regardless of how many files it produced. Each entry records
their total size, so a full table read fails if files are missing or have been added.

Updates are merge-on-read: they append the new rows and a tombstone per key, and reads filter out
rows superseded by a later tombstone. A table is compacted once its tombstone count exceeds half its
row count, so the amortized cost of an update is proportional to the rows it changes. Large writes
are bucketed by the table's key, so looking up existing rows reads only the matching buckets.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import chain, count
from pathlib import PurePosixPath
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablegraph import buckets
from tablegraph.errors import PlanError, StoreError
from tablegraph.files import list_tree
from tablegraph.functions.columns import column, quoted
from tablegraph.operators.frames import empty_table
from tablegraph.operators.joins import lookup_join, prefilter_by_keys
from tablegraph.operators.skew import listed_bytes
from tablegraph.plans.specs import START
from tablegraph.scratch import ObservedWrite, save, scratch_scope
from tablegraph.storage import StoragePath

_DATA_DIR = "data"
_VERSIONS_DIR = "versions"

# Sequence number that orders rows and tombstones: version in the high bits, write ID in the low.
_STAMP_COLUMN = "_stamp"
_WRITE_ID_BITS = 24

# Used unless the session sets a codec. Hash keys take twice the space with Spark's default.
_COMPRESSION_CODEC = "zstd"


class WriteEntry(NamedTuple):
    """Manifest entry for the files one job wrote to ``path``, relative to the store root."""

    path: str
    n_buckets: int = 1
    n_bytes: int | None = None


@dataclass(frozen=True)
class StoredTable:
    """Manifest entry for a table: its schema, data writes and graph metadata (``role``)."""

    schema: dict[str, Any]
    writes: list[WriteEntry]
    role: dict[str, str] = field(default_factory=dict)
    # Tombstone writes, keyed by the JSON-encoded list of their key columns.
    tombstones: dict[str, list[WriteEntry]] = field(default_factory=dict)
    n_written: int = 0
    n_tombstones: int = 0
    bucket_key: str | None = None

    @classmethod
    def from_manifest(cls, entry: dict[str, Any]) -> StoredTable:
        """Parse a manifest entry, treating each of a legacy manifest's ``files`` as one write."""

        def parse_writes(items: list) -> list[WriteEntry]:
            return [
                WriteEntry(item) if isinstance(item, str) else WriteEntry(*item)
                for item in items
            ]

        table = cls(
            **{"writes" if name == "files" else name: entry[name] for name in entry}
        )
        tombstones = {
            key: parse_writes(items) for key, items in table.tombstones.items()
        }
        return replace(table, writes=parse_writes(table.writes), tombstones=tombstones)

    @property
    def all_writes(self) -> list[WriteEntry]:
        return list(chain(self.writes, *self.tombstones.values()))

    @property
    def n_buckets(self) -> int:
        """The maximum bucket count across the table's writes."""
        return max((write.n_buckets for write in self.all_writes), default=1)


def build_node_metadata(label: str, key: str, id_space: str) -> dict[str, str]:
    return {"label": label, "key": key, "id_space": id_space}


def build_edge_metadata(
    rel_type: str, start_space: str, end_space: str
) -> dict[str, str]:
    return {"type": rel_type, "start_space": start_space, "end_space": end_space}


@dataclass
class Snapshot:
    """One version of a store. ``progress`` maps each stream to its last committed batch ID."""

    path: StoragePath
    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read a table. If ``near`` is given, buckets that none of its keys map to may be pruned."""
        if name not in self.tables:
            raise StoreError(
                f"{self.path} has no table {name!r}; it has {sorted(self.tables)}"
            )
        table = self.tables[name]
        key, n_buckets = table.bucket_key, table.n_buckets
        if near is None or n_buckets == 1 or key not in near.columns:
            return self._read_table(table)
        typed_key = column(key).try_cast(
            StructType.fromJson(table.schema)[key].dataType
        )
        bucket_ids = [
            n
            for (n,) in near.select(buckets.bucket(typed_key, n_buckets))
            .distinct()
            .collect()
        ]
        if 2 * len(bucket_ids) > n_buckets:
            return self._read_table(table)
        # Writes with fewer buckets also return rows from pruned buckets. Filter those out, since
        # their tombstones are not read.
        return self._read_table(table, bucket_ids).filter(
            buckets.in_buckets(key, n_buckets, bucket_ids)
        )

    def _read_table(
        self, table: StoredTable, bucket_ids: list[int] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if not table.tombstones:
            return self._read_writes(table.writes, schema, bucket_ids)
        stamp_field = StructField(_STAMP_COLUMN, LongType())
        stored_df = df = self._read_writes(
            table.writes, StructType([*schema, stamp_field]), bucket_ids
        )
        for key_columns_json, writes in table.tombstones.items():
            key_columns = json.loads(key_columns_json)
            tombstone_schema = StructType(
                [*(schema[name] for name in key_columns), stamp_field]
            )
            tombstones_df = self._read_writes(writes, tombstone_schema, bucket_ids)
            latest_df = tombstones_df.groupBy(_build_key_column(key_columns)).agg(
                F.max(_STAMP_COLUMN).alias("_buried")
            )
            keyed_df = df.select("*", _build_key_column(key_columns))
            stored_keys_df = stored_df.select(_build_key_column(key_columns))
            # Rows written before the table's first tombstone have a null sequence number.
            df = lookup_join(keyed_df, latest_df, "_key", "left", like=stored_keys_df)
            df = df.filter(f"_buried IS NULL OR {_STAMP_COLUMN} > _buried").drop(
                "_key", "_buried"
            )
        return df.select(*map(quoted, schema.names))

    def _read_writes(
        self,
        writes: list[WriteEntry],
        schema: StructType,
        bucket_ids: list[int] | None = None,
    ) -> DataFrame:
        def get_folders(write: WriteEntry) -> list[StoragePath]:
            path = self.path / write.path
            return (
                [path]
                if bucket_ids is None
                else buckets.get_bucket_folders(path, write.n_buckets, bucket_ids)
            )

        paths = [folder.escaped for write in writes for folder in get_folders(write)]
        if not paths:
            return empty_table(self.path.spark, schema)
        df = self.path.spark.read.schema(schema).parquet(
            *paths, recursiveFileLookup=True
        )
        sizes = [write.n_bytes for write in writes]
        if (
            bucket_ids is None
            and None not in sizes
            and (actual_bytes := listed_bytes(df)) != sum(sizes)
        ):
            table_dir = (self.path / writes[0].path).parent
            raise StoreError(
                f"a table in {table_dir} has {actual_bytes} bytes, but {sum(sizes)} were stored"
            )
        return df


def _build_key_column(key_columns: Sequence[str]) -> Column:
    return (
        F.struct(*map(quoted, key_columns))
        if len(key_columns) > 1
        else column(key_columns[0])
    ).alias("_key")


class Transaction(Snapshot):
    """The next version of a store, invisible to readers until :meth:`commit`.

    Different tables may be written from different threads.
    """

    def __init__(self, *args: Any):
        super().__init__(*args)
        self._stamps = count(self.version << _WRITE_ID_BITS)

    def put(self, name: str, rows: DataFrame, **role: str) -> int:
        """Create or replace a table and return its row count."""
        self.declare(name, rows.schema, **role)
        return self.append(name, rows)

    def declare(self, name: str, schema: StructType, **role: str) -> None:
        """Create an empty table, replacing any existing table with the same name.

        Node tables are bucketed by their key and edge tables by their start node. Other tables are
        bucketed by the first key used to update them.
        """
        previous_key = self.tables[name].bucket_key if name in self.tables else None
        key = role.get("key", START if "type" in role else previous_key)
        bucket_key = key if key in schema.names else None
        schema_json = schema.toNullable().jsonValue()
        self.tables[name] = StoredTable(schema_json, [], role, bucket_key=bucket_key)

    def append(self, name: str, rows: DataFrame) -> int:
        """Append rows, creating the table if needed, and return the number written."""
        if name not in self.tables:
            self.declare(name, rows.schema)
        return self.append_measured(name, rows)["rows"]

    def append_measured(
        self, name: str, rows: DataFrame, **aggregates: Column
    ) -> dict[str, Any]:
        """Append ``rows`` to a declared table and return the observed metrics.

        Only the table's columns are written, but ``aggregates`` may use any column of ``rows``.
        """
        write, metrics = self._write(name, *self._stamped(rows, name), aggregates)
        self._attach(name, write, metrics["rows"])
        return metrics

    def append_either(
        self, rows: DataFrame, condition: Column, true_table: str, false_table: str
    ) -> tuple[int, int]:
        """Route rows to two declared tables by ``condition`` in one pass and return both counts.

        The tables must have the same schema.
        """
        stamped_df, columns = self._stamped(rows, true_table, false_table)
        routed_df = stamped_df.withColumn("_route", condition)
        key = self.tables[true_table].bucket_key
        if key and self._keyed_by(false_table, key).bucket_key != key:
            raise StoreError(
                f"{true_table!r} and {false_table!r} are bucketed by different keys"
            )
        aggregates = {"matching": F.count_if("_route")}
        write, metrics = self._write(
            true_table, routed_df, columns, aggregates, ["_route"]
        )
        n_true = metrics["matching"]
        n_false = metrics["rows"] - metrics["matching"]
        self._attach(
            true_table, write._replace(path=f"{write.path}/_route=true"), n_true
        )
        self._attach(
            false_table, write._replace(path=f"{write.path}/_route=false"), n_false
        )
        return n_true, n_false

    def rewrite(
        self,
        name: str,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Update the rows matching ``keys_df`` with ``transform``, or delete them if it is None.

        Existing data files are not modified, and the matching buckets are only read if
        ``transform`` uses their rows. ``keys_df`` must be deduplicated and is evaluated several
        times. Matching is null-safe for composite keys.
        """
        key_columns = keys_df.columns
        table = self._keyed_by(name, keys_df.columns[0])
        schema = StructType.fromJson(table.schema)
        keys_df = keys_df.select(
            *(
                column(key).try_cast(schema[key].dataType).alias(key)
                for key in key_columns
            )
        )
        existing_df = self.read(name, near=keys_df if transform else None).select(
            "*", _build_key_column(key_columns)
        )
        existing_df = lookup_join(
            existing_df,
            keys_df.select(_build_key_column(key_columns)),
            "_key",
            "left_semi",
        ).drop("_key")
        if table.writes:
            self._bury(name, keys_df)
        if transform is not None:
            self.append(name, transform(existing_df))
        if 2 * self.tables[name].n_tombstones > self.tables[name].n_written:
            self.put(name, self.read(name).hint("rebalance"), **table.role)

    def merge(
        self,
        name: str,
        updates_df: DataFrame,
        key_columns: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``updates_df`` into a table with one row per key, creating the table if needed.

        ``reduce_fn`` reduces rows with the table's schema to one row per key. It is applied first
        to the updates, then to the union of that result and the existing rows with matching keys.
        """
        if name not in self.tables:
            reduced_df = reduce_fn(updates_df)
            self.declare(name, reduced_df.schema)
            self._keyed_by(name, key_columns[0])
            self.append(name, reduced_df)
            return
        materialized = save(reduce_fn(updates_df))
        if materialized.count:
            reduced_df = materialized.rows
            self.rewrite(
                name,
                reduced_df.select(*key_columns),
                lambda existing_df: reduce_fn(existing_df.unionByName(reduced_df)),
            )
        materialized.discard()

    def append_new(self, name: str, rows: DataFrame, key: str) -> int:
        """Append the rows whose key is not yet in the table. ``rows`` must have unique keys."""
        return self.append(name, self.lacking(name, rows, key))

    def lacking(self, name: str, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key is not in the table."""
        existing_keys_df = self.read(name, near=rows.select(quoted(key))).select(
            quoted(key)
        )
        return rows.join(
            prefilter_by_keys(existing_keys_df, rows, key), key, "left_anti"
        )

    def compact(self, name: str) -> None:
        """Rewrite a table into evenly sized files, applying and dropping its tombstones.

        Node tables are sorted by key so that key lookups can skip most files.
        """
        df, role = self.read(name), self.tables[name].role
        balanced_df = (
            df.orderBy(column(role["key"])) if "key" in role else df.hint("rebalance")
        )
        self.put(name, balanced_df, **role)

    def commit(self) -> Snapshot:
        """Publish the manifest, making this the store's current version."""
        tables = {name: asdict(table) for name, table in sorted(self.tables.items())}
        manifest = json.dumps({"tables": tables, "progress": self.progress})
        try:
            (self.path / _VERSIONS_DIR / f"{self.version:012d}.json").publish_text(
                manifest
            )
        except FileExistsError as error:
            raise StoreError(
                f"another writer has committed version {self.version}"
            ) from error
        return Snapshot(self.path, self.version, dict(self.tables), dict(self.progress))

    def _keyed_by(self, name: str, key: str) -> StoredTable:
        """Set the bucket key for future writes if the table has none, and return the table."""
        if self.tables[name].bucket_key is None:
            self.tables[name] = replace(self.tables[name], bucket_key=key)
        return self.tables[name]

    def _write(
        self,
        name: str,
        rows: DataFrame,
        columns: Sequence[str],
        aggregates: dict[str, Column],
        partition_columns: Sequence[str] = (),
    ) -> tuple[WriteEntry, dict[str, Any]]:
        """Write ``columns`` partitioned by ``partition_columns`` and bucket.

        Return the manifest entry and the observed metrics.
        """
        folder = self._new_folder(name)
        key = self.tables[name].bucket_key
        n_buckets = buckets.estimate_bucket_count(rows) if key in columns else 1
        if n_buckets > 1:
            rows = buckets.repartition_by_bucket(rows, key, n_buckets)
            partition_columns = [*partition_columns, buckets.BUCKET_COLUMN]
        write = ObservedWrite(rows, [*columns, *partition_columns], **aggregates)
        codec = rows.sparkSession.conf.get(
            "spark.sql.parquet.compression.codec", _COMPRESSION_CODEC
        )
        write.writer.partitionBy(*partition_columns).parquet(
            str(self.path / folder), compression=codec
        )
        return WriteEntry(folder, n_buckets), write.figures

    def _bury(self, name: str, keys_df: DataFrame) -> None:
        table = self.tables[name]
        key_columns_json = json.dumps(keys_df.columns)
        tombstones_df = keys_df.withColumn(
            _STAMP_COLUMN, F.lit(next(self._stamps)).cast("long")
        )
        write, metrics = self._write(name, tombstones_df, tombstones_df.columns, {})
        if n_keys := metrics["rows"]:
            writes = [*table.tombstones.get(key_columns_json, ()), self._sized(write)]
            tombstones = {**table.tombstones, key_columns_json: writes}
            n_tombstones = table.n_tombstones + n_keys
            self.tables[name] = replace(
                table, tombstones=tombstones, n_tombstones=n_tombstones
            )

    def _stamped(
        self, rows: DataFrame, *table_names: str
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows and columns to write, with a sequence number if any table has tombstones.

        The sequence number keeps earlier tombstones from deleting the new rows.
        """
        columns = self._columns(table_names[0], rows)
        if not any(self.tables[name].tombstones for name in table_names):
            return rows, columns
        return rows.withColumn(_STAMP_COLUMN, F.lit(next(self._stamps)).cast("long")), [
            *columns,
            _STAMP_COLUMN,
        ]

    def _columns(self, name: str, rows: DataFrame) -> list[str]:
        """Validate that ``rows`` has all table columns with matching types and return their names."""
        schema = StructType.fromJson(self.tables[name].schema)
        expected = {f.name: f.dataType.simpleString() for f in schema}
        actual = {
            column_name: dtype
            for column_name, dtype in rows.dtypes
            if column_name in expected
        }
        if actual != expected:
            raise StoreError(
                f"table {name!r} has the columns {expected}, not {dict(rows.dtypes)}"
            )
        return list(expected)

    def _new_folder(self, name: str) -> str:
        if "/" in name or name.strip(".") == "":
            raise PlanError(f"{name!r} cannot be the name of a stored table")
        return f"{_DATA_DIR}/{name}/{uuid.uuid4().hex}"

    def _sized(self, write: WriteEntry) -> WriteEntry:
        """Return ``write`` with ``n_bytes`` set from the file listing readers use. Opens no files."""
        scan_df = self._read_writes(
            [write], StructType([StructField(_STAMP_COLUMN, LongType())])
        )
        return write._replace(n_bytes=listed_bytes(scan_df))

    def _attach(self, name: str, write: WriteEntry, n_rows: int) -> None:
        if n_rows:
            table = self.tables[name]
            writes = [*table.writes, self._sized(write)]
            self.tables[name] = replace(
                table, writes=writes, n_written=table.n_written + n_rows
            )


class GraphStore:
    """A graph stored in one directory. Node and relationship tables are named by their folders."""

    def __init__(self, spark: SparkSession, path: str | StoragePath):
        if path is None or not str(path).strip():
            raise PlanError("a folder for the stored graph is required")
        self.spark = spark
        self.path = StoragePath(spark, path)

    def current(self) -> Snapshot:
        """Return the latest snapshot, or an empty version 0 if nothing has been committed."""
        manifest_paths = (self.path / _VERSIONS_DIR).glob("[0-9]*.json")
        if not manifest_paths:
            return Snapshot(self.path)
        manifest = manifest_paths[-1].read_json()
        tables = {
            name: StoredTable.from_manifest(entry)
            for name, entry in manifest["tables"].items()
        }
        version = int(manifest_paths[-1].name.removesuffix(".json"))
        return Snapshot(self.path, version, tables, manifest["progress"])

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    def edit(self) -> Transaction:
        """Begin a transaction based on the current snapshot."""
        base = self.current()
        return Transaction(self.path, base.version + 1, base.tables, base.progress)

    def replace_all(self) -> Transaction:
        """Begin an empty transaction that overwrites the whole store on commit."""
        return Transaction(self.path, self.current().version + 1)

    def unused_files(self) -> list[str]:
        """List data files that the current version does not reference.

        They are safe to delete once no job is using the store.
        """
        tables = self.current().tables.values()
        referenced_paths = {
            PurePosixPath(write.path) for table in tables for write in table.all_writes
        }
        with scratch_scope():
            files_df = list_tree(self.path / _DATA_DIR).filter(
                F.col("path").endswith(".parquet")
            )
            data_files = (
                PurePosixPath(_DATA_DIR, file.path)
                for file in files_df.toLocalIterator()
            )
            return sorted(
                str(file)
                for file in data_files
                if referenced_paths.isdisjoint([file, *file.parents])
            )
