"""List, read and copy files on the executors instead of the driver.

Spark's readers skip hidden files and cannot seek to a byte offset. Tasks therefore open such files
through Arrow's file systems, which take their credentials from the executors' environment. If a
folder is only accessible through Spark's connectors, listing and copying fall back to the driver.
"""

from __future__ import annotations

import json
import math
import posixpath
import uuid
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.errors import PlanError
from tablegraph.operators.frames import literal_table
from tablegraph.scratch import read_materialized_tables, save, create_scratch_folder
from tablegraph.settings import DIRECT_FILE_ACCESS, RANGE_BYTES
from tablegraph.storage import StoragePath
from tablegraph.workers import Item, map_work_items

_BLOCK_BYTES = 4 << 20
_MIN_RANGE_BYTES = 64 << 10

# Maps each supported Hadoop URI scheme to its Arrow equivalent.
_SCHEMES = {
    "abfs": "abfs",
    "abfss": "abfss",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "viewfs": "viewfs",
}

# Target number of files or bytes per task, and the maximum subfolders a task recurses into.
_FILES_PER_TASK = 2_000
_BYTES_PER_TASK = 128 << 20
_FOLDERS_PER_TASK = 32

_LISTING_SCHEMA = "path string, size_bytes bigint, modified_ms bigint"


@dataclass(frozen=True)
class TaskFolder:
    """A folder handle for use inside Spark tasks. All paths are relative to the folder."""

    location: str

    @classmethod
    def of(cls, path: StoragePath) -> TaskFolder:
        if not supports_direct_access(path):
            raise PlanError(f"tasks cannot open {path}: see {DIRECT_FILE_ACCESS.name}")
        return cls(str(path.absolute))

    def entries(self, folder: str) -> list[fs.FileInfo]:
        """List the direct children of ``folder``, or return an empty list if it is missing."""
        return self._system.get_file_info(
            fs.FileSelector(self._full(folder), allow_not_found=True)
        )

    def size(self, path: str) -> int | None:
        """Return the file size in bytes, or ``None`` if the file does not exist."""
        return self._system.get_file_info(self._full(path)).size

    def open(self, path: str) -> pa.NativeFile:
        return self._system.open_input_file(self._full(path))

    def mapped(self, path: str) -> pa.Buffer:
        """Return a whole file as a buffer. Local files are memory-mapped and paged in on demand."""
        is_local = self._system.type_name == "local"
        with pa.memory_map(self._full(path)) if is_local else self.open(path) as file:
            return file.read_buffer()

    def blocks(
        self, path: str, start: int = 0, stop: int | None = None
    ) -> Iterator[bytes]:
        """Yield the contents of a file or byte range in blocks of bounded size."""
        with self.open(path) as file:
            stop = file.size() if stop is None else stop
            for offset in range(start, stop, _BLOCK_BYTES):
                yield file.read_at(min(_BLOCK_BYTES, stop - offset), offset)

    def write(self, path: str, blocks: Iterable[bytes]) -> int:
        """Create or overwrite a file and return the number of bytes written."""
        if self._has_folders:
            self._system.create_dir(posixpath.dirname(self._full(path)))
        with self._system.open_output_stream(
            self._full(path), compression=None
        ) as file:
            return sum(map(file.write, blocks))

    def publish(self, path: str, blocks: Iterable[bytes]) -> int:
        """Like :meth:`write`, but atomic: failed or duplicate tasks never leave a partial file."""
        if not self._has_folders:
            return self.write(path, blocks)
        temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.tmp")
        bytes_written = self.write(temp_path, blocks)
        self._system.move(self._full(temp_path), self._full(path))
        return bytes_written

    @property
    def _has_folders(self) -> bool:
        """False for object stores, which have no directories and only expose complete files."""
        return self._system.type_name not in ("s3", "gcs")

    @property
    def _system(self) -> fs.FileSystem:
        return self._opened[0]

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        scheme, separator, rest = self.location.partition("://")
        if not separator:
            return fs.LocalFileSystem(), self.location
        return fs.FileSystem.from_uri(f"{_SCHEMES[scheme]}://{quote(rest, safe='/:@')}")

    def _full(self, path: str) -> str:
        return posixpath.join(self._opened[1], path).rstrip("/")


@dataclass(frozen=True)
class FileListing:
    """A materialized file listing (``path`` and ``size_bytes``) with summary statistics."""

    rows: DataFrame
    n_files: int
    n_bytes: int
    largest: int

    @classmethod
    def of(cls, files: DataFrame) -> FileListing:
        materialized = save(
            files, total=F.sum("size_bytes"), largest=F.max("size_bytes")
        )
        total_bytes, max_bytes = (
            materialized.figures[name] or 0 for name in ("total", "largest")
        )
        return cls(materialized.rows, materialized.count, total_bytes, max_bytes)

    def spread(self, work_items: DataFrame) -> DataFrame:
        """Repartition per-file or per-range work items evenly across ``n_tasks`` tasks."""
        return work_items.repartition(self.n_tasks)

    @property
    def range_bytes(self) -> int:
        """The byte range size for reading the files, reduced if cores would otherwise be idle."""
        bytes_per_core = max(self.n_bytes // self._n_cores, _MIN_RANGE_BYTES)
        return min(RANGE_BYTES.get(self.rows.sparkSession), bytes_per_core)

    @property
    def n_tasks(self) -> int:
        tasks_for_volume = (
            self.n_bytes / _BYTES_PER_TASK + self.n_files / _FILES_PER_TASK
        )
        tasks_for_parallelism = min(
            self._n_cores, max(self.n_bytes / self.range_bytes, self.n_files)
        )
        return math.ceil(max(tasks_for_volume, tasks_for_parallelism, 1))

    @property
    def _n_cores(self) -> int:
        return self.rows.sparkSession.sparkContext.defaultParallelism


def supports_direct_access(path: StoragePath) -> bool:
    location = str(path.absolute)
    is_supported = location.startswith("/") or location.partition("://")[0] in _SCHEMES
    return is_supported and bool(DIRECT_FILE_ACCESS.get(path.spark))


def list_folders(root: StoragePath, folders: Sequence[str]) -> DataFrame:
    """List the files in ``folders`` non-recursively.

    Returns each file's ``path`` relative to ``root``, ``size_bytes`` and ``modified_ms``.
    """
    if not supports_direct_access(root):
        driver_entries = (
            (posixpath.join(folder, name), *stats)
            for folder in folders
            for name, *stats in (root / folder).walk()
            if "/" not in name
        )
        return _write_paged_listing(root, driver_entries)
    folders_df = literal_table(
        root.spark, [(folder,) for folder in folders], "path string"
    )
    if len(folders) > _FOLDERS_PER_TASK:
        folders_df = folders_df.repartition(math.ceil(len(folders) / _FOLDERS_PER_TASK))
    entries = map_work_items(
        folders_df, partial(_list_partition, TaskFolder.of(root), 0), _LISTING_SCHEMA
    )
    return entries.filter("size_bytes IS NOT NULL")


def list_tree(root: StoragePath) -> DataFrame:
    """Like :func:`list_folders`, but recursive. The result is empty if ``root`` does not exist.

    Each task recurses into a limited number of subfolders and defers the rest to the next pass, so
    a small tree takes one job and a large one is listed in parallel by all executors.
    """
    if not supports_direct_access(root):
        return _write_paged_listing(root, root.walk())
    list_entries = partial(_list_partition, TaskFolder.of(root), _FOLDERS_PER_TASK)
    pending = literal_table(root.spark, [("",)], "path string")
    listings = []
    is_folder = F.col("size_bytes").isNull()
    while True:
        listings.append(
            save(
                map_work_items(pending, list_entries, _LISTING_SCHEMA),
                folders=F.count_if(is_folder),
            )
        )
        if not (n_folders := listings[-1].figures["folders"]):
            return read_materialized_tables(listings).filter(~is_folder)
        n_cores = root.spark.sparkContext.defaultParallelism
        n_partitions = max(min(n_folders, n_cores), n_folders // _FILES_PER_TASK)
        pending = (
            listings[-1].rows.filter(is_folder).select("path").repartition(n_partitions)
        )


def copy_files(files: DataFrame, source: StoragePath, target: StoragePath) -> None:
    """Copy the file at each row's ``path`` in ``source`` to its ``new_path`` in ``target``."""
    if not (supports_direct_access(source) and supports_direct_access(target)):
        for file in files.toLocalIterator():
            (source / file.path).copy_to(target / file.new_path)
        return
    listing = FileListing.of(files)
    copy_partition = partial(
        _copy_partition, TaskFolder.of(source), TaskFolder.of(target)
    )
    save(
        map_work_items(
            listing.spread(listing.rows), copy_partition, "size_bytes bigint"
        )
    ).discard()


def _list_partition(
    root: TaskFolder, budget: int, folders: Iterator[Item]
) -> Iterator[tuple]:
    """Yield files, recursing into up to ``budget`` subfolders; yield the rest with a null size."""
    pending = deque(folder.path for folder in folders)
    while pending:
        folder = pending.popleft()
        for entry in root.entries(folder):
            path = posixpath.join(folder, entry.base_name)
            if entry.is_file:
                yield path, entry.size, (entry.mtime_ns or 0) // 1_000_000
            elif budget:
                budget -= 1
                pending.append(path)
            else:
                yield path, None, None


def _copy_partition(
    source: TaskFolder, target: TaskFolder, files: Iterator[Item]
) -> Iterator[tuple]:
    for file in files:
        yield (target.publish(file.new_path, source.blocks(file.path)),)


def _write_paged_listing(root: StoragePath, entries: Iterator[tuple]) -> DataFrame:
    """Write a driver-side listing in pages to bound memory use, and read it as a DataFrame."""
    pages_dir = create_scratch_folder(root.spark)
    column_names = ("path", "size_bytes", "modified_ms")
    for page_number in count():
        if not (page := list(islice(entries, _FILES_PER_TASK))):
            break
        lines = (json.dumps(dict(zip(column_names, entry))) for entry in page)
        (pages_dir / f"{page_number}.json").write_text("\n".join(lines))
    return root.spark.read.schema(_LISTING_SCHEMA).json(pages_dir.escaped)
