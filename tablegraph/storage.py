"""Path utilities for small metadata files on any Hadoop-compatible file system.

Table data is always read and written by Spark tasks. This module only lists directories and
handles headers, markers and manifests, which are too small to justify a Spark job.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

_GLOB_SPECIAL_CHARS = re.compile(r"([\\*?\[\]{}])")


class StoragePath:
    """A file or directory path with the subset of ``pathlib`` operations the library needs."""

    def __init__(self, spark: SparkSession, location: str | StoragePath):
        self.spark = spark
        self._location = str(location)
        # Looking up the Hadoop FileSystem is slow, so cache it and share it with child paths.
        self._connections: list = getattr(location, "_connections", [])

    def __str__(self) -> str:
        return self._location

    def __repr__(self) -> str:
        return f"StoragePath({self._location!r})"

    def __truediv__(self, name: str) -> StoragePath:
        separator = "" if self._location.endswith("/") else "/"
        child = StoragePath(self.spark, f"{self._location}{separator}{name}")
        child._connections = self._connections
        return child

    @property
    def name(self) -> str:
        return self._location.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        return StoragePath(self.spark, self._location.rstrip("/").rpartition("/")[0])

    @property
    def escaped(self) -> str:
        """The path with glob characters escaped, since Spark readers treat every path as a glob."""
        return _GLOB_SPECIAL_CHARS.sub(r"\\\1", self._location)

    @property
    def absolute(self) -> StoragePath:
        """The fully qualified path: an absolute local path or a URI."""
        qualified = self._file_system.makeQualified(self._path).toString()
        return StoragePath(self.spark, qualified.removeprefix("file:"))

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def overlaps(self, other: StoragePath) -> bool:
        """Return whether the two paths are equal or one contains the other."""
        first, second = sorted(
            f"{str(path.absolute).rstrip('/')}/" for path in (self, other)
        )
        return second.startswith(first)

    def size(self) -> int:
        """The bytes of this file or of all files below; 0 if it does not exist."""
        return (
            self._file_system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def folders(self) -> list[str]:
        """Names of the folders directly inside, sorted; none if this folder does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._path)
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def count(self, pattern: str) -> int:
        """Count the entries :meth:`glob` would return, without fetching their names."""
        matches = self._matches(pattern)
        return 0 if matches is None else len(matches)

    def glob(self, pattern: str) -> list[StoragePath]:
        """Return the sorted paths that match ``pattern``, relative to this directory."""
        matches = self._matches(pattern)
        depth = pattern.count("/") + 1
        if matches is None:
            return []
        # Joining in the JVM takes one Py4J call, whereas iterating would take several per file.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        path_iter = self._java(
            "org.apache.commons.collections4.IteratorUtils"
        ).getIterator(paths)
        listing = self._java("org.apache.commons.lang3.StringUtils").join(
            path_iter, "\0"
        )
        names = (
            "/".join(path.split("/")[-depth:]) for path in listing.split("\0") if path
        )
        return [self / name for name in sorted(names)]

    def walk(self) -> Iterator[tuple[str, int, int]]:
        """Recursively yield each file's relative path, size in bytes and modification time in ms."""
        if not self.exists():
            return
        for status in self._file_system.listStatus(self._path):
            name = status.getPath().getName()
            if status.isDirectory():
                for path, size, mtime in (self / name).walk():
                    yield f"{name}/{path}", size, mtime
            else:
                yield name, status.getLen(), status.getModificationTime()

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            content = self._java("org.apache.commons.io.IOUtils").toByteArray(stream)
        finally:
            stream.close()
        return bytes(content).decode("utf-8-sig")

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def write_bytes(self, content: bytes) -> None:
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_json(self, value: Any) -> None:
        self.write_text(json.dumps(value))

    def publish_text(self, text: str) -> None:
        """Create this file atomically by renaming a temp file. Fail if it already exists."""
        if self.exists():
            raise FileExistsError(self._location)
        temp_path = self.parent / f".{uuid.uuid4().hex}.tmp"
        temp_path.write_text(text)
        temp_path.move_to(self)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def copy_to(self, target: StoragePath) -> None:
        source_fs = self._file_system
        hadoop_conf = self._file_system.getConf()
        file_util = self._java("org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            source_fs, self._path, target._file_system, target._path, False, hadoop_conf
        )

    def move_to(self, target: StoragePath) -> None:
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def retract(self) -> None:
        """Delete a file written by the current run. Fails on a non-empty directory."""
        self._file_system.delete(self._path, False)

    @cached_property
    def _path(self):
        return self._hadoop_path(self._location)

    @property
    def _file_system(self):
        if not self._connections:
            hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
            self._connections.append(self._path.getFileSystem(hadoop_conf))
        return self._connections[0]

    def _matches(self, pattern: str):
        return self._file_system.globStatus(
            self._hadoop_path(f"{self.escaped}/{pattern}")
        )

    def _hadoop_path(self, location: str):
        return self._java("org.apache.hadoop.fs.Path")(location)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class TemporaryFolder(StoragePath):
    """A uniquely named temp directory, the only kind of directory the library deletes."""

    def __init__(self, parent: StoragePath):
        super().__init__(parent.spark, parent / f"tmp-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        """Delete the directory on application exit, so DataFrames can read it until then."""
        self._file_system.deleteOnExit(self._path)
