"""Copy an import set to the staging folder that a bulk loader reads from."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.errors import DataError, LayoutError
from tablegraph.files import TaskFolder, FileListing, list_tree
from tablegraph.importset import ImportSet
from tablegraph.scratch import save
from tablegraph.session import run_steps
from tablegraph.storage import StoragePath
from tablegraph.workers import Item, map_work_items

COPIED = "copied"
KEPT = "kept"
REPLACED = "replaced"

_MAX_EXAMPLES = 5
_TRANSFER_RESULT_SCHEMA = (
    "path string, n_bytes bigint, sha256 string, action string, verified boolean"
)


def stage_import_set(import_set: ImportSet, staging_path: StoragePath) -> DataFrame:
    """Sync the import set to ``<staging_path>/<dataset>`` as a byte-for-byte copy.

    Files are copied recursively, including hidden ones, and all listing and copying runs on the
    executors. Returns each file's ``path``, ``n_bytes``, ``sha256`` and ``action``: ``copied`` if
    it was missing, ``kept`` if it was already identical, and ``replaced`` otherwise. Rerun to
    resume an interrupted transfer. Each staged file is read back and verified against its source.

    A loader ingests all files it finds, so nothing is copied if ``staging_path`` has other content.
    """
    source = import_set.path.absolute
    spark = import_set.spark
    target = staging_path / source.name
    if not source.exists():
        raise LayoutError(f"there is no import set at {source}")
    if source.overlaps(staging_path):
        raise LayoutError("the staging folder and the set must not lie in one another")
    if extra_entries := [
        entry.name for entry in staging_path.glob("*") if entry.name != source.name
    ]:
        raise LayoutError(
            f"{staging_path} holds more than {source.name}: {extra_entries[:_MAX_EXAMPLES]}"
        )
    files, staged_df = run_steps(
        spark, lambda: FileListing.of(list_tree(source)), lambda: list_tree(target)
    )
    if extra_files := staged_df.join(files.rows, "path", "left_anti").take(
        _MAX_EXAMPLES
    ):
        raise LayoutError(
            f"{target} holds files that the set lacks: {[f.path for f in extra_files]}"
        )

    target.make_folder()
    transfer = partial(_transfer_files, TaskFolder.of(source), TaskFolder.of(target))
    results = save(
        map_work_items(files.spread(files.rows), transfer, _TRANSFER_RESULT_SCHEMA),
        differing=F.min(F.when(~F.col("verified"), F.col("path"))),
    )
    if mismatched_path := results.figures["differing"]:
        raise DataError(f"the staged {mismatched_path} differs from its source")
    return results.rows.drop("verified")


def _transfer_files(
    source: TaskFolder, target: TaskFolder, files: Iterator[Item]
) -> Iterator[tuple]:
    for file in files:
        path, size = file.path, file.size_bytes
        existing_size = target.size(path)
        if existing_size == size and (
            digest := _file_digest(target, path)
        ) == _file_digest(source, path):
            yield path, size, digest, KEPT, True
            continue
        # Write in place, so an interrupted transfer leaves a truncated file, never an orphaned one.
        source_hash = hashlib.sha256()
        bytes_written = target.write(
            path, (source_hash.update(block) or block for block in source.blocks(path))
        )
        digest = _file_digest(target, path)
        verified = digest == source_hash.hexdigest() and bytes_written == size
        yield path, bytes_written, digest, (
            COPIED if existing_size is None else REPLACED
        ), verified


def _file_digest(folder: TaskFolder, path: str) -> str:
    digest = hashlib.sha256()
    for block in folder.blocks(path):
        digest.update(block)
    return digest.hexdigest()
