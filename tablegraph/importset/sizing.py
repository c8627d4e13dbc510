"""Resize data files to a target byte size by splitting and merging them at record boundaries.

Tasks copy byte ranges directly from the old files to the new ones. Only range metadata is
shuffled; records are never parsed into values or modified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.errors import DataError
from tablegraph.files import TaskFolder, FileListing, list_folders
from tablegraph.functions.columns import column
from tablegraph.importset.boundaries import compute_record_slices, with_framing
from tablegraph.importset.grammar import RecordGrammar
from tablegraph.operators.ordering import with_offset
from tablegraph.storage import StoragePath
from tablegraph.workers import Item, map_work_items

DEFAULT_FILE_BYTES = 256 << 20

# Files up to this multiple of the target size are not worth rewriting.
FILE_SIZE_TOLERANCE = 1.25


def mean_record_bytes(records: DataFrame) -> float:
    """Return the mean record size in bytes as text, excluding the small quoting overhead.

    The mean covers all records, so a rows-per-file limit derived from it gives roughly the right
    number of files regardless of how wide and narrow records are ordered.
    """
    string_cols = (column(name).cast("string") for name in records.columns)
    means = records.agg(
        *(F.avg(F.nvl(F.octet_length(col), F.lit(0))) for col in string_cols)
    ).first()
    return sum((mean or 0) + len(",") for mean in means)


def split_large_files(
    folder: StoragePath, grammar: RecordGrammar | None, file_bytes: int
) -> list[str]:
    """Split oversized files into evenly sized parts in the same folder.

    Returns the paths of the original files, which are not deleted.
    """
    too_large = F.col("size_bytes") > FILE_SIZE_TOLERANCE * file_bytes
    files = FileListing.of(
        list_folders(folder, [""]).filter(too_large & F.col("path").endswith(".csv"))
    )
    if not files.n_files:
        return []
    root = TaskFolder.of(folder)
    step = f"ceil(size_bytes / ceil(size_bytes / {file_bytes}))"
    path_expr = f"format_string('%s-%05d.csv', left(path, length(path) - 4), range_start DIV {step})"
    slices = compute_record_slices(
        root, files, grammar, F.expr(f"sequence(0L, size_bytes - 1, {step})")
    )
    pieces = slices.join(files.rows, "path").selectExpr(
        f"{path_expr} AS new_path", "path", "start", "stop", "false AS add_break"
    )
    _assemble_files(pieces, root, root, files.n_tasks, files.n_bytes)
    return [path for (path,) in files.rows.select("path").collect()]


def repack_files(
    source: StoragePath,
    files: FileListing,
    grammars: dict[str, RecordGrammar],
    target: StoragePath,
    file_bytes: int,
) -> FileListing:
    """Repack ``files`` from the table folders in ``source`` into matching folders in ``target``.

    Each folder's records are concatenated in file order. The n-th output file gets the records
    that start in the n-th range of ``file_bytes``, so it exceeds that size by less than its last
    record. Missing trailing LFs are added and byte order marks are stripped. ``grammars`` has an
    entry for each folder that may contain multiline records.
    """
    root = TaskFolder.of(source)
    framed_df = FileListing.of(with_framing(root, files)).rows.selectExpr(
        "*",
        "substring_index(path, '/', 1) AS folder",
        "size_bytes - mark_bytes + int(unterminated) AS n_bytes",
    )
    offsets = FileListing.of(
        with_offset(framed_df, "folder", ["path"], "n_bytes", "offset")
    )
    first_split = f"mark_bytes + {file_bytes} - offset % {file_bytes}"
    splits = f"sequence({first_split}, size_bytes - 1, {file_bytes}L)"

    def compute_slices(files_df: DataFrame, grammar: RecordGrammar | None) -> DataFrame:
        listing = FileListing(
            files_df, offsets.n_files, offsets.n_bytes, offsets.largest
        )
        split_points = F.expr(f"if({first_split} < size_bytes, {splits}, array())")
        return compute_record_slices(root, listing, grammar, split_points)

    slices = compute_slices(offsets.rows.filter(~F.col("folder").isin(*grammars)), None)
    for folder, grammar in grammars.items():
        slices = slices.union(
            compute_slices(offsets.rows.filter(F.col("folder") == folder), grammar)
        )
    file_index = f"(offset + greatest(range_start - mark_bytes, 0)) DIV {file_bytes}"
    pieces = slices.join(offsets.rows, "path").selectExpr(
        f"format_string('%s/part-%06d.csv', folder, {file_index}) AS new_path",
        "path",
        "greatest(start, mark_bytes) AS start",
        "stop",
        "unterminated AND stop = size_bytes AS add_break",
    )
    (expected_bytes,) = offsets.rows.agg(F.nvl(F.sum("n_bytes"), F.lit(0))).first()
    return _assemble_files(
        pieces.filter("start < stop"),
        root,
        TaskFolder.of(target),
        files.n_tasks,
        expected_bytes,
    )


def _assemble_files(
    pieces: DataFrame,
    source: TaskFolder,
    target: TaskFolder,
    n_tasks: int,
    expected_bytes: int,
) -> FileListing:
    """Write each ``new_path`` from its byte ranges and validate the total bytes written."""
    sorted_df = pieces.repartition(n_tasks, "new_path").sortWithinPartitions(
        *pieces.columns
    )
    write_partition = partial(_write_files, source, target)
    written = FileListing.of(
        map_work_items(sorted_df, write_partition, "path string, size_bytes bigint")
    )
    if written.n_bytes != expected_bytes:
        raise DataError(
            f"wrote {written.n_bytes} of {expected_bytes} bytes of {source.location}"
        )
    return written


def _write_files(
    source: TaskFolder, target: TaskFolder, pieces: Iterator[Item]
) -> Iterator[tuple]:
    def read_blocks(file_pieces: Iterable[Item]) -> Iterator[bytes]:
        for piece in file_pieces:
            yield from source.blocks(piece.path, piece.start, piece.stop)
            if piece.add_break:
                yield b"\n"

    for path, file_pieces in groupby(pieces, key=lambda piece: piece.new_path):
        yield path, target.publish(path, read_blocks(file_pieces))
