"""Index record boundaries so that a file of multi-line records can be read in parallel.

Whether a line starts a record or is inside a quoted field depends on all preceding bytes, so each
byte range is first summarised under both assumptions. A backward scan over a file's summaries
determines which record left open at the end of a range turns out to be valid, and a forward prefix
scan then gives the actual parser state at the start of each range. The resulting slices can be
parsed independently and yield exactly the same records and malformed lines as a sequential read.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.files import TaskFolder, FileListing
from tablegraph.importset.grammar import CLOSED, FAILED, OPEN, RecordGrammar
from tablegraph.workers import Item, map_work_items, map_items_to_columns

_PROBE_BYTES = 64 << 10
_BATCH_RECORDS = 20_000

_SUMMARY_SCHEMA = (
    "path string, size_bytes bigint, range_start bigint, first_byte bigint, n_lines bigint,"
    " fate string, n_commas bigint, rest_bytes bigint, rest_lines bigint,"
    " open_if_outside array<bigint>, open_if_inside array<bigint>"
)
_RECORD_SCHEMA = (
    "path string, line_no bigint, n_bytes bigint, broken boolean, record binary"
)


def compute_record_slices(
    root: TaskFolder,
    files: FileListing,
    grammar: RecordGrammar | None,
    split_offsets: Column | None = None,
) -> DataFrame:
    """Return each slice's ``path``, ``range_start``, ``start``, ``stop`` and first ``line_no``.

    A slice contains the records that start in its byte range, and a file's slices cover it without
    gaps or overlaps. Ranges start at fixed intervals and at the offsets in the ``split_offsets``
    array. Without a ``grammar``, every line is a record, I/O is minimal and lines are not numbered.
    """
    range_bytes = files.range_bytes
    non_empty_files = files.rows.filter("size_bytes > 0")
    if split_offsets is None and files.largest <= range_bytes:
        whole_file_exprs = (
            "0L AS range_start",
            "0L AS start",
            "size_bytes AS stop",
            "1L AS line_no",
        )
        return non_empty_files.selectExpr("path", *whole_file_exprs)
    starts = F.expr(f"sequence(0L, size_bytes - 1, {range_bytes}L)")
    if split_offsets is not None:
        starts = F.sort_array(F.array_union(starts, split_offsets))
    stops = "array_append(slice(start, 2, size(start)), size_bytes) AS stop"
    ranges = (
        non_empty_files.select("path", "size_bytes", starts.alias("start"))
        .selectExpr("*", stops)
        .selectExpr("path", "size_bytes", "inline(arrays_zip(start, stop))")
    )
    summaries = map_work_items(
        files.spread(ranges), partial(_summarise_ranges, root, grammar), _SUMMARY_SCHEMA
    )
    return _resolve_slices(summaries, grammar.n_commas if grammar else 0)


def read_records(
    root: TaskFolder, files: FileListing, grammar: RecordGrammar
) -> DataFrame:
    """Read the files into one row per record or malformed line.

    Returns ``path``, ``line_no``, ``n_bytes``, the ``broken`` flag and the raw ``record`` bytes.
    """

    def split_slices(slices: Iterator[Item]) -> Iterator[tuple]:
        for file_slice in slices:
            data = b"".join(
                root.blocks(file_slice.path, file_slice.start, file_slice.stop)
            )
            yield from _split_slice(grammar, file_slice.path, file_slice.line_no, data)

    return map_items_to_columns(
        files.spread(compute_record_slices(root, files, grammar)),
        split_slices,
        _RECORD_SCHEMA,
    )


def split_whole_files(files: DataFrame, grammar: RecordGrammar) -> DataFrame:
    """Like :func:`read_records`, for files Spark has already read as ``path`` and ``content``."""

    def split_files(items: Iterator[Item]) -> Iterator[tuple]:
        for file in items:
            yield from _split_slice(grammar, file.path, 1, file.content)

    return map_items_to_columns(files, split_files, _RECORD_SCHEMA)


def with_framing(root: TaskFolder, files: FileListing) -> DataFrame:
    """Check each file for a byte order mark (BOM) and a missing trailing newline.

    Returns ``path``, ``size_bytes``, the BOM length ``mark_bytes`` and the ``unterminated`` flag.
    """

    def probe_files(items: Iterator[Item]) -> Iterator[tuple]:
        for item in items:
            with root.open(item.path) as file:
                head = file.read_at(len(BOM_UTF8), 0)
                tail = file.read_at(1, max(item.size_bytes - 1, 0))
            bom_bytes = _bom_length(head)
            yield item.path, item.size_bytes, bom_bytes, item.size_bytes > bom_bytes and tail != b"\n"

    schema = "path string, size_bytes bigint, mark_bytes bigint, unterminated boolean"
    return map_work_items(files.spread(files.rows), probe_files, schema)


def _resolve_slices(summaries: DataFrame, n_commas: int) -> DataFrame:
    """Resolve slice boundaries with window functions over one small summary row per range."""
    forward_window = Window.partitionBy("path").orderBy("range_start")
    cumulative_window = forward_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    backward_window = Window.partitionBy("path").orderBy(F.desc("range_start"))
    lookahead_window = backward_window.rowsBetween(Window.unboundedPreceding, -1)

    # A record left open at the end of a range is valid if later commas complete its field count.
    closing_range = F.expr(f"if(fate = '{OPEN}', NULL, struct(fate, commas))")
    required_commas = (
        f"if(closing.fate = '{CLOSED}', {n_commas} - (closing.commas - commas), -1)"
    )
    ends_inside_exprs = {
        "if_outside": F.expr(f"array_contains(open_if_outside, {required_commas})"),
        "if_inside": F.expr(
            f"fate = '{OPEN}' OR array_contains(open_if_inside, {required_commas})"
        ),
    }
    # Each range resets, preserves or flips the parser state, so the state is determined by the
    # last reset and the parity of the flips since then.
    flip_count = F.count_if(F.expr("if_outside AND NOT if_inside")).over(
        cumulative_window
    )
    reset_value = F.expr("if(if_outside = if_inside, int(if_inside) + flips, NULL)")
    ends_inside = (
        F.nvl(F.last(reset_value, True).over(cumulative_window), F.lit(0))
        + F.col("flips")
    ) % 2 == 1
    return (
        summaries.withColumn("commas", F.sum("n_commas").over(cumulative_window))
        .withColumn("closing", F.last(closing_range, True).over(lookahead_window))
        .withColumns(ends_inside_exprs)
        .withColumns(
            {"flips": flip_count, "lines": F.sum("n_lines").over(cumulative_window)}
        )
        .withColumn("ends_inside", ends_inside)
        .withColumn("inside", F.lag("ends_inside", 1, False).over(forward_window))
        .filter(f"first_byte IS NOT NULL AND (NOT inside OR fate = '{CLOSED}')")
        .selectExpr(
            "path",
            "size_bytes",
            "range_start",
            "first_byte + if(inside, rest_bytes, 0) AS start",
            "1 + lines - n_lines + if(inside, rest_lines, 0) AS line_no",
        )
        .withColumn("stop", F.nvl(F.lead("start").over(forward_window), "size_bytes"))
        .filter("start < stop")
        .select("path", "range_start", "start", "stop", "line_no")
    )


def _summarise_ranges(
    root: TaskFolder, grammar: RecordGrammar | None, ranges: Iterator[Item]
) -> Iterator[tuple]:
    for byte_range in ranges:
        first_byte, data = 0, b""
        if byte_range.stop - byte_range.start < byte_range.size_bytes:
            with root.open(byte_range.path) as file:
                first_byte = _find_line_start(file, byte_range.start, byte_range.stop)
                if grammar and first_byte < byte_range.stop:
                    end = _find_line_start(file, byte_range.stop, byte_range.size_bytes)
                    data = file.read_at(end - first_byte, first_byte)
        range_info = (
            byte_range.path,
            byte_range.size_bytes,
            byte_range.start,
            first_byte if first_byte < byte_range.stop else None,
        )
        if not grammar:
            yield *range_info, None, FAILED, 0, 0, 0, [], []
            continue
        status, n_commas, rest_bytes = grammar.continuation(data)
        open_if_outside = grammar.unfinished(
            data, 0 if byte_range.start else _bom_length(data)
        )
        open_if_inside = (
            grammar.unfinished(data, rest_bytes) if status == CLOSED else []
        )
        n_lines = data.count(b"\n")
        rest_lines = data.count(b"\n", 0, rest_bytes)
        yield *range_info, n_lines, status, n_commas, rest_bytes, rest_lines, open_if_outside, open_if_inside


def _find_line_start(file: pa.NativeFile, start: int, limit: int) -> int:
    """Return the offset of the first line starting at or after ``start``, capped at ``limit``."""
    if start in (0, limit):
        return start
    for offset in range(start - 1, limit, _PROBE_BYTES):
        if (
            newline_index := file.read_at(
                min(_PROBE_BYTES, limit - offset), offset
            ).find(b"\n")
        ) >= 0:
            return offset + newline_index + 1
    return limit


def _bom_length(head: bytes) -> int:
    return len(BOM_UTF8) * head.startswith(BOM_UTF8)


def _split_slice(
    grammar: RecordGrammar, path: str, line_no: int, data: bytes
) -> Iterator[tuple]:
    """Yield a slice's records as columnar batches, using zero-copy views of ``data``."""
    start = _bom_length(data) if line_no == 1 else 0
    newline_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))
    record_boundaries = grammar.units(data, start)
    while batch := list(islice(record_boundaries, _BATCH_RECORDS)):
        ends, is_malformed = zip(*batch)
        offsets = np.array([start, *ends])
        buffers = (offsets - start).astype(np.int32), memoryview(data)[start : ends[-1]]
        records = pa.Array.from_buffers(
            pa.binary(), len(ends), [None, *map(pa.py_buffer, buffers)]
        )
        line_numbers = line_no + np.searchsorted(newline_offsets, offsets[:-1])
        yield pa.repeat(path, len(ends)), line_numbers, np.diff(
            offsets
        ), is_malformed, records
        start = ends[-1]
