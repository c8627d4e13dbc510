"""Byte-level reconciliation of a load against its input data files.

The files are listed independently of the read, so a file that was skipped, partially read or
modified during the read shows up as a discrepancy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.errors import DataError
from tablegraph.files import TaskFolder, FileListing, supports_direct_access
from tablegraph.importset import ImportSet, TableFolder
from tablegraph.importset.boundaries import with_framing
from tablegraph.operators.frames import union_all
from tablegraph.scratch import MaterializedTable, save

_METRIC_COLUMNS = ("size_bytes", "n_records", "record_bytes", "n_bad", "bad_bytes")
_MAX_EXAMPLES = 5


def draw_up_ledger(
    import_set: ImportSet, tables: Sequence[TableFolder], outcomes: Sequence[DataFrame]
) -> MaterializedTable:
    """Build a ledger of each data file's ``path``, ``size_bytes`` and a breakdown of those bytes.

    ``outcomes`` hold ``path``, ``n_bytes`` and ``is_good`` for every row read from externally
    produced tables. They are aggregated into ``n_records``, ``record_bytes``, ``n_bad`` and
    ``bad_bytes``; ``other_bytes`` is the remainder. These columns are null for exported tables,
    which are validated against the totals in their export metadata instead.
    """
    data_files = import_set.data_files([table.folder for table in tables])
    read_metric_exprs = [
        "bigint(is_good)",
        "if(is_good, n_bytes, 0)",
        "bigint(NOT is_good)",
        "if(is_good, 0, n_bytes)",
    ]
    metric_dfs = [
        data_files.selectExpr("path", "size_bytes", *["0L"] * len(read_metric_exprs)),
        *(df.selectExpr("path", "0L", *read_metric_exprs) for df in outcomes),
    ]
    folder = F.substring_index("path", "/", 1)
    exported_folders = [table.folder for table in tables if table.metadata]
    ledger = (
        union_all(df.toDF("path", *_METRIC_COLUMNS) for df in metric_dfs)
        .groupBy("path")
        .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
        .withColumns(
            {
                name: F.when(~folder.isin(exported_folders), F.col(name))
                for name in _METRIC_COLUMNS[1:]
            }
        )
        .withColumn("other_bytes", F.expr("size_bytes - record_bytes - bad_bytes"))
    )
    size_metrics = {
        name: F.sum(F.when(folder == name, F.col("size_bytes")))
        for name in exported_folders
    }
    return save(ledger, n_open=F.count_if(F.col("other_bytes") != 0), **size_metrics)


def require_bytes_reconciled(
    import_set: ImportSet, tables: Sequence[TableFolder], ledger: MaterializedTable
) -> None:
    """Raise if byte counts do not reconcile, allowing for a BOM or a missing trailing newline."""
    for table in tables:
        if (
            table.metadata
            and (expected_bytes := table.metadata.get("bytes")) is not None
        ):
            if (actual_bytes := ledger.figures[table.folder] or 0) != expected_bytes:
                raise DataError(
                    f"{table.folder} has {actual_bytes} bytes, but {expected_bytes} were exported"
                )
    if not ledger.figures["n_open"]:
        return
    mismatched_files = ledger.rows.filter("other_bytes != 0")
    if supports_direct_access(import_set.path):
        non_empty_files = FileListing.of(mismatched_files.filter("size_bytes > 0"))
        framing = with_framing(TaskFolder.of(import_set.path), non_empty_files)
        mismatched_files = mismatched_files.join(framing, "path", "left")
        is_allowed_diff = "other_bytes IN (mark_bytes, mark_bytes - int(unterminated))"
    else:
        is_allowed_diff = "other_bytes IN (-1, 2, 3)"
    unreconciled_files = mismatched_files.filter(
        f"({is_allowed_diff}) IS NOT TRUE"
    ).select("path", "other_bytes")
    if examples := unreconciled_files.take(_MAX_EXAMPLES):
        raise DataError(
            f"bytes of {import_set.path} are unaccounted for: {dict(examples)}"
        )
