"""Verify that an import set is unchanged since its export, without reading the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.importset import ImportSet, TableFolder
from tablegraph.operators.frames import literal_table
from tablegraph.scratch import scratch_scope
from tablegraph.session import run_concurrently

INTACT, UNVERIFIED = "intact", "unverified"

_AUDIT_SCHEMA = (
    "folder string, verdict string, n_exported bigint, n_found bigint, n_broken bigint"
)


def audit_integrity(import_set: ImportSet) -> DataFrame:
    """Return ``folder``, ``verdict``, ``n_exported``, ``n_found`` and ``n_broken`` for each table.

    The verdict is ``size_changed`` or ``content_changed`` if the total file size or the records
    differ from the export metadata. The table is then parsed strictly to count its well-formed
    records and malformed lines. Otherwise the verdict is ``intact``, or ``unverified`` if the table
    has no checksum because it came from an external producer or a stream, or uses a lossy dialect.
    Unverified tables are not counted.
    """
    with scratch_scope():
        results = run_concurrently(import_set.spark, _audit_table, import_set.tables())
    return literal_table(import_set.spark, results, _AUDIT_SCHEMA)


def _audit_table(table: TableFolder) -> tuple:
    n_exported = (table.metadata or {}).get("rows")
    if table.change:
        is_malformed = F.col("broken")
        counts = (
            table.cut_records()
            .agg(F.count_if(~is_malformed), F.count_if(is_malformed))
            .first()
        )
        return table.folder, table.change.reason, n_exported, *counts
    if table.checksum is None:
        return table.folder, UNVERIFIED, n_exported, None, None
    return table.folder, INTACT, n_exported, n_exported, 0
