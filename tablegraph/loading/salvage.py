"""Recover the valid records of a table whose multiline files are corrupted."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.errors import DataError, PlanError
from tablegraph.functions.csv_fields import parse_field
from tablegraph.importset import ImportSet
from tablegraph.importset.lines import field_at
from tablegraph.loading.ledger import draw_up_ledger, require_bytes_reconciled
from tablegraph.scratch import save, scratch_scope
from tablegraph.session import run_steps
from tablegraph.store import GraphStore

_LOCATION_COLUMNS = ("file", "line_no", "n_bytes")


def salvaged_table_name(folder: str) -> str:
    """Return the name of the table storing each recovered ``record`` and its source location."""
    return f"salvaged_{folder}"


def broken_table_name(folder: str) -> str:
    """Return the name of the table storing each malformed ``line`` and its source location."""
    return f"broken_{folder}"


def salvage_table(
    import_set: ImportSet, folder: str, store: GraphStore, *, strict: bool = False
) -> DataFrame:
    """Store a table's valid records and quarantine its malformed lines in a single commit.

    Returns one row per record or malformed line, with its ``file``, first ``line_no``, ``n_bytes``,
    a ``broken`` flag and the header's columns. Nulls and empty strings remain distinct, and nothing
    is deduplicated. The store is left unchanged if the byte counts do not reconcile, or if
    ``strict`` is set and any line is malformed.
    """
    table = import_set.table(folder)
    if not (dialect := table.known_dialect):
        raise PlanError(
            f"the dialect of {folder} is needed to tell where its records end"
        )
    # The export metadata is no longer valid once the files are corrupted.
    table = replace(table, metadata=None, dialect=dialect)
    value_cols = [
        (
            field_at(i)
            if field.spark_type == "string"
            else parse_field(field_at(i), field.spark_type)
        ).alias(field.column)
        for i, field in enumerate(table.header.fields)
    ]
    draft = store.edit()
    is_malformed = F.col("broken")
    with scratch_scope():
        parsed = save(
            table.cut_records().select(
                "path",
                F.substring_index("path", "/", -1).alias("file"),
                "line_no",
                "n_bytes",
                (~is_malformed).alias("is_good"),
                F.when(~is_malformed, F.struct(*value_cols)).alias("record"),
                F.when(is_malformed, F.col("line")).alias("line"),
            ),
            first_broken=F.min(F.when(~F.col("is_good"), F.struct("file", "line_no"))),
        )
        if strict and (location := parsed.figures["first_broken"]):
            raise DataError(
                f"{folder} has broken lines, first in {location.file}:{location.line_no}"
            )
        valid_df = parsed.rows.filter("is_good").select(*_LOCATION_COLUMNS, "record")
        malformed_df = parsed.rows.filter("NOT is_good").select(
            *_LOCATION_COLUMNS, "line"
        )
        ledger, *_ = run_steps(
            store.spark,
            lambda: draw_up_ledger(import_set, [table], [parsed.rows]),
            lambda: draft.put(salvaged_table_name(folder), valid_df),
            lambda: draft.put(broken_table_name(folder), malformed_df),
        )
        require_bytes_reconciled(import_set, [table], ledger)
    snapshot = draft.commit()
    combined_df = snapshot.read(salvaged_table_name(folder)).unionByName(
        snapshot.read(broken_table_name(folder)), allowMissingColumns=True
    )
    return combined_df.select(
        *_LOCATION_COLUMNS, F.col("line").isNotNull().alias("broken"), "record.*"
    )
