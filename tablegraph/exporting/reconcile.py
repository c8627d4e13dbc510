"""Reconcile the files of an import set against their source data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.columns import column
from tablegraph.functions.keys import fingerprint
from tablegraph.importset import ImportSetWriter
from tablegraph.operators.frames import literal_table, union_all
from tablegraph.plans import Graph


def reconcile(graph: Graph, writer: ImportSetWriter) -> DataFrame:
    """Compare each table's files with what an export of ``graph`` would write now.

    Returns the record counts ``n_expected``, ``n_found``, ``n_missing`` and ``n_unexpected`` per
    ``folder``. A changed record counts as both missing and unexpected. Only 64-bit fingerprints
    are shuffled, and duplicates are pre-aggregated before the shuffle.
    """
    prepared_tables = [writer.prepare(spec, source) for spec, source in graph.items()]

    def fingerprint_records(
        index: int, records: DataFrame, is_expected: bool
    ) -> DataFrame:
        return records.select(
            F.lit(index).alias("index"),
            fingerprint(*map(column, records.columns)).alias("fingerprint"),
            F.lit(is_expected).alias("expected"),
        )

    fingerprint_dfs = []
    for index, table in enumerate(prepared_tables):
        actual_df = writer.import_set.table(table.folder).read(
            decoded=False, verified=False
        )
        fingerprint_dfs += [
            fingerprint_records(index, table.records, True),
            fingerprint_records(index, actual_df, False),
        ]
    counts = (
        union_all(fingerprint_dfs)
        .groupBy("index", "fingerprint")
        .agg(
            F.expr("count_if(expected) AS expected"),
            F.expr("count_if(NOT expected) AS found"),
        )
        .groupBy("index")
        .agg(
            F.expr("sum(expected) AS n_expected"),
            F.expr("sum(found) AS n_found"),
            F.expr("sum(greatest(expected - found, 0)) AS n_missing"),
            F.expr("sum(greatest(found - expected, 0)) AS n_unexpected"),
        )
    )
    folders = enumerate(table.folder for table in prepared_tables)
    folders_df = literal_table(writer.spark, folders, "index int, folder string")
    return folders_df.join(counts, "index", "left").drop("index").fillna(0)
