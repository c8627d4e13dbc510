"""Table slicing and source fingerprinting for resumable exports."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.columns import column
from tablegraph.importset.checksums import checksum, record_digest
from tablegraph.operators.frames import union_all
from tablegraph.operators.skew import is_file_scan


def get_table_slice(
    records: DataFrame, key: str | None, slice_index: int, n_slices: int
) -> DataFrame:
    """Return one hash partition of ``records``, stable across runs over the same source.

    Nodes are partitioned by ``key``, so each slice scans the table's columns but shuffles only its
    own rows. Edges read directly from files are partitioned by file, so each file is read once.
    """
    hash_cols = [column(name) for name in ([key] if key else records.columns)]
    if key is None and is_file_scan(records):
        with suppress(AnalysisException):
            hash_cols = [records.metadataColumn("_metadata")["file_name"]]
    return records.filter(
        F.pmod(F.xxhash64(*hash_cols), F.lit(n_slices)) == slice_index
    )


def fingerprints(tables: Mapping[str, DataFrame]) -> dict[str, str]:
    """Return a content fingerprint per table name, independent of row order and partitioning."""

    def compute_fingerprint(name: str, df: DataFrame) -> DataFrame:
        fingerprint = F.concat_ws(":", F.count("*"), checksum(record_digest(df)))
        return df.agg(F.lit(name).alias("name"), fingerprint.alias("fingerprint"))

    return dict(
        union_all(compute_fingerprint(*table) for table in tables.items()).collect()
    )
