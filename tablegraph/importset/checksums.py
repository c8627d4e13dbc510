"""Table checksums for detecting content changes that do not affect file size.

A checksum is the sum of per-record hashes. It is therefore independent of record order and file
layout, the checksums of a table's slices add up to the table checksum, and it can be computed
while records are being read or written. It detects accidental corruption, but does not protect
against tampering by anyone with write access to the table metadata.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.columns import column
from tablegraph.operators.frames import union_all

# Column that holds each record's hash until it is aggregated into the checksum.
DIGEST_COLUMN = "_record_digest"


def record_digest(df: DataFrame) -> Column:
    """Return a per-record hash. Invalid UTF-8 is first replaced as the CSV writer would do."""
    values = [
        F.make_valid_utf8(column(name)) if dtype == "string" else column(name)
        for name, dtype in df.dtypes
    ]
    # xxhash64 skips nulls, so include null flags to detect a value moving to an adjacent null column.
    return F.xxhash64(*values, *(column(name).isNull() for name in df.columns))


def checksum(digest: Column) -> Column:
    """Return an aggregate that sums digests without overflow, or 0 for empty input."""
    return F.nvl(F.sum(digest.cast("decimal(28)")), F.lit(0))


def compute_checksums(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Compute all table checksums in a single job and return them keyed by table name."""
    checksum_dfs = [
        df.agg(F.lit(name).alias("name"), checksum(record_digest(df)).alias("checksum"))
        for name, df in tables.items()
    ]
    return (
        {name: int(total) for name, total in union_all(checksum_dfs).collect()}
        if checksum_dfs
        else {}
    )
