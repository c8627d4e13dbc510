"""Arithmetic on ``TIMESTAMP_NTZ`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def latest_first_sort_key(timestamp: Column) -> Column:
    """Return a key that sorts ``timestamp`` descending with nulls last, for use inside ``min``."""
    return F.struct(
        timestamp.isNull().alias("unknown"), (F.expr(_EPOCH) - timestamp).alias("age")
    )


def whole_seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("bigint")
