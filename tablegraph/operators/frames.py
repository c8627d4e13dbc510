"""Helpers for creating literal and empty DataFrames and for unioning DataFrames."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of strings, numbers and booleans.

    The rows are embedded in the query plan to avoid starting a Python worker.
    """
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    parsed = F.from_json(F.lit(rows_json), ArrayType(row_type))
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
