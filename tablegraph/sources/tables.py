"""Read source tables from files, catalogs, warehouse connectors and SQL queries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tablegraph.storage import StoragePath


def read_source(
    spark: SparkSession,
    location: str | None = None,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a full table using any connector on the classpath.

    With the ``table`` format, ``location`` is a table name in the session's catalog. Omit
    ``location`` for connectors that are configured entirely through ``options``.
    """
    reader = spark.read.options(**(options or {}))
    if source_format == "table":
        return reader.table(location)
    return reader.format(source_format).load(location)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return read_source(
        spark, (StoragePath(spark, data_dir) / f"{name}.parquet").escaped
    )


def extract_sql(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run ``query`` with each DataFrame in ``tables`` available by name.

    The names are bound as CTEs scoped to this query, so they cannot clash with the session's views.
    """
    if not tables:
        return spark.sql(query)
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{t{i}}})" for i, name in enumerate(tables)
    )
    escaped_query = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    dfs_by_placeholder = {f"t{i}": df for i, df in enumerate(tables.values())}
    return spark.sql(
        f"WITH {ctes} SELECT * FROM (\n{escaped_query}\n)", **dfs_by_placeholder
    )
