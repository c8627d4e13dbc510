"""Intermediate tables in the cluster's shared checkpoint folder.

Writing a result to shared storage truncates its lineage and survives executor loss. A Parquet
table also gives the optimizer accurate size statistics for downstream joins.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import cached_property, wraps
from typing import Any, ParamSpec

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from tablegraph.errors import PlanError
from tablegraph.functions.columns import quoted
from tablegraph.storage import StoragePath, TemporaryFolder

Arguments = ParamSpec("Arguments")

# Pass this as a job's output to write to a new subfolder of the shared folder.
SCRATCH_PREFIX = "scratch:"

_scratch_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> StoragePath:
    """The library's corner of ``spark.checkpoint.dir``.

    Where the setting is missing, only a local session may fall back to a temporary folder,
    because a cluster's executors could not see it.
    """
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark_context.master.partition("[")[0] != "local":
            raise PlanError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="tablegraph-"))
        checkpoint_dir = spark_context.getCheckpointDir()
    return StoragePath(spark, checkpoint_dir) / "tablegraph"


def resolve_output_folder(
    spark: SparkSession, output: str | None = None
) -> StoragePath:
    """Return ``output`` if given, otherwise a new persistent subfolder of the shared folder."""
    if output in (None, SCRATCH_PREFIX):
        return get_shared_folder(spark) / f"output-{uuid.uuid4().hex}"
    if not str(output).strip():
        raise PlanError("the output folder must not be empty")
    return StoragePath(spark, output)


def require_output_folder(spark: SparkSession, output: str) -> StoragePath:
    """Like :func:`resolve_output_folder`, but reject ``None``, for jobs meant to produce files."""
    if output is None:
        raise PlanError("an output root is required")
    return resolve_output_folder(spark, output)


class ObservedWrite:
    """A write of ``columns`` (default: all) that observes the row count and aggregate metrics."""

    def __init__(
        self, rows: DataFrame, columns: Sequence[str] = (), **aggregates: Column
    ):
        self._observation = Observation()
        metric_exprs = {"rows": F.count("*"), **aggregates}
        observed_df = rows.observe(
            self._observation, *(v.alias(k) for k, v in metric_exprs.items())
        )
        if columns:
            observed_df = observed_df.select(*map(quoted, columns))
        self.writer: DataFrameWriter = observed_df.write

    @cached_property
    def figures(self) -> dict[str, Any]:
        """Observed metrics by name, with the row count under ``rows``. Access after the write."""
        return self._observation.get


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    figures: dict[str, Any]
    folder: TemporaryFolder

    def discard(self) -> None:
        """Delete the files. ``rows`` and any lazy DataFrame derived from it become unreadable."""
        self.folder.remove()


def save(rows: DataFrame, **aggregates: Column) -> MaterializedTable:
    """Materialize ``rows`` in the shared folder, computing ``aggregates`` in the same pass.

    The table is deleted when the enclosing :func:`scratch_scope` ends, or else at application exit.
    """
    spark = rows.sparkSession
    folder = _create_scoped_folder(spark)
    observed_write = ObservedWrite(rows, **aggregates)
    observed_write.writer.parquet(str(folder))
    folder.remove_at_exit()
    metrics = observed_write.figures
    materialized_df = spark.read.schema(rows.schema).parquet(folder.escaped)
    return MaterializedTable(materialized_df, metrics["rows"], metrics, folder)


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty folder with the same lifetime as a materialized table."""
    folder = _create_scoped_folder(spark)
    folder.make_folder()
    folder.remove_at_exit()
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized in the block on exit. Required for long-running streams."""
    folders: list[TemporaryFolder] = []
    token = _scratch_scope.set(folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in folders:
            folder.remove()


def with_scratch_cleanup(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a job to materialize its result and delete its intermediate tables."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(materialize, job(*args, **kwargs))

    return wrapper


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read it back, so downstream steps don't recompute it."""
    return save(rows).rows


def read_materialized_tables(tables: Sequence[MaterializedTable]) -> DataFrame:
    """Read any number of materialized tables with the same schema in a single scan."""
    first_df = tables[0].rows
    folders = [table.folder.escaped for table in tables]
    return first_df.sparkSession.read.schema(first_df.schema).parquet(*folders)


def write_table(rows: DataFrame, folder: StoragePath) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting any existing table, and read it back."""
    rows.write.mode("overwrite").parquet(str(folder))
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.escaped)


def _create_scoped_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(get_shared_folder(spark))
    if (scope := _scratch_scope.get()) is not None:
        scope.append(folder)
    return folder
