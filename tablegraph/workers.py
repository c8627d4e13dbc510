"""Helpers for running Python functions inside Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import islice
from types import SimpleNamespace
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablegraph.scratch import get_shared_folder
from tablegraph.storage import TemporaryFolder

# An input row passed to a worker function, with columns exposed as attributes.
Item = SimpleNamespace

_BATCH_ROWS = 4096

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def ship_library_to_workers(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, once per SparkContext."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for name, source in _iter_source_files(files("tablegraph"), "tablegraph"):
                zip_file.writestr(name, source)
        temp_dir = TemporaryFolder(get_shared_folder(spark))
        zip_path = temp_dir / f"tablegraph-{temp_dir.name}.zip"
        zip_path.write_bytes(buffer.getvalue())
        temp_dir.remove_at_exit()
        sc.addPyFile(str(zip_path))
        _shipped_contexts.add(sc)


def map_work_items(
    rows: DataFrame, work: Callable[[Iterator[Item]], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``work`` to each partition and return the tuples it yields as a DataFrame.

    Each input row describes a work item, such as a file or a range.
    """

    def to_column_batches(items: Iterator[Item]) -> Iterator[Iterable[Sequence]]:
        results = iter(work(items))
        while batch := list(islice(results, _BATCH_ROWS)):
            yield zip(*batch)

    return map_items_to_columns(rows, to_column_batches, schema)


def map_items_to_columns(
    rows: DataFrame, work: Callable[[Iterator[Item]], Iterable[Iterable]], schema: str
) -> DataFrame:
    """Like :func:`map_work_items`, but ``work`` yields columnar batches instead of rows."""
    ship_library_to_workers(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(
            Item(**row) for batch in batches for row in batch.to_pylist()
        ):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
