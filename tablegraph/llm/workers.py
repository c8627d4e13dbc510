"""Run NumPy and Arrow kernels inside Spark tasks, in chunks of a few megabytes of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablegraph.workers import ship_library_to_workers

# A kernel's intermediate arrays are a few dozen times the size of its input text.
CHUNK_BYTES = 2 << 20

Columns = Mapping[str, Any]
Chunk = list[pa.Array]


def iter_chunks(
    columns: Sequence[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[Chunk]:
    """Yield column slices with about ``chunk_bytes`` of text each, never splitting a value."""
    row_sizes = np.ones(len(columns[0]), np.int64)
    for values in columns:
        if pa.types.is_string(values.type) or pa.types.is_large_string(values.type):
            row_sizes += pc.binary_length(values).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(row_sizes) - row_sizes) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(row_sizes)]):
        yield [values.slice(start, end - start) for values in columns]
        # Arrow's allocator would otherwise retain the chunk's memory, which NumPy cannot reuse.
        pa.default_memory_pool().release_unused()


def make_batch_udf(
    spark: SparkSession,
    kernel: Callable[..., Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create a struct-returning Arrow UDF from a kernel that maps arrays to named arrays."""
    ship_library_to_workers(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(kernel(*chunk), arrow_schema).to_struct_array()
            for chunk in iter_chunks(columns, chunk_bytes)
        ]
        return (
            pa.concat_arrays(results)
            if results
            else pa.array([], pa.struct(arrow_schema))
        )

    # Nondeterminism blocks filter pushdown below the projection, which would run the kernel twice.
    return F.arrow_udf(apply, spark_schema).asNondeterministic()


def map_chunks(
    rows: DataFrame,
    kernel: Callable[[Iterator[Chunk]], Iterable[Columns]],
    schema: str | StructType,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to each partition as a stream of chunks. It may yield any number of rows."""
    ship_library_to_workers(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in iter_chunks(batch.columns, chunk_bytes)
        )
        for columns in kernel(chunks):
            yield _to_record_batch(columns, arrow_schema)

    return rows.mapInArrow(apply, spark_schema)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(columns[field.name], field.type) for field in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
