"""Streaming file sources and key-based stream deduplication."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.storage import StoragePath

# Approximate micro-batch size when processing a backlog.
DEFAULT_BATCH_BYTES = 64 * 1024**3

_CASE_FIELDS = (
    "unique_key bigint, case_number string, date timestamp_ntz, description string, year bigint, "
    "block string, latitude double, longitude double, beat bigint, district bigint, ward bigint, "
    "primary_type string"
)
REPORT_SCHEMA = (
    f"{_CASE_FIELDS}, premises string, arrest boolean, updated_on timestamp_ntz"
)
CHANGE_SCHEMA = (
    "change_id bigint, op string, changed_at timestamp_ntz, received_at timestamp_ntz, "
    + _CASE_FIELDS
)
LINK_SCHEMA = (
    "link_id bigint, source_id bigint, target_id bigint, link_type string, weight int, "
    "linked_at timestamp_ntz"
)
LINE_SCHEMA = "path string, line_no bigint, line string"


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str | StoragePath,
    schema: str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir``, reading at most ``max_files`` per micro-batch."""
    if max_files:
        rate_limit = {"maxFilesPerTrigger": max_files}
    else:
        rate_limit = {"maxBytesPerTrigger": DEFAULT_BATCH_BYTES}
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).options(maxFileAge="36500d", **rate_limit)
    return reader.parquet(StoragePath(spark, input_dir).escaped)


def deduplicate_stream(stream_df: DataFrame, key: str, lanes: int = 1) -> DataFrame:
    """Emit one row per key, in the micro-batch where the key first appears.

    The state store holds only keys. There is no watermark because duplicates can arrive
    arbitrarily late. To limit skew, rows are partially deduplicated before the final shuffle.
    With ``lanes > 1``, each key is salted into that many buckets, which adds a shuffle and suits
    low-cardinality keys. Otherwise, rows are deduplicated map-side, with no extra shuffle or state.
    """
    if lanes > 1:
        salted_df = stream_df.withColumn("_lane", F.spark_partition_id() % lanes)
        stream_df = salted_df.dropDuplicates([key, "_lane"]).drop("_lane")
    else:
        stream_df = deduplicate_within_arrow_batches(stream_df, key)
    return stream_df.dropDuplicates([key])


def deduplicate_within_arrow_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key within each Arrow batch.

    This provides the map-side reduction that streaming ``dropDuplicates`` lacks.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = (
                batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
            )
            yield batch.take(np.unique(codes, return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema)
