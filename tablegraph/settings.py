"""Tuning settings, read from the Spark session so that they can be set with ``--conf``.

They only control how work is distributed across tasks and never affect results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Inputs up to this size skip hot key detection, since they cannot overload a task.
SMALL_INPUT_BYTES = Setting("spark.tablegraph.smallInputBytes", 16 * 1024 * 1024)

# Approximate row count at which a key is treated as skewed and spread across several tasks.
HOT_KEY_ROWS = Setting("spark.tablegraph.hotKeyRows", 50_000)

# Approximate maximum number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = Setting("spark.tablegraph.tileRows", 1_000)

# Maximum node degree for which neighbour pairs are enumerated.
HUB_DEGREE = Setting("spark.tablegraph.hubDegree", 256)

# Target rows per task for stages where the library chooses the partition count.
TASK_ROWS = Setting("spark.tablegraph.taskRows", 4_000_000)

# Maximum number of independent tables written concurrently.
CONCURRENT_WRITES = Setting("spark.tablegraph.concurrentWrites", 6)

# Size of the byte ranges used to index and read files with multiline records.
RANGE_BYTES = Setting("spark.tablegraph.rangeBytes", 32 * 1024 * 1024)

# Exported tables with multiline records are read one file per task unless a file exceeds this size.
WHOLE_FILE_BYTES = Setting("spark.tablegraph.wholeFileBytes", 512 * 1024 * 1024)

# Target bucket size when a write to a stored table is bucketed by key.
BUCKET_BYTES = Setting("spark.tablegraph.bucketBytes", 128 * 1024 * 1024)

# Set to 0 to open files only through Spark's connectors, e.g. when only they have credentials.
DIRECT_FILE_ACCESS = Setting("spark.tablegraph.directFileAccess", 1)
