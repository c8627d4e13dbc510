"""Dividing the files of a stored table by a hash of its key.

Each write picks its own number of buckets from its size, always a power of two. A small write is
thus one file and a large one many, and a table never has to be bucketed again as it grows. A file's
folder is labelled with that number plus its bucket, so the label's highest bit tells the number.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.columns import column, quoted
from tablegraph.functions.keys import pack_keys, unpack_keys
from tablegraph.operators.skew import estimated_bytes, input_bytes
from tablegraph.plans.specs import END
from tablegraph.settings import BUCKET_BYTES
from tablegraph.storage import StoragePath

BUCKET_COLUMN = "_bucket"

# This bounds what the driver collects to choose the files for some keys.
_MAX_BITS = 16


def bucket(key: Column, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets))


def in_buckets(key: str, n_buckets: int, wanted: Sequence[int]) -> Column:
    """Whether a row's ``key`` falls into one of the ``wanted`` buckets."""
    listed = ", ".join(map(str, [-1, *wanted]))
    return F.expr(f"pmod(xxhash64({quoted(key)}), {n_buckets}) IN ({listed})")


def estimate_bucket_count(rows: DataFrame) -> int:
    """How many buckets to write ``rows`` in, by an estimate that runs no job."""
    target = BUCKET_BYTES.get(rows.sparkSession)
    if (size := input_bytes(rows)) > target:
        # The optimizer knows of pruned columns, but multiplies the sizes of joined tables.
        size = min(size, estimated_bytes(rows))
    return 1 << min(math.ceil(math.log2(max(size / target, 1))), _MAX_BITS)


def repartition_by_bucket(rows: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """The rows with their label, gathered by it. A bucket with a hot key goes to several tasks."""
    labelled = rows.withColumn(
        BUCKET_COLUMN, n_buckets + bucket(column(key), n_buckets)
    )
    ends = {END} - {key}
    gathered = pack_keys(labelled, ends).hint("rebalance", BUCKET_COLUMN)
    return unpack_keys(
        gathered.sortWithinPartitions(BUCKET_COLUMN, column(key)), ends, rows
    )


def get_bucket_folders(
    write: StoragePath, n_buckets: int, wanted: Sequence[int]
) -> list[StoragePath]:
    """The folders of a write that can hold keys of the ``wanted`` buckets of a finer division."""
    if n_buckets == 1:
        return [write]
    names = {f"{BUCKET_COLUMN}={n_buckets + number % n_buckets}" for number in wanted}
    return [
        folder for folder in write.glob(f"{BUCKET_COLUMN}=*") if folder.name in names
    ]
