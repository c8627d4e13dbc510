"""Size estimation and skew detection, shared by the joins, windows and graph algorithms."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.functions.columns import quoted
from tablegraph.session import get_shuffle_partitions
from tablegraph.settings import HOT_KEY_ROWS, SMALL_INPUT_BYTES, TASK_ROWS

# Salting this many of the most frequent keys per shuffle partition limits any other key to at
# most 1/16 of a task's rows.
_KEYS_PER_PARTITION = 16

# The sample fraction is chosen so that a key at the threshold is sampled about this many times.
_TARGET_SAMPLE_HITS = 500

# A key with fewer rows than this is never worth salting.
_MIN_HOT_KEY_ROWS = 256

# The size Spark reports for a table without statistics (Long.MaxValue).
_UNKNOWN_BYTES = 2**63 - 1


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. Runs no job and tends to overestimate after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_bytes(df: DataFrame) -> int:
    """Sum the known sizes of the source tables of ``df`` without triggering query planning."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def listed_bytes(scan_df: DataFrame) -> int:
    """Return the exact size of a scan's files, reusing the reader's existing file listing."""
    leaf = scan_df._jdf.queryExecution().analyzed().collectLeaves().head()
    is_relation = leaf.nodeName() == "LogicalRelation"
    return (
        leaf.relation().location() if is_relation else leaf.table().fileIndex()
    ).sizeInBytes()


def is_file_scan(df: DataFrame) -> bool:
    """Return whether each row derives from one file row, so a subset can be read on its own."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter", "Generate"):
        plan = plan.child()
    is_relation = plan.nodeName() == "LogicalRelation"
    return (
        is_relation and plan.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )


def is_small(df: DataFrame) -> bool:
    return estimated_bytes(df) <= SMALL_INPUT_BYTES.get(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within Spark's automatic broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def partitions_for(spark: SparkSession, n_rows: float) -> int:
    """Return a partition count for ``n_rows``, at least the session's shuffle partition count."""
    return max(get_shuffle_partitions(spark), math.ceil(n_rows / TASK_ROWS.get(spark)))


def _key_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, keys))})"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a table's most frequent keys, and the salt bucket count (``lanes``) per key."""

    hashes: tuple[int, ...] = ()
    lanes: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contains(self, keys: Sequence[str]) -> Column:
        """Return whether a row's key is hot. Column types must match the sampled columns."""
        if not self.hashes:
            return F.lit(False)
        return F.expr(
            f"{_key_hash(keys)} IN ({', '.join(f'{h}L' for h in self.hashes)})"
        )

    def last_lane(self, keys: Sequence[str]) -> Column:
        """Return the highest salt bucket for a row's key, or 0 if the key is not hot."""
        return F.when(self.contains(keys), self.lanes - 1).otherwise(0)


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    n_rows: int | None = None,
    partition_size_only: bool = False,
) -> HotKeys:
    """Sample the key columns to detect keys with too many rows for a single task.

    A key is hot if it is frequent both in absolute row count and as a fraction of a task, so the
    number of hashes collected to the driver scales with the shuffle partition count. Query results
    never depend on which keys are detected. If the table's ``n_rows`` is given, a key that would
    fill a partition on its own is also hot, regardless of table size. With ``partition_size_only``,
    only such keys are hot.
    """
    if n_rows is None and is_small(df):
        return HotKeys()
    spark = df.sparkSession
    threshold = HOT_KEY_ROWS.get(spark)
    if n_rows is not None:
        partition_rows = max(n_rows // partitions_for(spark, n_rows), _MIN_HOT_KEY_ROWS)
        threshold = (
            partition_rows if partition_size_only else min(threshold, partition_rows)
        )
    fraction = min(1.0, _TARGET_SAMPLE_HITS / threshold)
    top_keys = (
        df.select(*map(quoted, keys))
        .sample(fraction, seed=0)
        .groupBy(F.expr(_key_hash(keys)).alias("hash"))
        .count()
        .filter(F.col("count") >= threshold * fraction)
        .orderBy(F.desc("count"))
        .take(_KEYS_PER_PARTITION * get_shuffle_partitions(spark))
    )
    max_key_rows = top_keys[0]["count"] / fraction if top_keys else 0
    return HotKeys(
        tuple(row["hash"] for row in top_keys), partitions_for(spark, max_key_rows)
    )
