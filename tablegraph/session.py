"""Helpers for building a SparkSession, overriding its config and running jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tablegraph.settings import CONCURRENT_WRITES

Item = TypeVar("Item")
Result = TypeVar("Result")

_SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs repeatedly generate the same few hundred classes, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every expression dominates planning in iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_BROADCAST_THRESHOLD_KEYS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
)

# Without this, a query's shuffle files stay on disk until the driver runs garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(
    app_name: str = "tablegraph",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, leaving memory, cores and shuffle partitions to the cluster."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, or the default parallelism if it is set to auto."""
    value = spark.conf.get("spark.sql.shuffle.partitions")
    return int(value) if value.isdigit() else spark.sparkContext.defaultParallelism


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply ``settings`` inside the block and restore the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def split_broadcast_threshold(spark: SparkSession, n_joins: int) -> SparkSession:
    """Return a new session with the same config and the broadcast threshold divided by ``n_joins``."""
    threshold = (
        spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
        // n_joins
    )
    new_session = spark.newSession()
    defaults = new_session.conf.getAll
    overrides = {k: v for k, v in spark.conf.getAll.items() if defaults.get(k) != v}
    # Pass as options: ``conf.set`` rejects some configs that a builder can set on a running session.
    options = overrides | dict.fromkeys(_BROADCAST_THRESHOLD_KEYS, str(threshold))
    return SparkSession(spark.sparkContext, new_session._jsparkSession, options)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func``, which runs Spark jobs, to ``items`` concurrently and return results in order.

    This lets one table's last tasks overlap with the next table's first. On failure, pending items
    are cancelled and the error is raised once the running ones have finished.
    """
    items = list(items)
    n_workers = min(CONCURRENT_WRITES.get(spark), len(items))
    if n_workers <= 1:
        return [func(item) for item in items]
    context = copy_context()

    @inheritable_thread_target(spark)
    def run_in_context(item: Item) -> Result:
        return context.copy().run(func, item)

    with ThreadPoolExecutor(n_workers) as pool:
        return list(pool.map(run_in_context, items))


def run_steps(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently using :func:`run_concurrently`."""
    return run_concurrently(spark, lambda step: step(), steps)
