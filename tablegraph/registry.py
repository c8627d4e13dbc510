"""Registry of the built-in batch jobs and graph plans, keyed by their CLI names."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame
from tablegraph.derived import edges, nodes, subgraphs
from tablegraph.exporting import jobs as exporting
from tablegraph.incremental import jobs as incremental
from tablegraph.learning import jobs as learning
from tablegraph.loading import jobs as loading
from tablegraph.plans import crime, events, people
from tablegraph.quality import jobs as quality

PLANS = {
    "crime": crime.CRIME_PLAN,
    "events": events.EVENT_PLAN,
    "staff": people.STAFF_PLAN,
}

_JOB_MODULES = (
    exporting,
    loading,
    quality,
    nodes,
    edges,
    subgraphs,
    incremental,
    learning,
)


def get_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
