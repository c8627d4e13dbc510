"""Held-out evaluation of predictions."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.keys import in_hash_sample
from tablegraph.storage import StoragePath

log = logging.getLogger(__name__)

HELD_OUT_SIXTEENTHS = 3


def is_held_out(key: str) -> Column:
    """Return whether a node's label is held out from training. The split is deterministic."""
    return in_hash_sample(key, HELD_OUT_SIXTEENTHS)


def report_hit_rate(
    outcomes: DataFrame, is_hit: Column, metric: str, output_dir: StoragePath
) -> float | None:
    """Log the fraction of ``outcomes`` matching ``is_hit`` and write it to ``<metric>.json``."""
    n_tested, n_hits = outcomes.agg(F.count("*"), F.count_if(is_hit)).first()
    hit_rate = n_hits / n_tested if n_tested else None
    (output_dir / f"{metric}.json").write_json(
        {metric: hit_rate, "n_tested": n_tested, "n_hits": n_hits}
    )
    log.info("%s: %s (%d of %d)", metric, hit_rate, n_hits, n_tested)
    return hit_rate


def report_accuracy(predictions: DataFrame, output_dir: StoragePath) -> float | None:
    """Report how often ``predicted`` equals ``actual``, ignoring rows where ``actual`` is null."""
    labelled = predictions.filter("actual IS NOT NULL")
    return report_hit_rate(
        labelled, F.col("predicted") == F.col("actual"), "accuracy", output_dir
    )
