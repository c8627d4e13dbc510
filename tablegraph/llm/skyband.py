"""Compute the k-skyband of each group: the terms dominated by fewer than k others.

A term dominates another if its count in the group is at least as high, its overall count is at
least as low, and it sorts earlier. It then ranks higher under any score that increases with the
group count and decreases with the overall count, with ties broken by term order. The skyband
therefore contains the top k. Because dominance is transitive, merging partial skybands and pruning
again gives the skyband of all their terms (based on Papadias, Tao, Fu and Seeger, "Progressive
skyline computation in database systems", 2005).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.llm.workers import Chunk, Columns, map_chunks

# Number of a group's partial skybands merged per task, and number of terms compared per batch.
_FAN_IN = 64
_BATCH_TERMS = 512


def skyband(terms: DataFrame, k: int, n_partitions: int = 1) -> DataFrame:
    """Return the rows in each group's k-skyband.

    ``terms`` has one row per group and term, with columns ``group`` (an integer), ``term``,
    ``count`` and ``overall``. Each partition is pruned locally first. A group's partial results
    from ``n_partitions`` partitions are then merged by tree reduction, and each task holds at most
    one skyband at a time.
    """
    other_columns = [
        name for name in terms.columns if name not in ("group", "count", "overall")
    ]
    terms = terms.select("group", "count", "overall", *other_columns)

    def prune_partitions(df: DataFrame) -> DataFrame:
        kernel = partial(_prune_dominated, k, df.columns)
        return map_chunks(df.sortWithinPartitions("group", "term"), kernel, df.schema)

    terms = prune_partitions(terms)
    while True:
        n_partitions = math.ceil(n_partitions / _FAN_IN)
        terms = prune_partitions(
            terms.repartition("group", F.pmod(F.xxhash64("term"), F.lit(n_partitions)))
        )
        if n_partitions == 1:
            return terms


class _SkybandState:
    """Tracks the counts of the terms in one group's skyband. Terms must arrive in sorted order."""

    def __init__(self, group: int, k: int):
        self.group, self._k = group, k
        self._counts = self._overall = self._steps = np.empty(0, np.int64)
        self._limits = np.array([np.iinfo(np.int64).max])

    def admit(self, counts: np.ndarray, overall: np.ndarray) -> np.ndarray:
        """Process the next batch of terms and return the indices of those added to the skyband."""
        n_at_or_above = np.searchsorted(self._steps, -counts, side="right")
        candidates = np.flatnonzero(overall < self._limits[n_at_or_above])
        if not len(candidates):
            return candidates
        counts = counts[candidates]
        overall = overall[candidates]
        dominated_by_state = (self._counts >= counts[:, None]) & (
            self._overall <= overall[:, None]
        )
        dominated_by_batch = np.tril(
            (counts >= counts[:, None]) & (overall <= overall[:, None]), -1
        )
        in_skyband = (
            np.count_nonzero(dominated_by_state, axis=1)
            + np.count_nonzero(dominated_by_batch, axis=1)
            < self._k
        )
        self._add(counts[in_skyband], overall[in_skyband])
        return candidates[in_skyband]

    def _add(self, counts: np.ndarray, overall: np.ndarray) -> None:
        """Add terms and recompute the k-th lowest overall count of each top n by group count."""
        counts = np.append(self._counts, counts)
        overall = np.append(self._overall, overall)
        order = np.argsort(-counts, kind="stable")
        self._counts, self._overall, self._steps = (
            counts[order],
            overall[order],
            -counts[order],
        )
        max_sentinel = self._limits[:1]
        self._limits = np.zeros(len(order) + 1, np.int64)
        for _ in range(self._k):
            running_min = np.minimum.accumulate(
                np.maximum(self._limits[:-1], self._overall)
            )
            self._limits = np.concatenate([max_sentinel, running_min])


def _prune_dominated(
    k: int, names: list[str], chunks: Iterator[Chunk]
) -> Iterator[Columns]:
    state = None
    for chunk in chunks:
        groups, counts, overall = (values.to_numpy() for values in chunk[:3])
        group_boundaries = np.flatnonzero(np.diff(groups)) + 1
        starts = np.union1d(group_boundaries, np.arange(0, len(groups), _BATCH_TERMS))
        indices = []
        for start, stop in pairwise([*starts, len(groups)]):
            if state is None or state.group != groups[start]:
                state = _SkybandState(groups[start], k)
            indices.append(start + state.admit(counts[start:stop], overall[start:stop]))
        yield {
            name: values.take(np.concatenate(indices))
            for name, values in zip(names, chunk)
        }
