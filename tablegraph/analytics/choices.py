"""Select each node's best candidate community from its neighbours' messages.

The input has each node's ``own`` row, plus one row per neighbour message with the ``community``,
its ``volume`` and the edge ``weight``. The output has one row per ``id``: its current community
(``home``), its edge weight into that community (``links``), the modularity penalty for staying
there (``cost``), and the ``best`` other community with its score (``offer``). Ties go to the
largest community id. A node that receives no neighbour messages keeps its ``links``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.analytics.adjacency import PartitionedAdjacency
from tablegraph.workers import ship_library_to_workers


def choose_in_steps(heard: DataFrame, price: float) -> DataFrame:
    """Select communities in two skew-safe shuffles, aggregating by community and then by node."""
    candidates = heard.groupBy("id", "community").agg(
        F.expr("sum(weight) AS heard"),
        F.expr("bool_or(own) AS home"),
        F.expr("max(if(own, links, NULL)) AS links"),
        *(F.max(name).alias(name) for name in ("volume", "strength", "sweep")),
    )
    penalty = f"{price}D * strength * (volume - if(home, strength, 0))"
    return (
        candidates.groupBy("id")
        .agg(
            F.expr(
                f"max(if(home, NULL, struct(heard - {penalty} AS worth, community))) AS best"
            ),
            F.expr(
                "if(count(heard) > 0, sum(if(home, nvl(heard, 0), 0)), max(links)) AS links"
            ),
            F.expr(f"max(if(home, {penalty}, NULL)) AS cost"),
            F.expr("max(if(home, community, NULL)) AS home"),
            *(F.max(name).alias(name) for name in ("strength", "sweep")),
        )
        .withColumns({"offer": F.col("best.worth"), "best": F.col("best.community")})
    )


def choose_at_once(
    graph: PartitionedAdjacency, heard: DataFrame, price: float
) -> DataFrame:
    """Select communities in one shuffle, for graphs without hubs. Tasks stream nodes in batches."""
    ship_library_to_workers(heard.sparkSession)
    node_exprs = (f"if(own, {name}, 0) AS {name}" for name in ("strength", "sweep"))
    messages = heard.selectExpr(
        "id",
        "community",
        "volume",
        "own",
        "if(own, links, weight) AS weight",
        *node_exprs,
    )
    output_template = messages.selectExpr(
        *("id", "strength", "sweep", "community AS home", "community AS best"),
        *(f"weight AS {name}" for name in ("links", "cost", "offer")),
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _select_best_communities(batch, price)
            for batch in _rebatch_by_node(batches)
        )

    sorted_messages = graph.gather(messages).sortWithinPartitions("id")
    return sorted_messages.mapInArrow(
        process_batches, output_template.schema.toNullable()
    )


def _rebatch_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``id`` so that no node spans more than one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        if last_node_start := int(np.flatnonzero(_run_start_mask(batch["id"]))[-1]):
            yield pa.concat_batches([*pending, batch.slice(0, last_node_start)])
            pending = []
        pending.append(batch.slice(last_node_start))
    if pending:
        yield pa.concat_batches(pending)


def _run_start_mask(values: pa.Array) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    return np.append(
        True, pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    )


def _select_best_communities(batch: pa.RecordBatch, price: float) -> pa.RecordBatch:
    batch = batch.sort_by([("id", "ascending"), ("community", "ascending")])
    is_self = batch["own"].to_numpy(zero_copy_only=False)
    nodes = batch.filter(batch["own"])
    is_new_node = _run_start_mask(batch["id"])
    group_starts = np.flatnonzero(is_new_node | _run_start_mask(batch["community"]))
    node_starts = np.flatnonzero(is_new_node[group_starts])
    node_idx = np.cumsum(is_new_node[group_starts]) - 1

    link_weight = np.add.reduceat(
        np.where(is_self, 0, batch["weight"].to_numpy()), group_starts
    )
    is_current = np.logical_or.reduceat(is_self, group_starts)
    strength = nodes["strength"].to_numpy()[node_idx]
    penalty = (
        price
        * strength
        * (batch["volume"].to_numpy()[group_starts] - np.where(is_current, strength, 0))
    )
    score = np.where(is_current, -np.inf, link_weight - penalty)
    best_score = np.maximum.reduceat(score, node_starts)
    best_idx = np.maximum.reduceat(
        np.where(score == best_score[node_idx], group_starts, 0), node_starts
    )
    is_self_only = np.diff(np.flatnonzero(is_new_node), append=len(batch)) == 1
    return pa.record_batch(
        {
            **{name: nodes[name] for name in ("id", "strength", "sweep")},
            "home": nodes["community"],
            "best": batch["community"].take(best_idx),
            "links": np.where(
                is_self_only, nodes["weight"].to_numpy(), link_weight[is_current]
            ),
            "cost": penalty[is_current],
            "offer": best_score,
        }
    )
