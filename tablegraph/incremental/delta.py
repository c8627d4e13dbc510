"""Compute the nodes and edges that a change feed adds to or removes from a wide table's graph."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.columns import any_null, column
from tablegraph.incremental.feed import ChangeFeed
from tablegraph.operators.joins import lookup_join
from tablegraph.plans.specs import Graph, NodeSpec, TableSpec
from tablegraph.scratch import materialize

ADDED = "added"
REMOVED = "removed"


@dataclass(frozen=True)
class GraphDelta:
    """The nodes and edges added or removed between two versions of a graph.

    ``elements`` has one row per added or removed node or edge, with columns ``element`` (the label
    or type), ``id``, ``end_id`` (null for a node) and ``action``. IDs are strings, and property
    changes are ignored.
    """

    specs: Sequence[TableSpec]
    elements: DataFrame
    new_rows: DataFrame

    def added(self) -> Graph:
        """Return the added elements as a graph, including node properties."""
        graph = {}
        for spec in self.specs:
            keys_df = self._keys(spec, ADDED)
            if isinstance(spec, NodeSpec):
                graph[spec] = lookup_join(self.new_rows, keys_df, spec.key, "left_semi")
            else:
                graph[replace(spec, properties=())] = keys_df
        return graph

    def removed(self) -> Graph:
        """Return the removed elements as a graph with key columns only."""
        return {
            replace(spec, properties=()): self._keys(spec, REMOVED)
            for spec in self.specs
        }

    def _keys(self, spec: TableSpec, action: str) -> DataFrame:
        df = self.elements.filter(
            (F.col("element") == spec.name) & (F.col("action") == action)
        )
        key_cols = [
            F.col(id_col).cast(self.new_rows.schema[key].dataType).alias(key)
            for id_col, key in zip(("id", "end_id"), spec.source_keys)
        ]
        return df.select(*key_cols)


def compute_graph_delta(
    base_df: DataFrame, feed: ChangeFeed, changes: DataFrame, specs: Sequence[TableSpec]
) -> GraphDelta:
    """Diff the graph of ``base_df`` against the graph after replacing each changed key's rows.

    Neither graph is built in full. Only elements of changed rows can differ, so only those are
    compared; unchanged rows are just scanned for shared nodes that they still reference.
    """
    latest_df = materialize(feed.last_changes(changes))
    changed_keys = latest_df.select(feed.key)
    new_df = latest_df.filter(~feed.is_delete())
    old_df = lookup_join(base_df, changed_keys, feed.key, "left_semi")
    unchanged_df = lookup_join(base_df, changed_keys, feed.key, "left_anti")
    shared_specs = [spec for spec in specs if feed.key not in spec.source_keys]

    def extract_elements(
        df: DataFrame, table_specs: Sequence[TableSpec], in_old: bool, in_new: bool
    ) -> DataFrame:
        def build_element(spec: TableSpec):
            ids = [column(key).cast("string") for key in spec.source_keys]
            start, end = (*ids, F.lit(None).cast("string"))[:2]
            fields = (
                F.lit(spec.name).alias("element"),
                start.alias("id"),
                end.alias("end_id"),
            )
            return F.when(~any_null(spec.source_keys), F.struct(*fields))

        elements_df = df.select(
            F.inline(F.array(*map(build_element, table_specs)))
        ).filter("element IS NOT NULL")
        return elements_df.withColumns(
            {"in_old": F.lit(in_old), "in_new": F.lit(in_new)}
        )

    occurrences_df = extract_elements(old_df, specs, True, False).union(
        extract_elements(new_df, specs, False, True)
    )
    if shared_specs:
        occurrences_df = occurrences_df.union(
            extract_elements(unchanged_df, shared_specs, True, True)
        )
    delta_df = (
        occurrences_df.groupBy("element", "id", "end_id")
        .agg(F.bool_or("in_old").alias("in_old"), F.bool_or("in_new").alias("in_new"))
        .filter("in_old != in_new")
        .withColumn("action", F.when(F.col("in_new"), ADDED).otherwise(REMOVED))
        .drop("in_old", "in_new")
    )
    return GraphDelta(specs, materialize(delta_df), new_df)
