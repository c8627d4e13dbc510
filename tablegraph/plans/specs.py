"""Specs that map source columns to node and relationship tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tablegraph.errors import PlanError
from tablegraph.functions.columns import any_null, column, require_columns
from tablegraph.operators.dedup import min_row_per_key

NODE_PREFIX = "node_"
REL_PREFIX = "rel_"

# The endpoint column names of a relationship table.
START = "start_id"
END = "end_id"

# Labels and types are used in folder names and headers, so they must match this pattern.
SAFE_NAME = "[A-Za-z][A-Za-z0-9_]*"


def _require_safe_name(kind: str, name: str) -> None:
    if not isinstance(name, str) or not re.fullmatch(SAFE_NAME, name):
        raise PlanError(
            f"{kind} {name!r} must be a letter followed by letters, digits or _"
        )


def _require_distinct_columns(folder: str, column_names: Iterable[str]) -> None:
    lower_names = [name.lower() for name in column_names]
    if len(set(lower_names)) != len(lower_names):
        raise PlanError(
            f"{folder} would have two columns of the same name: {lower_names}"
        )


@dataclass(frozen=True)
class NodeSpec:
    """Nodes of one label: one per distinct non-null ``key``, with ``properties`` from one row."""

    label: str
    key: str
    properties: tuple[str, ...] = ()
    # The caller guarantees that source keys are unique, which skips the deduplication shuffle.
    distinct: bool = field(default=False, compare=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "properties", tuple(self.properties))
        _require_safe_name("label", self.label)
        _require_distinct_columns(self.folder, (self.key, *self.properties))

    @property
    def folder(self) -> str:
        return NODE_PREFIX + self.label

    @property
    def name(self) -> str:
        return self.label

    @property
    def source_keys(self) -> tuple[str, ...]:
        return (self.key,)

    def project(self, source_df: DataFrame) -> DataFrame:
        """Select the key and properties of rows with a non-null key, keeping duplicates."""
        column_names = (self.key, *self.properties)
        require_columns(source_df, column_names)
        return source_df.filter(~any_null(self.source_keys)).select(
            *map(column, column_names)
        )

    def table(self, source_df: DataFrame) -> DataFrame:
        """Build the node table, deduplicating by key and keeping the row that sorts first."""
        nodes_df = self.project(source_df)
        return nodes_df if self.distinct else min_row_per_key(nodes_df, self.key)


@dataclass(frozen=True)
class RelSpec:
    """Edges of one type: one per source row with both keys non-null, including parallel edges."""

    start_label: str
    start_key: str
    type: str
    end_label: str
    end_key: str
    properties: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "properties", tuple(self.properties))
        _require_safe_name("label", self.start_label)
        _require_safe_name("label", self.end_label)
        _require_safe_name("relationship type", self.type)
        _require_distinct_columns(self.folder, (START, END, *self.properties))

    @property
    def folder(self) -> str:
        return f"{REL_PREFIX}{self.start_label}_{self.type}_{self.end_label}"

    @property
    def name(self) -> str:
        return self.type

    @property
    def source_keys(self) -> tuple[str, ...]:
        return (self.start_key, self.end_key)

    def project(self, source_df: DataFrame) -> DataFrame:
        """Select ``start_id``, ``end_id`` and the properties of rows with both keys non-null."""
        require_columns(source_df, (*self.source_keys, *self.properties))
        return source_df.filter(~any_null(self.source_keys)).select(
            column(self.start_key).alias(START),
            column(self.end_key).alias(END),
            *map(column, self.properties),
        )

    def table(self, source_df: DataFrame) -> DataFrame:
        """Build the relationship table without shuffling or validating endpoints against nodes."""
        return self.project(source_df)


TableSpec = NodeSpec | RelSpec

# A graph before cleaning and writing: maps each table spec to its source DataFrame.
Graph = Mapping[TableSpec, DataFrame]


def decompose(
    source_df: DataFrame, specs: Iterable[TableSpec]
) -> dict[TableSpec, DataFrame]:
    """Decompose a wide table into a graph, failing fast if a required column is missing.

    Each table later scans only its own columns, which for columnar files is cheaper than caching
    the source. Call ``materialize`` first if the source is expensive to read or may change.
    """
    graph = dict.fromkeys(specs, source_df)
    for spec in graph:
        require_columns(source_df, (*spec.source_keys, *spec.properties))
    return graph
