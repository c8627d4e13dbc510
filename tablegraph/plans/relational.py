"""Derive a graph from the primary and foreign keys of a normalised relational schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tablegraph.errors import PlanError
from tablegraph.plans.specs import NodeSpec, RelSpec, TableSpec, decompose


@dataclass(frozen=True)
class EntityTable:
    """A table of nodes. ``foreign_keys`` maps each column to (relationship type, target label)."""

    name: str
    label: str
    key: str
    foreign_keys: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    def specs(self, columns: Sequence[str]) -> list[TableSpec]:
        """Return a node spec with all non-key columns and a relationship spec per foreign key."""
        properties = [
            name for name in columns if name not in (self.key, *self.foreign_keys)
        ]
        rel_specs = [
            RelSpec(self.label, self.key, rel_type, label, foreign_key)
            for foreign_key, (rel_type, label) in self.foreign_keys.items()
        ]
        return [NodeSpec(self.label, self.key, properties), *rel_specs]


@dataclass(frozen=True)
class JoinTable:
    """A table of edges. ``start`` and ``end`` are (foreign key, node label) pairs."""

    name: str
    start: tuple[str, str]
    type: str
    end: tuple[str, str]

    def specs(self, columns: Sequence[str]) -> list[TableSpec]:
        """Return one relationship spec with all non-key columns as properties."""
        (start_key, start_label), (end_key, end_label) = self.start, self.end
        properties = [name for name in columns if name not in (start_key, end_key)]
        return [
            RelSpec(start_label, start_key, self.type, end_label, end_key, properties)
        ]


def relational_graph(
    schema: Sequence[EntityTable | JoinTable], sources: Mapping[str, DataFrame]
) -> dict[TableSpec, DataFrame]:
    """Build a graph from ``sources``. No joins are needed because the keys serve as node ids."""
    graph: dict[TableSpec, DataFrame] = {}
    for table in schema:
        source_df = sources[table.name]
        graph |= decompose(source_df, table.specs(source_df.columns))
    labels = {spec.label for spec in graph if isinstance(spec, NodeSpec)}
    for spec in graph:
        if (
            isinstance(spec, RelSpec)
            and not {spec.start_label, spec.end_label} <= labels
        ):
            raise PlanError(f"{spec.folder} refers to a label that no table provides")
    return graph
