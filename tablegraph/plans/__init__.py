"""Graph plans: declarations of how source tables map to node and relationship tables."""

from tablegraph.plans.relational import EntityTable, JoinTable, relational_graph
from tablegraph.plans.specs import Graph, NodeSpec, RelSpec, TableSpec, decompose

__all__ = [
    "EntityTable",
    "Graph",
    "JoinTable",
    "NodeSpec",
    "RelSpec",
    "TableSpec",
    "decompose",
    "relational_graph",
]
