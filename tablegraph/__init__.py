"""Turn tables into property graphs with Spark: export, validate, load, maintain and analyse."""

from tablegraph.errors import (
    DataError,
    LayoutError,
    PlanError,
    StoreError,
    TableGraphError,
)
from tablegraph.exporting.reconcile import reconcile
from tablegraph.exporting.stored import export_stored_graph
from tablegraph.functions.keys import framed_key, hash_key
from tablegraph.importset import LOSSLESS, SPARK_DEFAULTS, ImportSet, ImportSetWriter
from tablegraph.loading.integrity import audit_integrity
from tablegraph.loading.loader import load_import_set, store_graph
from tablegraph.loading.repacking import repack_import_set
from tablegraph.loading.salvage import salvage_table
from tablegraph.loading.staging import stage_import_set
from tablegraph.plans import Graph, NodeSpec, RelSpec, decompose
from tablegraph.plans.relational import EntityTable, JoinTable, relational_graph
from tablegraph.session import build_session
from tablegraph.sources import extract_sql, read_source
from tablegraph.storage import StoragePath
from tablegraph.store import GraphStore

__all__ = [
    "LOSSLESS",
    "SPARK_DEFAULTS",
    "DataError",
    "EntityTable",
    "Graph",
    "GraphStore",
    "ImportSet",
    "ImportSetWriter",
    "JoinTable",
    "LayoutError",
    "NodeSpec",
    "PlanError",
    "RelSpec",
    "StoragePath",
    "StoreError",
    "TableGraphError",
    "audit_integrity",
    "build_session",
    "decompose",
    "export_stored_graph",
    "extract_sql",
    "framed_key",
    "hash_key",
    "load_import_set",
    "read_source",
    "reconcile",
    "relational_graph",
    "repack_import_set",
    "salvage_table",
    "stage_import_set",
    "store_graph",
]
