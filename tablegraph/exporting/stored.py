"""Re-export a stored graph for a fresh bulk load."""

from __future__ import annotations

from tablegraph.errors import StoreError
from tablegraph.importset import ExportReport, ImportSetWriter
from tablegraph.importset.headers import Header
from tablegraph.importset.writer import PreparedTable
from tablegraph.store import Snapshot


def export_stored_graph(snapshot: Snapshot, writer: ImportSetWriter) -> ExportReport:
    """Export a snapshot's node and relationship tables under their stored names.

    Stored nodes are already deduplicated, so no shuffle is needed. Quarantined rows are excluded.
    """

    def prepare_table(folder: str, role: dict[str, str]) -> PreparedTable:
        df = snapshot.read(folder)
        if "label" in role:
            header = Header.for_nodes(df.schema, role["key"], role["id_space"])
            return PreparedTable.of(folder, role["label"], header, df)
        id_spaces = (role["start_space"], role["end_space"])
        header = Header.for_edges(df.schema, *id_spaces, writer.typed_edges)
        return PreparedTable.of(folder, role["type"], header, df)

    tables = [
        prepare_table(name, table.role)
        for name, table in snapshot.tables.items()
        if table.role
    ]
    if not tables:
        raise StoreError(f"{snapshot.path} holds no node or relationship table")
    return writer.write_prepared(tables)
