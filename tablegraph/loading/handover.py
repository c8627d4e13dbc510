"""Build the command-line arguments for a graph database's native bulk loader."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from tablegraph.errors import LayoutError
from tablegraph.importset import ImportSet, TableFolder, layout
from tablegraph.loading.catalog import LOADER_OPTIONS

# Bulk loader option that allows quoted fields to span multiple lines.
MULTILINE_OPTION = "--multiline-fields"


def table_option(table: TableFolder) -> str:
    """Return a table's loader argument without the file list, such as ``--nodes=Case``."""
    return f"{LOADER_OPTIONS[table.kind]}={layout.strip_folder_prefix(table.folder)}"


def is_multiline(table: TableFolder) -> bool:
    """Return whether fields may span lines, based on the export metadata or else the dialect."""
    return (
        table.metadata.get("multiline", True)
        if table.metadata
        else table.dialect is not None
    )


def loader_arguments(
    import_set: ImportSet, folders: Sequence[str] | None = None
) -> Iterator[str]:
    """Yield the node and relationship arguments, with absolute paths, then the multiline option.

    ``folders`` selects the tables and their order. The layout is validated before the first
    argument is yielded, and only one folder is listed at a time.
    """
    import_set = ImportSet(
        import_set.spark, import_set.path.absolute, import_set.dialect
    )
    tables = (
        import_set.tables() if folders is None else list(map(import_set.table, folders))
    )
    for table in tables:
        files = [
            *import_set.header_files(table.folder),
            *table.path.glob(layout.CSV_FILES),
        ]
        if paths_with_commas := [str(file) for file in files if "," in str(file)]:
            raise LayoutError(
                f"a loader would split these paths at their commas: {paths_with_commas[:3]}"
            )
        yield f"{table_option(table)}={','.join(map(str, files))}"
    yield f"{MULTILINE_OPTION}={str(any(map(is_multiline, tables))).lower()}"


def write_arguments(
    import_set: ImportSet, folders: Sequence[str] | None = None
) -> None:
    """Write the loader arguments to a file in the import set, one per line."""
    lines = "".join(
        f"{argument}\n" for argument in loader_arguments(import_set, folders)
    )
    (import_set.path / layout.LOADER_ARGUMENTS_FILE).write_text(lines)
