"""Discover and validate import sets from a file listing, without opening any files.

A listing has the columns ``path`` (``<dataset>/<folder>/<file>``), ``size_bytes`` and
``modified_at``. An object store inventory report has this schema and can cover any number of import
sets. Files are first aggregated to one row per table folder, so skewed folders are not a problem.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.files import list_tree
from tablegraph.importset import ImportSet, layout
from tablegraph.operators.joins import lookup_join
from tablegraph.operators.ordering import with_group_row_number
from tablegraph.storage import StoragePath

# Placeholder folder name for errors that apply to an entire import set.
WHOLE_SET = "."

# The bulk loader's command-line option for each kind of table.
LOADER_OPTIONS = {layout.NODE: "--nodes", layout.REL: "--relationships"}


def list_files(import_set: ImportSet) -> DataFrame:
    """List an import set's files on the executors, with paths relative to its parent folder."""
    prefix = F.lit(f"{import_set.path.name}/")
    return list_bucket(import_set.path).withColumn("path", F.concat(prefix, "path"))


def list_bucket(root: StoragePath) -> DataFrame:
    """List the files in a folder of import sets, for use when there is no inventory report."""
    modified_at = (
        F.timestamp_millis("modified_ms").cast("timestamp_ntz").alias("modified_at")
    )
    return list_tree(root).select("path", "size_bytes", modified_at)


def discover_tables(listing: DataFrame) -> DataFrame:
    """Return each table folder's kind, name, data and header file counts, and data size."""
    return (
        _table_files(listing)
        .groupBy("dataset", "folder")
        .agg(
            F.count_if("is_data").alias("n_data_files"),
            F.count_if("is_header").alias("n_header_files"),
            F.sum(F.when(F.col("is_data"), F.col("size_bytes")).otherwise(0)).alias(
                "data_bytes"
            ),
        )
        .select(
            "dataset",
            "folder",
            _kind(),
            _name(),
            "n_data_files",
            "n_header_files",
            "data_bytes",
        )
    )


def find_layout_errors(listing: DataFrame) -> DataFrame:
    """Return ``dataset``, ``folder`` and ``problem`` for each layout error that would fail a load.

    ``problem`` is one of ``missing_header``, ``multiple_headers`` or ``no_node_tables``.
    """
    folder = F.col("folder")
    is_node = F.startswith(folder, F.lit(layout.NODE))
    # Every file counts towards its import set, and towards its table folder if it has one.
    scopes = F.when(folder == "", F.array(F.lit(WHOLE_SET))).otherwise(
        F.array(F.lit(WHOLE_SET), folder)
    )
    problem = (
        F.when(folder == WHOLE_SET, F.when(~F.col("has_nodes"), "no_node_tables"))
        .when(F.col("n_headers") == 0, "missing_header")
        .when(F.col("n_headers") > 1, "multiple_headers")
    )
    return (
        _import_set_files(listing)
        .select(
            "dataset",
            "is_header",
            is_node.alias("is_node"),
            F.explode(scopes).alias("folder"),
        )
        .groupBy("dataset", "folder")
        .agg(
            F.count_if("is_header").alias("n_headers"),
            F.bool_or("is_node").alias("has_nodes"),
        )
        .select("dataset", "folder", problem.alias("problem"))
        .filter("problem IS NOT NULL")
    )


def build_load_manifest(listing: DataFrame) -> DataFrame:
    """Build the bulk loader arguments for each valid import set, with a 1-based ``position``.

    Nodes come before relationships, and a table's header before its sorted data files. Each
    argument lists all of a table's files, so the collected list is no larger than its output row.
    """
    option = F.when(_kind() == layout.NODE, LOADER_OPTIONS[layout.NODE]).otherwise(
        LOADER_OPTIONS[layout.REL]
    )
    header_path = F.min(F.when(F.col("is_header"), F.col("path")))
    data_paths = F.sort_array(F.collect_list(F.when(F.col("is_data"), F.col("path"))))
    arguments = (
        _table_files(listing)
        .filter("is_header OR is_data")
        .groupBy("dataset", "folder")
        .agg(F.concat_ws(",", header_path, data_paths).alias("files"))
        .select(
            "dataset",
            "folder",
            F.concat_ws("=", option, _name(), "files").alias("argument"),
        )
    )
    invalid_datasets = find_layout_errors(listing).select("dataset").distinct()
    valid_arguments = lookup_join(
        arguments,
        invalid_datasets,
        "dataset",
        "left_anti",
        like=listing.select(_dataset()),
    )
    # "node_" sorts before "rel_", so sorting by folder name gives the load order.
    return with_group_row_number(
        valid_arguments, "dataset", ["folder"], "position"
    ).select("dataset", F.col("position").cast("int"), "folder", "argument")


def find_suspect_tables(listing: DataFrame, stale_hours: int = 24) -> DataFrame:
    """Find tables that would be loaded despite being ``unfinished`` or ``stale``.

    A table is unfinished if the success marker for its data or its header is missing. It is stale
    if it was last modified more than ``stale_hours`` before the newest table in its import set.
    """

    def has_file(*path_parts: str) -> Column:
        return F.bool_or(
            F.col("inner") == F.concat_ws("/", "folder", *map(F.lit, path_parts))
        )

    is_finished = has_file(layout.SUCCESS_FILE) & has_file(
        layout.HEADERS_FOLDER, layout.SUCCESS_FILE
    )
    tables = (
        _table_files(listing)
        .groupBy("dataset", "folder")
        .agg(
            F.max("modified_at").alias("last_modified"),
            (~is_finished).alias("unfinished"),
        )
    )
    latest_per_dataset = tables.groupBy("dataset").agg(
        F.max("last_modified").alias("newest")
    )
    is_stale = F.col("newest") - F.col("last_modified") > F.make_dt_interval(
        hours=F.lit(stale_hours)
    )
    return (
        lookup_join(
            tables, latest_per_dataset, "dataset", like=listing.select(_dataset())
        )
        .select(
            "dataset", "folder", "last_modified", "unfinished", is_stale.alias("stale")
        )
        .filter("unfinished OR stale")
    )


def _import_set_files(listing: DataFrame) -> DataFrame:
    """Return the files that belong to an import set; ``folder`` is empty outside table folders."""
    relative_path = F.substring(
        F.col("path"), F.instr("path", "/") + 1, F.length("path")
    )
    return (
        listing.filter(F.col("path").contains("/"))
        .select("*", _dataset(), relative_path.alias("inner"))
        .withColumns(
            {
                "folder": F.regexp_extract("inner", layout.TABLE_PATH_PATTERN, 1),
                "is_data": F.col("inner").rlike(layout.DATA_FILE_PATTERN),
                "is_header": F.col("inner").rlike(layout.HEADER_FILE_PATTERN),
            }
        )
    )


def _table_files(listing: DataFrame) -> DataFrame:
    return _import_set_files(listing).filter("folder != ''")


def _dataset() -> Column:
    return F.substring_index("path", "/", 1).alias("dataset")


def _kind() -> Column:
    return F.substring_index("folder", "_", 1).alias("kind")


def _name() -> Column:
    return F.regexp_replace("folder", r"\A[^_]*_", "").alias("name")
