"""Folder and file naming conventions for an import set."""

from __future__ import annotations

from tablegraph.plans.specs import NODE_PREFIX, REL_PREFIX

NODE = "node"
REL = "rel"

DEFAULT_DATASET = "mydataset"
HEADERS_FOLDER = "headers"
CSV_FILES = "*.csv"
SUCCESS_FILE = "_SUCCESS"

# Data files visible to Spark's readers, and hidden ones that Spark skips but bulk loaders read.
VISIBLE_CSV_FILES = "[^._]*.csv"
HIDDEN_CSV_FILES = "{.csv,[._]*.csv}"
HIDDEN_CSV_PATTERN = r"\A(?=[._])[^/]*\.csv\z"

# Sidecar files added by this library. Loaders ignore them because they do not end in .csv.
TABLE_METADATA_FILE = "_table.json"
EXPORT_STATE_FILE = "_export.json"
LOADER_ARGUMENTS_FILE = "loader_arguments.txt"

# Folders added by this library for an import set's replaced tables and for a table's slices.
REPLACED_FOLDER = "_replaced"
SLICES_FOLDER = "_slices"

# Regexes for paths relative to the import set root. Group 1 captures the table folder.
_TABLE_FOLDER_PATTERN = rf"((?:{NODE_PREFIX}|{REL_PREFIX})[^/]*)"
DATA_FILE_PATTERN = rf"\A{_TABLE_FOLDER_PATTERN}/[^/]*\.csv\z"
HEADER_FILE_PATTERN = rf"\A{_TABLE_FOLDER_PATTERN}/{HEADERS_FOLDER}/[^/]*\.csv\z"
TABLE_PATH_PATTERN = rf"\A{_TABLE_FOLDER_PATTERN}/"


def is_table_folder(name: str) -> bool:
    return name.startswith((NODE_PREFIX, REL_PREFIX))


def folder_kind(folder: str) -> str:
    return NODE if folder.startswith(NODE_PREFIX) else REL


def strip_folder_prefix(folder: str) -> str:
    """Remove the leading prefix from a folder name, preserving any later occurrences of it."""
    return folder.partition("_")[2]
