"""Readers that load source tables as DataFrames, preserving their schemas."""

from tablegraph.sources.tables import extract_sql, read_source, read_table

__all__ = ["extract_sql", "read_source", "read_table"]
