"""Data quality checks that tell an import set's producer what to fix before a load.

Each check takes the union of all tables' valid ``records`` (``path``, ``folder``, ``fields`` and,
to report error locations, ``line_no``) and the import set's headers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.csv_fields import NUMBER_PATTERNS, parse_field
from tablegraph.importset import ImportSet, TableFolder
from tablegraph.importset.headers import END_ID, ID, START_ID
from tablegraph.importset.lines import (
    Headers,
    bad_lines,
    lookup_header_value,
    field_at,
    get_valid_lines,
)
from tablegraph.operators.endpoints import dangling_edges
from tablegraph.operators.frames import literal_table, union_all
from tablegraph.operators.skew import is_small
from tablegraph.plans.specs import NODE_PREFIX, REL_PREFIX
from tablegraph.scratch import materialize

_FIELD_SCHEMA = "folder string, position int, field string, field_type string"


def run_content_checks(import_set: ImportSet) -> dict[str, DataFrame]:
    """Run all content checks on an import set, parsing its files only once.

    The returned DataFrames are empty if the import set is valid. An invalid layout raises an error.
    """
    tables = import_set.tables()
    headers = {table.folder: table.header for table in tables}
    checked_lines = materialize(union_all(map(_checked_records, tables)))
    records = get_valid_lines(checked_lines)
    return {
        "bad_lines": bad_lines(checked_lines),
        "invalid_values": count_property_errors(records, headers).filter(
            "n_invalid > 0"
        ),
        "duplicate_ids": duplicate_ids(records, headers),
        "dangling_edges": find_dangling_lines(records, headers),
    }


def build_edge_list(records: DataFrame, headers: Headers) -> DataFrame:
    """Return all valid relationship records in one schema, with properties as ``name=value``."""
    rel_headers = _filter_headers_by_prefix(headers, REL_PREFIX)
    return _filter_records_by_prefix(records, REL_PREFIX).select(
        F.expr(f"substring(folder, {len(REL_PREFIX) + 1})").alias("rel_type"),
        _space(rel_headers, START_ID).alias("start_label"),
        _id(rel_headers, START_ID).alias("start_id"),
        _space(rel_headers, END_ID).alias("end_label"),
        _id(rel_headers, END_ID).alias("end_id"),
        _format_property_pairs(_extract_properties(rel_headers)),
    )


def build_record_list(records: DataFrame, headers: Headers) -> DataFrame:
    """Return all valid records in one schema, with ``name=value`` properties sorted by name."""
    node_headers = _filter_headers_by_prefix(headers, NODE_PREFIX)
    rel_headers = _filter_headers_by_prefix(headers, REL_PREFIX)
    return records.select(
        "folder",
        F.coalesce(_id(node_headers, ID), _id(rel_headers, START_ID)).alias("id"),
        _id(rel_headers, END_ID).alias("end_id"),
        _format_property_pairs(F.sort_array(_extract_properties(headers))),
    )


def count_property_errors(records: DataFrame, headers: Headers) -> DataFrame:
    """Count, per header field, the values that are empty or do not match the declared type."""
    value = F.col("value")
    is_invalid = F.lit(False)
    for type_name in NUMBER_PATTERNS:
        is_invalid |= (F.col("type") == type_name) & parse_field(
            value, type_name
        ).isNull()
    declared_types = lookup_header_value(
        headers, lambda h: [f.spark_type for f in h.fields], "array<string>"
    )
    exploded_fields = F.posexplode("fields").alias("index", "value")
    counts = (
        records.select("folder", "fields", declared_types.alias("types"))
        .select("folder", "types", exploded_fields)
        .withColumn("type", F.get("types", "index"))
        .filter((value == "") | is_invalid)
        .groupBy("folder", (F.col("index") + 1).alias("position"))
        .agg(
            F.count_if(value == "").alias("n_empty"),
            F.count_if(value != "").alias("n_invalid"),
        )
    )
    field_rows = [
        (folder, position, field.text, field.token)
        for folder, header in headers.items()
        for position, field in enumerate(header.fields, start=1)
    ]
    fields_df = literal_table(records.sparkSession, field_rows, _FIELD_SCHEMA)
    return fields_df.join(counts, ["folder", "position"], "left").fillna(0)


def duplicate_ids(records: DataFrame, headers: Headers) -> DataFrame:
    """Find duplicate node IDs within an ID space; ``conflicting`` is true if their lines differ.

    Lines are compared by a 64-bit hash to avoid shuffling their properties.
    """
    node_headers = _filter_headers_by_prefix(headers, NODE_PREFIX)
    row_hash = F.xxhash64("fields")
    return (
        _filter_records_by_prefix(records, NODE_PREFIX)
        .groupBy(
            _space(node_headers, ID).alias("id_space"),
            _id(node_headers, ID).alias("id"),
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("path").alias("n_files"),
            (F.min(row_hash) != F.max(row_hash)).alias("conflicting"),
        )
        .filter("n_lines > 1")
    )


def find_dangling_lines(records: DataFrame, headers: Headers) -> DataFrame:
    """Return the file and line number of each edge with an endpoint missing from its ID space."""
    node_headers = _filter_headers_by_prefix(headers, NODE_PREFIX)
    rel_headers = _filter_headers_by_prefix(headers, REL_PREFIX)
    id_spaces = sorted(
        {field.id_space for header in headers.values() for field in header.fields}
    )

    def build_join_key(table_headers: Headers, token: str) -> Column:
        """Prefix the ID with the index of its ID space to form a cheap single-column join key."""
        space_prefix = lookup_header_value(
            table_headers,
            lambda h: f"{id_spaces.index(h.field(token).id_space)}:",
            "string",
        )
        return F.concat(space_prefix, _id(table_headers, token))

    node_ids = _filter_records_by_prefix(records, NODE_PREFIX).select(
        build_join_key(node_headers, ID).alias("node")
    )
    edges = _filter_records_by_prefix(records, REL_PREFIX).select(
        "path",
        "line_no",
        build_join_key(rel_headers, START_ID).alias("start"),
        build_join_key(rel_headers, END_ID).alias("end"),
    )
    if not is_small(records):
        # Large edge tables are read twice, so materialize them to avoid parsing the CSV again.
        edges = materialize(edges)
    return dangling_edges(edges, "start", node_ids, "end", node_ids).selectExpr(
        "path",
        "line_no",
        *(
            f"substring({endpoint}, instr({endpoint}, ':') + 1) AS {endpoint}_id"
            for endpoint in ("start", "end")
        ),
        "start_missing",
        "end_missing",
    )


def _checked_records(table: TableFolder) -> DataFrame:
    checked_lines = table.checked_records(numbered=True)
    return checked_lines.withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
    )


def _extract_properties(headers: Headers) -> Column:
    """Return a record's non-empty, non-ID fields as an array of ``name``/``value`` structs."""
    names = lookup_header_value(
        headers,
        lambda h: [None if f.is_id else f.name for f in h.fields],
        "array<string>",
    )
    named_fields = F.arrays_zip(names.alias("name"), F.col("fields").alias("value"))
    return F.filter(
        named_fields, lambda field: field["name"].isNotNull() & (field["value"] != "")
    )


def _format_property_pairs(properties: Column) -> Column:
    pairs = F.transform(
        properties, lambda prop: F.concat_ws("=", prop["name"], prop["value"])
    )
    return pairs.alias("properties")


def _filter_records_by_prefix(records: DataFrame, prefix: str) -> DataFrame:
    """Filter by ``path`` prefix. The predicate is pushed down, so other tables are not parsed."""
    return records.filter(F.col("path").startswith(prefix))


def _filter_headers_by_prefix(headers: Headers, prefix: str) -> Headers:
    return {
        folder: header
        for folder, header in headers.items()
        if folder.startswith(prefix)
    }


def _space(headers: Headers, token: str) -> Column:
    return lookup_header_value(
        headers, lambda header: header.field(token).id_space, "string"
    )


def _id(headers: Headers, token: str) -> Column:
    return field_at(
        lookup_header_value(headers, lambda header: header.position(token), "int")
    )
