"""Line-by-line validation and type casting of import set data.

Input rows have ``path`` (relative to the import set root) and ``line`` columns, and come from files
or a table. Each line is validated independently, so a truncated line does not affect later lines
and a file can be split across tasks.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegraph.errors import LayoutError
from tablegraph.functions.csv_fields import parse_field, split_fields
from tablegraph.importset.dialect import Dialect
from tablegraph.importset.headers import Header
from tablegraph.importset.layout import DATA_FILE_PATTERN, HEADER_FILE_PATTERN
from tablegraph.operators.joins import lookup_join
from tablegraph.scratch import materialize

# Headers keyed by table folder.
Headers = Mapping[str, Header]

# Spark skips files whose names start with a dot or an underscore, but bulk loaders do not. These
# files are read from copies named with this prefix.
COPY_PREFIX = f"copy-{uuid.uuid4().hex}-"


def file_path(folder: str) -> Column:
    """Return the ``path`` of each row's source file in ``folder``, relative to the import set."""
    # File names are URI-encoded, so a plus sign is literal and must not be decoded as a space.
    encoded = F.replace(F.col("_metadata.file_name"), F.lit(COPY_PREFIX))
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    file_name = F.when(encoded.contains("%"), decoded).otherwise(encoded)
    return F.concat(F.lit(f"{folder}/"), file_name).alias("path")


def trim_lines(raw_df: DataFrame, add_line_numbers: bool = False) -> DataFrame:
    """Strip a trailing CR from each line and return ``path``, ``line_no``, ``n_bytes`` and ``line``.

    ``line_no`` is one-based if ``add_line_numbers`` is set, and null otherwise.
    """
    value = F.col("value")
    without_cr = value.substr(F.lit(1), F.length(value) - 1)
    line = F.when(value.endswith("\r"), without_cr).otherwise(value).alias("line")
    n_bytes = (F.octet_length(value) + 1).cast("long").alias("n_bytes")
    if not add_line_numbers:
        return raw_df.select(
            "path", F.lit(None).cast("long").alias("line_no"), n_bytes, line
        )

    # IDs are consecutive within a file split, so line numbers only need each split's row count.
    row_id = F.monotonically_increasing_id().alias("id")
    lines_df = materialize(raw_df.select("path", "split", row_id, n_bytes, line))
    splits_df = lines_df.groupBy("path", "split").agg(
        F.min("id").alias("first"), F.count("*").alias("n")
    )
    n_preceding = F.sum("n").over(Window.partitionBy("path").orderBy("split")) - F.col(
        "n"
    )
    offsets_df = splits_df.select(
        "path", "split", (n_preceding - F.col("first") + 1).alias("shift")
    )
    line_no = (F.col("id") + F.col("shift")).alias("line_no")
    return lookup_join(lines_df, offsets_df, ["path", "split"]).select(
        "path", line_no, "n_bytes", "line"
    )


def split_records(records_df: DataFrame, header: Header, dialect: Dialect) -> DataFrame:
    """Decode each binary ``record`` into a ``line`` string and split it into ``fields``.

    Unquoted empty fields are null, as are all fields of a line flagged as ``broken``.
    """
    line, raw_fields = F.col("line"), F.col("raw")
    field_pattern = F.lit(f'(?s)("{dialect.quoted_text}"|[^",]*+),')
    tokens = (
        F.when(F.col("broken"), None)
        .when(~line.contains('"'), F.split(line, ",", -1))
        .otherwise(F.regexp_extract_all(F.concat(line, F.lit(",")), field_pattern, 1))
    )
    fields = F.array(
        *(dialect.unquoted(F.get(raw_fields, i)) for i in range(len(header.fields)))
    )
    suffix = F.substring("record", -2, 2).cast("string")
    terminator_length = F.length(F.regexp_extract(suffix, rf"{dialect.line_end}\z", 0))
    text = (
        F.col("record")
        .substr(F.lit(1), F.length("record") - terminator_length)
        .cast("string")
    )
    return (
        records_df.withColumn("line", _evaluate_once(text))
        .withColumn("raw", _evaluate_once(tokens))
        .withColumn("fields", _evaluate_once(fields))
        .drop("record", "raw")
    )


def validate_records(
    records_df: DataFrame, folder: str, header: Header, dialect: Dialect
) -> DataFrame:
    """Like :func:`validate_table_lines`, but for the output of :func:`split_records`."""
    field_pattern = f'(?:"{dialect.quoted_text}"|[^",]*+)'
    has_valid_quoting = F.col("line").rlike(
        rf"(?s)\A{field_pattern}(?:,{field_pattern})*+\z"
    )
    fields = F.array(
        *(F.nvl(field_at(i), F.lit("")) for i in range(len(header.fields)))
    )
    has_empty_id = F.array_contains(F.array(*map(field_at, header.id_positions)), "")
    reason = (
        F.when(~F.col("broken"), F.when(has_empty_id, "empty_id"))
        .when(has_valid_quoting, "field_count")
        .otherwise("quoting")
    )
    selected_df = records_df.select(
        "path", "line_no", "n_bytes", "line", "broken", fields.alias("fields")
    )
    return selected_df.withColumns({"folder": F.lit(folder), "reason": reason}).drop(
        "broken"
    )


def cast_records(records_df: DataFrame, schema: StructType, strict: bool) -> DataFrame:
    """Cast the output of :func:`split_records` to ``schema``, returning ``path`` and ``record``.

    Malformed lines and failed casts fail the job if ``strict``, and produce nulls otherwise.
    """
    error_expr = F.raise_error(
        F.format_string("%s:%d is not as exported", "path", "line_no")
    )
    values = []
    for position, field in enumerate(schema):
        raw_value = field_at(position)
        value = raw_value.try_cast(field.dataType)
        if strict:
            value = F.coalesce(value, F.when(raw_value.isNotNull(), error_expr))
        values.append(value.alias(field.name))
    if strict:
        records_df = records_df.filter(
            F.when(F.col("broken"), error_expr).otherwise(True)
        )
    return records_df.select("path", F.struct(*values).alias("record"))


def parse_headers(header_files_df: DataFrame) -> dict[str, Header]:
    """Parse headers from a DataFrame of ``path`` and ``line`` with about one row per table folder."""
    folder_col = F.regexp_extract("path", HEADER_FILE_PATTERN, 1).alias("folder")
    header_rows = (
        header_files_df.select(folder_col, "line").filter("folder != ''").collect()
    )
    headers: dict[str, Header] = {}
    for folder, line in sorted(header_rows):
        if folder in headers:
            raise LayoutError(f"{folder} has more than one header file")
        headers[folder] = Header.parse(folder, line)
    return headers


def lookup_header_value(
    headers: Headers, get_value: Callable[[Header], object], value_type: str
) -> Column:
    """Look up ``get_value(header)`` by each row's ``folder``, or null if it is not in ``headers``."""
    lookup_json = json.dumps(
        {folder: get_value(header) for folder, header in headers.items()}
    )
    lookup_map = F.from_json(F.lit(lookup_json), f"map<string, {value_type}>")
    return F.try_element_at(lookup_map, F.col("folder"))


def field_at(position: int | Column) -> Column:
    return F.get("fields", position)


def validate_lines(lines_df: DataFrame, headers: Headers) -> DataFrame:
    """Filter to data file lines and add ``folder``, unquoted ``fields`` and ``reason`` columns.

    ``reason`` is null for valid lines. Otherwise it is the first failed check, in this order:
    ``quoting``, ``no_header``, ``field_count``, ``empty_id``.
    """

    def get_field_layout(header: Header) -> list[int]:
        return [len(header.fields), header.id_positions[0], header.id_positions[-1]]

    data_lines_df = (
        lines_df.filter(F.col("path").rlike(DATA_FILE_PATTERN))
        .withColumn("folder", F.substring_index("path", "/", 1))
        .withColumn(
            "_shape", lookup_header_value(headers, get_field_layout, "array<int>")
        )
    )
    n_fields, *id_positions = (F.get("_shape", index) for index in range(3))
    return _with_validation_result(data_lines_df, n_fields, id_positions).drop("_shape")


def validate_table_lines(lines_df: DataFrame, folder: str, header: Header) -> DataFrame:
    """Like :func:`validate_lines`, but for lines known to come from one table's data files."""
    table_lines_df = lines_df.withColumn("folder", F.lit(folder))
    return _with_validation_result(
        table_lines_df, F.lit(len(header.fields)), header.id_positions
    )


def filter_table_lines(lines_df: DataFrame, folder: str) -> DataFrame:
    """Filter an import set's lines to those from the data files in ``folder``."""
    return lines_df.filter(
        F.col("path").startswith(f"{folder}/") & F.col("path").rlike(DATA_FILE_PATTERN)
    )


def get_valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that passed validation, with their ``folder`` and ``fields``."""
    return validated_df.filter("reason IS NULL").drop("reason")


def bad_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their ``folder`` and ``reason``."""
    return validated_df.filter("reason IS NOT NULL").drop("fields")


def cast_fields(header: Header) -> list[Column]:
    """Cast a valid line's ``fields`` to the header's columns. Empty or unparsable values are null."""
    return [
        parse_field(field_at(position), field.spark_type).alias(field.column)
        for position, field in enumerate(header.fields)
    ]


def parse_table_rows(lines_df: DataFrame, folder: str, header: Header) -> DataFrame:
    """Parse one table's valid lines into the columns defined by its header."""
    return get_valid_lines(validate_table_lines(lines_df, folder, header)).select(
        *cast_fields(header)
    )


def _with_validation_result(
    lines_df: DataFrame, n_fields: Column, id_positions: Sequence[int | Column]
) -> DataFrame:
    reason = (
        F.when(F.col("fields").isNull(), "quoting")
        .when(n_fields.isNull(), "no_header")
        .when(F.size("fields") != n_fields, "field_count")
        .when(F.array_contains(F.array(*map(field_at, id_positions)), ""), "empty_id")
    )
    fields = _evaluate_once(split_fields(F.col("line")))
    return lines_df.withColumn("fields", fields).withColumn("reason", reason)


def _evaluate_once(expr: Column) -> Column:
    # Predicates on a generator's output are not pushed down through it, which stops the optimizer
    # from inlining the parse expression into every downstream condition.
    return F.explode(F.array(expr))
