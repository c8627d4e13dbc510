"""CSV dialects and value serialization."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Spark's default formats truncate to milliseconds and drop the seconds in historical zone offsets.
_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_NESTED_TYPES = (ArrayType, MapType, StructType)


@dataclass(frozen=True)
class Dialect:
    """A named set of CSV writer and reader options. The name is stored in each table's metadata."""

    name: str
    write_options: Mapping[str, object]
    escape: str
    # Regex matching the record terminator.
    line_end: str = r"\n"

    @property
    def quoted_text(self) -> str:
        """Regex matching the contents of a quoted field, valid in both Python and Java."""
        return r'(?:[^"]++|"")*+' if self.escape == '"' else r'(?:[^"\\]++|\\.)*+'

    def unquoted(self, field: Column) -> Column:
        """Unquote a well-formed field. An empty field becomes null and ``""`` an empty string."""
        content = field.substr(F.lit(2), F.length(field) - 2)
        escape_pattern = '"(")' if self.escape == '"' else r'\\(["\\])'
        return (
            F.when(~field.startswith('"'), F.nullif(field, F.lit("")))
            .when(
                content.contains(self.escape),
                F.regexp_replace(content, escape_pattern, "$1"),
            )
            .otherwise(content)
        )

    @property
    def read_options(self) -> dict[str, object]:
        return {
            "escape": self.escape,
            # Defaults to NUL, which the parser would then strip from fields containing a quote.
            "charToEscapeQuoteEscaping": self.escape,
            "multiLine": True,
            "lineSep": "\n",
            "mode": "FAILFAST",
            # The parser maps unquoted empty fields to this sentinel, and the sentinel to null.
            # With the default (an empty string), quoted empty fields would also become null.
            "nullValue": uuid.uuid4().hex,
        }


# RFC 4180 quoting with no trimming. Null is written as an empty field and an empty string as "".
LOSSLESS = Dialect(
    "lossless",
    {
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "lineSep": "\n",
        # The writer quotes a first field that starts with this character. If left unquoted at the
        # start of a file, it would be treated as a byte order mark and dropped.
        "comment": "\ufeff",
        **_TIME_FORMATS,
    },
    escape='"',
    line_end=r"\r?\n",
)

# For consumers that expect Spark's defaults, which trim whitespace and drop microseconds.
SPARK_DEFAULTS = Dialect("spark", {}, escape="\\")

DIALECTS = {dialect.name: dialect for dialect in (LOSSLESS, SPARK_DEFAULTS)}


def csv_field_type(data_type: DataType) -> DataType:
    """Return the type passed to the CSV writer, using string for types CSV does not support."""
    needs_encoding = isinstance(
        data_type, (*_NESTED_TYPES, BinaryType, NullType, VariantType)
    )
    return StringType() if needs_encoding else data_type


def encode(value: Column, data_type: DataType) -> Column:
    """Encode nested and variant values as JSON and binary as Base64, leaving others unchanged."""
    if isinstance(data_type, (*_NESTED_TYPES, VariantType)):
        return F.to_json(value, {**_TIME_FORMATS, "ignoreNullFields": "true"})
    if isinstance(data_type, BinaryType):
        return F.translate(F.base64(value), "\r\n", "")
    if isinstance(data_type, NullType):
        return value.cast("string")
    return value


def decode(encoded: Column, data_type: DataType) -> Column:
    """Decode a value produced by :func:`encode`."""
    if isinstance(data_type, _NESTED_TYPES):
        return F.from_json(encoded, _json_type(data_type), {"mode": "FAILFAST"}).cast(
            data_type
        )
    if isinstance(data_type, VariantType):
        return F.parse_json(encoded)
    if isinstance(data_type, BinaryType):
        return F.unbase64(encoded)
    return encoded


def _json_type(data_type: DataType) -> DataType:
    """Return ``data_type`` with all map keys as strings, since JSON only supports string keys."""
    if isinstance(data_type, MapType):
        return MapType(StringType(), _json_type(data_type.valueType))
    if isinstance(data_type, ArrayType):
        return ArrayType(_json_type(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _json_type(f.dataType)) for f in data_type]
        )
    return data_type
