"""Strict parsing of single CSV lines (RFC 4180 quoting, no trimming) and typed fields.

Spark's CSV parser silently repairs malformed quoting. A bulk loader does not, so files from other
teams are validated line by line with these expressions instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Random delimiter that will not collide with the input data.
_SEPARATOR = f"<{uuid.uuid4().hex}>"

NUMBER_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "float": _DECIMAL_PATTERN,
    "double": _DECIMAL_PATTERN,
}


def split_fields(line: Column) -> Column:
    """Split ``line`` into an array of unquoted fields, or return null if quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CONTENT_PATTERN), 1
    )
    # A higher-order function over the array would disable whole-stage code generation.
    unescaped = F.replace(F.array_join(fields, _SEPARATOR), F.lit('""'), F.lit('"'))
    return (
        F.when(~line.contains('"'), F.split(line, ",", -1))
        .when(~line.rlike(_LINE_PATTERN), None)
        .when(~line.contains('""'), fields)
        .otherwise(F.split(unescaped, _SEPARATOR, -1))
    )


def parse_field(text: Column, spark_type: str) -> Column:
    """Cast ``text`` if ``spark_type`` is numeric. Empty strings and invalid numbers become null."""
    if spark_type in NUMBER_PATTERNS:
        return F.when(
            text.rlike(NUMBER_PATTERNS[spark_type]), text.try_cast(spark_type)
        )
    return F.when(text != "", text)
