"""Surrogate keys for entities that have no natural key."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablegraph.functions.columns import column

# The first byte of a packed key is a type tag: SHA-256 digest or plain text.
_DIGEST, _TEXT = b"\0", b"\1"


def _as_text(part: str | Column) -> Column:
    return (column(part) if isinstance(part, str) else part).cast("string")


def hash_key(*parts: str | Column) -> Column:
    """Return the hex SHA-256 of the comma-joined parts, skipping nulls. The result is never null.

    The encoding does not record null positions or escape commas, so
    ``('A', 1.5, null)`` and ``('A', null, 1.5)`` collide. Use :func:`framed_key`
    unless existing ids have to be matched.
    """
    return F.sha2(F.concat_ws(",", *map(_as_text, parts)), 256)


def framed_key(*parts: str | Column) -> Column:
    """Return the hex SHA-256 of the parts, each encoded as ``<length>:<text>``, or ``~`` if null.

    The length-prefixed encoding is unambiguous, so distinct tuples get distinct keys.
    """
    encoded_parts = [
        F.coalesce(
            F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~")
        )
        for text in map(_as_text, parts)
    ]
    return F.sha2(F.concat_ws(",", *encoded_parts), 256)


def pack_keys(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Encode the string columns in ``names`` as binary, roughly halving the size of hash keys.

    Shuffle compression does not shrink hex strings. Packing preserves equality but not sort
    order.
    """

    def pack(text: Column) -> Column:
        is_digest = (F.octet_length(text) == 64) & text.rlike(r"\A[0-9a-f]*+\z")
        tagged_text = F.concat(F.lit(_TEXT), text.cast("binary"))
        return F.when(is_digest, F.concat(F.lit(_DIGEST), F.unhex(text))).otherwise(
            tagged_text
        )

    return _transform_string_columns(df, names, df, pack)


def unpack_keys(
    df: DataFrame, names: Iterable[str], reference_df: DataFrame
) -> DataFrame:
    """Reverse :func:`pack_keys` for the columns in ``names`` that are strings in ``reference_df``."""

    def unpack(value: Column) -> Column:
        payload = F.substr(value, F.lit(2))
        is_digest = F.substring(value, 1, 1) == F.lit(_DIGEST)
        return F.when(is_digest, F.lower(F.hex(payload))).otherwise(
            payload.cast("string")
        )

    return _transform_string_columns(df, names, reference_df, unpack)


def _transform_string_columns(
    df: DataFrame,
    names: Iterable[str],
    reference_df: DataFrame,
    transform: Callable[[Column], Column],
) -> DataFrame:
    string_columns = {
        field.name for field in reference_df.schema if field.dataType == StringType()
    } & set(names)
    if not string_columns:
        return df
    return df.select(
        *(
            transform(column(n)).alias(n) if n in string_columns else column(n)
            for n in df.columns
        )
    )


def fingerprint(*values: Column) -> Column:
    """Return a 64-bit row hash that, unlike plain ``xxhash64``, is sensitive to null positions."""
    return F.xxhash64(*values, *(value.isNull() for value in values))


def in_hash_sample(key: str | Column, sixteenths: int) -> Column:
    """Check whether ``key`` is in a deterministic sample of about ``sixteenths`` / 16 of all keys.

    Membership depends only on the first hex digit of the key's SHA-256, so it is independent of
    other rows and any system can reproduce the sample.
    """
    first_digit = F.conv(F.substring(F.sha2(_as_text(key), 256), 1, 1), 16, 10).cast(
        "int"
    )
    return first_digit < sixteenths
