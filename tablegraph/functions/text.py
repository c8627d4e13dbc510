"""Text normalisation for user-entered keys. Case folding is ASCII-only and locale-independent."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PHONE_DIGITS = 7


def _fold_ascii(
    text: Column, case_folded: Column, from_chars: str, to_chars: str
) -> Column:
    # Spark's case functions are much faster than translate and give the same result on ASCII text.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, case_folded).otherwise(
        F.translate(text, from_chars, to_chars)
    )


def normalize_key(text: Column) -> Column:
    """Trim ``text`` and uppercase its ASCII letters."""
    text = F.trim(text)
    return _fold_ascii(text, F.upper(text), ascii_lowercase, ascii_uppercase)


def normalize_email(text: Column) -> Column:
    """Trim an email address and lowercase its ASCII letters; return null if it has no ``@``."""
    text = F.trim(text)
    lowercased = _fold_ascii(text, F.lower(text), ascii_uppercase, ascii_lowercase)
    return F.when(text.contains("@"), lowercased)


def normalize_phone(text: Column) -> Column:
    """Return a phone number's ASCII digits, or null if there are too few to identify anyone."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def parse_canonical_integer(text: Column) -> Column:
    """Parse ``text`` as a bigint; return null for non-canonical forms like ``017`` or ``17.0``."""
    number = text.try_cast("bigint")
    return F.when(number.cast("string") == text, number)
