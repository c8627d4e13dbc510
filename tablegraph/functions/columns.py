"""Helpers for referencing columns by their exact names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.errors import PlanError


def quoted(name: str) -> str:
    """Backtick-quote ``name`` so that dots and other punctuation are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return F.col(quoted(name))


def as_names(names: str | Iterable[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def any_null(names: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"{quoted(name)} IS NULL" for name in names))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``PlanError`` unless each name matches exactly one column (case-sensitive)."""
    available = df.columns
    for name in names:
        if available.count(name) != 1:
            reason = "is ambiguous" if name in available else "does not exist"
            raise PlanError(f"column {name!r} {reason}; the table has {available}")
