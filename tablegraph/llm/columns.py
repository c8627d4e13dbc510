"""Column helpers that prevent name collisions between input and operator-internal columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.errors import PlanError
from tablegraph.functions.columns import quoted

# A word is a run of characters other than ASCII whitespace, matching the Arrow kernels.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Resolve a string as a literal column name, or return a Column unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def word_count(text: ColumnOrName) -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return F.coalesce(F.regexp_count(column(text), F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


class AliasedTable:
    """A table with its columns renamed to internal aliases, plus an operator's named ``inputs``.

    Aliasing prevents the caller's column names from colliding with intermediate columns. Column
    pruning still applies to any columns that are unused downstream.
    """

    def __init__(self, table: DataFrame, **inputs: ColumnOrName):
        self._names = table.columns
        self.columns = [f"_carried{index}" for index in range(len(self._names))]
        self.rows = table.select("*", *map(column, inputs.values())).toDF(
            *self.columns, *inputs
        )

    def keep_only(self, names: Sequence[str]) -> None:
        """Limit the restored columns to ``names``, so the others need not be persisted."""
        if unknown := [name for name in names if name not in self._names]:
            raise PlanError(f"the table has no columns {unknown}")
        self.columns = [self.columns[self._names.index(name)] for name in names]
        self._names = list(names)

    def restore(self, rows: DataFrame, **outputs: ColumnOrName) -> DataFrame:
        """Restore the original column names and append ``outputs``, replacing same-named columns."""
        output_names = {name.lower() for name in outputs}
        passthrough_columns = [
            F.col(alias).alias(name)
            for alias, name in zip(self.columns, self._names)
            if name.lower() not in output_names
        ]
        output_columns = [
            (F.col(value) if isinstance(value, str) else value).alias(name)
            for name, value in outputs.items()
        ]
        return rows.select(*passthrough_columns, *output_columns)
