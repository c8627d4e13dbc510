"""Change data capture (CDC) feeds, where each event is a full-row upsert or a delete for a key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.operators.dedup import max_row_per_key
from tablegraph.operators.ordering import with_lead, with_lag


@dataclass(frozen=True)
class ChangeFeed:
    """Column mapping for a change feed. Changes are ordered by ``time``, then by ``sequence``.

    Events may arrive late, out of order or more than once. Events with a null key are ignored.
    """

    key: str
    time: str = "changed_at"
    sequence: str = "change_id"
    operation: str = "op"
    delete: str = "delete"

    @property
    def version(self) -> list[str]:
        return [self.time, self.sequence]

    def is_delete(self) -> Column:
        return F.col(self.operation).eqNullSafe(self.delete)

    def last_changes(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each key."""
        return max_row_per_key(changes.dropna(subset=self.key), self.key, self.version)

    def history(self, changes: DataFrame, value_col: str) -> DataFrame:
        """Return the SCD Type 2 history of each key's non-null ``value_col`` values.

        Each interval runs from ``valid_from`` to ``valid_to``, which is null for a current value.
        A delete closes an interval; a change that repeats the same value does not.
        """
        effective_value = F.when(~self.is_delete(), F.col(value_col)).alias(value_col)
        events_df = changes.dropna(subset=self.key).select(
            self.key, *self.version, effective_value
        )
        states_df = max_row_per_key(events_df, [self.key, self.time], [self.sequence])
        transitions_df = with_lag(
            states_df, self.key, [self.time], {"_before": value_col}
        ).filter(~F.col(value_col).eqNullSafe(F.col("_before")))
        return (
            with_lead(transitions_df, self.key, [self.time], {"valid_to": self.time})
            .dropna(subset=value_col)
            .select(
                self.key, value_col, F.col(self.time).alias("valid_from"), "valid_to"
            )
        )
