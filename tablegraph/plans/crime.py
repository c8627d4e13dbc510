"""The crime graph: cases, their locations and types, and the persons involved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegraph.functions.columns import require_columns
from tablegraph.functions.keys import hash_key
from tablegraph.plans.plan import GraphPlan
from tablegraph.plans.specs import NodeSpec, RelSpec
from tablegraph.sources import read_table

# The composite natural key of a location.
LOCATION_KEY_COLUMNS = ("block", "latitude", "longitude")

CASE = NodeSpec("Case", "unique_key", ("case_number", "date", "description", "year"))
LOCATION = NodeSpec(
    "Location", "location_id", (*LOCATION_KEY_COLUMNS, "beat", "district", "ward")
)
CASE_TYPE = NodeSpec("CaseType", "primary_type")
AT = RelSpec("Case", "unique_key", "AT", "Location", "location_id")
TYPE = RelSpec("Case", "unique_key", "TYPE", "CaseType", "primary_type")
INVOLVED_IN = RelSpec(
    "Person",
    "person_id",
    "INVOLVED_IN",
    "Case",
    "unique_key",
    ("involvement", "recorded_at"),
)


def with_location_id(rows: DataFrame) -> DataFrame:
    """Add the ``location_id`` surrogate key."""
    require_columns(rows, LOCATION_KEY_COLUMNS)
    return rows.withColumn(LOCATION.key, hash_key(*LOCATION_KEY_COLUMNS))


CRIME_PLAN = GraphPlan((CASE, LOCATION, CASE_TYPE, AT, TYPE), with_location_id)


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``crime_reports`` (one row per ingested report) and add ``location_id``."""
    return with_location_id(read_table(spark, data_dir, "crime_reports"))


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``crime_changes`` CDC feed (inserts, updates, deletes) and add ``location_id``."""
    return with_location_id(read_table(spark, data_dir, "crime_changes"))
