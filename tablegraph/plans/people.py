"""The people graph: persons, the jobs they hold and the contacts between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegraph.operators.edges import undirected_edges
from tablegraph.plans.plan import GraphPlan
from tablegraph.plans.specs import NodeSpec, RelSpec
from tablegraph.sources import read_table

PERSON = NodeSpec("Person", "person_id", ("name",))
JOB = NodeSpec("Job", "job_id", ("job_name",))
HAS = RelSpec("Person", "person_id", "HAS", "Job", "job_id")

STAFF_PLAN = GraphPlan((PERSON, JOB, HAS))

LINKED = RelSpec(
    "Person",
    "source_id",
    "LINKED",
    "Person",
    "target_id",
    ("link_id", "link_type", "weight"),
)


def read_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``person_jobs``, which has one row per person and job."""
    return read_table(spark, data_dir, "person_jobs")


def read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``person_links``, which has one row per ingested record of a directed contact."""
    return read_table(spark, data_dir, "person_links")


def read_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of linked persons once per direction, excluding self-loops."""
    return undirected_edges(read_links(spark, data_dir), *LINKED.source_keys)
