"""Jobs that export self-contained subgraphs with no dangling edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.functions.keys import in_hash_sample
from tablegraph.importset.writer import export_graph
from tablegraph.operators.endpoints import resolved_edges
from tablegraph.operators.joins import lookup_join
from tablegraph.plans import crime, decompose, people
from tablegraph.plans.specs import END, START
from tablegraph.quality.accounting import node_degrees
from tablegraph.scratch import materialize
from tablegraph.session import run_steps
from tablegraph.sources import read_table


def period_subgraph_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: str = "2023-01-01",
    before: str = "2024-01-01",
) -> DataFrame:
    """Export the cases reported in [``since``, ``before``) with their locations and persons.

    All reports of a selected case are included, even those outside the period. Returns each
    exported node with its degree.
    """
    reports = crime.read_reports(spark, data_dir)
    staff = people.read_staff(spark, data_dir)
    period_start, period_end = (
        F.lit(day).cast("timestamp_ntz") for day in (since, before)
    )
    in_period = (F.col("date") >= period_start) & (F.col("date") < period_end)
    case_keys = materialize(
        reports.filter(in_period).select("unique_key").dropna().distinct()
    )

    node_specs = (crime.CASE, crime.LOCATION)
    columns = [name for spec in node_specs for name in (spec.key, *spec.properties)]
    involvements = resolved_edges(
        read_table(spark, data_dir, "case_persons"),
        "person_id",
        staff.select("person_id"),
        "unique_key",
        case_keys,
    )
    selected_reports, involvements = run_steps(
        spark,
        lambda: materialize(
            lookup_join(reports.select(*columns), case_keys, "unique_key", "left_semi")
        ),
        lambda: materialize(involvements),
    )
    person_ids = involvements.select("person_id").distinct()
    graph = {
        **decompose(selected_reports, [*node_specs, crime.AT]),
        people.PERSON: lookup_join(staff, person_ids, "person_id", "left_semi"),
        crime.INVOLVED_IN: involvements,
    }
    exported = export_graph(graph, output)
    return node_degrees({spec: exported.read(spec.folder) for spec in graph})


def graph_sample(
    spark: SparkSession, data_dir: str, output: str | None = None, sixteenths: int = 4
) -> DataFrame:
    """Export a deterministic sample of persons and all links between them, for test loads.

    Persons are sampled by id hash, so as the source grows, each sample is a superset of the
    previous one. Returns the sampled links.
    """
    persons = people.read_staff(spark, data_dir).filter(
        in_hash_sample("person_id", sixteenths)
    )
    person_ids = persons.select("person_id")
    # Pre-filter the links with the same hash to reduce the join input.
    candidates = people.read_links(spark, data_dir).filter(
        in_hash_sample("source_id", sixteenths)
        & in_hash_sample("target_id", sixteenths)
    )
    links = resolved_edges(candidates, "source_id", person_ids, "target_id", person_ids)
    exported = export_graph({people.PERSON: persons, people.LINKED: links}, output)
    return exported.read(people.LINKED.folder).selectExpr(
        "link_id", f"{START} AS source_id", f"{END} AS target_id"
    )
