"""Jobs that profile the sources and audit the keys and edges of the crime and people graphs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.functions.text import parse_canonical_integer
from tablegraph.operators import endpoints
from tablegraph.operators.frames import union_all
from tablegraph.operators.joins import lookup_join
from tablegraph.plans import crime, decompose, people
from tablegraph.quality import accounting, estimates, keys, profiling
from tablegraph.scratch import resolve_output_folder, write_table
from tablegraph.sources import read_table

TEXT_KEYS = ("primary_type", "block", "case_number")

FOREIGN_KEY_CANDIDATES = (
    "crime_changes.unique_key",
    "case_persons.person_id",
    "case_persons.unique_key",
    "person_jobs.manager_id",
    "person_links.source_id",
    "person_links.target_id",
)
NODE_KEY_COLUMNS = (
    "crime_reports.unique_key",
    "exhibits.exhibit_id",
    "person_jobs.person_id",
    "person_jobs.job_id",
)


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the reports to help choose node keys and category nodes."""
    return profiling.profile_columns(read_table(spark, data_dir, "crime_reports"))


def foreign_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the containment of candidate foreign keys in node keys to suggest relationships."""
    column_refs = {
        ref: ref.split(".") for ref in (*FOREIGN_KEY_CANDIDATES, *NODE_KEY_COLUMNS)
    }
    tables = {
        name: read_table(spark, data_dir, name)
        for name in {t for t, _ in column_refs.values()}
    }
    column_dfs = {
        ref: tables[table].select(name) for ref, (table, name) in column_refs.items()
    }
    return profiling.compute_containment(
        {ref: column_dfs[ref] for ref in FOREIGN_KEY_CANDIDATES},
        {ref: column_dfs[ref] for ref in NODE_KEY_COLUMNS},
    )


def relationship_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile parallel edges, fan-out and fan-in for AT, TYPE, HAS and INVOLVED_IN."""
    return profiling.profile_relationship_cardinality(
        {
            **decompose(crime.read_reports(spark, data_dir), [crime.AT, crime.TYPE]),
            people.HAS: people.read_staff(spark, data_dir),
            crime.INVOLVED_IN: read_table(spark, data_dir, "case_persons"),
        }
    )


def node_property_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Case and Location properties with conflicting values that deduplication would drop."""
    reports_df = crime.read_reports(spark, data_dir)
    specs = (crime.CASE, crime.LOCATION)
    return union_all(
        profiling.find_property_conflicts(spec, reports_df) for spec in specs
    )


def location_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location ids shared by different locations because the hash skips nulls."""
    reports_df = crime.read_reports(spark, data_dir)
    collisions_df = keys.find_key_collisions(
        reports_df, crime.LOCATION.key, crime.LOCATION_KEY_COLUMNS
    )
    return collisions_df.withColumnRenamed("n_tuples", "n_places")


def framed_location_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a collision-free key for each location and map it to the existing location id."""
    return keys.build_framed_key_map(
        crime.read_reports(spark, data_dir),
        crime.LOCATION.key,
        crime.LOCATION_KEY_COLUMNS,
    )


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find types, blocks and case numbers that differ only in letter case or padding."""
    return keys.find_spelling_variants(
        read_table(spark, data_dir, "crime_reports"), TEXT_KEYS
    )


def export_row_accounting(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile row counts per table and write reports with null keys to ``null_key_rows``."""
    reports_df = crime.read_reports(spark, data_dir)
    specs = crime.CRIME_PLAN.tables
    null_key_df = accounting.find_null_key_rows(reports_df, specs)
    write_table(null_key_df, resolve_output_folder(spark, output) / "null_key_rows")
    return accounting.reconcile_row_counts(reports_df, specs)


def dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report involvements that reference an unknown person or case, and which one is missing."""
    involvements_df = read_table(spark, data_dir, "case_persons")
    return endpoints.dangling_edges(
        involvements_df.select("person_id", "unique_key", "involvement"),
        "person_id",
        people.read_staff(spark, data_dir).select("person_id"),
        "unique_key",
        read_table(spark, data_dir, "crime_reports").select("unique_key"),
    )


def text_key_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the exhibits' manually entered case keys by exact string match, as a loader would."""
    exhibits_df = read_table(spark, data_dir, "exhibits").select(
        "exhibit_id",
        "case_ref",
        parse_canonical_integer(F.col("case_ref")).alias("typed_key"),
    )
    cases_df = (
        read_table(spark, data_dir, "crime_reports").select("unique_key").distinct()
    )
    status = (
        F.when(F.col("case_ref").isNull(), "no_reference")
        .when(F.col("unique_key").isNull(), "dangling")
        .otherwise("resolved")
    )
    lookup_df = cases_df.selectExpr("*", "unique_key AS typed_key")
    joined_df = lookup_join(exhibits_df, lookup_df, "typed_key", "left")
    return joined_df.select(
        "exhibit_id", "case_ref", status.alias("status"), "unique_key"
    )


def isolated_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the locations, case types, persons and jobs that have no exported edges."""
    graph = {
        **crime.CRIME_PLAN.apply(read_table(spark, data_dir, "crime_reports")),
        **people.STAFF_PLAN.apply(people.read_staff(spark, data_dir)),
    }
    # Every case has an AT edge, since a location id is never null.
    del graph[crime.CASE]
    degrees_df = accounting.node_degrees(
        {spec: spec.project(df) for spec, df in graph.items()}
    )
    return degrees_df.filter("n_edges = 0").drop("n_edges")


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in- and out-degree distribution of the links between known persons."""
    persons_df = people.read_staff(spark, data_dir).select(people.PERSON.key)
    links_df = replace(people.LINKED, properties=()).project(
        people.read_links(spark, data_dir)
    )
    return accounting.degree_distribution(persons_df, links_df)


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each label's node count, per year and overall, to size the target database."""
    node_specs = (crime.CASE, crime.LOCATION, crime.CASE_TYPE)
    reports_df = crime.read_reports(spark, data_dir)
    return estimates.estimate_node_counts(reports_df, node_specs, F.col("year"))


def approx_supernodes(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the locations, case types and persons with a large share of incoming edges."""
    relationships = {
        **decompose(crime.read_reports(spark, data_dir), [crime.AT, crime.TYPE]),
        people.LINKED: people.read_links(spark, data_dir),
    }
    return estimates.find_supernodes(relationships, share)
