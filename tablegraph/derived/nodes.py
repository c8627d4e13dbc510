"""Jobs that build node tables by deduplicating records, merging sources and assigning ids."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.functions.columns import column
from tablegraph.functions.times import latest_first_sort_key
from tablegraph.importset.writer import export_table
from tablegraph.operators.dedup import most_frequent_per_key, min_row_per_key
from tablegraph.operators.frames import union_all
from tablegraph.operators.joins import lookup_join
from tablegraph.operators.ordering import with_global_row_number
from tablegraph.plans import NodeSpec, RelSpec, crime, people
from tablegraph.plans.specs import END, START
from tablegraph.scratch import resolve_output_folder, write_table
from tablegraph.sources import read_table

LOCATION_FEATURES = (
    "n_cases",
    "n_arrests",
    "n_types",
    "top_type",
    "first_date",
    "last_date",
)

# Columns that contain a person id, by source table.
PERSON_ID_COLUMNS = {
    "case_persons": ("person_id",),
    "person_jobs": ("person_id", "manager_id"),
    "person_links": ("source_id", "target_id"),
}


def repeatable_location_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Location nodes deterministically by keeping the smallest row per id."""
    return crime.LOCATION.table(crime.read_reports(spark, data_dir))


def get_latest_versions(
    spec: NodeSpec, source: DataFrame, timestamp_column: str
) -> DataFrame:
    """Return the latest record per node key, with its timestamp and the key's ``n_rows``.

    Null timestamps sort as oldest, and ties go to the smallest row. Nulls in the latest record are
    not filled from older records.
    """
    versions = replace(spec, properties=(*spec.properties, timestamp_column)).project(
        source
    )
    return min_row_per_key(
        versions,
        spec.key,
        [latest_first_sort_key(column(timestamp_column))],
        n_rows=F.count("*"),
    )


def latest_case_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each Case node from the latest version of its report."""
    return get_latest_versions(
        crime.CASE, read_table(spark, data_dir, "crime_reports"), "updated_on"
    )


def location_node_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export Location nodes enriched with case statistics.

    Reports are aggregated by location and case first, then by location, which spreads skewed
    locations across tasks. Returns the feature columns for each location.
    """
    reports = crime.read_reports(spark, data_dir)
    keyed_reports = reports.filter("unique_key IS NOT NULL")
    case_stats = (
        keyed_reports.groupBy("location_id", "unique_key")
        .agg(
            F.bool_or("arrest").alias("arrest"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .groupBy("location_id")
        .agg(
            F.count("*").alias("n_cases"),
            F.count_if("arrest").alias("n_arrests"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    case_types = (
        keyed_reports.select("location_id", "unique_key", "primary_type")
        .dropna()
        .distinct()
    )
    type_stats = most_frequent_per_key(
        case_types, "location_id", "primary_type"
    ).selectExpr("location_id", "n_values AS n_types", "primary_type AS top_type")
    enriched = (
        crime.LOCATION.table(reports)
        .join(case_stats, "location_id", "left")
        .join(type_stats, "location_id", "left")
        .fillna(0, ["n_cases", "n_arrests", "n_types"])
    )
    properties = (*crime.LOCATION.properties, *LOCATION_FEATURES)
    spec = replace(crime.LOCATION, properties=properties, distinct=True)
    return export_table(spec, enriched, output).select(
        "location_id", *LOCATION_FEATURES
    )


def merged_person_nodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export a single Person table merged from all sources to prevent dangling edges.

    Ids without a staff record are flagged as ``placeholder``. ``sources`` lists the tables that
    reference the id.
    """
    tables = {name: read_table(spark, data_dir, name) for name in PERSON_ID_COLUMNS}
    references = union_all(
        tables[name].select(
            F.explode(F.array(*id_columns)).alias("person_id"),
            F.lit(name).alias("table"),
        )
        for name, id_columns in PERSON_ID_COLUMNS.items()
    )
    source_exprs = [
        F.when(F.bool_or(F.col("table") == name), name) for name in sorted(tables)
    ]
    source_names = F.array_compact(F.array(*source_exprs))
    sources = references.groupBy("person_id").agg(source_names.alias("sources"))
    staff = (
        tables["person_jobs"]
        .groupBy("person_id")
        .agg(F.min("name").alias("name"), F.lit(False).alias("placeholder"))
    )
    persons = sources.join(staff, "person_id", "left").fillna(True, "placeholder")
    spec = replace(
        people.PERSON, properties=("name", "placeholder", "sources"), distinct=True
    )
    return export_table(spec, persons, output)


def assign_node_ids(keys_by_label: Mapping[str, DataFrame]) -> DataFrame:
    """Assign a contiguous, zero-based ``node_id``, ordered by ``label`` and then ``node_key``.

    ``keys_by_label`` maps each label to a single-column DataFrame; all must have the same type.
    """
    nodes = union_all(
        df.toDF("node_key").select(F.lit(label).alias("label"), "node_key")
        for label, df in keys_by_label.items()
    )
    return with_global_row_number(
        nodes.dropna().distinct(), ["label", "node_key"], "node_id"
    )


def remap_edge_ids(spec: RelSpec, source: DataFrame, id_map: DataFrame) -> DataFrame:
    """Replace each edge endpoint of ``spec`` with its ``node_id`` from :func:`assign_node_ids`."""
    edges = remapped = spec.project(source)
    for endpoint, label in ((START, spec.start_label), (END, spec.end_label)):
        node_ids = (
            id_map.filter(F.col("label") == label)
            .select("node_key", "node_id")
            .toDF(endpoint, "_id")
        )
        joined = lookup_join(remapped, node_ids, endpoint, like=edges)
        remapped = joined.withColumn(endpoint, F.col("_id")).drop("_id")
    return remapped.select(START, END, *map(column, spec.properties))


def dense_node_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign contiguous ids to all cases, jobs and persons, as array-based graph tools require.

    Writes the ``id_map`` table and the HAS edges remapped to the new ids. Returns ``id_map``.
    """
    root = resolve_output_folder(spark, output)
    staff = people.read_staff(spark, data_dir)
    keys_by_label = {
        crime.CASE.label: read_table(spark, data_dir, "crime_reports").select(
            crime.CASE.key
        ),
        people.JOB.label: staff.select(people.JOB.key),
        people.PERSON.label: staff.select(people.PERSON.key),
    }
    id_map = write_table(assign_node_ids(keys_by_label), root / "id_map")
    write_table(remap_edge_ids(people.HAS, staff, id_map), root / people.HAS.folder)
    return id_map
