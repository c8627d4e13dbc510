"""Jobs that derive relationship tables by resolving keys and aggregating, ordering or pairing rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.functions.geo import is_geocoded
from tablegraph.functions.text import normalize_key
from tablegraph.functions.times import whole_seconds_between
from tablegraph.importset.writer import export_graph, export_table
from tablegraph.operators.dedup import most_frequent_per_key
from tablegraph.operators.endpoints import resolved_edges
from tablegraph.operators.frames import union_all
from tablegraph.operators.joins import lookup_join
from tablegraph.operators.ordering import with_lag
from tablegraph.operators.pairs import pairs_within_distance, project_memberships
from tablegraph.plans import NodeSpec, RelSpec, crime, decompose, people
from tablegraph.plans.specs import END, START
from tablegraph.scratch import materialize
from tablegraph.sources import read_table

FILED_UNDER = RelSpec("Exhibit", "exhibit_id", "FILED_UNDER", "Case", "unique_key")
TAG = NodeSpec("Tag", "tag")
TAGGED = RelSpec("Exhibit", "exhibit_id", "TAGGED", "Tag", "tag", ("position",))
NEXT = RelSpec(
    "Case", "previous_key", "NEXT", "Case", "unique_key", ("location_id", "gap_seconds")
)
NEAR = RelSpec("Location", START, "NEAR", "Location", END, ("distance_m",))
SHARES_CASE = RelSpec(
    "Person", "first", "SHARES_CASE", "Person", "second", ("n_cases", "strength")
)
COLLAPSED_LINKS = replace(
    people.LINKED,
    properties=("link_type", "n_links", "total_weight", "first_at", "last_at"),
)

AREAS = (
    NodeSpec("Beat", "beat"),
    NodeSpec("Ward", "ward"),
    NodeSpec("District", "district"),
)
_VOTE_COLUMNS = ("n_votes", "n_total")
AREA_HIERARCHY = (
    RelSpec("Location", "location_id", "IN", "Beat", "beat", _VOTE_COLUMNS),
    RelSpec("Location", "location_id", "IN", "Ward", "ward", _VOTE_COLUMNS),
    RelSpec("Beat", "beat", "IN", "District", "district", _VOTE_COLUMNS),
)


def endpoint_resolution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the involvements whose person and case both exist as nodes."""
    resolved = resolved_edges(
        read_table(spark, data_dir, "case_persons"),
        "person_id",
        people.read_staff(spark, data_dir).select("person_id"),
        "unique_key",
        read_table(spark, data_dir, "crime_reports").select("unique_key"),
    )
    return _with_source_keys(
        crime.INVOLVED_IN, export_table(crime.INVOLVED_IN, resolved, output)
    )


def alternate_key_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export FILED_UNDER edges for exhibits whose case number matches exactly one case.

    Matching ignores ASCII case and leading or trailing spaces. Returns every exhibit with a status
    of ``resolved``, ``ambiguous`` or ``unmatched``.
    """
    join_key = normalize_key(F.col("case_number")).alias("number")
    candidates = (
        read_table(spark, data_dir, "crime_reports")
        .select(join_key, "unique_key")
        .filter("number != '' AND unique_key IS NOT NULL")
        .groupBy("number")
        .agg(
            F.count_distinct("unique_key").alias("n_candidates"),
            F.min("unique_key").alias("key"),
        )
    )
    exhibits = read_table(spark, data_dir, "exhibits").select("exhibit_id", join_key)
    n_candidates = F.coalesce("n_candidates", F.lit(0))
    status = F.when(n_candidates == 0, "unmatched").when(n_candidates == 1, "resolved")
    matches = materialize(
        lookup_join(exhibits, candidates, "number", "left").select(
            "exhibit_id",
            n_candidates.alias("n_candidates"),
            status.otherwise("ambiguous").alias("status"),
            F.when(n_candidates == 1, F.col("key")).alias("unique_key"),
        )
    )
    export_table(FILED_UNDER, matches, output)
    return matches


def weighted_edge_collapse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate redelivered links and export one weighted edge per source, target and type."""
    aggregated = (
        people.read_links(spark, data_dir)
        .select("link_id", "source_id", "target_id", "link_type", "weight", "linked_at")
        .distinct()
        .groupBy("source_id", "target_id", "link_type")
        .agg(
            F.count("*").alias("n_links"),
            F.sum("weight").alias("total_weight"),
            F.min("linked_at").alias("first_at"),
            F.max("linked_at").alias("last_at"),
        )
    )
    return _with_source_keys(
        COLLAPSED_LINKS, export_table(COLLAPSED_LINKS, aggregated, output)
    )


def tag_graph_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export exhibit tag arrays as Tag nodes and TAGGED edges with each tag's first position."""
    exploded_tags = read_table(spark, data_dir, "exhibits").select(
        "exhibit_id", F.posexplode("tags").alias("index", "tag")
    )
    tag_edges = exploded_tags.groupBy("exhibit_id", "tag").agg(
        (F.min("index") + 1).alias("position")
    )
    exported = export_graph({TAG: exploded_tags, TAGGED: tag_edges}, output)
    return _with_source_keys(TAGGED, exported.read(TAGGED.folder))


def area_hierarchy_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export Beat, Ward and District nodes, linking each child to its most frequent parent.

    Frequency is counted in reports, and ties go to the smallest parent id. Returns the union of
    the three edge tables.
    """
    reports = crime.read_reports(spark, data_dir)
    parent_edges = {
        spec: most_frequent_per_key(
            reports.dropna(subset=spec.source_keys), *spec.source_keys
        )
        for spec in AREA_HIERARCHY
    }
    exported = export_graph({**decompose(reports, AREAS), **parent_edges}, output)
    return union_all(
        exported.read(spec.folder).select(
            F.lit(spec.folder).alias("folder"),
            F.col(START).cast("string").alias("child_id"),
            F.col(END).alias("parent_id"),
            *_VOTE_COLUMNS,
        )
        for spec in AREA_HIERARCHY
    )


def case_sequence_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export NEXT edges between consecutive cases at a location, ordered by earliest date there."""
    location_cases = (
        crime.read_reports(spark, data_dir)
        .dropna(subset=["unique_key", "date"])
        .groupBy("location_id", "unique_key")
        .agg(F.min("date").alias("date"))
    )
    lag_columns = {"previous_key": "unique_key", "previous_date": "date"}
    edges = with_lag(
        location_cases, "location_id", ["date", "unique_key"], lag_columns
    ).withColumn(
        "gap_seconds", whole_seconds_between(F.col("previous_date"), F.col("date"))
    )
    return export_table(NEXT, edges, output).select(
        "location_id", START, END, "gap_seconds"
    )


def nearby_location_edges(
    spark: SparkSession, data_dir: str, output: str | None = None, metres: float = 100.0
) -> DataFrame:
    """Export a NEAR edge for each pair of geocoded locations at most ``metres`` apart."""
    points = (
        crime.read_reports(spark, data_dir)
        .filter(is_geocoded(F.col("latitude"), F.col("longitude")))
        .selectExpr("location_id AS id", "latitude", "longitude")
        .distinct()
    )
    return export_table(NEAR, pairs_within_distance(points, metres), output)


def co_involvement_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export a weighted SHARES_CASE edge for each pair of persons with a case in common."""
    involvements = read_table(spark, data_dir, "case_persons")
    pairs = project_memberships(involvements, "unique_key", "person_id")
    return export_table(
        SHARES_CASE, pairs.withColumnRenamed("n_groups", "n_cases"), output
    )


def case_type_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared location count and Jaccard similarity of co-occurring case types."""
    occurrences = materialize(
        crime.read_reports(spark, data_dir)
        .dropna(subset=["unique_key", "primary_type"])
        .select("location_id", "primary_type")
        .distinct()
    )
    location_counts = occurrences.groupBy("primary_type").count()
    pairs = project_memberships(occurrences, "location_id", "primary_type")
    for side in ("first", "second"):
        pairs = pairs.join(location_counts.toDF(side, f"n_{side}"), side)
    return pairs.selectExpr(
        "first AS type_a",
        "second AS type_b",
        "n_groups AS n_locations",
        "n_groups / (n_first + n_second - n_groups) AS jaccard",
    )


def _with_source_keys(spec: RelSpec, edges: DataFrame) -> DataFrame:
    return edges.withColumnsRenamed({START: spec.start_key, END: spec.end_key})
