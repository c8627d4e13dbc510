"""ML jobs for the people and crime graphs. Evaluation metrics are written to ``output``."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.analytics.adjacency import PartitionedAdjacency
from tablegraph.importset import ImportSetWriter
from tablegraph.importset.writer import export_table
from tablegraph.learning.classification import (
    classify_naive_bayes,
    most_frequent_label,
    propagate_labels,
)
from tablegraph.learning.clustering import cluster_by_category_shares
from tablegraph.learning.embeddings import embed_nodes
from tablegraph.learning.evaluation import is_held_out, report_accuracy, report_hit_rate
from tablegraph.learning.links import predict_links
from tablegraph.operators.edges import undirected_edges
from tablegraph.operators.endpoints import resolved_edges
from tablegraph.plans import crime, people
from tablegraph.scratch import materialize, resolve_output_folder, write_table
from tablegraph.session import run_steps
from tablegraph.sources import read_table

PREDICTED_TYPE = replace(crime.TYPE, properties=("predicted", "confidence"))
EMBEDDED_PERSON = replace(
    people.PERSON, properties=("degree", "embedding"), distinct=True
)


def link_prediction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2024-01-01",
) -> DataFrame:
    """Predict the top ten new contacts per person from the links before ``cutoff``.

    Writes ``recall.json`` with the recall over pairs first linked on or after that date.
    """
    links = people.read_links(spark, data_dir)
    before_cutoff = F.col("linked_at") < F.lit(cutoff).cast("timestamp_ntz")
    train_edges = materialize(
        undirected_edges(links.filter(before_cutoff), *people.LINKED.source_keys)
    )
    ranked = predict_links(train_edges).toDF(
        "person_id", "position", "candidate_id", "score"
    )
    predictions = materialize(ranked)

    persons = train_edges.select("src").distinct()
    later_edges = undirected_edges(
        links.filter(~before_cutoff), *people.LINKED.source_keys
    )
    new_edges = later_edges.join(train_edges, ["src", "dst"], "left_anti")
    test_edges = resolved_edges(new_edges, "src", persons, "dst", persons)
    predicted_edges = predictions.selectExpr(
        "person_id AS src", "candidate_id AS dst", "true AS proposed"
    )
    outcomes = test_edges.join(predicted_edges, ["src", "dst"], "left")
    report_hit_rate(
        outcomes, F.col("proposed"), "recall", resolve_output_folder(spark, output)
    )
    return predictions


def job_name_classification(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the job name of held-out and unlabelled persons by label propagation over the links.

    Persons with no path to a known label get the most frequent one. Writes ``accuracy.json``.
    """
    persons = materialize(
        people.read_staff(spark, data_dir)
        .dropna(subset="person_id")
        .groupBy(F.col("person_id").alias("id"))
        .agg(F.min("job_name").alias("label"))
        .withColumn("known", F.col("label").isNotNull() & ~is_held_out("id"))
    )
    seed_labels = persons.filter("known")
    edges = materialize(people.read_neighbours(spark, data_dir))
    inferred = propagate_labels(edges, seed_labels).toDF("id", "inferred")
    predicted = F.coalesce("inferred", F.lit(most_frequent_label(seed_labels)))
    predictions = (
        persons.filter("NOT known")
        .join(inferred, "id", "left")
        .select("id", "label", predicted)
        .toDF("person_id", "actual", "predicted")
    )
    report_accuracy(predictions, resolve_output_folder(spark, output))
    return predictions


def case_type_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the type of held-out and untyped cases from the tokens of all their reports.

    Untyped cases get TYPE edges, flagged as ``predicted``, in the import set ``predicted``.
    Writes ``accuracy.json``.
    """
    output_dir = resolve_output_folder(spark, output)
    reports = read_table(spark, data_dir, "crime_reports").dropna(subset="unique_key")
    cases = materialize(
        reports.select(
            "unique_key",
            "primary_type",
            F.explode_outer(_tokenize_case()).alias("word"),
        )
        .groupBy("unique_key")
        .agg(F.min("primary_type").alias("label"), F.collect_set("word").alias("words"))
        .withColumn("known", F.col("label").isNotNull() & ~is_held_out("unique_key"))
    )
    predictions = materialize(
        classify_naive_bayes(
            cases.filter("known"), cases.filter("NOT known")
        ).selectExpr("unique_key", "label AS actual", "predicted", "confidence")
    )
    edges = predictions.filter("actual IS NULL").selectExpr(
        "unique_key", "predicted AS primary_type", "true AS predicted", "confidence"
    )
    run_steps(
        spark,
        lambda: report_accuracy(predictions, output_dir),
        lambda: ImportSetWriter(spark, output_dir, "predicted").write_table(
            PREDICTED_TYPE, edges
        ),
    )
    return predictions


def node_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each linked person with a 32-dimensional embedding close to their contacts'."""
    with PartitionedAdjacency(
        people.read_neighbours(spark, data_dir), few_hubs=True
    ) as graph:
        embeddings = embed_nodes(graph).withColumnRenamed("id", people.PERSON.key)
    export_table(EMBEDDED_PERSON, embeddings, output)
    return embeddings


def location_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 6,
    min_rows: int = 10,
) -> DataFrame:
    """Cluster locations with at least ``min_rows`` typed reports by their case type distribution.

    Each cluster's mean profile is written to the table ``cluster_profiles``.
    """
    reports = crime.read_reports(spark, data_dir)
    location_categories = reports.selectExpr(
        "location_id AS id", "primary_type AS category"
    )
    clustering = cluster_by_category_shares(location_categories.dropna(), k, min_rows)
    profiles = clustering.profiles.withColumnRenamed("category", "primary_type")
    write_table(profiles, resolve_output_folder(spark, output) / "cluster_profiles")
    return clustering.members.withColumnRenamed("id", crime.LOCATION.key)


def _tokenize_case() -> Column:
    """Return the description's distinct words plus tokens for premises, arrest and time of day."""
    words = F.regexp_extract_all(
        F.upper(F.coalesce("description", F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    attribute_tokens = F.array(
        F.concat(F.lit("premises="), F.upper(F.trim("premises"))),
        F.concat(F.lit("arrest="), F.col("arrest").cast("string")),
        F.concat(F.lit("hours="), F.floor(F.hour("date") / 4).cast("string")),
    )
    return F.array_union(words, F.array_compact(attribute_tokens))
