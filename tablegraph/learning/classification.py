"""Node classification by label propagation or by naive Bayes over a node's tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.analytics.adjacency import (
    PartitionedAdjacency,
    out_degrees,
    iterate,
    propagate_min,
    join_node_attributes,
)
from tablegraph.operators.dedup import min_row_per_key
from tablegraph.operators.joins import lookup_join
from tablegraph.scratch import materialize, save

# Scale an inferred label's confidence by this factor when voting, so that seed labels dominate.
_INFERRED_LABEL_WEIGHT = 0.5

_SMOOTHING = 0.05


def propagate_labels(
    edges: DataFrame, seed_labels: DataFrame, n_iterations: int = 3
) -> DataFrame:
    """Return ``id`` and ``label`` for every node connected to a node in ``seed_labels``.

    Seed labels never change. For ``n_iterations`` rounds, every other node takes the label with the
    most votes among its neighbours, with votes from high-degree neighbours down-weighted. The
    remaining nodes then take the label of the nearest labelled node, at any distance.
    """

    def update_labels(state: DataFrame) -> DataFrame:
        vote_weight = F.when(F.col("own"), 0.0).otherwise(
            F.col("trust") / F.sqrt("src_degree")
        )
        vote_totals = (
            graph.spread(state)
            .filter("given OR NOT own")
            .groupBy("id", "label")
            .agg(F.sum(vote_weight).alias("votes"), F.bool_or("own").alias("given"))
        )
        top_labels = min_row_per_key(
            vote_totals, "id", [~F.col("given"), -F.col("votes")], total=F.sum("votes")
        )
        confidence = F.when(F.col("given"), 1.0).otherwise(
            _INFERRED_LABEL_WEIGHT * F.expr("votes / total")
        )
        return top_labels.select("id", "label", confidence.alias("trust"), "given")

    with PartitionedAdjacency(
        join_node_attributes(edges, out_degrees(edges), "src")
    ) as graph:
        initial_state = seed_labels.selectExpr(
            "id", "label", "1D AS trust", "true AS given"
        )
        labelled = iterate(initial_state, update_labels, n_iterations)
        graph.drop_edges_into(labelled.select("id"))
        nearest_labels = labelled.selectExpr(
            "id", "struct(0 AS hops, -trust AS doubt, label) AS best"
        )
        next_hop = F.expr("struct(best.hops + 1 AS hops, best.doubt, best.label)")
        return propagate_min(graph, nearest_labels, next_hop).select("id", "best.label")


def most_frequent_label(labelled: DataFrame) -> str | None:
    top_row = (
        labelled.groupBy("label").count().orderBy(F.desc("count"), "label").first()
    )
    return top_row and top_row.label


def classify_naive_bayes(training: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``predicted`` and ``confidence`` to ``targets`` using naive Bayes over ``words``.

    ``training`` has ``label`` and ``words``, an array of distinct strings. The model is a table of
    counts per label and word, so neither is limited in cardinality. Only labels that co-occur with
    one of a target's words are scored; if there are none, the most frequent label is predicted.
    """
    word_counts = save(
        training.select("label", F.explode("words").alias("word"))
        .groupBy("label", "word")
        .count()
    )
    label_stats = save(
        training.groupBy("label").agg(
            F.count("*").alias("n_rows"), F.sum(F.size("words")).alias("n_words")
        ),
        total=F.sum("n_rows"),
        top=F.min(F.struct((-F.col("n_rows")).alias("rank"), "label")),
    )
    vocab_size = word_counts.rows.select("word").distinct().count()
    majority = label_stats.figures["top"]
    total_rows = label_stats.figures["total"]
    fallback_label, prior = (
        (majority.label, -majority.rank / total_rows) if majority else (None, 0.0)
    )

    # Deduplicate targets by word set, so that each set is scored once.
    keyed_targets = targets.withColumn("_words", F.xxhash64(F.sort_array("words")))
    target_words = keyed_targets.groupBy("_words").agg(
        F.any_value("words").alias("words")
    )
    target_words = materialize(
        target_words.select(
            "_words", F.size("words").alias("length"), F.explode("words").alias("word")
        )
    )
    evidence = (
        lookup_join(target_words, word_counts.rows, "word")
        .groupBy("_words", "length", "label")
        .agg(F.sum(F.log1p(F.col("count") / _SMOOTHING)).alias("evidence"))
    )
    log_normaliser = F.col("length") * F.log(F.col("n_words") + _SMOOTHING * vocab_size)
    score = F.log("n_rows") - log_normaliser + F.col("evidence")
    relative_prob = F.exp(
        F.col("score") - F.max("score").over(Window.partitionBy("_words"))
    )
    predictions = materialize(
        lookup_join(evidence, label_stats.rows, "label", like=word_counts.rows)
        .withColumn("score", score)
        .withColumn("chance", relative_prob)
        .groupBy("_words")
        .agg(
            F.expr("min(struct(-round(score, 9), label)).label AS predicted"),
            (1 / F.sum("chance")).alias("confidence"),
        )
    )
    return lookup_join(keyed_targets, predictions, "_words", "left").select(
        *targets.columns,
        F.coalesce("predicted", F.lit(fallback_label).cast("string")).alias(
            "predicted"
        ),
        F.coalesce("confidence", F.lit(prior)).alias("confidence"),
    )
