"""K-means clustering of entities by the category distribution of their rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablegraph.operators.joins import lookup_join
from tablegraph.operators.ordering import with_global_row_number
from tablegraph.scratch import materialize, save
from tablegraph.session import run_concurrently


@dataclass(frozen=True)
class ClusteringResult:
    """Cluster assignments and profiles. ``members`` has ``id``, ``n_rows`` and ``cluster``.

    ``profiles`` has each ``cluster``'s mean ``share`` of each ``category``, and its ``size``.
    """

    members: DataFrame
    profiles: DataFrame


def cluster_by_category_shares(
    df: DataFrame, k: int, min_rows: int, restarts: int = 3
) -> ClusteringResult:
    """Cluster each ``id`` with at least ``min_rows`` rows by its shares of each ``category``.

    Each category is one feature dimension, and all ids are weighted equally. k-means can converge
    to a poor local optimum, so the lowest-cost model of ``restarts`` runs is used.
    """
    counts = materialize(df.groupBy("id", "category").count())
    row_counts = (
        counts.groupBy("id")
        .agg(F.sum("count").alias("n_rows"))
        .filter(f"n_rows >= {min_rows}")
    )
    shares = lookup_join(counts, row_counts, "id").withColumn(
        "share", F.expr("count / n_rows")
    )
    category_index = with_global_row_number(
        counts.select("category").distinct(), ["category"], "dimension"
    )
    sparse_vector_expr = (
        f"struct(0Y AS type, {category_index.count()} AS size,"
        " cells.dimension AS indices, cells.share AS values) AS features"
    )
    vectors = save(
        lookup_join(shares, category_index, "category", like=counts)
        .groupBy("id", "n_rows")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(int(dimension) AS dimension, share))) AS cells"
            )
        )
        .selectExpr("id", "n_rows", sparse_vector_expr)
    )
    # The struct matches Spark's sparse vector layout, so the files can be read back as VectorUDT.
    schema = StructType(
        [*vectors.rows.schema[:2], StructField("features", VectorUDT())]
    )
    features = df.sparkSession.read.schema(schema).parquet(vectors.folder.escaped)

    if vectors.count:
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=k, maxIter=30, tol=1e-3, solver="row", predictionCol="cluster"
        )
        models = run_concurrently(
            df.sparkSession,
            lambda seed: kmeans.fit(features, {kmeans.seed: seed}),
            range(restarts),
        )
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features)
    else:
        assignments = features.withColumn("cluster", F.lit(0))
    members = materialize(assignments.select("id", "n_rows", "cluster"))

    cluster_sizes = members.groupBy("cluster").agg(F.count("*").alias("size"))
    profiles = (
        lookup_join(counts, members, "id")
        .groupBy("cluster", "category")
        .agg(F.expr("sum(count / n_rows) AS total"))
        # Safe to broadcast: at most k rows, regardless of the number of members.
        .join(F.broadcast(cluster_sizes), "cluster")
        .selectExpr("cluster", "size", "category", "total / size AS share")
    )
    return ClusteringResult(members, profiles)
