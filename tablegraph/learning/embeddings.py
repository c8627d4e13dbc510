"""Node embeddings by random projection of the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.analytics.adjacency import (
    CHECKPOINT_INTERVAL,
    PartitionedAdjacency,
    out_degrees,
)
from tablegraph.scratch import materialize


def embed_nodes(
    graph: PartitionedAdjacency, dimensions: int = 32, n_steps: int = 3, seed: int = 0
) -> DataFrame:
    """Return each node's ``id``, ``degree`` and a unit-norm ``embedding`` close to its neighbours'.

    Every node starts with a random vector and repeatedly sums its own and its neighbours' vectors,
    so nodes with similar neighbourhoods converge (Chen et al., "Fast and accurate network
    embeddings via very sparse random projection", 2019). Vectors are down-weighted by node degree,
    so that a hub does not collapse all embeddings to one point. Each dimension is a column, which
    allows partial aggregation before the shuffle. Initial vectors are hashed from node ids, so the
    first step sends only ids and degrees, and the vectors are computed on the receiving side.
    """
    vector_cols = [f"x{i}" for i in range(dimensions)]
    norm_expr = f"sqrt({' + '.join(f'{x} * {x}' for x in vector_cols)})"

    def normalise(df: DataFrame, *extra_cols: str) -> DataFrame:
        with_norm = df.selectExpr("*", f"{norm_expr} AS length")
        return with_norm.selectExpr(
            "id", "degree", *extra_cols, *(f"{x} / length AS {x}" for x in vector_cols)
        )

    def init_vectors(df: DataFrame, id_col: str, *extra_cols: str) -> DataFrame:
        random_exprs = [
            f"double(xxhash64({seed}, {i}, {id_col})) AS {x}"
            for i, x in enumerate(vector_cols)
        ]
        return normalise(df.selectExpr("*", *random_exprs), *extra_cols)

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        weighted_sums = [F.expr(f"sum({x} * weight) AS {x}") for x in vector_cols]
        by_node = messages.withColumn("weight", 1 / F.sqrt("degree")).groupBy("id")
        return normalise(
            by_node.agg(F.expr("count_if(NOT own) AS degree"), *weighted_sums)
        )

    nodes = out_degrees(graph.edges)
    if n_steps > 0:
        vectors = aggregate_messages(
            init_vectors(graph.gather(graph.spread(nodes)), "sender", "own")
        )
    else:
        vectors = init_vectors(nodes, "id")
    for step in range(1, n_steps):
        vectors = aggregate_messages(
            graph.spread(
                vectors if step % CHECKPOINT_INTERVAL else materialize(vectors)
            )
        )
    embedding = F.array(*vector_cols).cast("array<float>").alias("embedding")
    return materialize(vectors.select("id", "degree", embedding))
