"""Pre-partitioned edge tables and helpers for iterative message-passing algorithms."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.operators.joins import lookup_join, prefilter_by_keys
from tablegraph.operators.skew import find_hot_keys, fits_broadcast, partitions_for
from tablegraph.scratch import MaterializedTable, read_materialized_tables, save

# Number of steps chained into one query plan before the state is checkpointed.
CHECKPOINT_INTERVAL = 5

_UNSALTED = -1

# A search prunes edges into converged nodes at this step, and again whenever the count doubles.
_FIRST_PRUNING_STEP = 8


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``degree`` for every node with an outgoing edge."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("degree"))


def join_node_attributes(
    edges: DataFrame, nodes: DataFrame, *endpoints: str, how: str = "inner"
) -> DataFrame:
    """Join the columns of ``nodes`` onto the edge ``endpoints``, as ``<endpoint>_<column>``."""
    joined = edges
    for endpoint in endpoints:
        renamed = nodes.toDF(
            *(
                endpoint if name == "id" else f"{endpoint}_{name}"
                for name in nodes.columns
            )
        )
        joined = lookup_join(joined, renamed, endpoint, how, like=edges)
    return joined


def with_group_stats(members: DataFrame, label_col: str) -> DataFrame:
    """Add the ``smallest`` id and ``size`` of each node's group. Groups may be heavily skewed."""
    group_stats = members.groupBy(label_col).agg(
        F.min("id").alias("smallest"), F.count("*").alias("size")
    )
    return lookup_join(members, group_stats, label_col)


class PartitionedAdjacency:
    """Edges materialized, salted and partitioned once, so each step shuffles only node values.

    A hub's edges are spread across salt buckets (``_lane``) and its value is replicated to each
    bucket, so no single task processes all of them. Use this as a context manager and materialize
    results before exiting, which releases the edges.

    Salting adds a shuffle to every step. With ``few_hubs``, only nodes whose edges alone would
    fill a task are salted.
    """

    def __init__(self, edges: DataFrame | MaterializedTable, few_hubs: bool = False):
        self._few_hubs = few_hubs
        self._prepare(edges if isinstance(edges, MaterializedTable) else save(edges))

    def __enter__(self) -> PartitionedAdjacency:
        return self

    def __exit__(self, *_: object) -> None:
        self._lanes.unpersist()
        self._saved.discard()

    @property
    def has_hubs(self) -> bool:
        """Whether any node has too many edges for one task."""
        return bool(self._hubs)

    def drop_edges_into(self, nodes: DataFrame) -> None:
        """Exclude edges into ``nodes``, a column of distinct ids, from all later steps."""
        remaining = save(lookup_join(self.edges, nodes.toDF("dst"), "dst", "left_anti"))
        self.__exit__()
        self._prepare(remaining)

    def send(self, frontier: DataFrame) -> DataFrame:
        """Send each ``frontier`` row to every successor, as ``id``, with the edge's columns.

        This is an inner join, so a small frontier is broadcast and no other node is touched.
        """
        if self._hubs:
            frontier = frontier.withColumn(
                "_lane", F.explode(self._lanes_of(F.lit(0), "true"))
            )
        return (
            frontier.join(self._lanes, self._keys)
            .drop(*self._keys)
            .withColumnRenamed("dst", "id")
        )

    def spread(self, state: DataFrame, active: str = "true") -> DataFrame:
        """Send each ``state`` row to its own node and, if ``active``, to every successor.

        In the result, ``id`` is the receiver, ``sender`` is the source node, and ``own`` flags a
        node's message to itself. Other messages also carry their edge's columns. ``state`` is
        read only once, so steps can be chained without doubling the query plan each time.
        """
        replicated = state.select(
            "*", F.explode(self._lanes_of(F.lit(_UNSALTED), active)).alias("_lane")
        )
        edges = self._lanes.withColumnsRenamed({"id": "_from", "_lane": "_from_lane"})
        # Without hubs the join key is just the id, which reuses the previous step's partitioning.
        salt_matches = "_lane = _from_lane" if self._hubs else f"_lane != {_UNSALTED}"
        is_self_message = f"_lane = {_UNSALTED}"
        return (
            replicated.join(edges, F.expr(f"id = _from AND {salt_matches}"), "left")
            .filter(f"{is_self_message} OR dst IS NOT NULL")
            .drop("_from", "_from_lane")
            .selectExpr(
                "coalesce(dst, id) AS id",
                "id AS sender",
                f"{is_self_message} AS own",
                "* EXCEPT (id, dst, _lane)",
            )
        )

    def gather(self, messages: DataFrame) -> DataFrame:
        """Repartition messages by receiver ``id`` to match the edges, salting hubs by ``sender``.

        There is no map-side aggregation, which suits rows that are narrower than their aggregates.
        """
        keys = [F.col("id")]
        if self._hubs:
            keys.append(F.pmod(F.hash("sender"), self._hubs.last_lane(["id"]) + 1))
        if fits_broadcast(self.edges):
            return messages.repartition(*keys)
        return messages.repartition(
            partitions_for(self.edges.sparkSession, self.n_edges), *keys
        )

    def _prepare(self, edge_table: MaterializedTable) -> None:
        self._saved, self.edges, self.n_edges = (
            edge_table,
            edge_table.rows,
            edge_table.count,
        )
        n_shuffled = None if fits_broadcast(self.edges) else self.n_edges
        self._hubs = find_hot_keys(self.edges, ["src"], n_shuffled, self._few_hubs)
        self._keys = ["id", "_lane"] if self._hubs else ["id"]
        self._lanes = self.edges.withColumnRenamed("src", "id")
        if self._hubs:
            salt = F.pmod(F.hash("dst"), self._hubs.last_lane(["id"]) + 1)
            self._lanes = self._lanes.withColumn("_lane", salt)
        if not fits_broadcast(self._lanes):
            n_partitions = partitions_for(self.edges.sparkSession, self.n_edges)
            self._lanes = self._lanes.repartition(n_partitions, *self._keys)
            self._lanes = self._lanes.sortWithinPartitions(*self._keys).persist()

    def _lanes_of(self, min_salt: Column, active: str) -> Column:
        max_salt = self._hubs.last_lane(["id"]) if self._hubs else F.lit(0)
        return F.sequence(
            min_salt, F.when(F.expr(active), max_salt).otherwise(min_salt)
        )


Step = Callable[[DataFrame], DataFrame]


def run_and_checkpoint(
    state: DataFrame, step: Step, n_steps: int, **aggregates: Column
) -> MaterializedTable:
    """Apply ``step`` ``n_steps`` times in one query plan and checkpoint the result."""
    for _ in range(n_steps):
        state = step(state)
    return save(state, **aggregates)


def iterate(state: DataFrame, step: Step, n_steps: int) -> DataFrame:
    """Apply ``step`` exactly ``n_steps`` times. The result is checkpointed even for zero steps."""
    previous = None
    for n_completed in range(0, max(n_steps, 1), CHECKPOINT_INTERVAL):
        checkpoint = run_and_checkpoint(
            state, step, min(CHECKPOINT_INTERVAL, n_steps - n_completed)
        )
        if previous:
            previous.discard()
        previous, state = checkpoint, checkpoint.rows
    return state


def iterate_until_converged(state: DataFrame, step: Step) -> DataFrame:
    """Apply ``step`` until no row is flagged as ``changed``. There is no iteration limit."""
    previous = None
    while True:
        checkpoint = run_and_checkpoint(
            state, step, CHECKPOINT_INTERVAL, changed=F.count_if("changed")
        )
        if previous:
            previous.discard()
        if not checkpoint.figures["changed"]:
            return checkpoint.rows.drop("changed")
        previous, state = checkpoint, checkpoint.rows


def propagate_min(
    graph: PartitionedAdjacency, initial_state: DataFrame, message: Column
) -> DataFrame:
    """Return each ``id`` with the minimum ``best`` value that reaches it from ``initial_state``.

    There is no depth limit. ``message`` is the value of ``best`` after traversing an edge and must
    never be lower than ``best``. Only nodes that just improved send messages, and each step writes
    only its improvements. A node at or below the frontier's minimum cannot improve, so long
    searches prune the edges into such nodes.
    """
    frontiers = [save(initial_state, least=F.min("best"))]
    next_pruning_step = _FIRST_PRUNING_STEP
    while frontiers[-1].count:
        visited = read_materialized_tables(frontiers)
        if len(frontiers) == next_pruning_step:
            frontier_min = F.struct(
                *(
                    F.lit(v).alias(k)
                    for k, v in frontiers[-1].figures["least"].asDict().items()
                )
            )
            graph.drop_edges_into(
                visited.filter(F.col("best") <= frontier_min).select("id").distinct()
            )
            next_pruning_step *= 2
        candidates = (
            graph.send(frontiers[-1].rows)
            .groupBy("id")
            .agg(F.min(message).alias("best"))
        )
        checkpoint = None if fits_broadcast(visited) else save(candidates)
        if checkpoint:
            candidates = checkpoint.rows
            visited = prefilter_by_keys(visited, checkpoint.rows, "id")
        not_improved = F.expr("id = known_id AND known_best <= best")
        improved = candidates.join(
            visited.toDF("known_id", "known_best"), not_improved, "left_anti"
        )
        frontiers.append(save(improved, least=F.min("best")))
        if checkpoint:
            checkpoint.discard()
    return (
        read_materialized_tables(frontiers)
        .groupBy("id")
        .agg(F.min("best").alias("best"))
    )
