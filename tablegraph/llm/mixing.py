"""Mix data sources to target weights when a document may belong to several sources.

Document sizes are aggregated by membership pattern (the set of sources a document belongs to), and
a min-cost flow decides how many tokens each pattern contributes to each of its sources. Within a
pattern, documents are ordered by a seeded hash key and repeated for as many epochs as the flow
requires. Each pattern-to-source route therefore maps to a few key ranges, so the plan is a small
lookup table and applying it does not shuffle the text.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.errors import PlanError
from tablegraph.llm.columns import AliasedTable, ColumnOrName, column, word_count
from tablegraph.llm.flow import Flows, Source, min_cost_max_flow, allocate_budget
from tablegraph.operators.frames import literal_table
from tablegraph.operators.joins import lookup_join
from tablegraph.scratch import materialize, save

_KEY_BITS = 62

# Sizes are pre-aggregated into buckets by this many leading key bits, so only buckets that contain
# a range boundary need to be sorted.
_BUCKET_BITS = 12
_BUCKET_SHIFT = _KEY_BITS - _BUCKET_BITS

_KEY_RANGES_SCHEMA = (
    "array<struct<source: string, epoch: int, low: bigint, high: bigint>>"
)


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    ``sources`` has one row per source, with its ``source_size``, ``target`` and ``routed`` tokens.
    ``routed`` is below the target only when overlapping sources compete for too few documents.
    """

    sources: DataFrame
    routes: Flows
    _stretches: DataFrame
    _inputs: Mapping[str, Column]

    def annotate(self, docs: DataFrame) -> DataFrame:
        """Add ``size``, ``copies`` and ``picks`` (the source and epoch of each copy)."""
        aliased = AliasedTable(docs, **self._inputs)
        joined_df = lookup_join(aliased.rows, self._stretches, "pattern", "left")
        picks = F.expr(
            "transform(filter(coalesce(stretches, array()), s -> s.low <= key AND key < s.high),"
            " s -> struct(s.source AS source, s.epoch AS epoch))"
        )
        joined_df = joined_df.withColumn("picks", picks)
        return aliased.restore(
            joined_df, size="size", copies=F.size("picks"), picks="picks"
        )

    def take(self, docs: DataFrame) -> DataFrame:
        """Return the sampled mix: one row per copy, with its ``mix_source`` and ``epoch``."""
        aliased = AliasedTable(
            docs, pattern=self._inputs["pattern"], key=self._inputs["key"]
        )
        ranges_df = self._stretches.select("pattern", F.inline("stretches"))
        mix_df = lookup_join(aliased.rows, ranges_df, "pattern").filter(
            "low <= key AND key < high"
        )
        return aliased.restore(mix_df, mix_source="source", epoch="epoch")


def plan_mix(
    docs: DataFrame,
    weights: Mapping[Source, float],
    *,
    sources: ColumnOrName = "source",
    size: ColumnOrName | None = None,
    identity: Sequence[ColumnOrName] = ("doc_id", "text"),
    budget_share: float = 1.0,
    max_epochs: int = 3,
    steps_per_epoch: int = 8,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the corpus size, split across sources by ``weights``.

    ``sources`` holds a source name or an array of names, and ``size`` defaults to the word count
    of ``text``. No document is sampled more than ``max_epochs`` times, and any budget a source
    cannot fill is redistributed to the others. Documents are never split, so a source meets its
    target to within half a document at either end of each route. The plan has one row per
    membership pattern of the weighted sources, regardless of corpus size.

    Null is a valid source, and a null or empty membership maps to it. Sources without a weight are
    excluded. A null or negative size counts as 0. Rows with the same ``identity`` are all counted
    and are sampled together. Empty input produces an empty plan. The result is deterministic for a
    given ``seed`` and input, regardless of row order or partitioning.
    """
    if max_epochs < 1 or steps_per_epoch < 1 or budget_share < 0:
        raise PlanError(
            "max_epochs and steps_per_epoch must be positive, budget_share not negative"
        )
    spark = docs.sparkSession
    token_count = word_count("text") if size is None else column(size).cast("long")
    seeded_hash = F.xxhash64(F.lit(seed), *map(column, identity))
    inputs = {
        "pattern": _source_membership(docs, column(sources), weights),
        "key": F.shiftrightunsigned(seeded_hash, 64 - _KEY_BITS),
        "size": F.greatest(token_count, F.lit(0)),
    }
    doc_sizes = save(
        docs.select(*(value.alias(name) for name, value in inputs.items()))
    )
    bucketed_df = doc_sizes.rows.withColumn(
        "bucket", F.shiftright("key", _BUCKET_SHIFT)
    )
    buckets = save(
        bucketed_df.groupBy("pattern", "bucket").agg(F.sum("size").alias("total"))
    )
    totals = sorted(buckets.rows.groupBy("pattern").sum("total").collect())
    pattern_json = {tuple(json.loads(encoded)): encoded for encoded, _ in totals}
    sizes = {pattern: total for pattern, (_, total) in zip(pattern_json, totals)}

    source_sizes: Counter[Source] = Counter()
    for pattern, total in sizes.items():
        source_sizes.update(dict.fromkeys(pattern, total))
    limits = {source: max_epochs * total for source, total in source_sizes.items()}
    targets = allocate_budget(budget_share * sum(sizes.values()), weights, limits)
    quotas = {source: round(target) for source, target in targets.items()}
    routes = min_cost_max_flow(sizes, quotas, max_epochs, steps_per_epoch)

    token_ranges = {
        pattern: list(_stretches(routes[pattern], sizes[pattern])) for pattern in sizes
    }
    boundaries = {
        (pattern_json[p], r[-1])
        for p in sizes
        for r in token_ranges[p]
        if r[-1] < sizes[p]
    }
    boundary_keys = _find_boundary_keys(bucketed_df, buckets.rows, sorted(boundaries))
    doc_sizes.discard()
    buckets.discard()

    def to_key_ranges(pattern: tuple[Source, ...]) -> Iterator[dict]:
        end_keys = {0: 0, sizes[pattern]: 1 << _KEY_BITS}
        for source, epoch, *bounds in token_ranges[pattern]:
            low, high = (
                (
                    end_keys[pos]
                    if pos in end_keys
                    else boundary_keys[pattern_json[pattern], pos]
                )
                for pos in bounds
            )
            yield {"source": source, "epoch": epoch, "low": low, "high": high}

    routed_tokens: Counter[Source] = Counter()
    for route in routes.values():
        routed_tokens.update(route)
    summary = [
        (s, total, targets[s], routed_tokens[s]) for s, total in source_sizes.items()
    ]
    key_ranges = [
        (pattern_json[pattern], list(to_key_ranges(pattern))) for pattern in sizes
    ]
    schema = "source string, source_size bigint, target double, routed bigint"
    # Materialize so Spark has accurate size statistics when deciding whether to broadcast.
    return MixPlan(
        materialize(literal_table(spark, summary, schema)),
        routes,
        materialize(
            literal_table(
                spark, key_ranges, f"pattern string, stretches {_KEY_RANGES_SCHEMA}"
            )
        ),
        inputs,
    )


def _source_membership(
    docs: DataFrame, sources: Column, weights: Mapping[Source, float]
) -> Column:
    """Return the weighted sources that each document belongs to, as a sorted JSON array."""
    if not docs.select(sources).dtypes[0][1].startswith("array"):
        sources = F.array(sources)
    sources = sources.cast("array<string>")
    doc_sources = F.when(F.size(sources) > 0, sources).otherwise(
        F.array(F.lit(None).cast("string"))
    )
    weighted_sources = F.from_json(F.lit(json.dumps(list(weights))), "array<string>")
    return F.to_json(F.sort_array(F.array_intersect(doc_sources, weighted_sources)))


def _stretches(
    route: Mapping[Source, int], size: int
) -> Iterator[tuple[Source, int, int, int]]:
    """Yield ``(source, epoch, low, high)`` for each half-open token range of a pattern."""
    position = 0
    for source, num_tokens in route.items():
        end = position + num_tokens
        while position < end:
            epoch, low = divmod(position, size)
            high = min(size, low + end - position)
            yield source, epoch, low, high
            position += high - low


def _find_boundary_keys(
    bucketed_df: DataFrame,
    bucket_totals_df: DataFrame,
    boundaries: Sequence[tuple[str, int]],
) -> dict[tuple[str, int], int]:
    """Map each (pattern, token offset) to the key of the first document at least half past it."""
    if not boundaries:
        return {}
    boundaries_df = literal_table(
        bucketed_df.sparkSession, boundaries, "pattern string, mark bigint"
    )
    cumulative_total = F.sum("total").over(
        Window.partitionBy("pattern").orderBy("bucket")
    )
    boundary_buckets_df = (
        bucket_totals_df.withColumn("before", cumulative_total - F.col("total"))
        .join(boundaries_df, "pattern")
        .filter("before <= mark AND mark < before + total")
    )
    running_size = F.sum("size").over(
        Window.partitionBy("pattern", "mark").orderBy("key")
    )
    is_past_boundary = 2 * (F.col("before") + running_size) - F.col(
        "size"
    ) >= 2 * F.col("mark")
    next_bucket_key = F.shiftleft(F.col("bucket") + 1, _BUCKET_SHIFT)
    boundary_keys_df = (
        bucketed_df.join(boundary_buckets_df, ["pattern", "bucket"])
        .groupBy("pattern", "mark", "bucket", "before", "key")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "cut", F.when(is_past_boundary, F.col("key")).otherwise(next_bucket_key)
        )
        .groupBy("pattern", "mark")
        .min("cut")
    )
    return {
        (pattern, offset): key for pattern, offset, key in boundary_keys_df.collect()
    }
