"""Repair the structure of conversations with minimum-cost edits.

Turns are repaired one section at a time using the checkpointed search in :mod:`edit_paths`. Most
conversations fit in one section. A longer one is split into sections of at least the square root
of its length, whose boundaries also act as checkpoints: each section is reduced to a small
transfer matrix, a backward pass over the matrices computes the boundary costs, and a forward pass
computes each section's entry state. This distributes a conversation of any length across tasks
without changing the result.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby, islice, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegraph.errors import PlanError
from tablegraph.llm import edit_paths as paths
from tablegraph.llm.columns import ColumnOrName, column
from tablegraph.llm.edit_paths import (
    DELETE,
    INSERT,
    KEEP,
    REROLE,
    EditCosts,
    TurnSymbol,
)
from tablegraph.llm.workers import Chunk, Columns, make_batch_udf, map_chunks
from tablegraph.operators.joins import lookup_join
from tablegraph.operators.ordering import with_group_row_number
from tablegraph.scratch import materialize, save

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

# Valid role transitions, as pairs of role initials.
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_WHITESPACE = " \t\n\v\f\r"
_METRIC_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_REPORT_BATCH_ROWS = 4096

# A section's first and last turn, which are enough to validate across section boundaries.
_BOUNDARY_TURNS_SCHEMA = "array<struct<turn: bigint, old_role: string>>"

_EDITS_SCHEMA = (
    "edits array<struct<edit: string, cost: bigint, turn: bigint, fault: string,"
    " old_role: string, role: string, text: string>>"
)


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    conv_id: ColumnOrName = "conv_id",
    turn: ColumnOrName = "turn",
    role: ColumnOrName = "role",
    text: ColumnOrName = "text",
    section_turns: int = 1024,
) -> DataFrame:
    """Return ``conv_id``, ``section`` and the ordered ``edits`` that make each conversation valid.

    A turn's ``fault`` is the first match among ``blank``, ``duplicate`` (same role and text as an
    earlier turn) and ``truncated`` (not ending in ``.``, ``!`` or ``?``). Blank and duplicate turns
    must be deleted. Each edit has a one-letter code, a ``cost``, the original ``turn`` and
    ``old_role`` (null for insertions), and the resulting ``role`` and ``text``. Roles are compared
    by initial. Ties in cost are broken by the lexicographic order of the edit codes.

    A null role or text is treated as empty, and null ids form one conversation. Null turn numbers
    sort first; rows with the same turn number are ordered by role and then text, and a repeated row
    is a duplicate. Texts are never truncated. Empty input returns no rows, and other columns are
    not read. ``section_turns`` only controls how the work is partitioned.
    """
    if min(costs) < 0 or min(costs.insert, costs.rerole, section_turns) < 1:
        raise PlanError(
            "no cost may be negative, and insert, rerole and section_turns not 0"
        )
    rows = turns.select(
        F.struct(column(conv_id).alias("conv_id")).alias("key"),
        column(turn).cast("long").alias("turn"),
        F.coalesce(column(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(column(text).cast("string"), F.lit("")).alias("text"),
    )
    long_convs = save(
        rows.groupBy("key").count().filter(F.col("count") > section_turns)
    )
    if long_convs.count:
        sections = _repair_short_conversations(
            lookup_join(rows, long_convs.rows, "key", "left_anti"), costs
        ).unionByName(
            _divided(lookup_join(rows, long_convs.rows, "key"), section_turns, costs)
        )
    else:
        sections = _repair_short_conversations(rows, costs)
    edit_udf = make_batch_udf(
        turns.sparkSession, partial(_edit_sections, costs), _EDITS_SCHEMA
    )
    edits = edit_udf("turns", "entry", "after", "is_last")["edits"]
    return sections.select("conv_id", "section", edits.alias("edits"))


def repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return each repaired turn's ``conv_id``, ``section``, ``step``, ``role`` and ``text``."""
    steps = repairs.select(
        "conv_id", "section", F.posexplode("edits").alias("step", "edit")
    )
    return steps.filter(F.col("edit.edit") != DELETE).select(
        "conv_id", "section", "step", "edit.role", "edit.text"
    )


def repair_report(repairs: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Return fault counts, ``cost``, ``audit`` and ``repaired_sha256`` for each conversation.

    ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions. ``audit``
    concatenates the edit codes, and the hash covers one ``role:text`` line per turn. Sections are
    summarised and rendered before the shuffle. SHA-256 cannot be parallelised, so their texts are
    then hashed incrementally, in order. Ids in the single column of ``expected`` that have no turns
    are reported as empty conversations.
    """
    metrics_ddl = ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS)

    def schema_with_id(fields_ddl: str) -> StructType:
        return StructType(
            [repairs.schema["conv_id"], *StructType.fromDDL(fields_ddl)]
        ).toNullable()

    summary_schema = schema_with_id(
        f"section bigint, {metrics_ddl}, audit string, lines string, ends {_BOUNDARY_TURNS_SCHEMA}"
    )
    sections = map_chunks(
        repairs.select("conv_id", "section", "edits"),
        _summarise_sections,
        summary_schema,
    )
    if expected is not None:
        expected_ids = expected.toDF("conv_id").distinct()
        sections = sections.unionByName(expected_ids, allowMissingColumns=True)
    sorted_df = sections.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section"
    )
    report_schema = schema_with_id(
        f"{metrics_ddl}, audit string, repaired_sha256 string"
    )
    return map_chunks(sorted_df, _build_report_batches, report_schema)


def _classify_turn(is_duplicate: Column) -> Column:
    """Build a ``turns`` element with the row's fault. ``place`` comes first as the sort key."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .when(~last_char.isin(*".!?"), TRUNCATED)
    )
    return F.struct("place", "turn", "role", "text", fault.alias("fault")).alias(
        "judged"
    )


def _collect_turns(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list("judged")).alias("turns"))


def _repair_short_conversations(df: DataFrame, costs: EditCosts) -> DataFrame:
    """Build a single section for each short conversation."""
    turn_window = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    numbered_df = df.select("key.conv_id", "*").withColumn(
        "place", F.row_number().over(turn_window)
    )
    classified_df = numbered_df.select(
        "conv_id", _classify_turn(F.row_number().over(duplicate_window) > 1)
    )
    return _collect_turns(classified_df, "conv_id").withColumns(
        {
            "section": F.lit(0).cast("long"),
            "entry": F.lit(paths.START),
            "after": F.lit(paths.terminal_costs(costs)).cast("array<double>"),
            "is_last": F.lit(True),
        }
    )


def _divided(df: DataFrame, section_turns: int, costs: EditCosts) -> DataFrame:
    """Split conversations of ``count`` turns into sections with entry states and boundary costs."""
    # The partition id breaks ties between identical rows, so several tasks can sort them.
    sort_cols = ["turn", "role", "text", "partition"]
    numbered_df = materialize(
        with_group_row_number(
            df.withColumn("partition", F.spark_partition_id()),
            "key",
            sort_cols,
            "place",
        )
    )
    dedup_keys = ["key", "role", "text"]
    occurrences = numbered_df.groupBy(*dedup_keys).agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    classified_df = lookup_join(
        numbered_df, materialize(occurrences.filter("n > 1")), dedup_keys, "left"
    ).select(
        "key",
        F.expr(
            f"(place - 1) DIV greatest({section_turns}, ceil(sqrt(count))) AS section"
        ),
        _classify_turn(F.col("place") > F.col("first")),
    )
    sections = materialize(_collect_turns(classified_df, "key", "section"))

    def apply_kernel(kernel, return_type: str, *inputs: ColumnOrName) -> Column:
        return make_batch_udf(
            df.sparkSession, partial(kernel, costs), f"v {return_type}"
        )(*inputs)["v"]

    def scan_sections(
        sections_df: DataFrame,
        summary: Column,
        kernel,
        value_type: str,
        output_col: str,
    ) -> DataFrame:
        """Compute a value per section from its conversation's at most sqrt(count) summaries."""
        exploded_df = (
            sections_df.select(
                "key", F.struct("section", summary.alias("summary")).alias("part")
            )
            .groupBy("key")
            .agg(F.sort_array(F.collect_list("part"))["summary"].alias("summaries"))
            .select(
                "key",
                apply_kernel(kernel, f"array<{value_type}>", "summaries").alias(
                    "values"
                ),
            )
            .select("key", F.size("values").alias("n"), F.posexplode("values"))
        )
        select_exprs = (
            "key",
            "bigint(pos) AS section",
            f"col AS {output_col}",
            "pos = n - 1 AS is_last",
        )
        return materialize(exploded_df.selectExpr(*select_exprs))

    transfer_matrix = apply_kernel(
        _compute_transfer_matrices, "array<array<double>>", "turns"
    )
    boundary_costs = scan_sections(
        sections, transfer_matrix, _compute_boundary_costs, "array<double>", "after"
    )
    sections = sections.join(boundary_costs, ["key", "section"])
    exit_states = apply_kernel(_compute_exit_states, "array<int>", "turns", "after")
    entry_states = scan_sections(
        sections, exit_states, _compute_entry_states, "int", "entry"
    ).drop("is_last")
    return (
        sections.join(entry_states, ["key", "section"])
        .select("key.conv_id", "*")
        .drop("key")
    )


def _to_symbols(turns: list[dict]) -> list[TurnSymbol]:
    return [
        TurnSymbol(
            turn["role"][:1],
            turn["fault"] in (BLANK, DUPLICATE),
            turn["fault"] == TRUNCATED,
        )
        for turn in turns
    ]


def _compute_transfer_matrices(costs: EditCosts, sections: pa.Array) -> Columns:
    return {
        "v": [
            paths.transfer_matrix(_to_symbols(turns.as_py()), costs)
            for turns in sections
        ]
    }


def _compute_boundary_costs(costs: EditCosts, conversations: pa.Array) -> Columns:
    def run_backward_pass(matrices: list) -> list:
        cost_vectors = [paths.terminal_costs(costs)]
        for matrix in reversed(matrices[1:]):
            cost_vectors.append(paths.apply_transfer(matrix, cost_vectors[-1]))
        return cost_vectors[::-1]

    return {"v": list(map(run_backward_pass, conversations.to_pylist()))}


def _compute_exit_states(
    costs: EditCosts, sections: pa.Array, afters: pa.Array
) -> Columns:
    def find_exit_states(turns: pa.Scalar, boundary_costs: list) -> list[int]:
        symbols = _to_symbols(turns.as_py())
        return [
            paths.find_min_cost_edits(symbols, entry_state, boundary_costs, costs)[1]
            for entry_state in paths.STATES
        ]

    return {"v": list(map(find_exit_states, sections, afters.to_pylist()))}


def _compute_entry_states(_: EditCosts, conversations: pa.Array) -> Columns:
    def run_forward_pass(exit_states: list) -> list[int]:
        return list(
            accumulate(
                exit_states[:-1],
                lambda state, transitions: transitions[state],
                initial=paths.START,
            )
        )

    return {"v": list(map(run_forward_pass, conversations.to_pylist()))}


def _edit_sections(costs: EditCosts, sections: pa.Array, *borders: pa.Array) -> Columns:
    input_columns = (values.to_pylist() for values in (sections, *borders))
    return {
        "edits": [
            list(_generate_edits(costs, *section)) for section in zip(*input_columns)
        ]
    }


def _generate_edits(
    costs: EditCosts,
    turns: list[dict],
    entry_state: int,
    boundary_costs: paths.CostVector,
    is_last: bool,
) -> Iterator[tuple]:
    steps, state = paths.find_min_cost_edits(
        _to_symbols(turns), entry_state, boundary_costs, costs
    )
    if is_last:
        steps += paths.terminal_steps(state)
    cost_by_edit = {KEEP: 0, REROLE: costs.rerole, DELETE: costs.delete}
    remaining_turns = iter(turns)
    for edit, state in steps:
        if edit == INSERT:
            yield edit, costs.insert, None, None, None, paths.EXPECTED_ROLES[state], ""
            continue
        original = next(remaining_turns)
        cost = cost_by_edit[edit] + costs.truncated * (
            edit != DELETE and original["fault"] == TRUNCATED
        )
        role = paths.EXPECTED_ROLES[state] if edit == REROLE else original["role"]
        yield edit, cost, original["turn"], original["fault"], original[
            "role"
        ], role, original["text"]


def _count_adjacent_violations(previous: dict, current: dict) -> dict[str, int]:
    """Count missing turn numbers and invalid role transitions between two adjacent turns."""
    n_missing = (
        0
        if previous["turn"] is None
        else max(0, current["turn"] - previous["turn"] - 1)
    )
    role_pair = previous["old_role"][:1] + current["old_role"][:1]
    return {"gaps": n_missing, "illegal": int(role_pair not in _VALID_ROLE_PAIRS)}


def _summarise_sections(chunks: Iterator[Chunk]) -> Iterator[Columns]:
    def summarise(edits: list[dict]) -> tuple:
        turns = [edit for edit in edits if edit["edit"] != INSERT]
        metrics = Counter(
            (turn["fault"] for turn in turns), cost=sum(e["cost"] for e in edits)
        )
        for adjacent_turns in pairwise(turns):
            metrics.update(_count_adjacent_violations(*adjacent_turns))
        audit = "".join(edit["edit"] for edit in edits)
        lines = "\n".join(
            f"{e['role']}:{e['text']}" for e in edits if e["edit"] != DELETE
        )
        return (
            *(metrics[name] for name in _METRIC_COLUMNS),
            audit,
            lines,
            [turns[0], turns[-1]],
        )

    for conv_ids, sections, edit_lists in chunks:
        columns = zip(*(summarise(edits.as_py()) for edits in edit_lists))
        names = (*_METRIC_COLUMNS, "audit", "lines", "ends")
        yield {"conv_id": conv_ids, "section": sections, **dict(zip(names, columns))}


def _build_report_batches(chunks: Iterator[Chunk]) -> Iterator[Columns]:
    sections = (
        row
        for chunk in chunks
        for row in zip(*(values.to_pylist() for values in chunk))
    )
    rows = (
        (conv_id, *_merge_section_summaries(group))
        for conv_id, group in groupby(sections, key=lambda row: row[0])
    )
    while batch := list(islice(rows, _REPORT_BATCH_ROWS)):
        yield dict(
            zip(("conv_id", *_METRIC_COLUMNS, "audit", "repaired_sha256"), zip(*batch))
        )


def _merge_section_summaries(sections: Iterable[tuple]) -> tuple:
    metrics = Counter()
    audit = []
    digest = hashlib.sha256()
    separator, previous_turn = "", None
    for _, section, *counts, edit_codes, lines, boundary_turns in sections:
        if section is None:
            continue
        metrics.update(dict(zip(_METRIC_COLUMNS, counts)))
        audit.append(edit_codes)
        if previous_turn:
            metrics.update(_count_adjacent_violations(previous_turn, boundary_turns[0]))
        previous_turn = boundary_turns[1]
        if lines:
            digest.update(f"{separator}{lines}".encode())
            separator = "\n"
    return (
        *(metrics[name] for name in _METRIC_COLUMNS),
        "".join(audit),
        digest.hexdigest(),
    )
