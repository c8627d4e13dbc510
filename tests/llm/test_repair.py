"""Test conversation repair against an exhaustive search. All turns are synthetic."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest

from tablegraph.llm import edit_paths as paths
from tablegraph.llm.edit_paths import EditCosts, TurnSymbol
from tablegraph.llm.repair import repair_conversations, repair_report, repaired_turns
from tests.comparison import assert_rows_equal

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def find_min_cost_repair(
    rows: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Return the first valid repair of (role, text, fault) rows, by cost and then edit string."""
    frontier, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, position, initials, turns = heapq.heappop(frontier)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        visited.add((position, initials[-1:]))
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edits, turns
        options = [("I", costs.insert, 0, role, "") for role in ("user", "assistant")]
        if position < len(rows):
            role, text, fault = rows[position]
            heapq.heappush(
                frontier,
                (cost + costs.delete, edits + "D", position + 1, initials, turns),
            )
            if fault not in ("blank", "duplicate"):
                penalty = costs.truncated * (fault == "truncated")
                options.append(("K", penalty, 1, role, text))
                options += [
                    ("R", penalty + costs.rerole, 1, r, text)
                    for r in ("user", "assistant")
                ]
        for edit, edit_cost, n_consumed, role, text in options:
            next_state = (initials + (role[:1] or "?"), (*turns, (role, text)))
            heapq.heappush(
                frontier,
                (cost + edit_cost, edits + edit, position + n_consumed, *next_state),
            )


def reference_report(conv_id: int | None, rows: list[tuple]) -> tuple:
    """Return the expected report row for a conversation of (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    classified_turns, seen = [], set()
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        classified_turns.append(
            (role, text, next((name for name in checks if checks[name]), None))
        )
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    cost, edits, turns = find_min_cost_repair(classified_turns)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(
            sum(row[2] == name for row in classified_turns)
            for name in ("blank", "duplicate", "truncated")
        ),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
        cost,
        edits,
        hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest(),
    )


def reference_reports(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    return [reference_report(*conversation) for conversation in conversations.items()]


def generate_random_turns(conv_id: int | None, count: int) -> list[tuple]:
    rng = random.Random(conv_id or 0)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "", None]
    return [
        (
            conv_id,
            rng.choice([None, *[rng.randrange(2 * count)] * 9]),
            rng.choice(roles),
            rng.choice(
                [None, " \n", "Again.", f"cut {n}", f"É {n}?\t", *[f"Turn {n}."] * 5]
            ),
        )
        for n in range(count)
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(3, 4, 1, 2), EditCosts(2, 2, 2, 0)]
)
def test_short_conversations_get_min_cost_repair_with_lexicographic_tiebreak(costs):
    turn_types = [*product("sua", [None, "truncated"]), ("t", None), ("u", "blank")]
    for turns in (
        turns for length in range(5) for turns in product(turn_types, repeat=length)
    ):
        symbols = [
            TurnSymbol(role, fault == "blank", fault == "truncated")
            for role, fault in turns
        ]
        terminal_costs = paths.terminal_costs(costs)
        steps, state = paths.find_min_cost_edits(
            symbols, paths.START, terminal_costs, costs
        )
        edits = "".join(step.edit for step in steps + paths.terminal_steps(state))
        cost = paths.backward_costs(symbols, terminal_costs, costs)[paths.START]
        assert (cost, edits) == find_min_cost_repair(
            [(r, "", fault) for r, fault in turns], costs
        )[:2]


def test_holds_only_sqrt_n_cost_vectors_in_memory(monkeypatch):
    class TrackedList(list):
        alive = most = 0

        def __init__(self, values):
            super().__init__(values)
            TrackedList.alive += 1
            TrackedList.most = max(TrackedList.most, TrackedList.alive)

        def __del__(self):
            TrackedList.alive -= 1

    original_step_back = paths._step_back
    monkeypatch.setattr(
        paths, "_step_back", lambda *args: TrackedList(original_step_back(*args))
    )
    symbols = [TurnSymbol(initial, False, False) for initial in "ua" * 5_000]
    steps, _ = paths.find_min_cost_edits(
        symbols, paths.START, [0, 10, 5, 0], EditCosts()
    )
    assert {step.edit for step in steps} == {"K"} and TrackedList.most <= 205


@pytest.mark.parametrize("section_turns", [1, 1024])
def test_reports_are_independent_of_section_size(table, either_size, section_turns):
    rows = [
        row
        for conv_id in range(1, 40)
        for row in generate_random_turns(conv_id, 1 + conv_id % 9)
    ]
    rows += (
        generate_random_turns(None, 30)
        + generate_random_turns(99, 400)
        + [(98, 1, "user", "Same.")] * 60
    )
    rows.append((97, 0, "user", "long " * 200_000 + "."))
    conflicting_columns_df = table(
        [(*row, 1, 2, 3) for row in rows],
        f"{TURN_SCHEMA}, key int, place int, count int",
    )

    repairs_df = repair_conversations(
        conflicting_columns_df, section_turns=section_turns
    )

    assert_rows_equal(repair_report(repairs_df), reference_reports(rows))
    assert repairs_df.filter("conv_id = 99").count() == (
        20 if section_turns == 1 else 1
    )


def test_repaired_turns_applies_edits(table):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hello?"),
        (1, 4, "user", "Hi."),
        (1, 5, "assistant", "And th"),
    ]
    turns = sorted(
        repaired_turns(repair_conversations(table(rows, TURN_SCHEMA))).collect()
    )
    expected = [("system", "Be brief."), ("user", "Hello?"), ("assistant", "Hi.")]
    assert [(turn.role, turn.text) for turn in turns] == expected


def test_conversations_without_turns(table):
    repairs_df = repair_conversations(table([], TURN_SCHEMA))
    assert repair_report(repairs_df).collect() == []
    expected_ids_df = table([(7,), (7,), (None,)], "id bigint")
    assert_rows_equal(
        repair_report(repairs_df, expected_ids_df),
        [reference_report(7, []), reference_report(None, [])],
    )
