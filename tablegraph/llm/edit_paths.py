"""Minimum-cost edits that convert a list of turns into a valid conversation, in O(sqrt(n)) memory.

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
This grammar is a four-state automaton. A backward pass computes, before each turn, the minimum
remaining cost from each state. A forward pass then picks the lexicographically smallest edit that
achieves that cost. Cost vectors are stored only at checkpoints; those in between are recomputed
when the forward pass reaches them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = "DIKR"

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# Indexed by state: the role assigned to an inserted or relabeled turn, and the resulting state.
EXPECTED_ROLES = ("user", "user", "assistant", "user")
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)

# Indexed by state: the number of turns missing if the conversation ends in that state.
_MISSING_TURN_COUNTS = (0, 2, 1, 0)

# Minimum cost of the rest of the conversation, indexed by state.
CostVector = Sequence[float]


class EditCosts(NamedTuple):
    """Cost of each edit type. ``truncated`` is the penalty for retaining a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class TurnSymbol(NamedTuple):
    """The features of a turn used by the search.

    ``initial`` is the first letter of its role, and ``doomed`` marks a turn that must be deleted.
    """

    initial: str
    doomed: bool
    truncated: bool


class EditStep(NamedTuple):
    """A single-letter edit code and the state in which the edit is applied."""

    edit: str
    state: int


def terminal_costs(costs: EditCosts) -> CostVector:
    """Return the cost vector after the last turn."""
    return [n_missing * costs.insert for n_missing in _MISSING_TURN_COUNTS]


def terminal_steps(state: int) -> list[EditStep]:
    """Return the insertions needed to complete a conversation that ends in ``state``."""
    return [EditStep(INSERT, state), EditStep(INSERT, _NEXT_STATE[state])][
        : _MISSING_TURN_COUNTS[state]
    ]


def backward_costs(
    symbols: Sequence[TurnSymbol], after: CostVector, costs: EditCosts
) -> CostVector:
    """Return the cost vector before ``symbols``, given the cost vector ``after`` them."""
    for symbol in reversed(symbols):
        after = _step_back(symbol, after, costs)
    return after


def transfer_matrix(
    symbols: Sequence[TurnSymbol], costs: EditCosts
) -> list[CostVector]:
    """Return the minimum costs across ``symbols``, indexed by end state and then start state."""
    end_vectors = (
        [0 if state == end_state else math.inf for state in STATES]
        for end_state in STATES
    )
    return [backward_costs(symbols, end_vector, costs) for end_vector in end_vectors]


def apply_transfer(matrix: Sequence[CostVector], after: CostVector) -> CostVector:
    """Compute :func:`backward_costs` for a sequence of turns from its transfer ``matrix``."""
    return [min(matrix[end][state] + after[end] for end in STATES) for state in STATES]


def find_min_cost_edits(
    symbols: Sequence[TurnSymbol], state: int, after: CostVector, costs: EditCosts
) -> tuple[list[EditStep], int]:
    """Return the minimum-cost edits for ``symbols`` starting from ``state``, and the final state.

    ``after`` is the cost vector after the last turn. Each edit code leads to exactly one next
    state, so greedily taking the smallest code that preserves the optimal cost yields the
    lexicographically smallest edit script.
    """
    block_size = math.isqrt(len(symbols)) or 1
    block_starts = range(0, len(symbols), block_size)
    checkpoints = [after]
    for start in reversed(block_starts[1:]):
        checkpoints.append(
            backward_costs(symbols[start : start + block_size], checkpoints[-1], costs)
        )

    steps = []
    for start in block_starts:
        block = symbols[start : start + block_size]
        cost_vectors = [checkpoints.pop()]
        for symbol in reversed(block):
            cost_vectors.append(_step_back(symbol, cost_vectors[-1], costs))
        for symbol in block:
            min_cost, next_costs = cost_vectors.pop()[state], cost_vectors[-1]
            transitions = _best_transitions(symbol, costs)[state]
            turn_steps, _, state = next(
                t for t in transitions if t.cost + next_costs[t.state] == min_cost
            )
            steps += turn_steps
    return steps, state


class _Transition(NamedTuple):
    """A turn's edit and any preceding insertions, with their total cost and resulting state."""

    steps: tuple[EditStep, ...]
    cost: int
    state: int


def _step_back(symbol: TurnSymbol, after: CostVector, costs: EditCosts) -> CostVector:
    return [
        min([cost + after[end] for _, cost, end in transitions])
        for transitions in _best_transitions(symbol, costs)
    ]


@lru_cache(maxsize=1024)
def _best_transitions(symbol: TurnSymbol, costs: EditCosts) -> list[list[_Transition]]:
    """For each state, return the cheapest transition to each reachable state, sorted by edit codes."""
    truncation_penalty = costs.truncated * symbol.truncated
    table = []
    for state in STATES:
        candidates, insertions = [], ()
        # Any further insertions would revisit a state.
        for _ in STATES:
            edits = [(DELETE, costs.delete, state)]
            if not symbol.doomed:
                role_matches = symbol.initial == EXPECTED_ROLES[state][0]
                edit, cost = (KEEP, 0) if role_matches else (REROLE, costs.rerole)
                edits.append((edit, cost + truncation_penalty, _NEXT_STATE[state]))
                if (state, symbol.initial) == (START, "s"):
                    edits.append((KEEP, truncation_penalty, AFTER_SYSTEM))
            for edit, cost, end_state in edits:
                total_cost = cost + len(insertions) * costs.insert
                candidates.append(
                    _Transition(
                        (*insertions, EditStep(edit, state)), total_cost, end_state
                    )
                )
            insertions = (*insertions, EditStep(INSERT, state))
            state = _NEXT_STATE[state]
        best_by_state: dict[int, _Transition] = {}
        for transition in sorted(candidates, key=lambda t: (t.cost, t.steps)):
            best_by_state.setdefault(transition.state, transition)
        table.append(sorted(best_by_state.values()))
    return table
