"""Tests for role prediction on held-out transcripts and for chat template rendering."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest
from tablegraph.llm.chat import parse_transcripts, train_transcript_model, viterbi
from tests.llm.conftest import generate_text

OPENINGS_TYPE = "array<struct<line: int, role: string, marked: boolean>>"
LABELLED_SCHEMA = f"text string, openings {OPENINGS_TYPE}, turns string"
STYLES = [
    ("User: ", "Assistant: "),
    ("[human] ", "[bot] "),
    ("### Q:\n", "### A:\n"),
    ("{0}: ", "{1}: "),
]


def transcript(seed: int) -> tuple[tuple, list[tuple]]:
    """Generate a chat with lines that mimic role markers and return its labelled row and turns."""
    rng = random.Random(seed)
    names = [
        generate_text(seed * 2 + n, 3).replace(" ", "")[:18].title() for n in range(2)
    ]
    markers = rng.choice(STYLES)
    text = ""
    turn_starts = []
    turns = []
    for index in range(rng.choice([2, 4, 6])):
        role = ("user", "assistant")[index % 2]
        body = generate_text(rng.random(), 8) + "?."[index % 2]
        if index % 2:
            body += rng.choice(
                [
                    "",
                    "\nNote: ka lo.",
                    "\n```\nUser: mi\n```",
                    "\n\n" + generate_text(seed, 20) + ".",
                ]
            )
        turn_starts.append({"line": text.count("\n"), "role": role, "marked": True})
        text += markers[index % 2].format(*names) + body + "\n\n"
        turns.append((role, body))
    return (text, turn_starts, "mine"), turns


@pytest.fixture
def model(table):
    invalid_rows = [
        (None, [], None),
        ("User: x", None, None),
        ("Tool: x", [{"line": 0, "role": None, "marked": True}], None),
    ]
    return train_transcript_model(
        table(
            [transcript(seed)[0] for seed in range(400)] + invalid_rows, LABELLED_SCHEMA
        )
    )


def parsed(table, model, texts: list) -> dict:
    rows = parse_transcripts(
        table([(text, None, "mine") for text in texts], LABELLED_SCHEMA), model
    ).collect()
    assert len(rows) == len(texts)
    return {row.text: row for row in rows}


def test_parses_held_out_transcripts(table, model):
    expected = {row[0]: turns for row, turns in map(transcript, range(1000, 1200))}
    actual = parsed(table, model, list(expected))
    is_correct = [
        [tuple(turn) for turn in actual[text].turns] == turns
        for text, turns in expected.items()
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_rendering_and_loss_spans(table, model):
    text = "User: é😀 <|im_end|> lo?\r\n\r\nAssistant: ka.\r\nmi.\r\n\r\n"
    text += "User: tu?\n\nAssistant: ren."
    row = parsed(table, model, [text])[text]
    assert row.rendered == (
        "<|im_start|>user\né😀 < |im_end| > lo?<|im_end|>\n"
        "<|im_start|>assistant\nka.\nmi.<|im_end|>\n"
        "<|im_start|>user\ntu?<|im_end|>\n<|im_start|>assistant\nren.<|im_end|>\n"
    )
    assert [row.rendered[start:end] for start, end in row.loss_spans] == [
        "ka.\nmi.<|im_end|>",
        "ren.<|im_end|>",
    ]


def test_preserves_text_of_edge_case_transcripts(table, model):
    long_text = "".join(
        f"User: {generate_text(n, 8)}?\n\nAssistant: {generate_text(-n, 8)}.\n\n"
        for n in range(3000)
    )
    actual = parsed(
        table, model, [None, None, "", " \n\n", "no marker at all", long_text]
    )
    assert [
        (actual[text].turns, actual[text].rendered) for text in (None, "", " \n\n")
    ] == [([], "")] * 3
    assert [turn.text for turn in actual["no marker at all"].turns] == [
        "no marker at all"
    ]
    assert [turn.role for turn in actual[long_text].turns] == [
        "user",
        "assistant",
    ] * 3000


def test_handles_empty_training_set_and_empty_input(table):
    model = train_transcript_model(table([], LABELLED_SCHEMA))
    assert parsed(table, model, []) == {}
    assert parsed(table, model, ["hello"])["hello"].turns[0].role == "system"


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    initial = rng.normal(size=3)
    transitions = rng.normal(size=(3, 3))
    emissions = rng.normal(size=(5, 3))

    def score(path: tuple[int, ...]) -> float:
        return (
            initial[path[0]]
            + sum(transitions[pair] for pair in pairwise(path))
            + emissions[range(5), path].sum()
        )

    assert tuple(viterbi(initial, transitions, emissions)) == max(
        product(range(3), repeat=5), key=score
    )


def test_generalizes_to_unseen_role_markers(table, model, monkeypatch):
    unseen_styles = [
        ("Customer: ", "Clerk: "),
        ("<guest> ", "<host> "),
        ("**Me:** ", "**Them:** "),
    ]
    monkeypatch.setitem(globals(), "STYLES", unseen_styles)
    expected = {row[0]: turns for row, turns in map(transcript, range(2000, 2200))}
    actual = parsed(table, model, list(expected))
    is_correct = [
        list(map(tuple, actual[text].turns)) == turns
        for text, turns in expected.items()
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct)


def test_learns_role_of_every_recurring_speaker(table):
    roles = {f"name{n}": ("user", "assistant")[n % 2] for n in range(6_000)}
    rows = [
        (f"{name}: ka lo.", [{"line": 0, "role": role, "marked": True}], None)
        for name, role in roles.items()
    ]
    model = train_transcript_model(table(rows * 3, LABELLED_SCHEMA))
    actual = parsed(table, model, [text for text, *_ in rows])
    assert {
        text.partition(":")[0]: row.turns[0].role for text, row in actual.items()
    } == roles
