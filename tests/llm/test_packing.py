"""Tests for sequence packing under token, segment and loss-token limits."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tablegraph.llm.packing import (
    PackingLimits,
    fill_bins,
)


def group_into_sequences(segments) -> list[list]:
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    return list(sequences.values())


def test_dot_product_heuristic_pairs_complementary_items():
    long_prompts = [(7, 1, 1)] * 4
    long_answers = [(3, 1, 4)] * 4
    bins = list(fill_bins(np.array(long_answers + long_prompts).T, (10, 8, 5)))
    assert [sorted(item // 4 for item in items) for items in bins] == [[0, 1]] * 4


def reference_packing(items: list[tuple], limits: PackingLimits) -> list[list[tuple]]:
    """Greedily pack (id, start, tokens, loss tokens) items into lists of (id, start, length)."""
    sequences, capacity = [], limits.as_vector()
    while items:
        free, segments = list(capacity), []

        def score_fit(item: tuple) -> float:
            return sum(
                r * d / c**2 for r, d, c in zip(free, (item[2], 1, item[3]), capacity)
            )

        while candidates := [
            i for i in items if i[2] <= free[0] and free[1] and i[3] <= free[2]
        ]:
            items.remove(best := max(candidates, key=score_fit))
            free[:] = free[0] - best[2], free[1] - 1, free[2] - best[3]
            segments.append(best[:3])
        if (
            items
            and limits.padding is not None
            and free[0] > limits.padding
            and min(free)
        ):
            key, start, tokens, loss_tokens = best = max(items, key=score_fit)
            length = min(free[0], tokens - loss_tokens + free[2])
            items[items.index(best)] = (
                key,
                start + length,
                tokens - length,
                min(loss_tokens, tokens - length),
            )
            segments.append((key, start, length))
        sequences.append(segments)
    return sequences


TEXT_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0\u2003\u0301\u0338'sAİΣ1.<😀",
    "<|endoftext|>",
    "word",
]
