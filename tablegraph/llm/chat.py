"""Parse plain-text transcripts into conversations in a canonical format.

Speaker markers vary between transcripts or may be missing, and a turn may contain lines that only
look like markers. Lines are therefore tagged by a hidden Markov model rather than matched against a
fixed list. Each state combines a role with a line kind: marked turn start, unmarked turn start or
continuation. The observations are each line's marker and a few other features, and Viterbi decoding
finds the most likely state sequence.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.llm.columns import AliasedTable, ColumnOrName, column
from tablegraph.llm.workers import Chunk, Columns, make_batch_udf, map_chunks
from tablegraph.scratch import save

ROLES = ("system", "user", "assistant")

# The control tokens of the ChatML format.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_MARKED, _BARE, _CONTINUED = _KINDS = range(3)
_SMOOTHING = 0.1
_UNKNOWN = "?"

_SPEAKER_NAME_PATTERN = r"[^\W\d_][\w'-]{0,19}(?: [\w'-]{1,20})?"
_TURN_MARKER_PATTERN = re.compile(
    rf"\s*+(?:(\[\d\d?:\d\d(?::\d\d)?\] )?(#{{1,4}} ?|\*\*|> ?)?({_SPEAKER_NAME_PATTERN})(\*\*:|:\*\*|:)(?: |$)"
    rf"|(\[|<\|?)({_SPEAKER_NAME_PATTERN})(\]:?|\|?>) ?|(#{{1,4}} )({_SPEAKER_NAME_PATTERN})\s*$)"
)
_FEATURES = ("speaker", "form", "cast", "setting", "length", "ending")
_START, _STEP = "start", "step"

_TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log-probabilities by state, where state ``3 * r + kind`` is a line of ``roles[r]``."""

    roles: tuple[str, ...]
    start: np.ndarray
    steps: np.ndarray
    emissions: tuple[dict[str, np.ndarray], ...]


class _LineObservation(NamedTuple):
    number: int
    body: str
    features: tuple[str, ...]


def train_transcript_model(
    transcripts: DataFrame,
    *,
    text: ColumnOrName = "text",
    openings: ColumnOrName = "openings",
    roles: Sequence[str] = ROLES,
    min_transcripts: int = 3,
) -> TranscriptModel:
    """Fit the HMM from counts over transcripts labelled with their turn starts (``openings``).

    ``openings`` is an array with one struct of ``line`` (0-based), ``role`` and ``marked`` per
    turn. The vocabulary holds every feature value seen in at least ``min_transcripts`` transcripts.
    Rarer values, such as people's names, are pooled to estimate the unknown value's probabilities.
    Null texts, null openings and turns of other roles are ignored. With no training data, the model
    is uniform.
    """
    labelled = (
        transcripts.select(column(text), column(openings))
        .toDF("text", "openings")
        .dropna()
    )
    schema = "feature string, value string, state int, count bigint, transcripts bigint"
    partial_counts = map_chunks(labelled, partial(_count_events, tuple(roles)), schema)
    totals = [F.sum(name).alias(name) for name in ("count", "transcripts")]
    counts = save(partial_counts.groupBy("feature", "value", "state").agg(*totals))
    vocabulary = (
        counts.rows.filter(F.col("feature").isin(*_FEATURES))
        .groupBy("feature", "value")
        .agg(F.sum("transcripts").alias("transcripts"))
        .filter(F.col("transcripts") >= min_transcripts)
        .select("feature", "value", F.lit(True).alias("named"))
    )
    known_value = F.when(
        F.col("named") | F.col("feature").isin(_START, _STEP), F.col("value")
    )
    pooled_counts = (
        counts.rows.join(vocabulary, ["feature", "value"], "left")
        .groupBy("feature", F.coalesce(known_value, F.lit(_UNKNOWN)), "state")
        .sum("count")
    )
    n_states = len(roles) * len(_KINDS)
    count_tables = defaultdict(
        lambda: defaultdict(lambda: np.full(n_states, _SMOOTHING))
    )
    for feature, value, state, count in pooled_counts.collect():
        count_tables[feature][value][state] += count
    counts.discard()

    states = np.arange(n_states)
    is_continuation = states % len(_KINDS) == _CONTINUED
    same_role = states[:, None] // len(_KINDS) == states // len(_KINDS)
    transitions = np.array([count_tables[_STEP][str(state)] for state in states]) * (
        same_role | ~is_continuation
    )
    start = count_tables[_START][""] * ~is_continuation
    emissions = []
    for feature in _FEATURES:
        table = {_UNKNOWN: count_tables[feature][_UNKNOWN], **count_tables[feature]}
        total = sum(table.values())
        emissions.append({value: np.log(row / total) for value, row in table.items()})
    with np.errstate(divide="ignore"):
        start, transitions = np.log(start / start.sum()), np.log(
            transitions / transitions.sum(axis=1, keepdims=True)
        )
    return TranscriptModel(tuple(roles), start, transitions, tuple(emissions))


def parse_transcripts(
    transcripts: DataFrame, model: TranscriptModel, text: ColumnOrName = "text"
) -> DataFrame:
    """Add ``turns``, the ``rendered`` conversation, and its ``loss_spans``.

    Each turn has a ``role`` and a ``text`` with the marker and surrounding whitespace stripped. All
    other characters are preserved. A null or blank transcript has no turns and renders as an empty
    string. Ties go to the earlier role, and duplicate rows get the same result. Each transcript is
    decoded as a single sequence regardless of length, and empty input returns no rows.
    """
    spark = transcripts.sparkSession
    parse_udf = make_batch_udf(
        spark, partial(_parse_batch, spark.sparkContext.broadcast(model)), _TURNS_SCHEMA
    )
    aliased = AliasedTable(transcripts, text=text)
    parsed = aliased.rows.withColumn("turns", parse_udf("text")["turns"])
    turns = F.col("turns")
    return aliased.restore(
        parsed, turns=turns, rendered=render_chatml(turns), loss_spans=loss_spans(turns)
    )


def render_chatml(turns: Column) -> Column:
    """Render the turns as ChatML, escaping control tokens in the text to prevent injection."""
    return F.array_join(F.transform(turns, _render_turn), "")


def loss_spans(turns: Column, role: str = "assistant") -> Column:
    """Return code point spans of ``role``'s texts and end tokens in :func:`render_chatml` output."""

    def accumulate_span(acc: Column, turn: Column) -> Column:
        end = acc["at"] + F.length(_render_turn(turn))
        start = acc["at"] + len(f"{TURN_START}{role}\n")
        span = F.struct(start.alias("start"), (end - 1).alias("end"))
        spans = F.when(turn["role"] == role, F.array_append(acc["spans"], span))
        return F.struct(end.alias("at"), spans.otherwise(acc["spans"]).alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial = F.struct(F.lit(0).alias("at"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial, accumulate_span, lambda acc: acc["spans"])


def viterbi(
    start: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> list[int]:
    """Decode the most likely states from log-probabilities, one per row of ``emissions``."""
    scores, backpointers = start + emissions[0], []
    for emission in emissions[1:]:
        path_scores = scores[:, None] + transitions
        backpointers.append(path_scores.argmax(axis=0))
        scores = path_scores.max(axis=0) + emission
    path = [int(scores.argmax())]
    for backpointer in reversed(backpointers):
        path.append(int(backpointer[path[-1]]))
    return path[::-1]


def _render_turn(turn: Column) -> Column:
    text = F.regexp_replace(
        F.coalesce(turn["text"], F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >"
    )
    return F.concat(
        F.lit(TURN_START), turn["role"], F.lit("\n"), text, F.lit(f"{TURN_END}\n")
    )


def _extract_features(lines: list[str]) -> list[_LineObservation]:
    """Return an observation for each non-blank line, with features in ``_FEATURES`` order."""
    parsed_lines = []
    in_code_block, spacing = False, "first"
    for line_number, line in enumerate(lines):
        if not line.strip():
            spacing = spacing if spacing == "first" else "blank"
            continue
        speaker = style = ""
        body = line
        if match := _TURN_MARKER_PATTERN.match(line):
            name_group = next(group for group in (3, 6, 9) if match[group])
            speaker, body = match[name_group].lower(), line[match.end() :]
            style = re.sub(
                r"\d+",
                "0",
                line[: match.start(name_group)]
                + "_"
                + line[match.end(name_group) : match.end()],
            ).strip()
        parsed_lines.append(
            (line_number, body, speaker, style, "code" if in_code_block else spacing)
        )
        in_code_block ^= body.count("```") % 2 == 1
        spacing = "close"

    # Regardless of speaker names, real markers share a style, repeat, and alternate speakers.
    markers = [
        (speaker, style)
        for _, _, speaker, style, context in parsed_lines
        if speaker and context != "code"
    ]
    dominant_style = max(
        Counter(style for _, style in markers).items(),
        key=lambda item: item[1],
        default=("",),
    )[0]
    marker_counts = Counter(markers)
    has_blank_lines = sum(context == "blank" for *_, context in parsed_lines) > 0
    speaker_indices: dict[str, int] = {}
    observations, prev_speaker = [], None
    for line_number, body, speaker, style, context in parsed_lines:
        speaker_pattern = "none"
        if speaker and (style != dominant_style or context == "code"):
            speaker_pattern = "stray"
        elif speaker:
            speaker_index = min(
                speaker_indices.setdefault(speaker, len(speaker_indices)), 3
            )
            speaker_pattern = f"{speaker_index} {marker_counts[speaker, style] > 1} {speaker == prev_speaker}"
            prev_speaker = speaker
        last_char = body.rstrip()[-1:]
        ending = (
            "word"
            if last_char.isalnum()
            else last_char if last_char in ".?!:" else "other"
        )
        length_bucket = str(min(len(body).bit_length(), 12))
        features = (
            speaker,
            style,
            speaker_pattern,
            f"{context} {has_blank_lines}",
            length_bucket,
            ending,
        )
        observations.append(_LineObservation(line_number, body, features))
    return observations


def _split_lines(text: str | None) -> list[str]:
    return re.split(r"\r?\n", text or "")


def _count_events(roles: tuple[str, ...], chunks: Iterator[Chunk]) -> Iterator[Columns]:
    for texts, all_openings in chunks:
        event_counts: Counter[tuple[str, str, int]] = Counter()
        transcript_counts: Counter[tuple[str, str, int]] = Counter()
        for text, openings in zip(texts.to_pylist(), all_openings.to_pylist()):
            openings_by_line = {
                opening["line"]: opening for opening in openings if opening
            }
            events, role, prev_state = [], None, None
            for index, line in enumerate(_extract_features(_split_lines(text))):
                kind = _CONTINUED
                if opening := openings_by_line.get(line.number):
                    role = opening["role"]
                    kind = _MARKED if opening["marked"] else _BARE
                state = (
                    roles.index(role) * len(_KINDS) + kind if role in roles else None
                )
                if state is not None:
                    events += [
                        (feature, value, state)
                        for feature, value in zip(_FEATURES, line.features)
                    ]
                    if index == 0:
                        events.append((_START, "", state))
                    elif prev_state is not None:
                        events.append((_STEP, str(prev_state), state))
                prev_state = state
            event_counts.update(events)
            transcript_counts.update(set(events))
        rows = [
            (*event, count, transcript_counts[event])
            for event, count in event_counts.items()
        ]
        if rows:
            yield dict(
                zip(("feature", "value", "state", "count", "transcripts"), zip(*rows))
            )


def _decode_turns(model: TranscriptModel, text: str | None) -> list[tuple[str, str]]:
    lines = _split_lines(text)
    if not (observations := _extract_features(lines)):
        return []
    emissions = sum(
        np.array([table.get(value, table[_UNKNOWN]) for value in values])
        for table, values in zip(
            model.emissions, zip(*(line.features for line in observations))
        )
    )
    is_unmarked = [not line.features[0] for line in observations]
    emissions[is_unmarked, _MARKED :: len(_KINDS)] = -np.inf
    turn_starts = []
    for line, state in zip(observations, viterbi(model.start, model.steps, emissions)):
        role_index, kind = divmod(state, len(_KINDS))
        if kind == _MARKED:
            lines[line.number] = line.body
        if kind != _CONTINUED:
            turn_starts.append((line.number, model.roles[role_index]))
    turn_ends = [line_number for line_number, _ in turn_starts[1:]] + [len(lines)]
    return [
        (role, "\n".join(lines[start:end]).strip())
        for (start, role), end in zip(turn_starts, turn_ends)
    ]


def _parse_batch(model: Broadcast, texts: pa.Array) -> Columns:
    return {"turns": [_decode_turns(model.value, text) for text in texts.to_pylist()]}
