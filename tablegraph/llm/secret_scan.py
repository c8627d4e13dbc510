"""Detect credentials and classify them as live or example by their frequency in the corpus.

Patterns alone cannot distinguish a real key from a checksum or a sample key in documentation.
Corpus statistics can: an example appears under many owners, and a real credential under one or
two. Only hashes of the candidates are counted, so the statistics contain no secrets.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from tablegraph.llm.bloom import flag_by_bloom_filter
from tablegraph.llm.columns import AliasedTable, ColumnOrName, column
from tablegraph.llm.workers import Columns, make_batch_udf
from tablegraph.operators.joins import lookup_join
from tablegraph.scratch import save

_KEYWORDS = "password|passwd|secret|token|api_?key"

# Known secret formats: kind -> (regex whose last group captures the secret, minimum length).
PATTERNS = {
    "assign": (rf"""(?i:{_KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}

# The kind for high-entropy strings of no known format, which are reported only if live.
OPAQUE = "opaque"

PLACEHOLDERS = {"live": "<SECRET>", "example": "<EXAMPLE_SECRET>"}

_OPAQUE_PATTERN = r"[A-Za-z0-9+/_-]{20,}"
_MIN_BITS_PER_CHARACTER = 3.5
_MIN_CLASS_CHANGES = 0.4
_PREFILTER_PATTERN = rf"(?i:{_KEYWORDS})[\"']?\x20*[:=]|AKIA|{_OPAQUE_PATTERN}"

_SPAN_FIELDS = "kind: string, start: bigint, end: bigint"
_FINDINGS_SCHEMA = f"array<struct<{_SPAN_FIELDS}, verdict: string, n_owners: bigint, n_repositories: bigint>>"


def find_secrets(
    docs: DataFrame,
    *,
    text: ColumnOrName = "text",
    owner: ColumnOrName = "source",
    repository: ColumnOrName | None = None,
    example_owners: int = 3,
    example_repositories: int = 5,
    columns: Sequence[str] | None = None,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the findings in the full text, ordered by start and kind.

    Each finding has a ``kind``, the secret's ``start`` and ``end`` offsets in code points, the
    ``n_owners`` and ``n_repositories`` that contain the same value, and a ``verdict``: ``example``
    if both counts reach their thresholds, otherwise ``live``. Matches of ``PATTERNS`` are always
    reported. Other high-entropy strings are reported only if they are live. With ``whole_matches``
    a finding spans the full regex match, so an assignment includes its keyword; owners are still
    counted by the secret value alone.

    Without ``repository``, each distinct text counts as one repository, so mirroring a document
    cannot reclassify a leaked secret as an example. Null and empty texts have no findings. Null
    owners count as one owner, and null repositories as one repository. Duplicate rows are each
    reported but counted once. Empty input returns no rows.

    For a report, pass the few ``columns`` to return: they are saved with the scan results, so the
    texts are read only once. Otherwise all columns are returned. Rows without candidates are then
    re-read instead of saved, and a Bloom filter of the texts with candidates avoids rescanning them.
    """
    repository_key = F.xxhash64(column(text)) if repository is None else repository
    inputs = {"text": text, "owner": owner, "repository": repository_key}
    aliased = AliasedTable(docs, **inputs)
    if columns is not None:
        aliased.keep_only(columns)
    kernel = partial(_scan, whole_matches=True) if whole_matches else _scan
    scan_schema = f"found array<struct<{_SPAN_FIELDS}, digest: string>>"
    scan_udf = make_batch_udf(docs.sparkSession, kernel, scan_schema)
    input_df = aliased.rows.select(
        *aliased.columns, *inputs, F.xxhash64("text").alias("text_key")
    )
    scanned_df = input_df.withColumn("found", scan_udf("text")["found"]).drop("text")

    # Few texts contain a candidate. Join only those, so the rest are never shuffled.
    retained_df = (
        scanned_df.filter("size(found) > 0") if columns is None else scanned_df
    )
    saved = save(retained_df.withColumn("row", F.monotonically_increasing_id()))
    matched_df = saved.rows.filter("size(found) > 0")
    all_docs_df = saved.rows
    if columns is None:
        flagged_df = flag_by_bloom_filter(
            input_df, matched_df.select("text_key"), saved.count, "suspected"
        )
        all_docs_df = flagged_df.withColumn(
            "found", scan_udf(F.expr("if(suspected, text, NULL)"))["found"]
        )
    hashed_cols = [F.xxhash64(name).alias(name) for name in ("owner", "repository")]
    candidates = matched_df.select("row", *hashed_cols, F.posexplode("found")).select(
        "*", "col.*"
    )
    digest_counts = candidates.groupBy("digest").agg(
        F.count_distinct("owner").alias("n_owners"),
        F.count_distinct("repository").alias("n_repositories"),
    )
    example_condition = (
        f"n_owners >= {example_owners} AND n_repositories >= {example_repositories}"
    )
    finding = F.struct("kind", "start", "end", "verdict", "n_owners", "n_repositories")
    findings = (
        lookup_join(candidates, digest_counts, "digest")
        .withColumn("verdict", F.expr(f"if({example_condition}, 'example', 'live')"))
        .filter(f"kind != '{OPAQUE}' OR verdict = 'live'")
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", finding.alias("f"))))[
                "f"
            ].alias("secrets")
        )
    )
    empty_findings = F.array().cast(_FINDINGS_SCHEMA)
    classified_df = matched_df.join(findings, "row", "left")
    return aliased.restore(
        classified_df, secrets=F.coalesce("secrets", empty_findings)
    ).unionByName(
        aliased.restore(all_docs_df.filter("size(found) = 0"), secrets=empty_findings)
    )


def redact_secrets(text: Column, secrets: Column) -> Column:
    """Replace each of the ``secrets`` in ``text`` with a placeholder, merging overlapping spans.

    A null text stays null.
    """

    def redact_span(acc: Column, secret: Column) -> Column:
        preceding_text = F.substring(
            text, (acc["at"] + 1).cast("int"), (secret["start"] - acc["at"]).cast("int")
        )
        is_live = secret["verdict"] == "live"
        placeholder = F.when(is_live, PLACEHOLDERS["live"]).otherwise(
            PLACEHOLDERS["example"]
        )
        redacted = F.when(
            secret["start"] >= acc["at"],
            F.concat(acc["text"], preceding_text, placeholder),
        )
        return F.struct(
            F.coalesce(redacted, acc["text"]).alias("text"),
            F.greatest(acc["at"], secret["end"]).alias("at"),
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, (acc["at"] + 1).cast("int")))

    initial = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))
    return F.when(
        F.size(secrets) > 0,
        F.aggregate(secrets, initial, redact_span, append_remainder),
    ).otherwise(text)


def _scan(texts: pa.Array, whole_matches: bool = False) -> Columns:
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(
        False
    )
    for index in np.flatnonzero(prefilter_mask.to_numpy(zero_copy_only=False)):
        text = texts[index].as_py()
        for kind, match in _find_candidates(text):
            start, end = match.span(0 if whole_matches else 1)
            digest = xxh3_128_hexdigest(match[1])
            spans[index].append(
                {"kind": kind, "start": start, "end": end, "digest": digest}
            )
        spans[index].sort(key=lambda span: span["start"])
    return {"found": spans}


def _find_candidates(text: str) -> Iterator[tuple[str, re.Match[str]]]:
    """Yield ``(kind, match)`` pairs, one kind at a time. Group 1 captures the secret."""
    matched_mask = bytearray(len(text))
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(1)
            if end - start >= min_length:
                matched_mask[start:end] = b"\1" * (end - start)
                yield kind, match
    for match in re.finditer(f"({_OPAQUE_PATTERN})", text):
        if matched_mask.find(0, *match.span()) >= 0 and _looks_random(match[0]):
            yield OPAQUE, match


def _looks_random(value: str) -> bool:
    """Check for high entropy, a digit, and more character class changes than identifiers have."""
    char_classes = [
        character.isdigit() + 2 * character.isupper() for character in value
    ]
    n_changes = sum(
        previous != current for previous, current in zip(char_classes, char_classes[1:])
    )
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    meets_thresholds = (
        entropy >= _MIN_BITS_PER_CHARACTER
        and n_changes >= _MIN_CLASS_CHANGES * len(value)
    )
    return meets_thresholds and 1 in char_classes
