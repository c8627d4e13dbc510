"""Test secret spans against reference regexes, and ownership-based verdicts."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tablegraph.llm import secret_scan
from tablegraph.llm.secret_scan import find_secrets, redact_secrets
from tests.comparison import assert_rows_equal
from tests.llm.conftest import generate_text

# All credentials here are fake test values.
ACCESS = "AKIA" + "Q7" * 8
HEX = "0a1b" * 10
OPAQUE = "x9Kq2LmZ7pW4vB8nR1tY"
SAMPLE = "k3Jd8Hs2Lq9Zx7Vb5Nm1"
EDGE_CASE_TEXTS = [
    f"é😀 Token: '{HEX}' and {ACCESS}, API_KEY={ACCESS}",
    'password = short passwd":"long-enough" ſecret=12345678 toKen  =  token=12345678',
    f"AKIA123 {HEX[:31]} {HEX.upper()} x{HEX}x",
    generate_text(1, 100_000) + f" apikey:{OPAQUE}",
]

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SOURCED_TEXT_SCHEMA = "doc_id int, text string, source string"


def report(text: str | None) -> tuple:
    rules = [
        ("assign", ASSIGNMENT_PATTERN, re.I, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 0, 16),
        ("hex", "[0-9a-f]+", 0, 0, 32),
    ]
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, flags, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", flags | re.ASCII)
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (*counts, sha256(serialized_spans.encode()).hexdigest())


def test_ownership_separates_examples_from_live_keys(table):
    example_docs = [
        (n, f"manual {n}: token={HEX} or {SAMPLE}", f"owner{n % 3}") for n in range(6)
    ]
    single_owner_docs = [
        (10 + n, f"file {n} uses {OPAQUE} in getUserAccountSettings2", "owner0")
        for n in range(6)
    ]
    mirrored_docs = [(20 + n, f"leaked {ACCESS}", f"owner{n}") for n in range(6)]
    rows = find_secrets(
        table(example_docs + single_owner_docs + mirrored_docs, SOURCED_TEXT_SCHEMA)
    ).collect()
    secrets_by_doc = {
        row.doc_id: [
            (s.kind, s.verdict, s.n_owners, s.n_repositories) for s in row.secrets
        ]
        for row in rows
    }
    assert secrets_by_doc[0] == [("assign", "example", 3, 6), ("hex", "example", 3, 6)]
    assert secrets_by_doc[10] == [("opaque", "live", 1, 6)]
    assert secrets_by_doc[20] == [("access", "live", 6, 1)]


def test_owner_and_repository_counts_match_reference(table, either_size):
    rng = random.Random(0)
    keys = [f"AKIA{n:016}" for n in range(25)]
    rows = [
        (
            n,
            f"{n % 4} " + " ".join(rng.choices(keys, range(25), k=2)),
            rng.choice([*"abcde", None]),
        )
        for n in range(120)
    ]
    for row in find_secrets(table(rows + rows[:9], SOURCED_TEXT_SCHEMA)).collect():
        assert len(row.secrets) == 2
        for secret in row.secrets:
            matching_docs = [
                doc for doc in rows if row.text[secret.start : secret.end] in doc[1]
            ]
            n_texts, n_owners = (len({doc[n] for doc in matching_docs}) for n in (1, 2))
            verdict = "example" if n_owners >= 3 and n_texts >= 5 else "live"
            assert secret[3:] == (verdict, n_owners, n_texts)


@pytest.mark.parametrize("columns, most_searches", [(["doc_id"], 1_000), (None, 1_060)])
def test_texts_without_secrets_are_scanned_once(
    spark, table, monkeypatch, columns, most_searches
):
    scan_count = spark.sparkContext.accumulator(0)
    original_scan = secret_scan._scan

    def spy_scan(texts):
        scan_count.add(len(texts) - texts.null_count)
        return original_scan(texts)

    monkeypatch.setattr(secret_scan, "_scan", spy_scan)
    docs_df = table(
        [(n, f"file {n} {ACCESS * (n % 50 == 0)}", "a") for n in range(1_000)],
        SOURCED_TEXT_SCHEMA,
    )
    result_df = find_secrets(docs_df, columns=columns)

    assert result_df.columns == [*(columns or docs_df.columns), "secrets"]
    counts_df = result_df.select("doc_id", F.size("secrets"))
    assert_rows_equal(counts_df, [(n, int(n % 50 == 0)) for n in range(1_000)])
    assert 1_000 <= scan_count.value <= most_searches


def test_redaction_merges_overlapping_spans_and_preserves_other_text(table):
    expected_by_text = {
        EDGE_CASE_TEXTS[0]: "é😀 Token: '<SECRET>' and <SECRET>, API_KEY=<SECRET>",
        f"{OPAQUE} ends {HEX}": "<SECRET> ends <SECRET>",
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    result_df = find_secrets(
        table([(1, text, None) for text in expected_by_text], SOURCED_TEXT_SCHEMA)
    )
    assert (
        dict(
            result_df.select(
                "text", redact_secrets(F.col("text"), F.col("secrets"))
            ).collect()
        )
        == expected_by_text
    )
