"""Small edge-case corpora for testing the training-data operators."""

from __future__ import annotations

import random
import re

import pytest

from tests.comparison import get_test_data_dir, fetch_sql_rows
from tests.conftest import write_parquet

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names used by the operators, added to the input to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "size key pattern count row found fingerprint row_key host template language result kept score"
    " shard position turns secrets copies sum _carried0 _lane"
).split()

SYLLABLES = {
    "xa": ["ka", "lo", "mi", "tu", "ren"],
    "xb": ["sch", "öp", "eif", "urz", "wä"],
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, language: str = "xa") -> str:
    """Generate deterministic text in a synthetic language."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build documents with nulls, blanks, duplicate texts, rows and IDs, and one very long text."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "12 34 !",
        "one",
        "Two WORDS",
        "a b c a b c\na b c\n\n \n \na b c",
        "no\u00a0break \u2003 ÉCOLE e\u0301 😀 #*$%&|<> \x1c <|endoftext|> it's",
        generate_text(1, 120_000),
        *[generate_text(2, 300)] * 3,
        generate_text(2, 300) + " more",
        *(
            generate_text(seed, 60 + 9 * seed, "xb" if seed % 3 else "xa")
            for seed in range(3, 30)
        ),
    ]
    rows = [
        (
            index,
            text,
            "xb" if "ö" in (text or "") else "xa",
            f"s{index % 4}",
            len(text or ""),
        )
        for index, text in enumerate(texts)
    ]
    null_id_rows = [
        (None, generate_text(40, 70), None, None, None),
        (None, generate_text(41, 70), "xa", "s1", 1),
    ]
    return [
        *rows,
        rows[20],
        rows[20],
        (21, generate_text(42, 80), None, None, 0),
        *null_id_rows,
        (None,) * 5,
    ]


def write_documents(data_dir, rows: list[tuple]) -> str:
    schema = ", ".join(
        [DOCUMENT_SCHEMA, *(f"{name} string" for name in CONFLICTING_COLUMN_NAMES)]
    )
    for part in range(2):
        padded_rows = [(*row, *CONFLICTING_COLUMN_NAMES) for row in rows[part::2]]
        write_parquet(
            data_dir / "documents.parquet" / f"{part}.parquet", padded_rows, schema
        )
    return str(data_dir)


def read_documents(data_dir: str) -> list[tuple]:
    return fetch_sql_rows(
        data_dir, "SELECT doc_id, text, lang, source, n_chars FROM documents"
    )


@pytest.fixture(params=["odd", "made-up", "empty"])
def corpus(request, tmp_path) -> str:
    """Return a directory with a ``documents`` table. "made-up" uses the large-input code paths."""
    if request.param == "odd":
        return get_test_data_dir("odd")
    if request.param == "empty":
        return write_documents(tmp_path, [])
    request.getfixturevalue("as_if_large")
    return write_documents(tmp_path, make_edge_case_documents())
