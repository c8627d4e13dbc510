"""Test exact deduplication by chunk recipes against grouping by the full text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tablegraph.llm.recipes import (
    build_chunk_recipes,
    content_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tablegraph.sources import read_table
from tests.comparison import assert_rows_equal
from tests.llm.conftest import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_documents,
    generate_text,
    write_documents,
)

TEXT_SCHEMA = "doc_id bigint, text string"


def generate_sentences(*seeds: int) -> str:
    return "".join(f"{generate_text(seed, 8)}. " for seed in seeds)


def collect_chunks(table, texts: list[str | None]) -> list[list[bytes]]:
    rows = (
        table(list(enumerate(texts)), TEXT_SCHEMA)
        .select("doc_id", content_chunks("text"))
        .collect()
    )
    return [list(map(bytes, chunks)) for _, chunks in sorted(rows)]


def test_chunk_ids_map_one_to_one_to_chunks(table):
    texts = [generate_sentences(*range(start, start + 300)) for start in (0, 100, 200)]
    recipes = build_chunk_recipes(
        table(list(enumerate(texts)), TEXT_SCHEMA), digest_bits=5
    ).collect()
    chunks = collect_chunks(table, texts)
    pairs = {
        p for row in recipes for p in zip(row.recipe, chunks[row.doc_id], strict=True)
    }
    assert len(pairs) == len(dict(pairs)) == len({chunk for _, chunk in pairs})
    assert min(dict(pairs)) < 0 <= max(dict(pairs))


def test_chunks_have_bounded_size_and_reconstruct_text(table):
    texts = [
        None,
        "",
        ".",
        "é😀" * 30_000,
        "same line\n" * 9_000,
        generate_sentences(*range(500)),
    ]
    for text, chunks in zip(texts, collect_chunks(table, texts)):
        assert b"".join(chunks) == (text or "").encode()
        assert max(map(len, chunks)) <= 64 * 257


def test_insertion_leaves_other_chunks_unchanged(table):
    before, after = collect_chunks(
        table,
        [generate_sentences(*range(600)), generate_sentences(999, 998, *range(600))],
    )
    assert len(before) > 20 and len(set(before) - set(after)) <= 2


def test_duplicate_detection_is_order_sensitive_and_byte_exact(spark, table):
    first, second, *_ = collect_chunks(table, [generate_sentences(*range(200))])[0]
    # The last two are invalid UTF-8 and would both decode to the replacement character.
    texts = [
        first + second,
        second + first,
        first + second + second,
        b"A",
        b"a",
        b"\xff",
        b"\xfe",
    ]
    docs_df = table(list(enumerate(texts)), "doc_id bigint, text binary")
    assert all(row.group_size == 1 for row in find_exact_duplicates(docs_df).collect())


def test_text_can_be_normalised_before_deduplication(table):
    docs_df = table([(1, "Same"), (2, " same"), (3, "other")], TEXT_SCHEMA)
    result_df = find_exact_duplicates(docs_df, text=F.lower(F.trim("text")))
    assert_rows_equal(result_df.select("doc_id", "keep_id"), [(1, 2), (2, 2), (3, 3)])


def test_drop_exact_duplicates_keeps_one_full_row_per_text(
    spark, tmp_path, either_size
):
    rows = make_edge_case_documents() + [
        (100 + n, "copied", "xa", "s0", 6) for n in range(40)
    ]
    deduplicated_df = drop_exact_duplicates(
        read_table(spark, write_documents(tmp_path, rows), "documents")
    )
    sorted_rows = sorted(rows, key=lambda row: -1 if row[0] is None else row[0])
    assert_rows_equal(
        deduplicated_df,
        {
            row[1] or "": (*row, *CONFLICTING_COLUMN_NAMES) for row in sorted_rows
        }.values(),
    )
