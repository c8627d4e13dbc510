"""Tests for the training-data CLI. All documents and turns are synthetic."""

from __future__ import annotations

import json

import pytest

from tablegraph.llm.cli import main
from tests.comparison import assert_rows_equal
from tests.conftest import write_parquet

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a helper that runs a command on the given rows and loads its summary and tables."""

    def run_command(command: str, rows: list[tuple], schema: str, *options: str):
        input_path = tmp_path / "in [1].parquet"
        output_dir = tmp_path / "out"
        write_parquet(input_path, rows, schema)
        assert main([command, str(input_path), str(output_dir), *options]) == 0
        summary = json.loads((output_dir / "summary.json").read_text())
        assert json.loads(capsys.readouterr().out) == summary
        return summary, {
            name: spark.read.parquet(str(output_dir / name)) for name in summary
        }

    return run_command


def test_dedup_preserves_full_rows_and_column_names(run):
    rows = [
        (1, "same", "a"),
        (2, "same", "b"),
        (2, "same", "b"),
        (3, None, "c"),
        (4, "", "d"),
    ]
    options = "--doc-id", "key", "--text", "body"
    summary, tables = run(
        "dedup", rows, "key bigint, body string, text string", *options
    )
    assert_rows_equal(tables["documents"], [(2, "same", "b"), (4, "", "d")])
    assert tables["documents"].columns == ["key", "body", "text"]
    assert summary == {"documents": {"rows": 2}}


def test_dedup_reports_duplicate_groups(run):
    rows = [(n, "same" if n else "other", None, None) for n in range(4)]
    summary, _ = run("dedup", rows, DOCUMENT_SCHEMA, "--report")
    assert summary == {"report": {"rows": 4, "kept": 2, "largest_group": 3}}


@pytest.mark.parametrize(
    "options, audit, n_turns", [([], "KDR", 2), (["--rerole-cost", "9"], "DDD", 0)]
)
def test_repair_writes_turns_and_report_using_configured_costs(
    run, options, audit, n_turns
):
    rows = [(7, 0, "user", "Hello?"), (7, 1, "assistant", None), (7, 2, "user", "Hi.")]
    summary, tables = run("repair", rows, TURN_SCHEMA, *options)
    expected_turns = [("user", "Hello?"), ("assistant", "Hi.")]
    assert_rows_equal(tables["turns"].select("role", "text"), expected_turns[:n_turns])
    assert tables["report"].first().audit == audit and summary["report"]["blank"] == 1


def test_audit_reports_most_distinctive_term_per_source(run):
    rows = [(1, "the cat cat", "en", "pets"), (2, "the tax tax", "en", "law")]
    summary, tables = run(
        "audit", rows, DOCUMENT_SCHEMA, "--min-documents", "1", "--terms", "1"
    )
    terms_df = tables["report"].filter("part = 'term'").select("source", "item")
    assert_rows_equal(terms_df, [("pets", "cat"), ("law", "tax")])
    assert summary == {"report": {"rows": 4, "pairs": 2, "terms": 2}}


@pytest.mark.parametrize(
    "command, schema",
    [("dedup", DOCUMENT_SCHEMA), ("repair", TURN_SCHEMA), ("audit", DOCUMENT_SCHEMA)],
)
def test_empty_input_produces_empty_outputs(run, command, schema):
    summary, tables = run(command, [], schema)
    assert all(df.isEmpty() for df in tables.values())
    assert {value for metrics in summary.values() for value in metrics.values()} == {0}


@pytest.mark.parametrize(
    "source, output, options",
    [
        ("absent", "out", []),
        ("in", "in/out", []),
        ("in", "", []),
        ("in", "out", ["--text", "x"]),
    ],
)
def test_invalid_arguments_fail_without_writing_output(
    spark, tmp_path, source, output, options
):
    write_parquet(
        tmp_path / "in/part.parquet", [(1, "text", "en", "web")], DOCUMENT_SCHEMA
    )
    assert (
        main(["dedup", str(tmp_path / source), str(tmp_path / output), *options]) == 1
    )
    assert sorted(path.name for path in tmp_path.rglob("*")) == ["in", "part.parquet"]
