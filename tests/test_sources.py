"""Test SQL extraction and reading from file and catalog sources."""

from __future__ import annotations

import uuid

import pytest

from tablegraph import extract_sql, read_source
from tests.comparison import assert_rows_equal
from tests.test_export import STAFF, STAFF_SCHEMA


def test_extract_sql_scopes_table_names_to_one_query(spark, table):
    query = "WITH t AS (SELECT * FROM staff) SELECT name, '{x}' AS x FROM t WHERE job_id = 5 -- c"
    assert_rows_equal(
        extract_sql(spark, query, {"staff": table(STAFF, STAFF_SCHEMA)}),
        [("Ada", "{x}")],
    )
    assert not spark.catalog.tableExists("staff")


def test_read_source_supports_file_formats_and_catalog_tables(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a;b\n1;2\n")
    df = read_source(
        spark, str(tmp_path / "t.csv"), "csv", {"header": "true", "sep": ";"}
    )
    df.createOrReplaceTempView("source_for_test")
    assert_rows_equal(read_source(spark, "source_for_test", "table"), [("1", "2")])


# Synthetic values, including a SQL injection string that would terminate an unescaped literal.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a ",
    "A",
    "é",
    "back\\",
    "x' OR '1'='1",
    "line\nbreak",
]
