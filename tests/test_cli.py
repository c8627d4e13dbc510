"""Test the CLI end to end, from a source table to a stored graph."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from pathlib import Path

import pytest

from tablegraph import GraphStore
from tablegraph.cli import main
from tablegraph.registry import get_batch_jobs
from tablegraph.streaming.sources import LINK_SCHEMA
from tests.comparison import assert_rows_equal, get_test_data_dir
from tests.conftest import write_parquet
from tests.test_load import SHOP_FILES, create_import_set

pytestmark = pytest.mark.usefixtures("spark")

REPO_ROOT = Path(__file__).resolve().parents[1]


def read_json_output(capsys) -> list[dict]:
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


def test_export_check_and_load(spark, tmp_path, capsys):
    source = f"{get_test_data_dir('sf0.001')}/crime_reports.parquet"
    export_args = [
        "export",
        "--source",
        source,
        "--plan",
        "crime",
        "--root",
        str(tmp_path),
        "--verify",
    ]
    assert main(export_args) == 0
    exported_counts = {
        Path(table["path"]).name: table["n_rows"] for table in read_json_output(capsys)
    }
    import_set = str(tmp_path / "mydataset")

    assert main(["check", import_set]) == 0
    assert [check["n_faults"] for check in read_json_output(capsys)] == [0, 0, 0, 0]
    assert main(["manifest", import_set]) == 0
    manifest = capsys.readouterr().out
    assert manifest.startswith(
        f"--nodes=Case={import_set}/node_Case/headers/header.csv,"
    )
    assert main(["load", import_set, str(tmp_path / "store")]) == 0
    graph = GraphStore(spark, str(tmp_path / "store")).current()
    assert {name: graph.read(name).count() for name in graph.tables} == exported_counts
    # Spark's default CSV options drop microseconds, which verification must detect.
    assert main([*export_args, "--dialect", "spark"]) == 1


def test_export_with_example_plan_and_sql(spark, tmp_path):
    arguments = {
        "--source": f"{get_test_data_dir('sf0.001')}/events.parquet",
        "--sql": "SELECT * FROM source WHERE event_type = 'click'",
        "--plan": REPO_ROOT / "examples" / "events_plan.json",
        "--root": tmp_path,
        "--dataset": "clicks/today",
        "--load-into": tmp_path / "store",
    }
    assert (
        main(["export", "--read-once", *(f"{k}={v}" for k, v in arguments.items())])
        == 0
    )
    assert_rows_equal(
        GraphStore(spark, str(tmp_path / "store")).read("node_EventType"), [("click",)]
    )


def test_exit_status_reflects_errors(spark, tmp_path):
    shop_dir = str(create_import_set(spark, tmp_path / "shop", SHOP_FILES).path)
    store_dir = str(tmp_path / "store")
    assert main(["check", shop_dir, "--report", str(tmp_path / "report")]) == 1
    assert spark.read.parquet(str(tmp_path / "report" / "bad_lines")).count() == 5
    assert main(["load", shop_dir, store_dir]) == 1
    assert main(["load", shop_dir, store_dir, "--quarantine"]) == 0
    assert (
        main(["unload", store_dir, "--root", str(tmp_path), "--dataset", "repaired"])
        == 0
    )
    assert main(["check", str(tmp_path / "repaired")]) == 0
    merge_args = [
        "merge",
        shop_dir,
        "--root",
        str(tmp_path),
        "--report",
        str(tmp_path / "dropped"),
    ]
    assert main(merge_args) == 0
    assert main(["unload", str(tmp_path / "nothing"), "--root", str(tmp_path)]) == 1
    assert main(["export", "--plan", "crime", "--root", ""]) == 1


def test_failed_load_exits_with_nonzero_status(tmp_path):
    command = [
        sys.executable,
        "-m",
        "tablegraph",
        "load",
        str(tmp_path),
        str(tmp_path / "store"),
    ]
    environment = {
        **os.environ,
        "PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell",
    }
    result = subprocess.run(
        command,
        cwd=REPO_ROOT,
        env=environment,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1
    assert "there is no node table" in result.stderr


def test_run_job_with_parameter(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.001")
    base_args = [
        "run",
        "graph_sample",
        "--data-dir",
        data_dir,
        "--output",
        str(tmp_path),
    ]
    assert main([*base_args, "--set", "sixteenths=0"]) == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 0
    assert main([*base_args, "--set", "size=1"]) == 1
    assert main(base_args[:-2]) == 1


def test_every_job_is_listed_and_documented(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_batch_jobs()
    )
    readme = (REPO_ROOT / "README.md").read_text()
    assert [name for name in get_batch_jobs() if f"`{name}`" not in readme] == []


def test_stream_processes_backlog_and_store_can_be_compacted(spark, tmp_path, capsys):
    write_parquet(
        tmp_path / "in" / "1.parquet", [(1, 7, 8, "KNOWS", 1, None)], LINK_SCHEMA
    )
    path_args = ["--inbox", str(tmp_path / "in"), "--target", str(tmp_path / "store")]
    assert main(["stream", "degrees", *path_args]) == 0
    assert (
        GraphStore(spark, str(tmp_path / "store")).read("person_degrees").count() == 2
    )
    assert main(["stream", "daily-links", *path_args]) == 1

    store = GraphStore(spark, str(tmp_path / "store"))
    before = store.current()
    assert main(["compact", str(store.path)]) == 0
    write_dirs = [
        store.path / write.path for write in before.tables["person_degrees"].writes
    ]
    unused_files = [
        str(file) for write_dir in write_dirs for file in write_dir.glob("*.parquet")
    ]
    assert capsys.readouterr().out.split() == unused_files
    assert_rows_equal(
        store.read("person_degrees"), before.read("person_degrees").collect()
    )
    assert store.current().progress == before.progress
