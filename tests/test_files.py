"""Tests for listing, staging, repacking and sizing import set files."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from tablegraph import (
    SPARK_DEFAULTS,
    DataError,
    GraphStore,
    ImportSet,
    ImportSetWriter,
    LayoutError,
    RelSpec,
    StoragePath,
    load_import_set,
    repack_import_set,
    stage_import_set,
)
from tablegraph.cli import main
from tablegraph.exporting.by_type import export_by_type
from tablegraph.files import list_tree
from tablegraph.importset import sizing
from tablegraph.loading.handover import loader_arguments
from tablegraph.loading.repacking import COMMAND_LINE_BYTES, fit_to_command_line
from tablegraph.session import session_settings
from tablegraph.settings import DIRECT_FILE_ACCESS, RANGE_BYTES
from tests.comparison import assert_rows_equal
from tests.test_load import SHOP_FILES, create_import_set

NOTE_SCHEMA = "id int, note string"


def read_file_contents(folder: Path, pattern: str = "**/*") -> dict[str, bytes]:
    files = (file for file in sorted(folder.glob(pattern)) if file.is_file())
    return {str(file.relative_to(folder)): file.read_bytes() for file in files}


@contextmanager
def driver_calls(spark, monkeypatch) -> Iterator[list]:
    """Yield a list that records each Py4J call from Python to the driver JVM."""
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    send = client.send_command
    with monkeypatch.context() as patch:
        patch.setattr(
            client, "send_command", lambda *a, **k: calls.append(a) or send(*a, **k)
        )
        yield calls


@pytest.fixture(scope="module")
def scattered(spark, tmp_path_factory) -> ImportSet:
    """Create an import set of 10,000 single-node files, a third of which Spark treats as hidden."""
    files = {f"node_A/{'_.xxxx'[n % 6]}{n}.csv": f"{n}\n" for n in range(10_000)}
    folder = tmp_path_factory.mktemp("scattered")
    return create_import_set(
        spark, folder, files | {"node_A/headers/h.csv": "id:ID(A)"}
    )


@pytest.mark.parametrize("direct", [1, 0])
def test_lists_all_files_in_wide_and_deep_tree(spark, tmp_path, direct):
    files = {f"set {n}/_é%20/.{n}": "x" * n for n in range(40)}
    files |= {"d/" * 40 + "deep": "", "a": "1"}
    with session_settings(spark, {DIRECT_FILE_ACCESS.name: direct}):
        listing_df = list_tree(create_import_set(spark, tmp_path, files).path).select(
            "path", "size_bytes"
        )
        assert_rows_equal(
            listing_df, [(path, len(text)) for path, text in files.items()]
        )
        assert list_tree(StoragePath(spark, tmp_path / "missing")).count() == 0


def test_reading_many_files_avoids_per_file_driver_calls(spark, scattered, monkeypatch):
    with driver_calls(spark, monkeypatch) as calls:
        with session_settings(spark, {"spark.sql.files.openCostInBytes": 1}):
            n_nodes = scattered.read("node_A").distinct().count()
        n_files = scattered.data_files(["node_A"]).count()
    assert n_nodes == n_files == 10_000
    assert 0 < len(calls) < 10_000 and not any(
        ".csv" in c[0] and "9996" in c[0] for c in calls
    )


def test_discovery_reports_tables_and_layout_errors(spark, tmp_path, capsys):
    create_import_set(spark, tmp_path / "shop", SHOP_FILES)
    assert main(["discover", str(tmp_path)]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 5
    create_import_set(spark, tmp_path / "other", {"node_A/a.csv": "1"})
    assert main(["discover", str(tmp_path)]) == 1
    assert "missing_header" in capsys.readouterr().out


def test_staging_resumes_interrupted_transfer(spark, tmp_path):
    extra_files = {
        "_tmp/.hidden": "",
        "a.csv.gz": "not compressed",
        "A.csv.gz": "x" * 9_000_000,
    }
    source = create_import_set(spark, tmp_path / "shop", SHOP_FILES | extra_files)
    existing_files = {
        "rel_USES/a.csv": "7,7\n",
        "archive/a.csv": "2\n",
        "node_Customer/a.csv": "Ann",
    }
    create_import_set(spark, tmp_path / "staging/shop", existing_files)
    before = read_file_contents(tmp_path / "shop")
    staging = StoragePath(spark, tmp_path / "staging")

    staged_df = stage_import_set(source, staging)

    actions = dict(zip(existing_files, ("kept", "replaced", "replaced")))
    expected = [
        (path, len(data), hashlib.sha256(data).hexdigest(), actions.get(path, "copied"))
        for path, data in before.items()
    ]
    assert_rows_equal(staged_df, expected)
    assert (
        read_file_contents(tmp_path / "staging/shop")
        == read_file_contents(tmp_path / "shop")
        == before
    )
    assert {row.action for row in stage_import_set(source, staging).collect()} == {
        "kept"
    }


def test_staging_rejects_unexpected_files_and_invalid_paths(spark, tmp_path):
    source = str(create_import_set(spark, tmp_path / "shop", SHOP_FILES).path)
    for name, unexpected_file in (
        ("beside", ".other"),
        ("inside", "shop/node_Customer/old.csv"),
    ):
        create_import_set(spark, tmp_path / name, {unexpected_file: ""})
        assert main(["stage", source, str(tmp_path / name)]) == 1
        assert list(read_file_contents(tmp_path / name)) == [unexpected_file]
    assert main(["stage", str(tmp_path / "missing"), str(tmp_path / "new")]) == 1
    assert main(["stage", source, f"{source}/staging"]) == 1
    assert main(["stage", source, str(tmp_path / "new")]) == 0


def test_repacking_preserves_all_lines_in_evenly_sized_files(
    spark, tmp_path, either_size
):
    rng, target_bytes = random.Random(0), 500
    texts = [
        "".join(
            f'{"é" * rng.randrange(30)}"\r\n' for _ in range(rng.choice([0, 1, 2, 200]))
        )
        for _ in range(30)
    ]
    texts += [
        "\n\n",
        "no line end",
        "\ufeffmarked\n" * 60,
        "\ufeff",
        "y" * 1_700 + "\nafter\n",
    ]
    files = {f"rel_USES/_{n:02}.csv": text for n, text in enumerate(texts)}
    source = create_import_set(spark, tmp_path / "shop", SHOP_FILES | files)
    create_import_set(spark, tmp_path / "new", {"rel_USES/stale.csv": "1,1\n"})
    before = read_file_contents(tmp_path / "shop")

    with session_settings(spark, {RANGE_BYTES.name: 333}):
        repacked = repack_import_set(
            source, StoragePath(spark, tmp_path / "new"), target_bytes
        )

    assert (
        read_file_contents(tmp_path / "shop") == before
        and repacked.folders() == source.folders()
    )
    for folder in source.folders():
        source_dir, output_dir = tmp_path / "shop" / folder, tmp_path / "new" / folder
        without_bom = [
            data.removeprefix("\ufeff".encode())
            for data in read_file_contents(source_dir, "*.csv").values()
        ]
        records = b"".join(
            data.removesuffix(b"\n") + b"\n" for data in without_bom if data
        )
        written = list(read_file_contents(output_dir, "*.csv").values())
        assert (
            b"".join(written) == records
            and len(written) <= len(records) / target_bytes + 1
        )
        assert all(
            data.endswith(b"\n") and data.rfind(b"\n", 0, -1) < target_bytes
            for data in written
        )
        assert read_file_contents(output_dir, "headers/*.csv") == read_file_contents(
            source_dir, "headers/*.csv"
        )
    saved_args = (tmp_path / "new/loader_arguments.txt").read_text().splitlines()
    assert saved_args == list(loader_arguments(repacked))


def test_repacking_does_not_split_multiline_records(spark, table, tmp_path):
    rows = [(n, f'{n},"\n' * (n % 9)) for n in range(300)]
    ImportSetWriter(spark, str(tmp_path), "set").write_nodes(
        table(rows, NOTE_SCHEMA), "A", "id"
    )
    command = [
        "repack",
        str(tmp_path / "set"),
        str(tmp_path / "new"),
        "--file-bytes",
        "700",
    ]
    assert main(command) == 0
    assert len(read_file_contents(tmp_path / "new/node_A", "*.csv")) > 10
    store = GraphStore(spark, str(tmp_path / "store"))
    load_import_set(ImportSet(spark, str(tmp_path / "new")), store)
    assert_rows_equal(store.read("node_A"), rows)


def test_repacking_rejects_invalid_input(spark, tmp_path):
    output = StoragePath(spark, tmp_path / "new")
    with pytest.raises(LayoutError, match="0 header files"):
        repack_import_set(
            create_import_set(
                spark, tmp_path / "a", SHOP_FILES | {"rel_X/a.csv": "1,2"}
            ),
            output,
        )
    shop = create_import_set(spark, tmp_path / "shop", SHOP_FILES)
    with pytest.raises(DataError, match="is broken"):
        repack_import_set(ImportSet(spark, shop.path, SPARK_DEFAULTS), output)
    with pytest.raises(LayoutError, match="one another"):
        repack_import_set(shop, shop.path)
    assert not output.exists()


def test_small_files_are_repacked_to_fit_command_line_limit(spark, scattered, tmp_path):
    def get_command_length(import_set: ImportSet) -> int:
        return len(" ".join(loader_arguments(import_set)))

    repacked = fit_to_command_line(scattered, StoragePath(spark, tmp_path / "new"))
    assert (
        get_command_length(repacked) < 1_000
        and get_command_length(scattered) > COMMAND_LINE_BYTES
    )
    assert_rows_equal(repacked.read("node_A"), [(str(n),) for n in range(10_000)])
    assert (
        fit_to_command_line(repacked, StoragePath(spark, tmp_path / "unused"))
        is repacked
    )


def test_rows_per_file_is_based_on_measured_row_size(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "split_large_files", lambda *_: [])
    writer = ImportSetWriter(spark, str(tmp_path), "set", file_bytes=100_000)
    notes = [(n, random.Random(n).randbytes(2_500).hex()) for n in range(200)]
    writer.write_nodes(table(notes, NOTE_SCHEMA), "A", "id")
    _, *sizes = sorted(
        map(len, read_file_contents(tmp_path / "set/node_A", "*.csv").values())
    )
    assert len(sizes) == 10 and 90_000 < min(sizes) <= max(sizes) <= 100_000


def test_large_leading_rows_do_not_cause_small_files(spark, tmp_path):
    note_expr = "if(id < 10000, repeat(sha2(string(id), 256), 8), '') AS note"
    edges_df = spark.range(0, 200_000, numPartitions=1).selectExpr(
        "id AS a", "id AS b", note_expr
    )
    edges_df.write.parquet(str(tmp_path / "links"))
    writer = ImportSetWriter(spark, str(tmp_path), "set", file_bytes=500_000)

    writer.write_rels(
        spark.read.parquet(str(tmp_path / "links")), "A", "a", "R", "A", "b"
    )

    sizes = list(
        map(len, read_file_contents(tmp_path / "set/rel_A_R_A", "*.csv").values())
    )
    assert max(sizes) <= 625_000 and len(sizes) <= 2 * sum(sizes) / 500_000
    assert writer.import_set.read("rel_A_R_A").count() == 200_000


@pytest.mark.parametrize("filler", ["long note ", 'long\n"note" '])
def test_oversized_files_are_split(spark, table, tmp_path, filler):
    rows = [(n, n, filler * 300 * (n >= 2_800), "R") for n in range(3_000)]
    edges_df = table(rows, "a int, b int, note string, kind string")
    rel_args = ("A", "a", "R", "A", "b")
    plain_writer, by_type_writer = (
        ImportSetWriter(spark, str(tmp_path), name, file_bytes=40_000) for name in "xy"
    )

    plain_writer.write_rels(edges_df.drop("kind"), *rel_args)
    quarantine = StoragePath(spark, tmp_path / "rejected")
    export_by_type(
        by_type_writer, edges_df, RelSpec(*rel_args, ["note"]), "kind", quarantine
    )

    for name, writer in zip("xy", (plain_writer, by_type_writer)):
        sizes = list(
            map(
                len, read_file_contents(tmp_path / name / "rel_A_R_A", "*.csv").values()
            )
        )
        assert 30_000 < max(sizes) <= 50_000
        assert sum(sizes) == writer.import_set.table("rel_A_R_A").metadata["bytes"]
        assert_rows_equal(
            writer.import_set.read("rel_A_R_A"), [row[:3] for row in rows]
        )
