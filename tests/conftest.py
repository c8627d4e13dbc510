"""Fixtures shared by all tests."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablegraph import build_session, settings
from tablegraph.session import session_settings

# Thresholds low enough for a few dozen rows to exercise the code paths for large, skewed tables.
LARGE_INPUT_SETTINGS = {
    settings.SMALL_INPUT_BYTES.name: -1,
    settings.HOT_KEY_ROWS.name: 7,
    settings.TILE_ROWS.name: 5,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tablegraph-tests",
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins and lower the salting, tiling and run-splitting thresholds."""
    with session_settings(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@contextmanager
def count_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs the block started."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setJobGroup(job_group, "counted")
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the shuffle data files on local disk."""
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {
        file
        for root in disk.localDirsString()
        for file in Path(root).glob("*/shuffle_*.data")
    }


@contextmanager
def count_shuffled_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with each stage's shuffle write bytes."""
    sc, shuffle_bytes = spark.sparkContext, []
    with count_jobs(spark) as job_ids:
        yield shuffle_bytes
    status_store = sc._jsc.sc().statusStore()
    bytes_by_stage = {}
    for job_id in job_ids:
        stage_ids = set(sc.statusTracker().getJobInfo(job_id).stageIds)
        for stage_id in stage_ids:
            with suppress(Py4JJavaError):
                bytes_by_stage[stage_id] = status_store.lastStageAttempt(
                    stage_id
                ).shuffleWriteBytes()
        # In long sessions the status store evicts stages, starting with skipped stages,
        # which wrote no shuffle data.
        assert (
            len(stage_ids - bytes_by_stage.keys())
            <= status_store.job(job_id).numSkippedStages()
        )
    shuffle_bytes += bytes_by_stage.values()


def write_parquet(path: Path, rows: Sequence[Sequence], schema: str) -> None:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), path)


@pytest.fixture
def table(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame backed by three Parquet files."""

    def create_df(rows: Sequence[Sequence], schema: str) -> DataFrame:
        table_dir = tmp_path_factory.mktemp("table")
        for part in range(3):
            write_parquet(
                table_dir / f"part-{part}.parquet", list(rows)[part::3], schema
            )
        return spark.read.schema(schema).parquet(str(table_dir))

    return create_df
