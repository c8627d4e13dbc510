"""Idempotent sinks that apply each micro-batch exactly once, even if Spark replays it on restart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablegraph.errors import LayoutError
from tablegraph.importset import ImportSetWriter, layout
from tablegraph.operators.frames import empty_table
from tablegraph.plans import RelSpec
from tablegraph.scratch import save, scratch_scope
from tablegraph.session import session_settings
from tablegraph.storage import StoragePath
from tablegraph.store import Transaction, GraphStore

_STREAMS_DIR = "_streams"
_STAGED_MARKER = "_STAGED"

# State never expires, so it must be kept on disk. The session's config overrides these defaults.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def write_to_store(
    stream_df: DataFrame,
    store: GraphStore,
    stream_name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``apply_batch`` on each micro-batch and commit its changes atomically with the batch ID.

    ``stream_name`` identifies the stream within the store. With a trigger ``interval`` such as
    ``1 minute`` the query keeps running; otherwise it stops after processing all available data.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        txn = store.edit()
        if txn.progress.get(stream_name, -1) >= batch_id:
            _write_to_noop_sink(batch_df)
            return
        with scratch_scope():
            # Materialize the batch so that stateful operators run only once and later steps can
            # run outside the stream's session, where adaptive query execution is disabled.
            materialized = save(batch_df)
            apply_batch(
                txn,
                store.spark.read.schema(batch_df.schema).parquet(
                    materialized.folder.escaped
                ),
            )
        txn.progress[stream_name] = batch_id
        txn.commit()

    return _start_query(
        stream_df, store.path / _STREAMS_DIR / stream_name, process_batch, interval
    )


def append_to_import_set(
    stream_df: DataFrame,
    writer: ImportSetWriter,
    spec: RelSpec,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch to a relationship table as data files directly inside its folder.

    Spark's file sink would leave a failed batch's files visible to loaders. Instead, each batch is
    written to a staging directory, marked as complete and then moved into place file by file. A
    replayed batch finds the marker and only moves the remaining files.
    """
    import_set = writer.import_set
    stream_dir = import_set.path / _STREAMS_DIR / spec.folder
    table = writer.prepare(spec, empty_table(writer.spark, stream_df.schema))
    if not import_set.header_files(spec.folder):
        writer.write_header(table)
    metadata = import_set.table(spec.folder).metadata
    if (
        not metadata
        or metadata["rows"] is not None
        or metadata["header"] != table.header.line
    ):
        raise LayoutError(f"{spec.folder} holds a table that this stream did not write")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_dir = stream_dir / "batches" / str(batch_id)
        if (staging_dir / _STAGED_MARKER).exists():
            _write_to_noop_sink(batch_df)
        else:
            writer.write_records(writer.prepare(spec, batch_df).records, staging_dir)
            (staging_dir / _STAGED_MARKER).write_text("")
        for file in staging_dir.glob(layout.CSV_FILES):
            file.move_to(
                import_set.path / spec.folder / f"batch-{batch_id:08d}-{file.name}"
            )

    return _start_query(stream_df, stream_dir, process_batch, interval)


def _start_query(
    stream_df: DataFrame,
    stream_dir: StoragePath,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    spark = stream_df.sparkSession
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    defaults = {
        k: v
        for k, v in _STATE_STORE_SETTINGS.items()
        if spark.conf.get(k, None) is None
    }
    with session_settings(spark, defaults):
        return (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", str(stream_dir / "checkpoint"))
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )


def _write_to_noop_sink(batch_df: DataFrame) -> None:
    """Execute a batch and discard its output, since streaming state only advances when it runs."""
    batch_df.write.format("noop").mode("append").save()
