"""Streaming sources for case store tables, and sinks with exactly-once semantics across restarts.

A run processes all available data and then stops, so it can be scheduled like a batch job. Its checkpoint is stored
next to its output, and the next run that writes to the same folder resumes from it.
"""

import threading
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from caseloom.operators.stacking import union_by_name
from caseloom.sources.keyed_table import KeyedTable
from caseloom.sources.parquet import write_table
from caseloom.sources.parts import group_parts_by_schema
from caseloom.sources.store import CaseStore

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Split a backlog into micro-batches so that a failure only reprocesses one of them. Never skip a file due to its age.
SOURCE_OPTIONS = {"maxBytesPerTrigger": 256 << 30, "maxFileAge": "36500d"}

_start_lock = threading.Lock()


def read_table_stream(store: CaseStore, table: str) -> DataFrame:
    """Read a table as a stream, with one file source per distinct schema and columns cast to their common types.

    Sources cannot be added to a checkpointed query, so a file with a previously unseen schema fails the next run.
    """
    sources = []
    for schema, parts in group_parts_by_schema(store.parts(table)).items():
        part_names = ",".join(part.name for part in parts)
        reader = store.spark.readStream.schema(schema).options(**SOURCE_OPTIONS)
        sources.append(reader.parquet(f"{store.folder}/{{{part_names}}}.parquet"))
    return union_by_name(sources)


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate a stream by key, without a watermark, so duplicates are dropped however late they arrive.

    Spark shuffles all duplicates of a key to one task, so each Arrow batch is deduplicated first to reduce skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.filter(~batch.select(keys).to_pandas().duplicated().to_numpy())
            for batch in batches
        )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


def _run_until_complete(
    stream_df: DataFrame, writer: DataStreamWriter, table_folder: str
) -> None:
    """Process all available files, then stop. State grows with the key count, so default to off-heap RocksDB."""
    conf = stream_df.sparkSession.conf
    writer = writer.option("checkpointLocation", f"{table_folder}.progress").trigger(
        availableNow=True
    )
    with _start_lock:
        configured_provider = conf.get(STATE_STORE_SETTING, None)
        conf.set(STATE_STORE_SETTING, configured_provider or ROCKSDB)
        try:
            query = writer.start()
        finally:
            if not configured_provider:
                conf.unset(STATE_STORE_SETTING)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_rows(stream_df: DataFrame, folder: str) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics, and return the table."""
    _run_until_complete(
        stream_df,
        stream_df.writeStream.format("parquet").option("path", folder),
        folder,
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(folder)


def append_batches(
    stream_df: DataFrame, folder: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Transform each micro-batch, append the result to a table, and return the table.

    Writes are idempotent: a replayed batch overwrites its earlier output.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(transform(batch_df), folder, f"batch{batch_id}")

    _run_until_complete(
        stream_df, stream_df.writeStream.foreachBatch(append_batch), folder
    )
    return stream_df.sparkSession.read.parquet(folder, recursiveFileLookup=True)


def upsert_batches(
    stream_df: DataFrame,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataFrame:
    """Apply ``transform`` to each micro-batch's updated rows, upsert them into a keyed table, and return the table."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(f"batch{batch_id}"):
            # A batch replayed after a crash is already committed, but must still be computed to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(transform(batch_df), f"batch{batch_id}")

    _run_until_complete(
        stream_df,
        stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        table.folder,
    )
    return table.read()
