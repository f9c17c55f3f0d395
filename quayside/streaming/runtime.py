"""Helpers for starting streaming queries and committing micro-batches exactly once."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside.files import Location
from quayside.sinks.versions import Transaction, VersionedFolder
from quayside.sources.dataset import Dataset
from quayside.sources.topics import MESSAGE_SCHEMA
from quayside.workspace import is_local

FILES_PER_CORE = 2

# By default, Spark ignores a newly added file whose modification time is over a week older than the newest file's.
# This value is large enough to disable that check.
MAX_FILE_AGE = f"{2**62}ms"

# State grows unbounded without a watermark, so use RocksDB to keep it on disk rather than on the executor heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local filesystem, Spark's default checkpoint file manager spawns several processes per file.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

_QUERY_START_LOCK = Lock()


def read_folder_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or the existing and newly arriving Parquet files in a directory.

    Each batch is limited to a few files per core, which bounds a task's input even for a hot key.
    """
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so build a glob that matches just this file.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    max_files = FILES_PER_CORE * spark.sparkContext.defaultParallelism
    options = {
        "maxFilesPerTrigger": min(files_per_batch or max_files, max_files),
        "maxFileAge": MAX_FILE_AGE,
    }
    return spark.readStream.schema(schema).options(**options).parquet(path)


def read_message_stream(
    dataset: Dataset, messages: DataFrame | None = None
) -> DataFrame:
    """Return ``messages`` if provided (e.g. a Kafka stream), otherwise stream the dataset's message table."""
    return (
        read_folder_stream(
            dataset.spark, dataset.path("topic_messages"), MESSAGE_SCHEMA
        )
        if messages is None
        else messages
    )


def get_batch_dates(rows: DataFrame, timestamp_column: str) -> set[date]:
    """Return the distinct dates in a batch. Filtering on them lets a scan prune files and row groups."""
    return {
        day
        for (day,) in rows.selectExpr(f"date({timestamp_column})").distinct().collect()
    }


@contextmanager
def _state_settings(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Temporarily apply defaults for unset state configs, so that a query copies them at startup."""
    defaults = dict(STATE_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if Location(spark, checkpoint).uri().startswith("file:"):
        defaults |= LOCAL_DISK_DEFAULTS
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _QUERY_START_LOCK, _state_settings(spark, checkpoint):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def start_append_stream(
    rows: DataFrame, path: str, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Append the stream to a Parquet directory. Spark's file sink commits each batch exactly once."""
    return _start_query(
        rows.sparkSession,
        rows.writeStream.format("parquet").option("path", path),
        checkpoint,
        every,
    )


class Batch:
    """A single micro-batch. Spark may replay the last one after a restart."""

    def __init__(self, rows: DataFrame, number: int, checkpoint: str):
        self.rows = rows
        self._number = number
        self._stream = json.loads(
            Location(rows.sparkSession, f"{checkpoint}/metadata").read_text()
        )["id"]

    def commit(
        self, folder: VersionedFolder, write_fn: Callable[[Transaction], object]
    ) -> None:
        """Commit the writes of ``write_fn`` atomically with the batch ID, skipping already committed batches."""
        with folder.transaction(operation="stream", batch=self._number) as transaction:
            last_batch_ids = transaction.draft.marks.setdefault("streams", {})
            if last_batch_ids.get(self._stream, -1) < self._number:
                write_fn(transaction)
                last_batch_ids[self._stream] = self._number
            else:
                # Force evaluation: stateful operators only commit a batch's state when its rows are consumed.
                self.rows.write.format("noop").mode("append").save()


def start_foreach_batch(
    rows: DataFrame,
    handler: Callable[[Batch], None],
    checkpoint: str,
    every: str | None,
    mode: str = "update",
) -> StreamingQuery:
    """Call ``handler`` with each batch's new or updated rows, or with all rows in "complete" mode."""
    writer = rows.writeStream.foreachBatch(
        lambda batch_df, batch_id: handler(Batch(batch_df, batch_id, checkpoint))
    )
    return _start_query(rows.sparkSession, writer.outputMode(mode), checkpoint, every)
