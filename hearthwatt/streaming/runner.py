"""Write a stream to a store with exactly-once semantics, and replay a table as a stream."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from hearthwatt.session import scratch_folder, get_task_count
from hearthwatt.sources import files
from hearthwatt.sources.store import Batch, Store
from hearthwatt.sources.tables import INPUT_SCHEMAS, get_input_path, read_input

Update = Callable[[Batch, DataFrame], object]

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# Size the replay files so that they pack evenly into a batch's tasks without being tiny.
_FILES_PER_TASK = 4
_MIN_ROWS_PER_FILE = 200_000


def start_updates(
    stream: DataFrame, store: Store, update: Update, interval: str | None = None
) -> StreamingQuery:
    """Start a query that applies `update` to each micro-batch and commits it as one store batch.

    The query stops once it has processed all available data, unless a trigger `interval` such as '5 minutes' is set.
    Its checkpoint is kept in the store's directory. After a restart, Spark may replay the last micro-batch
    with the same batch ID, which is skipped if the store has already committed it.
    """
    checkpoint_dir = f"{store.folder}/_progress"
    if store.n_batches() and not files.exists(store.spark, checkpoint_dir):
        raise ValueError(
            f"{store.folder} holds batches that this stream did not write; give the stream its own store."
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        n_committed = store.n_batches()
        if batch_id > n_committed:
            raise RuntimeError(
                f"{store.folder} lacks batches that its stream has already processed."
            )
        if batch_id == n_committed:
            with store.batch() as batch:
                update(batch, batch_df)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def process_available(stream: DataFrame, store: Store, update: Update) -> Store:
    """Process all data currently available in the stream and return the store."""
    start_updates(stream, store, update).awaitTermination()
    return store


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that processes each file once, regardless of the file's age when it appears."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def watch_input(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, using the schema of the named input table."""
    return create_file_stream_reader(
        spark, INPUT_SCHEMAS[name], files_per_batch
    ).parquet(folder)


def compute_files_per_batch(n_files: int, n_batches: int = REPLAY_BATCHES) -> int:
    """Return the batch size needed to process a backlog of files in about `n_batches` batches."""
    return min(MAX_FILES_PER_BATCH, max(1, math.ceil(n_files / n_batches)))


@contextmanager
def replay_input(
    spark: SparkSession, data_dir: str, name: str, n_batches: int = REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Replay an entire input table in several micro-batches to backfill the tables of a streaming job.

    A table with enough files is streamed in place. Otherwise, it is first copied into smaller files.
    """
    df = read_input(spark, data_dir, name)
    if (n_files := len(df.inputFiles())) >= 2 * n_batches:
        yield watch_input(
            spark,
            get_input_path(data_dir, name),
            name,
            compute_files_per_batch(n_files, n_batches),
        )
        return
    rows_per_batch = max(1, math.ceil(df.count() / n_batches))
    files_per_batch = max(
        1,
        min(_FILES_PER_TASK * get_task_count(df), rows_per_batch // _MIN_ROWS_PER_FILE),
    )
    rows_per_file = math.ceil(rows_per_batch / files_per_batch)
    with scratch_folder(spark, f"replay-{name}") as staging_dir:
        df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(
            staging_dir
        )
        n_files = len(spark.read.schema(df.schema).parquet(staging_dir).inputFiles())
        yield watch_input(
            spark, staging_dir, name, compute_files_per_batch(n_files, n_batches)
        )
