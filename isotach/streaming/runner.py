"""Write streams to an output folder exactly once, and replay stored tables as streams."""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from isotach.sources import paths
from isotach.sources.files import UNLIMITED_FILE_AGE
from isotach.sources.store import Store
from isotach.sources.tables import load_table, table_path
from isotach.sources.tasks import force_evaluation
from isotach.workspace import get_task_count, get_writer

MAX_FILES_PER_BATCH = 10_000


class CheckpointResetError(RuntimeError):
    """Raised when the checkpoint that an output folder was written with is missing or replaced."""


def validate_checkpoint(store: Store) -> None:
    """Check the checkpoint's query ID against any recorded ID, and record it for the next commit.

    A new checkpoint restarts batch IDs at 0, so its batches would be skipped as already committed.
    """
    metadata_path = f"{store.root}/_progress/metadata"
    has_checkpoint = paths.exists(store.spark, metadata_path)
    query_id = (
        json.loads(paths.read_text(store.spark, metadata_path))["id"]
        if has_checkpoint
        else None
    )
    if store.notes.get("stream") not in (None, query_id):
        raise CheckpointResetError(
            f"restore {store.root}/_progress, or start in a new output folder"
        )
    store.notes["stream"] = query_id


def with_trigger_and_checkpoint(
    writer: DataStreamWriter, output: str, every: str | None
) -> DataStreamWriter:
    """Set the writer's trigger and checkpoint location.

    ``every`` is the trigger interval, such as ``"5 minutes"``. Without it, the query processes all
    available input and stops. The checkpoint is stored inside ``output``, so it can neither outlive
    the tables nor be lost separately.
    """
    writer = writer.option("checkpointLocation", f"{output}/_progress")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def commit_batches(
    stream: DataFrame,
    output: str,
    write_batch: Callable[[Store, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` per batch and commits its writes with the batch ID.

    Spark replays the last batch after a restart, and the ID shows whether it is already committed.
    Spark does no column pruning for ``write_batch``, so select only the columns it needs.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, output)
        validate_checkpoint(store)
        if batch_id <= store.notes.get("batch", -1):
            # Spark commits a batch's state only after all its rows have been consumed.
            force_evaluation(batch)
            return
        write_batch(store, batch)
        store.notes["batch"] = batch_id
        store.commit()

    validate_checkpoint(Store(stream.sparkSession, output))
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return with_trigger_and_checkpoint(writer, output, every).start()


def read_table_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read a folder's existing and newly arriving Parquet files as a stream."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.schema(schema).parquet(folder)


def replay_table(
    spark: SparkSession,
    tables_dir: str,
    table_name: str,
    output: str,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Stream a stored table in two or more batches, to backfill the job that writes ``output``.

    A multi-file table is streamed in place. A single-file table is split once, and the splits are
    saved in ``output`` so that a resumed job reads the same files.
    """
    folder = table_path(tables_dir, table_name)
    df = load_table(spark, tables_dir, table_name).select(*columns)
    if len(df.inputFiles()) < 2:
        replay_store = Store(spark, f"{output}/replay")
        if table_name not in replay_store:
            records_per_file = math.ceil(df.count() / get_task_count(spark) / 2)
            get_writer(df).option("maxRecordsPerFile", records_per_file).parquet(
                replay_store.new_folder(table_name)
            )
            replay_store.commit()
        [folder] = replay_store.folders(table_name)
        df = spark.read.schema(df.schema).parquet(folder)
    files_per_batch = min(math.ceil(len(df.inputFiles()) / 2), MAX_FILES_PER_BATCH)
    return read_table_stream(spark, folder, df.schema, files_per_batch)
