"""Publish complete files to a watched folder, with an all-or-nothing commit per job.

The tasks of a Spark data source write files to a hidden staging folder and list them in a manifest.
A commit records the successful task attempts, and an abort deletes the staged files. Only after the
commit does a second job move the files into place, so neither their contents nor their names are
collected to the driver::

    folder/_ledger/00000003-9c1e77d0/staged/...         kept until the job finishes
    folder/_ledger/00000003-9c1e77d0/<attempt>.parquet  the manifest
    folder/_ledger/00000003-9c1e77d0/commit.json        the committed task attempts
    folder/_ledger/00000003-9c1e77d0/done

A job interrupted while moving its files is recovered by the next job or manifest reader. Only one
job at a time may publish to a folder.
"""

import contextlib
import json
import threading
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from isotach.sources import paths
from isotach.sources.files import COMMIT_LOG_DIR, LISTING_SCHEMA, SharedFolder
from isotach.sources.tasks import (
    Rows,
    limit_arrow_batch_size,
    columns_except,
    force_evaluation,
    map_files,
    to_batches,
    to_rows,
)
from isotach.sources.zip_writer import stream_archives

# Spark can reject a data source as a duplicate if two threads register it concurrently.
_REGISTRATION_LOCK = threading.Lock()


def publish_files(
    files_df: DataFrame, folder: str, ledger: str | None = None
) -> DataFrame:
    """Publish every non-null ``content`` at its ``path``, overwriting any existing file.

    Returns this job's manifest: the other columns plus each file's ``path`` and ``size``. A
    rejected path fails the job. ``ledger`` overrides the location of the commit log, which must
    be on the same file system.
    """
    metadata_df = files_df.select(columns_except(files_df, "path", "size", "content"))
    return _publish(
        files_df,
        _WholeFileDataSource,
        metadata_df.schema,
        folder,
        ledger,
        _save_as_format,
    )


def publish_bundles(
    sorted_df: DataFrame,
    folder: str,
    ledger: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Publish files already grouped by ``bundle`` as ZIP archives. See :func:`publish_files`."""
    metadata_df = sorted_df.select(
        columns_except(sorted_df, "bundle", "member", "content")
    )
    return _publish(
        sorted_df,
        _ZipArchiveDataSource,
        metadata_df.schema,
        folder,
        ledger,
        _save_directly,
        max_bytes=max_bytes or 0,
    )


def read_manifest(
    spark: SparkSession, folder: str, ledger: str | None = None
) -> DataFrame:
    """Return the ``path`` and ``size`` of every published file without listing the folder."""
    jobs = _recover_committed_jobs(spark, folder, ledger)
    shards = [shard for job in jobs for shard in job.shards()]
    manifest_df = spark.read.load(shards, "parquet", f"{LISTING_SCHEMA}, job string")
    return manifest_df.groupBy("path").agg(F.max_by("size", "job").alias("size"))


def has_manifest(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a publishing commit log in the default location."""
    return paths.exists(spark, f"{folder}/{COMMIT_LOG_DIR}")


class _WholeFileDataSource(DataSource):
    """Stages each row's ``content`` as a file."""

    def stage(self, rows: Rows, staging_folder: SharedFolder) -> Rows:
        """Write a task's files to staging and yield a manifest row with the ``path`` of each."""
        for row in rows:
            if (content := row.pop("content")) is not None:
                staging_folder.write(row["path"], [content])
                yield {**row, "size": len(content)}

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _StagingWriter(self)


class _ZipArchiveDataSource(_WholeFileDataSource):
    """Stages each ``bundle`` of rows as ZIP archives."""

    def stage(self, rows: Rows, staging_folder: SharedFolder) -> Rows:
        return stream_archives(rows, staging_folder, int(self.options["max_bytes"]))


@dataclass
class _TaskCommitMessage(WriterCommitMessage):
    shard: str


class _StagingWriter(DataSourceArrowWriter):
    def __init__(self, source: _WholeFileDataSource):
        self._source = source
        self._job = SharedFolder.at(source.options["job"])
        self._target = SharedFolder.at(source.options["target"])
        self._schema = to_arrow_schema(
            StructType.fromJson(json.loads(source.options["manifest"]))
        )

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _TaskCommitMessage:
        def generate_manifest_rows() -> Rows:
            for row in self._source.stage(
                to_rows(iterator), self._job.subfolder("staged")
            ):
                self._target.check_room(row["path"])
                yield {**row, "job": self._job.uri.rpartition("/")[2]}

        shard = f"{uuid.uuid4().hex}.parquet"
        with self._job.create(shard) as file, pq.ParquetWriter(
            file, self._schema
        ) as manifest_writer:
            for batch in to_batches(generate_manifest_rows(), self._schema):
                manifest_writer.write_batch(batch)
        return _TaskCommitMessage(shard)

    def commit(self, messages: list[_TaskCommitMessage]) -> None:
        shards = [message.shard for message in messages]
        self._job.write("commit.json", [json.dumps(shards).encode()])

    def abort(self, messages: list[_TaskCommitMessage | None]) -> None:
        _remove_job_folder(self._job)


@dataclass(frozen=True)
class _Job:
    """One job's folder in the commit log."""

    spark: SparkSession
    folder: str

    def has(self, filename: str) -> bool:
        return paths.exists(self.spark, f"{self.folder}/{filename}")

    def shards(self) -> list[str]:
        names = json.loads(paths.read_text(self.spark, f"{self.folder}/commit.json"))
        return [f"{self.folder}/{name}" for name in names]

    def move_into(self, folder: str) -> None:
        """Move the committed files into ``folder``. Idempotent, so safe to interrupt and retry."""
        staging, target = (
            SharedFolder(self.spark, path) for path in (f"{self.folder}/staged", folder)
        )

        def move_files(rows: Rows) -> Rows:
            for row in rows:
                staging.hand_over(row["path"], target)
            return iter(())

        manifest_df = self.spark.read.load(self.shards(), "parquet", "path string")
        force_evaluation(map_files(manifest_df, move_files, ["path"]))
        paths.create_file(self.spark, f"{self.folder}/done", b"")


def _remove_job_folder(job_folder: SharedFolder) -> None:
    """Delete a folder. Only for folders that the current job created under its own unique name."""
    filesystem, root = arrow_fs.FileSystem.from_uri(job_folder.uri)
    # A task that is being killed may still be writing. Its orphaned files are never moved or read.
    with contextlib.suppress(OSError):
        filesystem.delete_dir(root)


def _list_job_names(spark: SparkSession, ledger: str) -> list[str]:
    return paths.list_subfolders(spark, ledger) if paths.exists(spark, ledger) else []


def _recover_committed_jobs(
    spark: SparkSession, folder: str, ledger: str | None
) -> list[_Job]:
    """Return committed jobs, oldest first. Only the latest can be incomplete; recover it if so."""
    ledger = ledger or f"{folder}/{COMMIT_LOG_DIR}"
    jobs = [_Job(spark, f"{ledger}/{name}") for name in _list_job_names(spark, ledger)]
    committed_jobs = [job for job in jobs if job.has("commit.json")]
    if committed_jobs and not committed_jobs[-1].has("done"):
        committed_jobs[-1].move_into(folder)
    return committed_jobs


def _save_as_format(
    rows: DataFrame, source: type[_WholeFileDataSource], options: dict
) -> None:
    spark = rows.sparkSession
    # Spark looks up Python data sources in the thread's active session, which a new thread lacks.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    with _REGISTRATION_LOCK:
        spark.dataSource.register(source)
    rows.write.save(format=source.name(), mode="append", **options)


def _save_directly(
    rows: DataFrame, source: type[_WholeFileDataSource], options: dict
) -> None:
    """Stage and commit via ``mapInArrow``, avoiding seconds of Python data source planning."""
    writer = _StagingWriter(source(options))

    def stage_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"shard": [writer.write(batches).shard]})

    try:
        messages = [
            _TaskCommitMessage(*row)
            for row in rows.mapInArrow(stage_partition, "shard string").collect()
        ]
    except Exception:
        writer.abort([])
        raise
    writer.commit(messages)


def _publish(
    rows: DataFrame,
    source: type[_WholeFileDataSource],
    metadata_schema: StructType,
    folder: str,
    ledger: str | None,
    save: Callable[[DataFrame, type[_WholeFileDataSource], dict], None],
    **options: object,
) -> DataFrame:
    spark, ledger = rows.sparkSession, ledger or f"{folder}/{COMMIT_LOG_DIR}"
    _recover_committed_jobs(spark, folder, ledger)
    last_job_number = max(
        (int(name.partition("-")[0]) for name in _list_job_names(spark, ledger)),
        default=0,
    )
    job = _Job(spark, f"{ledger}/{last_job_number + 1:08d}-{uuid.uuid4().hex[:8]}")
    job_folder = SharedFolder(spark, job.folder)
    manifest_schema = StructType(
        metadata_schema.fields
        + StructType.fromDDL(f"{LISTING_SCHEMA}, job string").fields
    )
    paths.create_folder(spark, folder)

    target_uri = SharedFolder(spark, folder).uri
    limit_arrow_batch_size(spark)
    save(
        rows,
        source,
        {
            "job": job_folder.uri,
            "target": target_uri,
            "manifest": manifest_schema.json(),
            **options,
        },
    )
    job.move_into(folder)
    _remove_job_folder(job_folder.subfolder("staged"))
    return spark.read.load(job.shards(), "parquet", manifest_schema).drop("job")
