"""Ingest archives that are redelivered under the same file name.

Spark's file source identifies files by path, so it misses overwrites, and it tracks every path in
a single process. Here each trigger is a scan (a ``sweep``) in which the executors list the landing
folders and hash the files. A version is identified by its folder and content hash. Versions seen
so far are held in keyed state, which is also distributed across the executors.

A landing file can be overwritten at any time, so each version is first snapshotted to
``output/archives``, and all downstream steps read the snapshot.
"""

import hashlib
import json
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotach.joins import null_safe_join, top_n_per_group
from isotach.schema import FIELDS, build_string_schema
from isotach.sources.archives import SPLIT_BYTES, open_archives, parse_archives
from isotach.sources.files import SharedFolder, is_hidden, list_files_per_row
from isotach.sources.parts import month_partition_expr
from isotach.sources.station_csv import with_status
from isotach.sources.store import Store
from isotach.sources.tasks import Rows, map_files
from isotach.streaming.names import detect_version_changes, log_deliveries
from isotach.streaming.runner import validate_checkpoint, with_trigger_and_checkpoint
from isotach.workspace import checkpoint, get_task_count

VERSION_KEY = ["folder", "version"]
SNAPSHOT_SCHEMA = "folder string, version string, name string, md5 string, size bigint, archive_name string"
# Maps each row status to the version log column that counts stored rows with that status.
COUNT_COLUMN_BY_STATUS = {"accepted": "records", "quarantined": "problems"}


class _FileChangedError(Exception):
    """Raised when a file changes between being hashed and being copied."""


def ingest_versions(
    spark: SparkSession,
    landing_dir: str,
    output: str,
    every: str | None = None,
    suffix: str = ".zip",
    trust_stamps: bool = False,
    split_bytes: int = SPLIT_BYTES,
    follow_names: bool = False,
) -> StreamingQuery:
    """Start ingesting each archive version in ``landing_dir`` and its subfolders exactly once.

    Content already delivered in the same folder is skipped, and later versions never delete rows.
    Use :func:`read_versions` to read the accepted and quarantined rows. The ``versions`` table logs
    each version with the zero-based ``sweep`` that found it and whether it is ``readable``. A
    partially written file is logged as unreadable, and a later scan ingests the complete file.

    Every scan reads every file, because an overwrite may preserve both size and modification time.
    If that never happens, set ``trust_stamps`` to skip files where both are unchanged.

    ``follow_names`` also logs ``deliveries``: every content change under a file name, including
    reverts; see :mod:`~isotach.streaming.names`. It cannot be combined with ``trust_stamps``, as a
    restored file may have its old modification time. Both options are part of the streaming state,
    so they must not change for an existing output folder.
    """
    if trust_stamps and follow_names:
        raise ValueError("names cannot be followed by trusted stamps")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, output)
        validate_checkpoint(store)
        batch = checkpoint(batch)
        if follow_names:
            deduplicated_df = top_n_per_group(batch, VERSION_KEY, ["name"]).drop(
                "rank", "turn"
            )
            _ingest_versions(store, checkpoint(deduplicated_df), split_bytes)
            log_deliveries(store, batch, batch_id)
        else:
            _ingest_versions(store, batch, split_bytes)

    validate_checkpoint(Store(spark, output))
    rate_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    scans_df = rate_df.select(F.col("value").alias("sweep"))
    files_df = list_files_per_row(scans_df, landing_dir)
    files_df = files_df.filter(F.col("path").endswith(suffix) & ~is_hidden("path"))
    if trust_stamps:
        files_df = files_df.dropDuplicates(["path", "size", "modified"])
    else:
        files_df = files_df.repartition(get_task_count(spark), "path")
    snapshot_store = _SnapshotStore(
        *(SharedFolder(spark, folder) for folder in (landing_dir, f"{output}/archives"))
    )
    snapshots_df = map_files(
        files_df, snapshot_store.capture, ["sweep"], SNAPSHOT_SCHEMA
    )
    receipt_dirs_df = map_files(
        scans_df, snapshot_store.left_behind, [], "path string"
    ).repartition("path")
    recovered_df = map_files(
        receipt_dirs_df, snapshot_store.recall, [], f"sweep bigint, {SNAPSHOT_SCHEMA}"
    )
    if follow_names:
        changes_df = detect_version_changes(snapshots_df, recovered_df)
    else:
        changes_df = snapshots_df.union(recovered_df).dropDuplicates(VERSION_KEY)
    return with_trigger_and_checkpoint(
        changes_df.writeStream.foreachBatch(process_batch), output, every
    ).start()


def read_versions(
    spark: SparkSession,
    output: str,
    status: str = "accepted",
    versions: DataFrame | None = None,
) -> DataFrame:
    """Read accepted or ``"quarantined"`` rows with their ``folder``, ``version`` and ``member``.

    Pass rows of the version log as ``versions`` to read only the loads containing those versions.
    """
    log_df = Store(spark, output).read("versions") if versions is None else versions
    # A load is the folder written by one scan, so the number of scans bounds this collect.
    load_counts = (
        log_df.filter(F.col(COUNT_COLUMN_BY_STATUS[status]) > 0)
        .groupBy("load")
        .count()
        .collect()
    )
    load_dirs = [
        f"{output}/observations/{load_id}/status={status}" for load_id, _ in load_counts
    ]
    schema = build_string_schema([*VERSION_KEY, "member", "problem", *FIELDS])
    df = spark.read.load(load_dirs, "parquet", schema)
    if versions is None:
        return df
    return null_safe_join(
        df,
        versions.select(VERSION_KEY),
        VERSION_KEY,
        "left_semi",
        sum(n for _, n in load_counts),
    )


@dataclass(frozen=True)
class _SnapshotStore:
    """Snapshots of ``landing`` files, stored in ``copies`` with receipts grouped by scan and run.

    A receipt is a metadata file written ahead of its snapshot. A scan retried after a restart uses
    the receipts to recover its earlier snapshots, even if the source files have been overwritten.
    """

    landing: SharedFolder
    copies: SharedFolder
    run: str = field(default_factory=lambda: uuid.uuid4().hex)

    def capture(self, files: Rows) -> Rows:
        """Hash each file, and snapshot it unless that version is already stored."""
        for file in files:
            try:
                snapshot = {
                    "sweep": file["sweep"],
                    **_fingerprint_file(self.landing, file["path"]),
                }
                if not self.copies.has(snapshot["archive_name"]):
                    receipt_dir = f"_receipts/{file['sweep']}/{snapshot['version'][:2]}-{self.run}"
                    self.copies.write(
                        f"{receipt_dir}/{uuid.uuid4().hex}",
                        [json.dumps(snapshot).encode()],
                    )
                    chunks = _verify_chunks(
                        self.landing.chunks(file["path"]), snapshot["version"]
                    )
                    self.copies.write(snapshot["archive_name"], chunks)
            except _FileChangedError:
                continue
            except FileNotFoundError:
                if self.landing.has(file["path"]):
                    raise
                continue
            yield snapshot

    def left_behind(self, scans: Rows) -> Rows:
        """Yield receipt folders from earlier runs of these scans. Usually there are none."""
        for scan in scans:
            receipt_dirs = self.copies.entries(f"_receipts/{scan['sweep']}")
            yield from (
                entry for entry in receipt_dirs if not entry["path"].endswith(self.run)
            )

    def recall(self, receipt_dirs: Rows) -> Rows:
        """Yield the versions recorded in the receipt folders, skipping incomplete snapshots."""
        for receipt_dir in receipt_dirs:
            for receipt in self.copies.entries(receipt_dir["path"]):
                snapshot = json.loads(self.copies.read(receipt["path"]))
                if self.copies.has(snapshot["archive_name"]):
                    yield snapshot


def _fingerprint_file(landing: SharedFolder, path: str) -> dict:
    md5 = hashlib.md5(usedforsecurity=False)
    sha256 = hashlib.sha256()
    size = 0
    for chunk in landing.chunks(path):
        md5.update(chunk)
        sha256.update(chunk)
        size += len(chunk)
    folder, name = posixpath.split(path)
    return {
        "folder": folder,
        "version": sha256.hexdigest(),
        "name": name,
        "md5": md5.hexdigest(),
        "size": size,
        "archive_name": posixpath.join(folder, f"{sha256.hexdigest()}.zip"),
    }


def _verify_chunks(chunks: Iterator[bytes], expected_sha256: str) -> Iterator[bytes]:
    digest = hashlib.sha256()
    for chunk in chunks:
        digest.update(chunk)
        yield chunk
    if digest.hexdigest() != expected_sha256:
        raise _FileChangedError


def _ingest_versions(store: Store, candidates_df: DataFrame, split_bytes: int) -> None:
    """Write new versions' rows as a load, which becomes visible once the version log is committed.

    A scan retried after a restart may find different files, so its batch ID cannot show whether it
    is already stored. The streaming state only yields candidates; the log is the source of truth.
    """
    if "versions" in store:
        if not (candidate_count := candidates_df.count()):
            return
        log_df = store.read("versions").select(VERSION_KEY)
        existing_df = null_safe_join(
            log_df,
            candidates_df.select(VERSION_KEY),
            VERSION_KEY,
            "left_semi",
            candidate_count,
        )
        candidates_df = checkpoint(
            null_safe_join(
                candidates_df, existing_df, VERSION_KEY, "left_anti", candidate_count
            )
        )
        if candidates_df.isEmpty():
            return
    load_id = uuid.uuid4().hex
    load_dir = f"{store.root}/observations/{load_id}"
    archives_df = candidates_df.select(*VERSION_KEY, "archive_name", "size")
    parsed_df = parse_archives(
        open_archives(archives_df, f"{store.root}/archives", split_bytes)
    )
    with_status(parsed_df.drop("archive_name")).write.parquet(
        load_dir, partitionBy="status"
    )

    written_df = store.spark.read.load(
        load_dir, "parquet", build_string_schema([*VERSION_KEY, "member", "problem"])
    )
    counts_df = written_df.groupBy(VERSION_KEY).agg(
        F.count_if(F.isnull("problem")).alias("records"),
        F.count("problem").alias("problems"),
        F.bool_and(F.isnotnull("member")).alias("readable"),
    )
    log_df = null_safe_join(candidates_df, counts_df, VERSION_KEY, "left")
    log_df = log_df.fillna({"records": 0, "problems": 0, "readable": True})
    log_df = log_df.withColumns({"load": F.lit(load_id), "taken_on": F.current_date()})
    store.append("versions", log_df, month_partition_expr(store.spark, "taken_on"))
    store.commit()
