"""Helpers for reusing intermediate results while tolerating executor loss.

:func:`cached` preserves lineage, so lost blocks are recomputed. :func:`checkpoint` and
:func:`spooled` truncate lineage, and therefore write to storage shared by all executors.
"""

import atexit
import contextlib
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from isotach.sources.paths import qualified_path, temporary_folder

# Parquet checks sizes only every hundred rows, and Spark decodes thousands of rows at once.
# When each row holds a whole file, row groups must be flushed much sooner.
WHOLE_FILE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
MAX_BUCKETS_CONF = "spark.sql.sources.bucketing.maxBuckets"
MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
MAX_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# A function that writes a DataFrame to temporary storage and reads it back.
Spool = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="isotach-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(
    spark: SparkSession, prefix: str
) -> contextlib.AbstractContextManager[str]:
    """Return a context manager for a temporary folder inside the shared folder."""
    return temporary_folder(spark, get_shared_folder(spark), prefix)


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse inside the block, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a summary DataFrame with a reliable checkpoint, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextlib.contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` like :func:`checkpoint`, but as compact, columnar Parquet.

    The files are deleted on exit, so the result is only valid inside the block.
    """
    with scratch_folder(rows.sparkSession, "spool") as folder:
        get_writer(rows).parquet(f"{folder}/rows")
        yield rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


@contextlib.contextmanager
def spools() -> Iterator[Spool]:
    """Yield a reusable function that applies :func:`spooled`. All files are deleted on exit."""
    with contextlib.ExitStack() as stack:
        yield lambda rows: stack.enter_context(spooled(rows))


def materialize_bucketed(
    rows: DataFrame, keys: Sequence[str], parent_dir: str
) -> DataFrame:
    """Shuffle ``rows`` once and write them bucketed by ``keys`` to a new folder in ``parent_dir``.

    Later joins and aggregations on those keys need no shuffle. There is one bucket per shuffle
    partition. Spark reads bucketing metadata only from its catalog, so a table is briefly
    registered in the current database.
    """
    spark = rows.sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    num_buckets = min(
        get_shuffle_partitions(spark), int(spark.conf.get(MAX_BUCKETS_CONF))
    )
    writer = get_writer(rows.repartition(num_buckets, *keys)).bucketBy(
        num_buckets, *keys
    )
    path = qualified_path(spark, f"{parent_dir}/{table_name}")
    writer.saveAsTable(table_name, format="parquet", path=path, compression="zstd")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def get_writer(rows: DataFrame) -> DataFrameWriter:
    """Return ``rows.write``, with ``WHOLE_FILE_OPTIONS`` if there is a ``content`` column."""
    return (
        rows.write.options(**WHOLE_FILE_OPTIONS)
        if "content" in rows.columns
        else rows.write
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, and return their results in order.

    One action's straggler tasks then overlap with the others' work instead of leaving cores idle.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use when input size does not reflect processing cost."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum partition size for file reads, in bytes."""
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(MAX_PARTITION_BYTES_CONF).lower()
    ).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")


@contextlib.contextmanager
def widened_shuffles(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily use at least ``partitions`` shuffle partitions, for workloads of known size."""
    previous_value = get_shuffle_partitions(spark)
    if partitions > previous_value:
        spark.conf.set(SHUFFLE_PARTITIONS_CONF, partitions)
    try:
        yield
    finally:
        if partitions > previous_value:
            spark.conf.set(SHUFFLE_PARTITIONS_CONF, previous_value)


@contextlib.contextmanager
def open_writers(spark: SparkSession, files: int) -> Iterator[None]:
    """Temporarily allow ``files`` concurrent writers per task, to avoid sorting by partition."""
    previous_value = int(spark.conf.get(MAX_CONCURRENT_WRITERS_CONF))
    if files > previous_value:
        spark.conf.set(MAX_CONCURRENT_WRITERS_CONF, files)
    try:
        yield
    finally:
        if files > previous_value:
            spark.conf.set(MAX_CONCURRENT_WRITERS_CONF, previous_value)


@contextlib.contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each action in the block as soon as that action completes.

    Spark otherwise keeps them until garbage collection. With eager cleanup, a job with several
    spooled steps only needs disk space for its largest step rather than for all of them.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
