"""Helpers for small metadata files on any Hadoop file system configured for the session."""

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute URI so that tasks resolve it as Spark's own readers do."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, unescaped path that Spark's writers expect."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's immediate subfolders."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = filesystem.listStatus(hadoop_path)
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


@contextlib.contextmanager
def temporary_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent`` and delete it on exit."""
    folder = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        filesystem.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if filesystem.exists(hadoop_path) or not filesystem.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
