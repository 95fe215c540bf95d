"""Read and write whole files in a shared folder as rows of relative ``path`` and ``content``."""

import contextlib
import errno
import functools
import hashlib
import io
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.functions.names import UNSAFE_PATH_PATTERN
from isotach.sources import paths
from isotach.sources.ranges import BUFFER_BYTES
from isotach.sources.tasks import Rows, columns_except, map_files
from isotach.workspace import checkpoint, get_task_count

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
LISTING_SCHEMA = "path string, size bigint"
# Prefix for in-progress files, which hides them from all readers.
TEMP_FILE_PREFIX = ".draft-"
# Subfolder that holds the commit log of jobs that publish files.
COMMIT_LOG_DIR = "_ledger"
# Error codes that indicate an invalid path rather than a file system failure.
NAME_ERRORS = (errno.ENAMETOOLONG, errno.ENOTDIR, errno.EISDIR, errno.EEXIST)
# By default, a file stream ignores files over a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"


class InvalidPathError(ValueError):
    """A path escapes its folder (``unsafe_name``) or cannot be a file (``impossible_name``)."""


class SharedFolder:
    """A folder accessible from tasks, on any file system that Arrow supports."""

    def __init__(self, spark: SparkSession, folder: str):
        self.uri = re.sub(
            r"\As3[an]:", "s3:", paths.qualified_uri(spark, folder)
        ).rstrip("/")

    @classmethod
    def at(cls, uri: str) -> "SharedFolder":
        """Create an instance from a ``uri``, without needing a Spark session."""
        folder = cls.__new__(cls)
        folder.uri = uri
        return folder

    def subfolder(self, name: str) -> "SharedFolder":
        """Return a subfolder. ``name`` must not require escaping."""
        return self.at(f"{self.uri}/{name}")

    @functools.cached_property
    def _opened(self) -> tuple[arrow_fs.FileSystem, str]:
        return arrow_fs.FileSystem.from_uri(self.uri)

    def has(self, path: str) -> bool:
        """Return whether a fully written file exists at ``path``."""
        return self.size(path) is not None

    def size(self, path: str) -> int | None:
        """Return a file's size in bytes, or None if there is no such file."""
        filesystem, root = self._opened
        info = filesystem.get_file_info(f"{root}/{path}")
        return info.size if info.is_file else None

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        filesystem, root = self._opened
        return filesystem.open_input_file(f"{root}/{path}")

    def read(self, path: str) -> bytes:
        """Read a file's entire content."""
        with self.open(path) as file:
            return file.read()

    def first_line(self, path: str) -> bytes:
        """Read only the first line of a file, including its line terminator."""
        with io.BufferedReader(self.open(path)) as file:
            return file.readline()

    def chunks(self, path: str) -> Iterator[bytes]:
        """Stream a file of any size in chunks."""
        with self.open(path) as file:
            yield from iter(lambda: file.read(BUFFER_BYTES), b"")

    def md5(self, path: str) -> str:
        """Compute a file's MD5 digest without loading the whole file into memory."""
        digest = hashlib.md5(usedforsecurity=False)
        for chunk in self.chunks(path):
            digest.update(chunk)
        return digest.hexdigest()

    @contextlib.contextmanager
    def create(self, path: str, within: str = ".") -> Iterator[pa.NativeFile]:
        """Create a file atomically by yielding a temporary file and renaming it on success.

        ``path`` must not escape the subfolder ``within``.
        """
        if re.search(UNSAFE_PATH_PATTERN, path):
            raise InvalidPathError("unsafe_name", path)
        if posixpath.basename(path) in ("", ".") or "\0" in path:
            raise InvalidPathError("impossible_name", path)
        filesystem, root = self._opened
        temp_path = f"{root}/{TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
        target_path = f"{root}/{posixpath.normpath(posixpath.join(within, path))}"
        try:
            filesystem.create_dir(posixpath.dirname(target_path))
            with filesystem.open_output_stream(temp_path, compression=None) as file:
                yield file
            filesystem.move(temp_path, target_path)
        except Exception as error:
            if filesystem.get_file_info(temp_path).is_file:
                filesystem.delete_file(temp_path)
            if isinstance(error, OSError) and error.errno in NAME_ERRORS:
                raise InvalidPathError("impossible_name", path) from error
            raise

    def write(self, path: str, chunks: Iterable[bytes], within: str = ".") -> None:
        """Write chunks to a file atomically using :meth:`create`."""
        with self.create(path, within) as file:
            file.writelines(chunks)

    def check_room(self, path: str) -> None:
        """Raise :class:`InvalidPathError` if ``path`` is a folder or any parent is a file."""
        filesystem, root = self._opened
        is_directory = (
            filesystem.get_file_info(f"{root}/{path}").type
            == arrow_fs.FileType.Directory
        )
        if is_directory or any(
            self.has(str(parent)) for parent in PurePosixPath(path).parents[:-1]
        ):
            raise InvalidPathError("impossible_name", path)

    def hand_over(self, path: str, destination: "SharedFolder") -> None:
        """Move a file to the same path in ``destination``, unless it was already moved."""
        (filesystem, root), path = self._opened, posixpath.normpath(path)
        target_path = f"{destination._opened[1]}/{path}"
        filesystem.create_dir(posixpath.dirname(target_path))
        try:
            filesystem.move(f"{root}/{path}", target_path)
        except OSError:
            if self.has(path) or not destination.has(path):
                raise

    def entries(self, subfolder: str = "", recursive: bool = False) -> Rows:
        """List a subfolder's entries, optionally recursively. Folders have a null ``size``."""
        filesystem, root = self._opened
        base_path = f"{root}/{subfolder}" if subfolder else root
        for info in _iter_file_infos(filesystem, base_path, recursive):
            path = info.path[len(root) + 1 :]
            if not path.startswith(TEMP_FILE_PREFIX) and path != COMMIT_LOG_DIR:
                size = info.size if info.is_file else None
                yield {"path": path, "size": size, "modified": info.mtime_ns}


def write_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Write every non-null ``content`` to its ``path`` in a folder, and return the other columns.

    Writes run on the executors and are idempotent across retries and reruns. An invalid path fails
    the job. Files become visible one by one, so use this for folders that have no readers yet.
    Otherwise, see :mod:`~isotach.sources.publishing`.
    """
    shared_folder = SharedFolder(files_df.sparkSession, folder)
    paths.create_folder(files_df.sparkSession, folder)

    def write_partition(rows: Rows) -> Rows:
        for row in rows:
            if (content := row.pop("content")) is not None:
                shared_folder.write(row["path"], [content])
            yield row

    return checkpoint(
        map_files(files_df, write_partition, columns_except(files_df, "content"))
    )


def list_files(spark: SparkSession, folder: str, levels: int = 1) -> DataFrame:
    """List the ``path`` and ``size`` of all fully written files, including empty and hidden ones.

    The first ``levels`` are listed one folder at a time, repartitioning after each level. Tasks
    then walk the remaining subtrees in parallel. If files are sharded into subfolders, such as by
    year or name prefix, each task lists only its own shards.
    """
    return list_files_per_row(spark.range(1, numPartitions=1), folder, levels).select(
        "path", "size"
    )


def list_files_per_row(df: DataFrame, folder: str, levels: int = 1) -> DataFrame:
    """Repeat :func:`list_files` for each batch or streaming row, adding the ``modified`` time."""
    shared_folder = SharedFolder(df.sparkSession, folder)
    passthrough_cols = df.columns
    added_schema = f"{LISTING_SCHEMA}, modified bigint"

    def expand_folders(rows: Rows, recursive: bool = False) -> Rows:
        for row in rows:
            is_file = row.get("size") is not None
            entries = (
                [row]
                if is_file
                else shared_folder.entries(row.get("path", ""), recursive)
            )
            yield from ({**row, **entry} for entry in entries)

    for _ in range(levels):
        df = map_files(df, expand_folders, passthrough_cols, added_schema)
        df = df.repartition(get_task_count(df.sparkSession), "path")
    listing_df = map_files(
        df,
        functools.partial(expand_folders, recursive=True),
        passthrough_cols,
        added_schema,
    )
    return listing_df.filter(F.isnotnull("size"))


def is_hidden(path_col: str) -> Column:
    """Return whether Spark's built-in readers would skip the path as hidden."""
    return F.col(path_col).rlike(r"(\A|/)[._]")


def load_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Add the file ``content`` to every row that has a ``path``."""
    shared_folder = SharedFolder(listing_df.sparkSession, folder)

    def load_partition(rows: Rows) -> Rows:
        for row in rows:
            yield {**row, "content": row["path"] and shared_folder.read(row["path"])}

    return map_files(listing_df, load_partition, listing_df.columns, "content binary")


def fingerprint_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Add the ``md5`` of the file at each ``path``."""
    shared_folder = SharedFolder(listing_df.sparkSession, folder)

    def add_md5(rows: Rows) -> Rows:
        return ({**row, "md5": shared_folder.md5(row["path"])} for row in rows)

    return map_files(listing_df, add_md5, listing_df.columns, "md5 string")


def list_visible_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """List the ``path`` and ``size`` of top-level files that Spark does not treat as hidden."""
    listing_df = _list_top_level(spark, SharedFolder(spark, folder)).dropna(
        subset="size"
    )
    return listing_df.filter(F.col("path").endswith(suffix) & ~is_hidden("path"))


def read_folder(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Read the full content of the files returned by :func:`list_visible_files`.

    Spark's file scan skips empty files. They are added back from a listing so that a zero-byte
    delivery is reported like any other invalid file.
    """
    scan_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .load(folder)
    )
    empty_files_df = list_visible_files(spark, folder, suffix).filter(
        F.col("size") == 0
    )
    return _with_relative_paths(scan_df).unionByName(
        empty_files_df.select("path", F.lit(b"").alias("content"))
    )


def read_folder_stream(
    spark: SparkSession, folder: str, suffix: str = "", files_per_batch: int = 10_000
) -> DataFrame:
    """Stream non-empty files as they arrive in a folder, reading each file name once."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    reader = reader.options(
        pathGlobFilter=f"*{suffix}",
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=UNLIMITED_FILE_AGE,
    )
    return _with_relative_paths(reader.load(folder))


def fingerprint_content(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with its ``size`` in bytes and its ``md5``."""
    fingerprint_cols = {
        "size": F.length("content").cast("long"),
        "md5": F.md5("content"),
    }
    return files_df.withColumns(fingerprint_cols).drop("content")


def _iter_file_infos(
    filesystem: arrow_fs.FileSystem, base_path: str, recursive: bool
) -> Iterator[arrow_fs.FileInfo]:
    """Yield file metadata. Arrow materializes listings, so stream non-recursive local ones."""
    if recursive or not isinstance(filesystem, arrow_fs.LocalFileSystem):
        selector = arrow_fs.FileSelector(
            base_path, allow_not_found=True, recursive=recursive
        )
        yield from filesystem.get_file_info(selector)
        return
    with contextlib.suppress(FileNotFoundError), os.scandir(base_path) as entries:
        infos = (
            filesystem.get_file_info(f"{base_path}/{entry.name}") for entry in entries
        )
        yield from (info for info in infos if info.type != arrow_fs.FileType.NotFound)


def _with_relative_paths(scan_df: DataFrame) -> DataFrame:
    return scan_df.select(F.substring_index("path", "/", -1).alias("path"), "content")


def _list_top_level(spark: SparkSession, shared_folder: SharedFolder) -> DataFrame:
    single_partition_df = spark.range(1, numPartitions=1)
    return map_files(
        single_partition_df, lambda _: shared_folder.entries(), [], LISTING_SCHEMA
    )
