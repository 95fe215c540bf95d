"""Stage file contents from tables, unchanged, for jobs that read from a directory."""

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.functions.names import escape_name, unescape_name
from isotach.sources.files import write_files
from isotach.workspace import scratch_folder


def downloads_to_csv_files(downloads: DataFrame) -> DataFrame:
    """Map each download to a (path, content) row with the path ``<file_id>.csv``."""
    return downloads.select(
        F.format_string("%d.csv", "file_id").alias("path"), "content"
    )


def archives_to_zip_files(archives: DataFrame) -> DataFrame:
    """Map each archive to a (path, content) row, escaping names that are not valid file names."""
    return archives.select(escape_name("archive_name").alias("path"), "content")


def restore_archive_names(df: DataFrame) -> DataFrame:
    """Unescape the file names from :func:`archives_to_zip_files` to the original archive names."""
    return df.withColumn("archive_name", unescape_name("archive_name"))


@contextlib.contextmanager
def staged(files: DataFrame) -> Iterator[str]:
    """Write the files to a shared temporary directory, yield its path and clean up on exit."""
    with scratch_folder(files.sparkSession, "staged") as staging_dir:
        write_files(files, staging_dir)
        yield staging_dir
