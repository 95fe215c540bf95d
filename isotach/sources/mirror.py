"""Mirror downloads to a folder, one file per URL, named ``<digest>-<attempts>-<readable name>``.

File names alone identify completed downloads, so a run can resume even if the previous one never
wrote its log.
"""

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.sources.files import SharedFolder, list_files
from isotach.sources.web import OK

MAX_READABLE_NAME_LENGTH = 100


class Mirror:
    """A sink for :func:`~isotach.sources.downloads.fetch_urls` that writes to a mirror folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = SharedFolder(spark, folder)

    def keep(self, result: dict) -> None:
        """Write the body of a successful download atomically."""
        if result["status"] == OK:
            path = _url_to_path(result["file_url"], result["attempts"])
            self._folder.write(path, [result["content"] or b""])

    def recall(self, url: str, max_attempts: int) -> dict | None:
        """Recover a URL's download metadata from its file name, or return None if not mirrored."""
        for attempts in range(1, max_attempts + 1):
            if self._folder.has(_url_to_path(url, attempts)):
                return {"file_url": url, "attempts": attempts, "status": OK}
        return None


def with_digest(urls_df: DataFrame) -> DataFrame:
    """Add the SHA-256 ``digest`` that identifies each ``file_url`` in a mirror."""
    return urls_df.withColumn("digest", F.sha2("file_url", 256))


def list_mirrored_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``digest``, ``path`` and ``attempts`` of the files currently in a mirror."""
    name_parts = F.split(F.substring_index("path", "/", -1), "-")
    attempts = F.get(name_parts, 1).try_cast("int").alias("attempts")
    return list_files(spark, folder).select(
        name_parts[0].alias("digest"), "path", attempts
    )


def _url_to_path(url: str, attempts: int) -> str:
    digest = hashlib.sha256(url.encode()).hexdigest()
    readable_name = re.sub(r"[^A-Za-z0-9.]", "_", url.rsplit("/", 1)[-1])[
        -MAX_READABLE_NAME_LENGTH:
    ]
    return f"{digest[:2]}/{digest}-{attempts}-{readable_name}"
