"""Journal each URL's final response so an interrupted run can resume without repeating requests.

Each file holds one JSON line of response metadata, followed by the body if the request succeeded.
"""

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from isotach.sources import paths
from isotach.sources.downloads import (
    ANSWER,
    VALIDATORS,
    Source,
    classify_responses,
    refresh_urls,
)
from isotach.sources.files import SharedFolder
from isotach.sources.tasks import Rows, columns_except, force_evaluation, map_files
from isotach.sources.web import OK
from isotach.workspace import get_task_count


class Journal:
    """A download sink that stores one run's responses in a folder and reads them back."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = SharedFolder(spark, folder)
        self._begun = paths.exists(spark, folder)

    def keep(self, result: dict) -> None:
        """Write a URL's response atomically."""
        metadata = json.dumps(
            {name: value for name, value in result.items() if name != "content"}
        )
        body = result["content"] if result["status"] == OK else None
        self._folder.write(
            _url_to_path(result["file_url"]), [metadata.encode(), b"\n", body or b""]
        )

    def recall(self, url: str, max_attempts: int) -> dict | None:
        """Return the URL's stored response without its body, or None if absent."""
        if self._folder.has(_url_to_path(url)):
            return json.loads(self._folder.first_line(_url_to_path(url)))
        return None

    def fetch(self, requests_df: DataFrame, source: Source) -> DataFrame:
        """Return each row of ``requests_df`` with its download result, as in ``refresh_urls``.

        URLs missing from the journal are downloaded eagerly. The result reads from the journal, so
        it can be reused freely and no bodies are shuffled. ``requests_df`` should be materialized.
        """
        folder = self._folder

        def filter_pending(rows: Rows) -> Rows:
            return (
                row for row in rows if not folder.has(_url_to_path(row["file_url"]))
            )

        def load_responses(rows: Rows) -> Rows:
            for row in rows:
                metadata, _, body = folder.read(
                    _url_to_path(row["file_url"])
                ).partition(b"\n")
                yield {
                    **row,
                    **dict.fromkeys(VALIDATORS),
                    **json.loads(metadata),
                    "content": body,
                }

        partitioned_df = requests_df.repartition(
            get_task_count(requests_df.sparkSession), "file_url"
        )
        pending_df = (
            map_files(partitioned_df, filter_pending, requests_df.columns)
            if self._begun
            else requests_df
        )
        force_evaluation(refresh_urls(pending_df, source, self))
        passthrough_cols = columns_except(requests_df, *VALIDATORS)
        return classify_responses(
            map_files(partitioned_df, load_responses, passthrough_cols, ANSWER)
        )


def _url_to_path(url: str) -> str:
    digest = hashlib.sha256(url.encode()).hexdigest()
    return f"{digest[:2]}/{digest}"
