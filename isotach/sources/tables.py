"""Input tables, each stored as a ``<name>.parquet`` file or directory under a common root."""

from pyspark.sql import DataFrame, SparkSession

from isotach.schema import FIELDS
from isotach.workspace import get_task_count

# The first column is the primary key of every table except observations.
SCHEMAS = {
    "observations": ", ".join(f"{field} string" for field in FIELDS)
    + ", arrived_at timestamp_ntz",
    "station_files": (
        "file_id bigint, file_name string, data_year int, fetched_at timestamp_ntz, content binary"
    ),
    "zip_archives": "archive_name string, arrived_at timestamp_ntz, content binary",
    "listing_pages": (
        "page_id bigint, url string, data_year int, fetched_at timestamp_ntz, html string"
    ),
    "http_responses": "response_id bigint, url string, status int, body binary",
    "measure_requests": "request_id bigint, patterns array<string>",
}


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of the named table under ``tables_dir``."""
    return f"{tables_dir}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def load_for_parsing(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table of whole files or pages with enough partitions to parse on every core.

    This text compresses about 20x, so Spark creates too few tasks for the parsing work in a small
    table. A table that already has enough partitions is not shuffled.
    """
    df = load_table(spark, tables_dir, name)
    if df.rdd.getNumPartitions() * 2 > get_task_count(spark):
        return df
    return df.repartition(get_task_count(spark), df.columns[0])


def load_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ingested CSV records: the 125 source fields as strings, plus ``arrived_at``."""
    return load_table(spark, tables_dir, "observations")
