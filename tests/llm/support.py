"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.sources.tables import table_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    row rows run leaf digest witness first kept keep_id fingerprint cell mask component shard words
    start length hash version spans listed count rank type value pattern score host label features
    file directory license prediction probability lang_pred ids _lane _total
    key size block copies offset target taken cap n counts node spent near id vector anchor tile
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "...",
    "\0",
    "x" * 70_000,
    "Ünï\u00a0cödé 字 🙂",
]


def documents(spark: SparkSession, rows: Iterable, extra_schema: str = "") -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and ``extra_schema``, plus conflicting columns."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return with_conflicting_columns(spark.createDataFrame(list(rows), schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_words(seed, length: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{table_path(tables_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()
