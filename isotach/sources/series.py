"""Read and write monthly series, with one location per Parquet row or JSON line."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from isotach.schema import WIND_SPEED
from isotach.sources.store import Store

FORMATS = ("parquet", "json")


def build_series_schema(measures: Sequence[str] = (WIND_SPEED,)) -> str:
    """Return the DDL schema for a location's monthly series of the given measures."""
    measures_ddl = ", ".join(f"{measure} double" for measure in measures)
    return f"lat string, lon string, series array<struct<month string, {measures_ddl}>>"


def write_series(
    store: Store, series_df: DataFrame, format: str = "parquet"
) -> DataFrame:
    """Write the series as sharded files, preserving nulls and coordinate strings; return them."""
    return store.replace("series", series_df, format=_validate_format(format))


def read_series(
    spark: SparkSession,
    folder: str,
    schema: StructType | str = build_series_schema(),
    format: str = "parquet",
) -> DataFrame:
    """Read the series in a folder without schema inference, so strings stay strings.

    For one of this library's output folders, read the last committed series with its stored schema.
    For any other folder, recursively read all shards using ``schema`` and ``format``, regardless
    of what wrote them. A malformed record fails the job instead of being parsed as nulls.
    """
    store = Store(spark, folder)
    if store.tables():
        return store.read("series")
    reader = spark.read.options(recursiveFileLookup=True, mode="FAILFAST")
    return reader.load(str(folder), _validate_format(format), schema)


def _validate_format(format: str) -> str:
    if format not in FORMATS:
        raise ValueError(f"the series format must be one of {FORMATS}, not {format!r}")
    return format
