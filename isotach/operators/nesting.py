"""Group readings and map points in ways that scale to arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.joins import add_salt
from isotach.operators.observations import drop_header_rows, readings
from isotach.schema import COORDINATES, LOCATION
from isotach.workspace import checkpoint

PART_SIZE = 10_000


def cluster_by_location(observations: DataFrame) -> DataFrame:
    """Arrange raw rows so that each output file is sorted by location, keeping duplicates.

    Rows are rebalanced by location and month, and adaptive query execution splits any month that is
    still too large, so a skewed location never ends up in a single task.
    """
    with_month = drop_header_rows(observations).withColumn(
        "month", F.substring("DATE", 1, 7)
    )
    rebalanced = with_month.hint("rebalance", *COORDINATES, "month").drop("month")
    return rebalanced.sortWithinPartitions(*COORDINATES)


def location_readings(
    observations: DataFrame, measures: Sequence[str], part_size: int = PART_SIZE
) -> DataFrame:
    """Collect each location's distinct raw readings and their counts into ``readings`` arrays."""
    raw_readings = readings(observations, **{measure: measure for measure in measures})
    counts = raw_readings.groupBy(*LOCATION, *measures).agg(
        F.count("*").alias("occurrences")
    )
    return collect_chunked_arrays(counts, LOCATION, "readings", part_size)


def measure_layers(values: DataFrame, part_size: int = PART_SIZE) -> DataFrame:
    """Build each measure's map layer as ``points`` arrays of location and value."""
    return collect_chunked_arrays(
        values.select("measure", *LOCATION, "value"), ["measure"], "points", part_size
    )


def collect_chunked_arrays(
    df: DataFrame, keys: Sequence[str], output_col: str, part_size: int = PART_SIZE
) -> DataFrame:
    """Collect distinct rows per key into sorted arrays of about ``part_size`` elements.

    ``part`` is the chunk index within a key, and ``total`` is the row count across all its chunks.
    """
    value_cols = [column for column in df.columns if column not in keys]
    return (
        add_salt(checkpoint(df), keys, value_cols, part_size)
        .groupBy(*keys, "total", "part")
        .agg(F.sort_array(F.collect_list(F.struct(*value_cols))).alias(output_col))
    )
