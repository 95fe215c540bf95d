"""Convert raw observations, where every field is a string, to typed readings.

Every analysis starts from one of the three views defined here. Each takes the columns to include as
keyword arguments, and Spark prunes any that the analysis does not use from the scan.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.functions import as_column
from isotach.functions.clock import is_valid_timestamp, month_key
from isotach.functions.geo import is_valid_coordinate, position, to_point
from isotach.functions.measures import resolve_measures
from isotach.functions.numbers import to_number
from isotach.schema import LOCATION, is_header


def drop_header_rows(observations: DataFrame) -> DataFrame:
    """Drop header rows. Rows without coordinates are kept."""
    return observations.filter(~is_header())


def select_measures(
    observations: DataFrame,
    patterns: Iterable[str],
    keep: Sequence[str] = ("DATE", "LATITUDE", "LONGITUDE"),
) -> DataFrame:
    """Select the ``keep`` columns and the hourly measures that match ``patterns``."""
    return observations.select(*keep, *resolve_measures(patterns))


def readings(observations: DataFrame, **columns: Column | str) -> DataFrame:
    """Select ``lat``, ``lon`` and the given columns from all data rows, without validating DATE."""
    return _project(
        drop_header_rows(observations), lat="LATITUDE", lon="LONGITUDE", **columns
    )


def dated_readings(observations: DataFrame, **columns: Column | str) -> DataFrame:
    """Return :func:`readings` with a valid DATE, adding ``observed_at``, ``day`` and ``month``."""
    return readings(
        observations.filter(is_valid_timestamp("DATE")),
        **_calendar_columns(),
        **columns
    )


def station_readings(observations: DataFrame, **columns: Column | str) -> DataFrame:
    """Return :func:`dated_readings` with a non-null STATION, adding it as ``station``."""
    with_station = observations.filter(F.col("STATION").isNotNull())
    return dated_readings(with_station, station="STATION", **columns)


def locate_readings(observations: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Select each row's location, ``month`` (null if DATE is invalid) and measures as numbers."""
    numeric_cols = {measure: to_number(measure) for measure in measures}
    return readings(observations, month=month_key("DATE"), **numeric_cols)


def with_point(df: DataFrame) -> DataFrame:
    """Add numeric ``x`` (longitude) and ``y`` (latitude), each null if it cannot be parsed."""
    point = to_point()
    return df.withColumns({"x": point["x"], "y": point["y"]})


def on_globe(df: DataFrame) -> DataFrame:
    """Filter to rows with valid coordinates and add ``x``, ``y`` and a spatial ``position``."""
    return (
        with_point(df).filter(is_valid_coordinate()).withColumn("position", position())
    )


def places(observations: DataFrame) -> DataFrame:
    """Return the distinct locations that have valid coordinates, with their ``position``."""
    return on_globe(readings(observations).distinct()).select(*LOCATION, "position")


def _calendar_columns() -> dict[str, Column]:
    """Derive each column directly from DATE, so daily analyses never parse the time of day."""
    raw_date = F.col("DATE")
    return {
        "observed_at": raw_date.try_cast("timestamp_ntz"),
        "day": raw_date.try_cast("date"),
        "month": F.substring(raw_date, 1, 7),
    }


def _project(rows: DataFrame, **columns: Column | str) -> DataFrame:
    return rows.select(
        [as_column(column).alias(name) for name, column in columns.items()]
    )
