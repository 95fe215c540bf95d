"""Regional storm detection by spatiotemporal clustering of high-wind readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.functions.clock import HOUR, from_epoch_seconds, to_epoch_seconds
from isotach.functions.numbers import parse_valid_measure
from isotach.operators.chains import link_cells
from isotach.operators.components import with_component
from isotach.operators.observations import dated_readings, on_globe
from isotach.schema import LOCATION, WIND_SPEED


def storm_catalog(
    observations: DataFrame,
    min_speed: float = 25.0,
    link_km: float = 100.0,
    link_seconds: int = 3 * HOUR,
) -> DataFrame:
    """Return one row per storm covering at least two locations, keyed by its earliest sighting.

    A sighting is a location and timestamp with a valid wind speed of at least ``min_speed``. Two
    sightings are linked if they are within both ``link_km`` and ``link_seconds`` of each other. A
    storm is a connected component of that graph, with no limit on path length.
    """
    speeds = dated_readings(observations, speed=parse_valid_measure(WIND_SPEED))
    sightings = (
        speeds.filter(F.col("speed") >= min_speed)
        .groupBy(*LOCATION, to_epoch_seconds("observed_at").alias("second"))
        .agg(F.max("speed").alias("speed"))
    )
    indexed_sightings, edges = link_cells(
        on_globe(sightings).drop("x", "y"), link_km, link_seconds
    )
    storms = (
        with_component(indexed_sightings, "home", edges)
        .groupBy("component")
        .agg(
            F.min(F.struct("second", *LOCATION)).alias("first"),
            F.max("second").alias("last"),
            F.count("*").alias("sightings"),
            F.count_distinct(*LOCATION).alias("locations"),
            F.max("speed").alias("peak_wind"),
        )
    )
    return storms.filter(F.col("locations") > 1).select(
        from_epoch_seconds("first.second").alias("started_at"),
        F.col("first.lat").alias("first_lat"),
        F.col("first.lon").alias("first_lon"),
        from_epoch_seconds("last").alias("ended_at"),
        "sightings",
        "locations",
        "peak_wind",
    )
