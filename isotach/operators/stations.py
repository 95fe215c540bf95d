"""Station metadata derived from observations: names, locations, relocations and outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.clock import DAY, from_epoch_seconds, slot, to_epoch_seconds
from isotach.joins import null_safe_join
from isotach.operators.components import label_components
from isotach.operators.observations import (
    on_globe,
    readings,
    station_readings,
    with_point,
)
from isotach.operators.timeline import with_lag_and_lead, with_time_block
from isotach.schema import LOCATION
from isotach.workspace import checkpoint


def station_catalog(observations: DataFrame) -> DataFrame:
    """Return each station's latest name and location, period of record and activity counts."""
    daily = (
        station_readings(observations, name="NAME")
        .groupBy("station", "day", "name", *LOCATION)
        .agg(
            F.min("observed_at").alias("first_at"),
            F.max("observed_at").alias("last_at"),
            F.count("*").alias("reports"),
        )
    )
    timestamped_name = F.when(F.col("name").isNotNull(), F.struct("last_at", "name"))
    has_location = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    stations = daily.groupBy("station").agg(
        F.max(timestamped_name).alias("named"),
        F.max(F.when(has_location, F.struct("last_at", *LOCATION))).alias("located"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("reports").alias("reports"),
        F.count_distinct("day").alias("active_days"),
    )
    latest_cols = ["named.name", "located.lat", "located.lon"]
    return stations.select(
        "station", *latest_cols, "first_at", "last_at", "reports", "active_days"
    )


def station_location_history(observations: DataFrame) -> DataFrame:
    """Return each station's location history as validity intervals (SCD Type 2)."""
    location = F.col("place")
    series = (
        station_readings(observations)
        .dropna(subset=LOCATION)
        .groupBy("station", to_epoch_seconds("observed_at").alias("second"))
        .agg(F.min(F.struct(*LOCATION)).alias("place"))
    )
    # Keep the location changes within each block, plus its first row, which still has to be
    # compared with the previous block.
    prev_location = F.lag(location).over(
        Window.partitionBy("station", "block").orderBy("second")
    )
    candidates = with_time_block(series).withColumn(
        "stayed", location.eqNullSafe(prev_location)
    )
    candidates = checkpoint(candidates.filter(~F.col("stayed")))
    lagged = with_lag_and_lead(candidates, ["station"], ["second"], location)
    changes = lagged.filter(~location.eqNullSafe(F.col("previous"))).select(
        "station", "second", "place"
    )
    periods = with_lag_and_lead(
        checkpoint(with_time_block(changes)), ["station"], ["second"], F.col("second")
    )
    return periods.select(
        "station",
        F.col("number").cast("int").alias("period"),
        "place.*",
        from_epoch_seconds("second").alias("valid_from"),
        from_epoch_seconds("following").alias("valid_to"),
    )


def shared_points(observations: DataFrame) -> DataFrame:
    """Return the map points that have multiple stations or multiple raw coordinate strings."""
    report_counts = (
        readings(observations, station="STATION").groupBy(*LOCATION, "station").count()
    )
    return (
        with_point(checkpoint(report_counts))
        .dropna(subset=["x", "y"])
        .groupBy("x", "y")
        .agg(
            F.count_distinct(*LOCATION).alias("spellings"),
            F.count_distinct("station").alias("stations"),
            F.sum("count").alias("reports"),
        )
        .filter((F.col("spellings") > 1) | (F.col("stations") > 1))
    )


def reporting_gaps(observations: DataFrame, longer_than: int = DAY) -> DataFrame:
    """Return each station's reporting gaps that exceed ``longer_than`` seconds.

    Such a gap cannot fit inside a time slot of that length, so each slot is pre-aggregated to its
    first and last timestamp.
    """
    slots = (
        station_readings(observations)
        .groupBy("station", slot("observed_at", longer_than).alias("slot"))
        .agg(F.min("observed_at").alias("first"), F.max("observed_at").alias("last"))
    )
    prev_report_at = F.lag("last").over(Window.partitionBy("station").orderBy("slot"))
    return (
        slots.select(
            "station",
            prev_report_at.alias("gap_start"),
            F.col("first").alias("gap_end"),
        )
        .withColumn(
            "gap_seconds", to_epoch_seconds("gap_end") - to_epoch_seconds("gap_start")
        )
        .filter(F.col("gap_seconds") > longer_than)
    )


def station_lineages(observations: DataFrame) -> DataFrame:
    """Group stations into connected components, linking any that ever shared a location.

    Invalid coordinates and the placeholder (0, 0) create no edges. Each station is linked to the
    minimum station ID at its location, so a location adds one edge per station, not one per pair.
    """
    locations = (
        readings(observations, station="STATION").dropna(subset="station").distinct()
    )
    locations = checkpoint(locations)
    valid = on_globe(locations).filter((F.col("x") != 0) | (F.col("y") != 0))
    min_stations = valid.groupBy(*LOCATION).agg(F.min("station").alias("a"))
    edges = null_safe_join(valid, min_stations, LOCATION).select(
        "a", F.col("station").alias("b")
    )
    lineages = label_components(
        locations.select("station").distinct(), "station", edges, ["station"]
    )
    return lineages.select(
        "station",
        F.col("least.station").alias("lineage"),
        F.col("size").alias("lineage_size"),
    )
