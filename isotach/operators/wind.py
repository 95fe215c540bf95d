"""Wind analytics: resampling, rolling aggregates, episodes, wind roses, vectors and percentiles."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.clock import (
    DAY,
    HOUR,
    from_epoch_seconds,
    slot,
    to_epoch_seconds,
)
from isotach.functions.numbers import to_number
from isotach.operators.lookup import nearest_recent_readings
from isotach.operators.observations import dated_readings, on_globe, readings
from isotach.operators.timeline import (
    find_runs,
    rolling_summary,
    with_adjacent_readings,
)
from isotach.schema import LOCATION, WIND_DIRECTION, WIND_SPEED

# Speeds are in miles per hour.
STRONG_WIND_THRESHOLD = 25.0
SPEED_BANDS = (0, 5, 10, 20, 30)
COMPASS_POINTS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def reported_winds(observations: DataFrame) -> DataFrame:
    """Return the maximum speed, or null, as ``value`` per valid location and observation time."""
    speeds = dated_readings(observations, value=to_number(WIND_SPEED))
    max_speeds = speeds.groupBy(*LOCATION, "observed_at").agg(
        F.max("value").alias("value")
    )
    return on_globe(max_speeds).select(max_speeds.columns)


def wind_at_places(
    places: DataFrame,
    winds: DataFrame,
    radius_km: float = 100.0,
    max_age: datetime.timedelta = datetime.timedelta(hours=3),
) -> DataFrame:
    """Add ``wind_speed`` to any DataFrame with ``lat``, ``lon`` and ``observed_at`` columns.

    Uses the nearest recent reading from :func:`reported_winds`. For the matching rules and output
    columns, see :func:`~isotach.operators.lookup.nearest_recent_readings`.
    """
    return nearest_recent_readings(places, winds, radius_km, max_age, name="wind_speed")


def wind_speed_counts(observations: DataFrame) -> DataFrame:
    """Count the ``readings`` per location and distinct wind speed ``value``.

    Speeds have low cardinality, so this is a compact, lossless input for iterative fitting.
    """
    return (
        readings(observations, value=to_number(WIND_SPEED))
        .groupBy(*LOCATION, "value")
        .agg(F.count("value").alias("readings"))
        .filter(F.col("readings") > 0)
    )


def hourly_series(observations: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample wind speed to hourly means, linearly interpolating gaps up to ``max_gap_hours``."""
    hourly_means = (
        _wind_speed_readings(observations)
        .groupBy(*LOCATION, (slot("observed_at", HOUR) * HOUR).alias("second"))
        .agg(F.avg("value").alias("value"))
        .dropna(subset="value")
    )
    step, speed = F.col("step"), F.col("value")
    gap_hours = ((F.col("following.second") - F.col("second")) / HOUR).cast("int")
    interpolated = speed + (F.col("following.value") - speed) * step / gap_hours
    return (
        with_adjacent_readings(hourly_means, LOCATION, max_gap_hours * HOUR)
        .withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.coalesce(gap_hours, F.lit(1)) - 1))
        )
        .select(
            *LOCATION,
            from_epoch_seconds(F.col("second") + step * HOUR).alias("hour_start"),
            F.when(step > 0, interpolated).otherwise(speed).alias("wind"),
            (step > 0).alias("interpolated"),
        )
    )


def rolling_wind(observations: DataFrame, span: int = DAY) -> DataFrame:
    """Compute mean and peak speed over the trailing ``span`` seconds at each observation time."""
    series = (
        _wind_speed_readings(observations)
        .groupBy(*LOCATION, to_epoch_seconds("observed_at").alias("second"))
        .agg(
            F.count("value").alias("readings"),
            F.sum("value").alias("total"),
            F.max("value").alias("peak"),
        )
        .filter(F.col("readings") > 0)
    )
    return rolling_summary(series, LOCATION, span).select(
        *LOCATION,
        from_epoch_seconds("second").alias("observed_at"),
        "readings",
        (F.col("total") / F.col("readings")).alias("mean_wind"),
        F.col("peak").alias("peak_wind"),
    )


def high_wind_episodes(
    observations: DataFrame,
    threshold: float = STRONG_WIND_THRESHOLD,
    max_step: int = 3 * HOUR,
) -> DataFrame:
    """Find runs of consecutive wind speeds at or above ``threshold``, with their peaks."""
    series = (
        _wind_speed_readings(observations)
        .groupBy(*LOCATION, to_epoch_seconds("observed_at").alias("second"))
        .agg(F.max("value").alias("value"))
        .dropna(subset="value")
    )
    episodes = find_runs(
        series, LOCATION, F.col("value") >= threshold, max_step, F.col("state")
    )
    return episodes.select(
        *LOCATION,
        from_epoch_seconds("start").alias("started_at"),
        from_epoch_seconds("end").alias("ended_at"),
        "readings",
        F.col("peak").alias("peak_wind"),
        from_epoch_seconds("peak_second").alias("peak_at"),
    )


def wind_rose(observations: DataFrame) -> DataFrame:
    """Compute each location's wind frequency distribution by compass sector and speed band."""
    speed = F.col("speed")
    direction = F.col("direction")
    sector_index = (F.floor((direction + 22.5) / 45) % len(COMPASS_POINTS)).cast("int")
    sector = (
        F.when(speed == 0, "CALM")
        .when(direction.between(0, 360), F.get(F.lit(COMPASS_POINTS), sector_index))
        .otherwise("UNKNOWN")
    )
    band = F.greatest(*[F.when(speed >= lower, lower) for lower in SPEED_BANDS])
    share = F.col("readings") / F.sum("readings").over(Window.partitionBy(*LOCATION))
    return (
        readings(
            observations,
            speed=to_number(WIND_SPEED),
            direction=to_number(WIND_DIRECTION),
        )
        .groupBy(*LOCATION, sector.alias("sector"), band.alias("band"))
        .agg(F.count_if(speed >= 0).alias("readings"))
        .filter(F.col("readings") > 0)
        .withColumn("share", share)
    )


def monthly_wind_vectors(observations: DataFrame) -> DataFrame:
    """Compute the monthly mean wind vector and its steadiness (magnitude / mean speed)."""
    wind_readings = dated_readings(
        observations, speed=to_number(WIND_SPEED), direction=to_number(WIND_DIRECTION)
    )
    speed = F.when(
        (F.col("speed") >= 0) & F.col("direction").between(0, 360), F.col("speed")
    )
    angle = F.radians("direction")
    steadiness = F.least(
        F.hypot("eastward", "northward") / F.col("mean_speed"), F.lit(1.0)
    )
    return (
        wind_readings.groupBy(*LOCATION, "month")
        .agg(
            F.count(speed).alias("readings"),
            F.avg(-speed * F.sin(angle)).alias("eastward"),
            F.avg(-speed * F.cos(angle)).alias("northward"),
            F.avg(speed).alias("mean_speed"),
        )
        .filter(F.col("readings") > 0)
        .withColumn("steadiness", F.when(F.col("mean_speed") > 0, steadiness))
    )


def wind_percentiles(observations: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 per location, with relative rank error at most 1/``accuracy``."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx("value", list(quantiles.values()), accuracy)
    return (
        readings(observations, value=to_number(WIND_SPEED))
        .groupBy(*LOCATION)
        .agg(
            F.count("value").alias("readings"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
        .filter(F.col("readings") > 0)
    )


def _wind_speed_readings(observations: DataFrame) -> DataFrame:
    return dated_readings(observations, value=to_number(WIND_SPEED))
