"""Impute missing daily wind speeds from other days, other measures and nearby locations."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.geo import is_valid_coordinate, position
from isotach.functions.numbers import parse_valid_measure, to_number
from isotach.models.wind_regression import (
    fit_speed_model,
    mean_absolute_errors,
    sqrt_speed,
)
from isotach.operators.grid import with_neighbour_totals
from isotach.operators.observations import dated_readings, with_point
from isotach.schema import HUMIDITY, LOCATION, PRESSURE, WIND_SPEED
from isotach.sources.store import Store
from isotach.workspace import checkpoint

HOLDOUT_INTERVAL_DAYS = 5
NEARBY_KM = 120.0


def impute_daily_wind(observations: DataFrame, output_path: str) -> DataFrame:
    """Impute wind speed for holdout days and for days that have reports but no speed.

    One day in five is held out, with an offset that varies by location. Holdout speeds are excluded
    from training and from all features to prevent leakage. Writes the ``model`` and its ``errors``
    to ``output_path``, along with the errors of a location-mean baseline.
    """
    daily_df = checkpoint(_daily_weather(observations))
    global_means = daily_df.agg(F.avg("visible"), F.avg("root")).first()
    daily_df = checkpoint(
        _with_context_features(daily_df, *[F.lit(mean or 0.0) for mean in global_means])
    )

    num_neighbours = F.col("others")
    features = {
        "level": F.col("level"),
        "nearby": F.col("others_total") / (num_neighbours + 0.3),
    }
    for name in ("before", "after", "humidity", "pressure"):
        features[name] = F.coalesce(name, F.lit(0.0))
        # Give the location's own features more weight when fewer neighbours reported.
        features[f"{name}_when_alone"] = features[name] / (num_neighbours + 1)
    features.update(daytime=F.col("daytime"), evening=F.col("evening"))

    store = Store(observations.sparkSession, output_path)
    prediction = fit_speed_model(
        store, daily_df.dropna(subset="root"), features, fallback=F.col("level")
    )
    imputed_df = daily_df.filter(F.col("visible").isNull()).withColumn(
        "imputed", prediction
    )
    store.replace(
        "errors", mean_absolute_errors(imputed_df, "imputed", "location_mean")
    )
    store.commit()
    return imputed_df.select(*LOCATION, "day", "hidden", "actual", "imputed")


def _daily_weather(observations: DataFrame) -> DataFrame:
    hour_angle = F.hour("observed_at") * (2 * math.pi / 24)
    holdout_index = F.dayofmonth("day") + F.count("*").over(
        Window.partitionBy(*LOCATION)
    )
    return (
        dated_readings(
            observations,
            wind=to_number(WIND_SPEED),
            sound=parse_valid_measure(WIND_SPEED),
            humidity=parse_valid_measure(HUMIDITY),
            pressure=parse_valid_measure(PRESSURE),
        )
        .groupBy(*LOCATION, "day")
        .agg(
            F.avg("wind").alias("actual"),
            sqrt_speed(F.avg("sound")).alias("root"),
            F.avg("humidity").alias("humidity"),
            F.avg("pressure").alias("pressure"),
            F.avg(-F.cos(hour_angle)).alias("daytime"),
            F.avg(-F.sin(hour_angle)).alias("evening"),
        )
        .withColumn("hidden", holdout_index % HOLDOUT_INTERVAL_DAYS == 0)
        .withColumn("visible", F.when(~F.col("hidden"), F.col("actual")))
        .withColumn("root", F.when(~F.col("hidden"), F.col("root")))
    )


def _with_context_features(
    daily_df: DataFrame, global_mean: Column, global_sqrt_mean: Column
) -> DataFrame:
    """Add features that exclude each day's own wind, so training days resemble missing days."""
    window = Window.partitionBy(*LOCATION)
    sqrt_wind = F.col("root")
    anomaly = F.col("departure")
    # Add the global mean as one pseudo-observation, so a location with no other days has a level.
    total = F.coalesce(F.sum(sqrt_wind).over(window), F.lit(0.0)) + global_sqrt_mean
    count = F.count(sqrt_wind).over(window) + 1
    location_features = {
        "level": F.when(sqrt_wind.isNull(), total / count).otherwise(
            (total - sqrt_wind) / (count - 1)
        ),
        "departure": sqrt_wind - total / count,
        "location_mean": F.coalesce(F.avg("visible").over(window), global_mean),
        **{
            name: F.col(name) - F.avg(name).over(window)
            for name in ("humidity", "pressure")
        },
    }

    def decayed_anomaly(order: Column) -> Column:
        preceding = window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        nearest = F.last(
            F.when(sqrt_wind.isNotNull(), F.struct("day", anomaly)), True
        ).over(preceding)
        return nearest["departure"] * F.exp(
            1 - F.abs(F.datediff("day", nearest["day"]))
        )

    temporal_features = {
        "before": decayed_anomaly(F.asc("day")),
        "after": decayed_anomaly(F.desc("day")),
    }
    features_df = with_point(
        daily_df.withColumns(location_features).withColumns(temporal_features)
    )
    features_df = checkpoint(
        features_df.withColumn("position", F.when(is_valid_coordinate(), position()))
    )
    return with_neighbour_totals(features_df, "departure", ["day"], NEARBY_KM).drop(
        "x", "y", "position"
    )
