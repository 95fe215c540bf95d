"""Forecast next-day mean wind speed from each location's own history."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.numbers import parse_valid_measure, to_number
from isotach.models.wind_regression import (
    fit_speed_model,
    mean_absolute_errors,
    sqrt_speed,
)
from isotach.operators.observations import dated_readings
from isotach.schema import LOCATION, WIND_SPEED
from isotach.sources.store import Store
from isotach.workspace import checkpoint

TEST_FROM = datetime.date(2024, 1, 1)


def forecast_next_day(
    observations: DataFrame, output_path: str, test_from: datetime.date = TEST_FROM
) -> DataFrame:
    """Train on days before ``test_from`` and forecast each remaining day with previous-day data.

    A single linear model is shared by all locations. It learns how fast an anomaly decays towards
    the location's baseline. Writes the ``model`` and its ``errors`` to ``output_path``, along with
    the errors of a persistence forecast that repeats the previous day.
    """
    daily_df = checkpoint(_with_lag_features(_daily_wind(observations)))
    train_df = daily_df.filter(F.col("day") < test_from).dropna(
        subset=["root", "level"]
    )
    # Fall back to the global training mean for locations with no valid readings so far.
    baseline = F.coalesce("level", F.lit(train_df.agg(F.avg("root")).first()[0] or 0.0))
    history_days = F.greatest("history", F.lit(1))
    lag1_anomaly, evening_anomaly, lag2_anomaly = (
        F.zeroifnull(F.col(name) - baseline)
        for name in ("yesterday", "evening", "day_before")
    )
    features = {
        "level": baseline,
        "young_level": baseline / history_days,
        "youth": 1 / history_days,
        "yesterday": lag1_anomaly,
        "thin_yesterday": lag1_anomaly / F.col("readings"),
        "last_evening": evening_anomaly,
        "day_before": lag2_anomaly,
    }
    store = Store(observations.sparkSession, output_path)
    forecast = fit_speed_model(
        store, train_df, features, fallback=baseline + lag1_anomaly / 2
    )
    predictions_df = daily_df.filter(F.col("day") >= test_from).select(
        *LOCATION, "day", "actual", "previous", forecast.alias("forecast")
    )
    store.replace(
        "errors", mean_absolute_errors(predictions_df, "forecast", "previous")
    )
    store.commit()
    return predictions_df


def _daily_wind(observations: DataFrame) -> DataFrame:
    """Aggregate daily wind. ``actual`` averages all speeds; the model uses only valid ones."""
    valid_speed = F.col("sound")
    recency_weight = F.when(valid_speed.isNotNull(), F.exp(F.hour("observed_at") / 6))
    return (
        dated_readings(
            observations,
            wind=to_number(WIND_SPEED),
            sound=parse_valid_measure(WIND_SPEED),
        )
        .groupBy(*LOCATION, "day")
        .agg(
            F.count("wind").alias("readings"),
            F.avg("wind").alias("actual"),
            sqrt_speed(F.avg(valid_speed)).alias("root"),
            (
                F.sum(recency_weight * sqrt_speed(valid_speed)) / F.sum(recency_weight)
            ).alias("evening"),
        )
        .filter(F.col("readings") > 0)
    )


def _with_lag_features(daily_df: DataFrame) -> DataFrame:
    """Add lag features and drop days without previous-day data.

    Only ``actual`` and ``root`` still describe the current day's wind.
    """
    window = Window.partitionBy(*LOCATION).orderBy("day")
    history_window = window.rowsBetween(Window.unboundedPreceding, -1)

    def lag_by_days(column: str, days: int = 1):
        is_contiguous = F.datediff("day", F.lag("day", days).over(window)) == days
        return F.when(is_contiguous, F.lag(column, days).over(window))

    lag_features = {
        "previous": lag_by_days("actual"),
        "yesterday": lag_by_days("root"),
        "evening": lag_by_days("evening"),
        "readings": lag_by_days("readings"),
        "day_before": lag_by_days("root", 2),
        "level": F.avg("root").over(history_window),
        "history": F.count("root").over(history_window),
    }
    return daily_df.withColumns(lag_features).dropna(subset="previous")
