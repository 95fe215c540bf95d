"""Queries that fit statistical and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from isotach.functions.numbers import to_number
from isotach.models import extremes, zones
from isotach.models.breakpoints import homogenise_series
from isotach.models.clipping import sigma_clipped_means
from isotach.models.forecast import forecast_next_day
from isotach.models.imputation import impute_daily_wind
from isotach.models.month_effects import fit_month_effects
from isotach.models.patterns import complete_anomaly_maps
from isotach.models.precipitation import classify_precipitation
from isotach.models.seasonal import fit_seasonal_cycles
from isotach.models.weibull import fit_weibull
from isotach.operators.observations import readings
from isotach.operators.wind import wind_speed_counts
from isotach.queries.sql_fragments import OBSERVATIONS, number
from isotach.schema import WIND_GUST, WIND_SPEED
from isotach.sources.store import Store
from isotach.sources.tables import load_observations
from isotach.workspace import new_folder


def clipped_wind_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a robust mean wind speed per location using iterative three-sigma clipping.

    Returns one row per location with wind speed readings. Clipping repeats until no more outliers
    are removed; ``kept`` is the number of remaining readings.
    """
    return sigma_clipped_means(
        readings(load_observations(spark, tables), value=to_number(WIND_SPEED))
    )


def weibull_wind_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a Weibull distribution, the standard model for wind resource assessment, per location.

    Returns the maximum-likelihood ``shape`` and ``scale`` for wind speeds in (0, 200] mph. A
    location needs at least 30 such readings, and they must not all be equal.
    """
    return fit_weibull(wind_speed_counts(load_observations(spark, tables)))


def wind_return_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the 1-, 10- and 50-year wind speed return levels for each location.

    Returns one row per location with at least six monthly maxima. Levels for return periods much
    longer than the observed record are extrapolations.
    """
    return extremes.wind_return_levels(load_observations(spark, tables))


WIND_RETURN_LEVELS_SQL = f"""{OBSERVATIONS},
peaks AS (
    SELECT lat, lon, month, max(speed) AS peak
    FROM (SELECT *, unnest([wind, {number(WIND_GUST)}]) AS speed FROM dated)
    WHERE speed BETWEEN 0 AND 200 GROUP BY ALL
),
moments AS (
    SELECT a.lat, a.lon, count(DISTINCT a.month) AS months, max(a.peak) AS record,
           avg(a.peak) AS mean, avg(abs(a.peak - b.peak)) / 2 / ln(2) AS spread
    FROM peaks a JOIN peaks b ON [a.lat, a.lon] = [b.lat, b.lon] AND a.month <> b.month
    GROUP BY ALL HAVING months >= 6
)
SELECT lat, lon, months, record, mean - 0.5772156649015329 * spread AS mode, spread,
       mode - spread * ln(-ln(1 - 1 / 12)) AS level_1y,
       mode - spread * ln(-ln(1 - 1 / 120)) AS level_10y,
       mode - spread * ln(-ln(1 - 1 / 600)) AS level_50y
FROM moments
"""


def seasonal_temperature_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit annual and diurnal temperature cycles per location, avoiding bias from uneven sampling.

    Returns the least-squares coefficients of one annual and one diurnal harmonic, for locations
    with readings in at least six calendar months and four distinct hours of the day.
    """
    return fit_seasonal_cycles(load_observations(spark, tables))


def network_month_effects(spark: SparkSession, tables: str) -> DataFrame:
    """Model wind speed as location plus month effects to avoid spurious trends from network changes.

    Returns one row per location and month with wind speed readings. The two effects are fitted
    jointly by least squares.
    """
    return fit_month_effects(load_observations(spark, tables))


def series_breakpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Homogenise monthly temperatures by correcting level shifts not seen at neighbouring stations.

    Returns one row per station and month. The first month after a relocation or instrument change
    is flagged as a ``breakpoint``, and earlier months are adjusted to the current level.
    """
    return homogenise_series(load_observations(spark, tables))


def anomaly_patterns(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Impute gaps in monthly anomaly maps from their leading spatial patterns, and save both.

    Returns one row per mapped location and month, for months with at least one observed anomaly.
    ``completed`` is the observed anomaly, falling back to the pattern-based ``estimate``.
    """
    patterns = complete_anomaly_maps(load_observations(spark, tables))
    store = Store(spark, output or new_folder(spark, "patterns"))
    store.replace_all(**patterns._asdict())
    store.commit()
    return store.read("maps")


def climate_zones(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Cluster locations into five climate zones by temperature, humidity and wind speed.

    Returns one row per location that has all three features. Saves the feature scaling parameters
    and the cluster centres.
    """
    output = output or new_folder(spark, "zones")
    return zones.fit_climate_zones(load_observations(spark, tables), output)


def next_day_wind_forecast(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Forecast next-day mean wind speed from 2024 onwards with a model trained on earlier years.

    Returns one row per location and day that follows an observed day. Saves the model and its
    error, along with the error of a persistence baseline that repeats the ``previous`` day.
    """
    output = output or new_folder(spark, "forecast")
    return forecast_next_day(load_observations(spark, tables), output)


def impute_wind_speed(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Impute missing daily wind speeds with a model evaluated on held-out days.

    Returns one row per location and day whose wind speed is missing or held out (``hidden``). Saves
    the model and its error, along with the error of a location-mean baseline.
    """
    output = output or new_folder(spark, "imputation")
    return impute_daily_wind(load_observations(spark, tables), output)


def precipitation_classifier(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Predict precipitation probability for reports from 2024 onwards without their gauge readings.

    Returns one row per report, with the gauge observation as the ``wet`` label. Saves the model and
    its area under the ROC curve.
    """
    output = output or new_folder(spark, "precipitation")
    return classify_precipitation(load_observations(spark, tables), output)
