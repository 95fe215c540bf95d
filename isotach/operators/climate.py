"""Climate summaries per location. Each pre-aggregates by hour, day or month, so window and array
sizes are bounded by the time range rather than by the number of readings at a location.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.measures import measure_label
from isotach.functions.numbers import is_trace, to_number
from isotach.operators.means import monthly_measure_means
from isotach.operators.observations import dated_readings, readings
from isotach.schema import (
    HUMIDITY,
    LOCATION,
    PRECIPITATION,
    PRESSURE,
    TEMPERATURE,
    WIND_SPEED,
)

SEASONS = ["DJF", "MAM", "JJA", "SON"]
DEGREE_DAY_BASE = 65.0
CORRELATED_MEASURES = (TEMPERATURE, HUMIDITY, PRESSURE, WIND_SPEED)


def daily_summaries(observations: DataFrame) -> DataFrame:
    """Compute min, max and mean temperature, and mean and peak wind, per location and day."""
    wind = F.col("wind")
    peak_sort_key = F.when(wind.isNotNull(), F.struct(-wind, "observed_at"))
    return (
        _wind_and_temperature(observations)
        .groupBy(*LOCATION, "day")
        .agg(
            F.count("*").alias("reports"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.avg("temperature").alias("mean_temperature"),
            F.avg(wind).alias("mean_wind"),
            F.max(wind).alias("peak_wind"),
            F.min(peak_sort_key)["observed_at"].alias("peak_at"),
        )
    )


def diurnal_cycle(observations: DataFrame) -> DataFrame:
    """Compute mean wind and temperature per location, season and hour of day, over all years."""
    season = F.get(F.lit(SEASONS), (F.month("day") % 12 / 3).cast("int"))
    return (
        _wind_and_temperature(observations)
        .groupBy(*LOCATION, season.alias("season"), F.hour("observed_at").alias("hour"))
        .agg(*_weather_aggregates())
    )


def monthly_weather(observations: DataFrame) -> DataFrame:
    """Compute mean wind and temperature per location and month. Also supports streaming input."""
    weather = _wind_and_temperature(observations)
    return weather.groupBy(*LOCATION, "month").agg(*_weather_aggregates())


def with_anomalies(monthly: DataFrame, keys: Sequence[str] = LOCATION) -> DataFrame:
    """Add the calendar month's ``normal`` and count of ``years``, and each ``mean``'s ``anomaly``.

    With only one year of data the normal equals the mean, so the anomaly is null rather than zero.
    """
    month_window = Window.partitionBy(*keys, F.substring("month", 6, 2))
    normals = {
        "years": F.count("*").over(month_window),
        "normal": F.avg("mean").over(month_window),
    }
    anomaly = F.when(F.col("years") > 1, F.col("mean") - F.col("normal"))
    return monthly.withColumns(normals).withColumn("anomaly", anomaly)


def monthly_anomalies(observations: DataFrame) -> DataFrame:
    """Compute monthly mean temperature anomalies relative to each location's monthly normal."""
    return with_anomalies(monthly_measure_means(observations, TEMPERATURE)).select(
        *LOCATION,
        "month",
        F.col("mean").alias("mean_temperature"),
        "years",
        "normal",
        "anomaly",
    )


def temperature_trends(observations: DataFrame) -> DataFrame:
    """Compute the seasonal Sen's slope: the median change per year between same-month means.

    Pairwise slopes are computed within each calendar month's array of yearly means, which avoids
    a self-join.
    """
    years = F.col("years")
    yearly_mean = F.struct(F.substring("month", 1, 4).cast("int").alias("year"), "mean")

    def slopes_from_prior_years(later: Column, index: Column) -> Column:
        return F.transform(
            F.slice(years, 1, index),
            lambda earlier: (later["mean"] - earlier["mean"])
            / (later["year"] - earlier["year"]),
        )

    slopes = F.col("slopes")
    pair_count = F.size("slopes")
    middle_slopes = [
        F.get(slopes, (rank / 2).cast("int")) for rank in (pair_count - 1, pair_count)
    ]
    return (
        monthly_measure_means(observations, TEMPERATURE)
        .repartition(*LOCATION)
        .groupBy(*LOCATION, F.substring("month", 6, 2))
        .agg(F.sort_array(F.collect_list(yearly_mean)).alias("years"))
        .withColumn("slopes", F.flatten(F.transform(years, slopes_from_prior_years)))
        .groupBy(*LOCATION)
        .agg(F.sort_array(F.flatten(F.collect_list(slopes))).alias("slopes"))
        .filter(pair_count > 0)
        .select(
            *LOCATION,
            pair_count.cast("long").alias("pairs"),
            ((middle_slopes[0] + middle_slopes[1]) / 2).alias("trend_per_year"),
        )
    )


def monthly_degree_days(
    observations: DataFrame, base: float = DEGREE_DAY_BASE
) -> DataFrame:
    """Compute monthly and year-to-date heating and cooling degree days.

    Each day contributes the difference between its mid-range temperature and ``base``.
    """
    excess = (F.min("temperature") + F.max("temperature")) / 2 - base
    ytd_window = Window.partitionBy(*LOCATION, F.substring("month", 1, 4)).orderBy(
        "month"
    )
    return (
        dated_readings(observations, temperature=to_number(TEMPERATURE))
        .groupBy(*LOCATION, "month", "day")
        .agg(excess.alias("excess"))
        .dropna(subset="excess")
        .groupBy(*LOCATION, "month")
        .agg(
            F.count("*").alias("days"),
            F.sum(F.greatest(-F.col("excess"), F.lit(0.0))).alias("heating"),
            F.sum(F.greatest("excess", F.lit(0.0))).alias("cooling"),
        )
        .withColumns(
            {
                f"{name}_to_date": F.sum(name).over(ytd_window)
                for name in ("heating", "cooling")
            }
        )
    )


def monthly_precipitation(observations: DataFrame) -> DataFrame:
    """Compute monthly totals from each clock hour's maximum, since reports in an hour overlap."""
    amount, trace = F.col("amount"), F.col("trace")
    valid_amount = F.when(amount >= 0, amount).when(trace, 0.0)
    sums = [
        F.sum(name).alias(name)
        for name in ("hours", "total", "wet_hours", "trace_hours")
    ]
    return (
        dated_readings(
            observations, amount=to_number(PRECIPITATION), trace=is_trace(PRECIPITATION)
        )
        .groupBy(*LOCATION, "month", "day", F.hour("observed_at"))
        .agg(F.max(valid_amount).alias("amount"), F.bool_or(trace).alias("trace"))
        .dropna(subset="amount")
        .repartition(*LOCATION, "month")
        .groupBy(*LOCATION, "month", "day")
        .agg(
            F.count("*").alias("hours"),
            F.sum(amount).alias("total"),
            F.count_if(amount > 0).alias("wet_hours"),
            F.count_if((amount == 0) & trace).alias("trace_hours"),
        )
        .groupBy(*LOCATION, "month")
        .agg(*sums, F.max("total").alias("wettest_day_total"))
    )


def measure_correlations(
    observations: DataFrame, measures: Sequence[str] = CORRELATED_MEASURES
) -> DataFrame:
    """Compute the Pearson correlation per location and measure pair, where both are numeric."""
    numeric_df = readings(
        observations, **{measure: to_number(measure) for measure in measures}
    )
    correlations = [
        _correlation(a, b) for a, b in itertools.combinations(sorted(measures), 2)
    ]
    by_location = numeric_df.groupBy(*LOCATION).agg(
        F.array(*correlations).alias("pairs")
    )
    return by_location.select(*LOCATION, F.inline("pairs"))


def _correlation(a: str, b: str) -> Column:
    """Compute correlation from regression sums, as ``corr`` fails the job on a constant measure.

    Constant measures are detected by comparing min and max, because merging partial aggregates can
    leave a small non-zero variance.
    """
    paired = [
        F.when(F.isnotnull(other), F.col(name)) for name, other in ((a, b), (b, a))
    ]
    a_varies, b_varies = (F.min(values) < F.max(values) for values in paired)
    count = F.regr_count(a, b)
    denominator = F.sqrt(F.regr_sxx(a, b)) * F.sqrt(F.regr_syy(a, b))
    clamped = F.least(
        F.greatest(F.regr_sxy(a, b) / denominator, F.lit(-1.0)), F.lit(1.0)
    )
    return F.struct(
        measure_label(F.lit(a)).alias("measure_a"),
        measure_label(F.lit(b)).alias("measure_b"),
        count.alias("readings"),
        F.when((count >= 3) & a_varies & b_varies & (denominator > 0), clamped).alias(
            "correlation"
        ),
    )


def _wind_and_temperature(observations: DataFrame) -> DataFrame:
    return dated_readings(
        observations, wind=to_number(WIND_SPEED), temperature=to_number(TEMPERATURE)
    )


def _weather_aggregates() -> list[Column]:
    return [
        F.count("*").alias("reports"),
        F.avg("wind").alias("mean_wind"),
        F.avg("temperature").alias("mean_temperature"),
    ]
