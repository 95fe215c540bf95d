"""Monthly means per location, and the means of monthly means used in heatmaps.

Means use map-side partial aggregation, so each location shuffles one row per month and task
regardless of its reading count. Downstream row counts are bounded by the number of months.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.measures import measure_label
from isotach.functions.numbers import to_number
from isotach.joins import top_n_per_group
from isotach.operators.observations import dated_readings, locate_readings, on_globe
from isotach.schema import LOCATION, WIND_SPEED


def monthly_means(
    observations: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Average each measure per location and observed month; null if it has no numeric values.

    ``by`` lists additional grouping keys, such as the archive.
    """
    numeric_cols = {measure: to_number(measure) for measure in measures}
    readings = dated_readings(
        observations, **{name: name for name in by}, **numeric_cols
    )
    return readings.groupBy(*by, *LOCATION, "month").agg(*_mean_aggregates(measures))


def monthly_series(
    monthly: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Collect each location's monthly means into a ``series`` array sorted by month."""
    entries = F.collect_list(F.struct("month", *measures))
    return monthly.groupBy(*by, *LOCATION).agg(F.sort_array(entries).alias("series"))


def monthly_series_with_counts(
    observations: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return each location's total ``readings`` count and monthly ``series``.

    Rows without a valid DATE are counted under a null month, which is excluded from the series.
    """
    entry = F.when(F.col("month").isNotNull(), F.struct("month", *measures))
    return (
        locate_readings(observations, measures)
        .groupBy(*LOCATION, "month")
        .agg(F.count("*").alias("rows"), *_mean_aggregates(measures))
        .groupBy(*LOCATION)
        .agg(
            F.sum("rows").alias("readings"),
            F.sort_array(F.collect_list(entry)).alias("series"),
        )
    )


def series_measures(series: DataFrame) -> list[str]:
    """Return the measure names in the element schema of ``series``."""
    return [
        name
        for name in series.schema["series"].dataType.elementType.names
        if name != "month"
    ]


def align_series_measures(series: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Project ``series`` entries onto exactly these measures, filling missing ones with null."""
    existing_measures = series_measures(series)
    null_value = F.lit(None).cast("double")

    def align_entry(entry: Column) -> Column:
        means = [
            (entry[name] if name in existing_measures else null_value).alias(name)
            for name in measures
        ]
        return F.struct(entry["month"].alias("month"), *means)

    return series.withColumn("series", F.transform("series", align_entry))


def explode_series(series: DataFrame) -> DataFrame:
    """Explode the output of :func:`monthly_series` to one row per month, with its index as ``pos``."""
    entries = series.select("*", F.posexplode("series").alias("pos", "entry"))
    return entries.select("*", "entry.*").drop("series", "entry")


def merge_archive_series(archive_series: DataFrame) -> DataFrame:
    """One row per location and month of many archives' series, with its ``pos`` in time order.

    ``runs`` counts the archives that hold it. Each measure becomes a struct of its newest non-null
    ``mean`` with that one's ``archive_name``, and the ``lowest`` and ``highest`` of all.
    """

    def merge_measure(measure: str) -> Column:
        candidate = F.struct("arrived_at", "archive_name", F.col(measure).alias("mean"))
        latest = F.max(F.when(F.isnotnull(measure), candidate))
        return F.struct(
            *[latest[name].alias(name) for name in ("mean", "archive_name")],
            F.min(measure).alias("lowest"),
            F.max(measure).alias("highest"),
        ).alias(measure)

    pos = F.row_number().over(Window.partitionBy(*LOCATION).orderBy("month")) - 1
    grouped = explode_series(archive_series).groupBy(*LOCATION, "month")
    archive_count = F.count_distinct("archive_name").alias("runs")
    return grouped.agg(
        archive_count, *map(merge_measure, series_measures(archive_series))
    ).withColumn("pos", pos)


def location_means(
    monthly: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Average each location's monthly means, weighting months equally regardless of reading count."""
    return monthly.groupBy(*by, *LOCATION).agg(*_mean_aggregates(measures))


def location_means_from_series(series: DataFrame) -> DataFrame:
    """Compute :func:`location_means` from already grouped series, avoiding a shuffle."""
    return series.withColumns(series_mean_columns(series)).drop("series")


def series_mean_columns(series: DataFrame) -> dict[str, Column]:
    """Return an expression per measure that averages its non-null monthly means in ``series``."""
    means = {}
    for measure in series_measures(series):
        non_null_means = F.array_compact(F.col("series")[measure])
        total = F.aggregate(non_null_means, F.lit(0.0), lambda acc, x: acc + x)
        means[measure] = F.try_divide(total, F.size(non_null_means))
    return means


def unpivot_measures(means: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot measure columns into rows of ``measure`` label and ``value``, preserving nulls."""
    keys = [name for name in means.columns if name not in measures]
    unpivoted = means.unpivot(keys, list(measures), "measure", "value")
    return unpivoted.withColumn("measure", measure_label("measure"))


def heatmap_values(observations: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the heatmap ``value`` for each location and ``measure``."""
    means = location_means(monthly_means(observations, measures), measures)
    return unpivot_measures(means, measures)


def monthly_statistics(observations: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the count and ``mean`` of numeric values per location, month and ``measure``.

    Measures are aggregated in wide format and unpivoted only after the shuffle.
    """
    readings = dated_readings(
        observations, **{measure: to_number(measure) for measure in measures}
    )
    statistics = [
        F.struct(
            measure_label(F.lit(measure)).alias("measure"),
            F.count(measure).alias("readings"),
            F.avg(measure).alias("mean"),
        )
        for measure in measures
    ]
    wide = readings.groupBy(*LOCATION, "month").agg(
        F.array(*statistics).alias("statistics")
    )
    return wide.select(*LOCATION, "month", F.inline("statistics"))


def monthly_measure_means(observations: DataFrame, measure: str) -> DataFrame:
    """Compute one measure's ``readings`` and ``mean`` per location and month with numeric values."""
    return (
        dated_readings(observations, value=to_number(measure))
        .groupBy(*LOCATION, "month")
        .agg(F.count("value").alias("readings"), F.avg("value").alias("mean"))
        .filter(F.col("readings") > 0)
    )


def compare_location_means(
    observations: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compare the mean of monthly means with the pooled mean to reveal uneven sampling."""
    reading_count = F.col("readings")
    mean = F.col("mean")
    return (
        monthly_statistics(observations, measures)
        .groupBy(*LOCATION, "measure")
        .agg(
            F.sum(reading_count).alias("readings"),
            F.count(mean).alias("months"),
            F.avg(mean).alias("mean_of_months"),
            F.try_divide(F.sum(reading_count * mean), F.sum(reading_count)).alias(
                "pooled_mean"
            ),
            F.min(mean).alias("lowest_month"),
            F.max(mean).alias("highest_month"),
        )
    )


def period_rollup(observations: DataFrame) -> DataFrame:
    """Roll up monthly mean wind speed by location and year, by location, by year, and overall."""
    monthly = monthly_measure_means(observations, WIND_SPEED)
    by_location = F.grouping("lat") == 0
    by_year = F.grouping("year") == 0
    level = (
        F.when(by_location & by_year, "location_year")
        .when(by_location, "location")
        .when(by_year, "year")
        .otherwise("all")
    )
    return (
        monthly.withColumn("year", F.substring("month", 1, 4).cast("int"))
        .groupingSets([[*LOCATION, "year"], LOCATION, ["year"], []], *LOCATION, "year")
        .agg(
            level.alias("level"),
            F.count("*").alias("months"),
            F.sum("readings").alias("readings"),
            F.avg("mean").alias("mean_wind"),
            F.max("mean").alias("highest_month"),
        )
        .select(
            "level",
            *LOCATION,
            "year",
            "months",
            "readings",
            "mean_wind",
            "highest_month",
        )
    )


def windiest_locations(
    observations: DataFrame, count: int = 10, min_readings: int = 10
) -> DataFrame:
    """Return each month's windiest locations with valid coordinates and at least ``min_readings``."""
    monthly = monthly_measure_means(observations, WIND_SPEED).filter(
        F.col("readings") >= min_readings
    )
    # Round so that floating-point summation order does not affect the ranking of equal means.
    ranked = top_n_per_group(
        on_globe(monthly), ["month"], [F.round("mean", 6).desc(), *LOCATION], count
    )
    return ranked.select(
        "month", "rank", *LOCATION, "readings", F.col("mean").alias("mean_wind")
    )


def _mean_aggregates(measures: Sequence[str]) -> list[Column]:
    return [F.avg(measure).alias(measure) for measure in measures]
