"""Queries for each step from raw observations to monthly means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.functions import clock, measures, numbers
from isotach.operators import means, nesting, observations
from isotach.plans.analysis import build_series
from isotach.queries.sql_fragments import OBSERVATIONS, number
from isotach.schema import (
    HOURLY_MEASURES,
    IDENTITY_FIELDS,
    LOCATION,
    TEMPERATURE,
    WIND_DIRECTION,
    WIND_GUST,
    WIND_SPEED,
)
from isotach.sources import regions, series
from isotach.sources.store import Store
from isotach.sources.tables import load_observations
from isotach.workspace import new_folder

TEMPERATURE_AND_WIND = [TEMPERATURE, WIND_SPEED]
# Bounding boxes as (south, north, west, east), in degrees.
WORLD_REGIONS = {
    "americas": (-60, 75, -170, -30),
    "europe": (35, 72, -25, 45),
    "asia": (0, 80, 45, 180),
    "tropics": (-23.5, 23.5, -180, 180),
    "oceania": (-60, 0, 110, -130),
    "antarctic": (-90, -60, -180, 180),
}


def drop_header_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Drop header rows that were loaded as data and return the identity fields.

    A header row has the literal "LATITUDE" in its LATITUDE column. Rows with null coordinates are
    kept.
    """
    return observations.drop_header_rows(load_observations(spark, tables)).select(
        IDENTITY_FIELDS
    )


DROP_HEADER_ROWS_SQL = f"{OBSERVATIONS} SELECT {', '.join(IDENTITY_FIELDS)} FROM typed"


def select_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Select the timestamp, coordinates and hourly measures whose names contain "wind".

    One row per input row. Matching is case-insensitive, and measures keep the file's column order.
    """
    return observations.select_measures(load_observations(spark, tables), ["wind"])


SELECT_MEASURES_SQL = f"""
SELECT "DATE", LATITUDE, LONGITUDE, {WIND_DIRECTION}, {WIND_GUST}, {WIND_SPEED} FROM observations
"""


def month_key(spark: SparkSession, tables: str) -> DataFrame:
    """Count reports per month, grouping those without a valid DATE under a null month.

    DATE must be a valid timestamp in the exact format yyyy-MM-ddTHH:mm:ss. No time zone conversion
    is applied.
    """
    months = observations.readings(
        load_observations(spark, tables), month=clock.month_key("DATE")
    )
    return months.groupBy("month").agg(F.count("*").alias("reports"))


MONTH_KEY_SQL = (
    f"{OBSERVATIONS} SELECT month, count(*) AS reports FROM typed GROUP BY ALL"
)


def to_number(spark: SparkSession, tables: str) -> DataFrame:
    """Return each distinct wind speed string with its count and parsed numeric value.

    Flags, codes and anything other than finite decimal or scientific notation parse to null.
    """
    raw_speeds = observations.readings(
        load_observations(spark, tables), text=WIND_SPEED
    )
    value_counts = raw_speeds.groupBy("text").agg(F.count("*").alias("occurrences"))
    return value_counts.withColumn("number", numbers.to_number("text"))


TO_NUMBER_SQL = f"""{OBSERVATIONS}
SELECT {WIND_SPEED} AS text, count(*) AS occurrences, wind AS number FROM typed GROUP BY ALL
"""


def to_point(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each distinct location's coordinate strings into a numeric point.

    ``x`` is the longitude and ``y`` the latitude. Ranges are not validated.
    """
    locations = observations.readings(load_observations(spark, tables)).distinct()
    return observations.with_point(locations)


TO_POINT_SQL = f"{OBSERVATIONS} SELECT DISTINCT lat, lon, x, y FROM typed"


def measure_label(spark: SparkSession, tables: str) -> DataFrame:
    """List each hourly measure's label, heatmap title and count of numeric values.

    One row per measure. A coded measure has no numeric values, so its heatmap would be blank.
    """
    df = observations.drop_header_rows(load_observations(spark, tables))
    count_exprs = [
        F.count_if(numbers.is_number(name)).alias(name) for name in HOURLY_MEASURES
    ]
    label = measures.measure_label("field")
    field_counts = df.agg(*count_exprs).unpivot([], HOURLY_MEASURES, "field", "numbers")
    return field_counts.select(
        "field",
        label.alias("measure"),
        measures.heatmap_title(label).alias("title"),
        "numbers",
    )


MEASURE_LABEL_SQL = f"""{OBSERVATIONS}
SELECT field, measure, measure || ' Heatmap' AS title, count(number) AS numbers
FROM texts GROUP BY ALL
"""


def locate_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Return each row's typed wind readings with its location, month and point.

    Only header rows are dropped. An invalid DATE, coordinate or measure yields null in the derived
    column without affecting the rest of the row.
    """
    renames = {
        WIND_DIRECTION: "wind_direction",
        WIND_GUST: "wind_gust_speed",
        WIND_SPEED: "wind_speed",
    }
    wind_readings = observations.locate_readings(
        load_observations(spark, tables), measures.resolve_measures(["wind"])
    )
    with_points = observations.with_point(wind_readings).withColumnsRenamed(renames)
    return with_points.select(*LOCATION, "month", "x", "y", *renames.values())


LOCATE_READINGS_SQL = f"""{OBSERVATIONS}
SELECT lat, lon, month, x, y, {number(WIND_DIRECTION)} AS wind_direction,
       {number(WIND_GUST)} AS wind_gust_speed, wind AS wind_speed
FROM typed
"""


def location_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Collect raw temperature and wind strings into an array per location, then explode it.

    One row per location and distinct pair of values, with its ``occurrences``.
    """
    nested = nesting.location_readings(
        load_observations(spark, tables), TEMPERATURE_AND_WIND
    )
    return nested.select(*LOCATION, F.inline("readings"))


LOCATION_READINGS_SQL = f"""{OBSERVATIONS}
SELECT lat, lon, {TEMPERATURE}, {WIND_SPEED}, count(*) AS occurrences FROM typed GROUP BY ALL
"""


def monthly_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean of each of the sixteen hourly measures per location and month.

    One row per location, month and measure. ``readings`` counts numeric values per measure, so an
    invalid value in one measure does not affect the others.
    """
    return means.monthly_statistics(load_observations(spark, tables), HOURLY_MEASURES)


MONTHLY_MEANS_SQL = (
    f"{OBSERVATIONS} SELECT lat, lon, month, measure, readings, mean FROM monthly"
)


def monthly_series(spark: SparkSession, tables: str) -> DataFrame:
    """Return each location's series of mean temperature and wind speed, one row per month.

    ``pos`` is the month's zero-based index in its series. Months without reports are not filled in.
    """
    return means.explode_series(_build_monthly_series(spark, tables))


MONTHLY_SERIES_SQL = f"""{OBSERVATIONS}
SELECT lat, lon, CAST(row_number() OVER (PARTITION BY lat, lon ORDER BY month) - 1 AS INT) AS pos,
       month, avg(temperature) AS {TEMPERATURE}, avg(wind) AS {WIND_SPEED}
FROM dated GROUP BY lat, lon, month
"""


def write_series(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the monthly series as JSON Lines and return each one's length and month range.

    One row per location. Nulls are written explicitly and coordinates remain strings.
    """
    store = Store(spark, output or new_folder(spark, "series"))
    stored_series = series.write_series(
        store, _build_monthly_series(spark, tables), "json"
    )
    store.commit()
    return stored_series.select(
        *LOCATION,
        F.size("series").alias("months"),
        F.array_min("series.month").alias("first_month"),
        F.array_max("series.month").alias("last_month"),
    )


WRITE_SERIES_SQL = f"""{OBSERVATIONS}
SELECT lat, lon, CAST(count(DISTINCT month) AS INT) AS months,
       min(month) AS first_month, max(month) AS last_month
FROM dated GROUP BY ALL
"""


def read_series(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the series, read them back and average each location's monthly means.

    One row per location. Months with a null mean are ignored.
    """
    output = output or new_folder(spark, "series")
    write_series(spark, tables, output)
    return means.location_means_from_series(series.read_series(spark, output))


READ_SERIES_SQL = f"""
SELECT lat, lon, avg({TEMPERATURE}) AS {TEMPERATURE}, avg({WIND_SPEED}) AS {WIND_SPEED}
FROM ({MONTHLY_SERIES_SQL}) GROUP BY ALL
"""


def regional_series(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Store monthly mean wind series by location and read them back for six world regions.

    One row per region, location within it and month with data. The regions overlap, and Oceania
    crosses the antimeridian.
    """
    output = output or new_folder(spark, "series")
    all_series = build_series(load_observations(spark, tables), [WIND_SPEED])
    regions.write_series_by_location(all_series, output)
    by_region = regions.read_regions(spark, output, WORLD_REGIONS)
    return by_region.select(
        "region", *LOCATION, F.inline("series").alias("month", "mean_wind")
    )


REGIONAL_SERIES_SQL = f"""{OBSERVATIONS},
regions (region, south, north, west, east) AS (
    VALUES {", ".join(str((name, *bounds)) for name, bounds in WORLD_REGIONS.items())}
)
SELECT region, lat, lon, month, avg(wind) AS mean_wind
FROM dated, regions
WHERE on_globe AND y BETWEEN south AND north
  AND if(west <= east, x BETWEEN west AND east, x >= west OR x <= east)
GROUP BY ALL
"""


def location_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the heatmap value with the mean of all readings to reveal uneven sampling.

    One row per location for temperature and one for wind. ``mean_of_months`` weights months
    equally, and ``pooled_mean`` weights readings equally.
    """
    return means.compare_location_means(
        load_observations(spark, tables), TEMPERATURE_AND_WIND
    )


LOCATION_MEANS_SQL = f"""{OBSERVATIONS}
SELECT lat, lon, measure, CAST(sum(readings) AS BIGINT) AS readings, count(mean) AS months,
       avg(mean) AS mean_of_months, sum(mean * readings) / sum(readings) AS pooled_mean,
       min(mean) AS lowest_month, max(mean) AS highest_month
FROM monthly WHERE field IN ('{TEMPERATURE}', '{WIND_SPEED}') GROUP BY lat, lon, measure
"""


def unpivot_measures(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot the heatmap values of the four pressure measures to one row per location and measure.

    A location with no numeric readings for a measure keeps its row, with a null value.
    """
    pressure_measures = measures.resolve_measures(["pressure"])
    return means.heatmap_values(load_observations(spark, tables), pressure_measures)


UNPIVOT_MEASURES_SQL = f"""{OBSERVATIONS}
SELECT lat, lon, measure, value FROM mapped WHERE measure LIKE '%Pressure%'
"""


def _build_monthly_series(spark: SparkSession, tables: str) -> DataFrame:
    return build_series(load_observations(spark, tables), TEMPERATURE_AND_WIND)
