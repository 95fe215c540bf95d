"""Data quality queries: profiling, completeness, timeliness, duplicates and invalid readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.operators import checks, profiling
from isotach.operators.reports import report_key_columns
from isotach.plans import cleaning
from isotach.plans.upkeep import compact_reports
from isotach.queries.sql_fragments import OBSERVATIONS, distance_km, number
from isotach.schema import (
    DEW_POINT,
    FIELDS,
    HUMIDITY,
    TEMPERATURE,
    WIND_DIRECTION,
    WIND_GUST,
    WIND_SPEED,
)
from isotach.sources.tables import load_observations
from isotach.workspace import new_folder

TEMPERATURE_SERIES_CTE = f"""{OBSERVATIONS},
series AS (
    SELECT station, observed_at, max(temperature) AS temperature
    FROM reported WHERE temperature IS NOT NULL GROUP BY ALL
)"""


def column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the null, distinct and numeric value counts of each of the 125 source columns.

    Returns one row per column, including all-null columns. Distinct counts are exact.
    """
    return profiling.column_profile(load_observations(spark, tables))


COLUMN_PROFILE_SQL = f"""
SELECT field, list_position({FIELDS}, field) - 1 AS pos, count(text) AS filled,
       count(*) - count(text) AS missing, count(DISTINCT text) AS distinct_values,
       count({number("text")}) AS numbers, CAST(max(length(text)) AS INT) AS max_length
FROM (FROM observations WHERE LATITUDE IS DISTINCT FROM 'LATITUDE')
     UNPIVOT INCLUDE NULLS (text FOR field IN ({", ".join(FIELDS)}))
GROUP BY field
"""


def measure_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Count the values included in and excluded from the averages, per station and measure.

    Each value falls into exactly one category: ``blank``, ``numbers``, ``flagged`` (a number with a
    flag suffix, such as 7s) or ``other``.
    """
    return profiling.measure_quality(load_observations(spark, tables))


MEASURE_QUALITY_SQL = f"""{OBSERVATIONS}
SELECT STATION AS station, measure, count(*) FILTER (coalesce(bare, '') = '') AS blank,
       count(number) AS numbers,
       count({number("bare[:-2]")}) FILTER (regexp_matches(bare, '[^ ][sV]$')) AS flagged,
       count(*) - blank - numbers - flagged AS other
FROM (SELECT *, trim(text, ' ') AS bare FROM texts) GROUP BY STATION, measure
"""


def frequent_unparsed_values(spark: SparkSession, tables: str) -> DataFrame:
    """Find the most frequent codes and flags excluded from the averages of each hourly measure.

    Returns one row per measure and token that accounts for at least 2 percent of the measure's
    ``unparsed`` values. Counts are exact.
    """
    return profiling.frequent_unparsed_values(load_observations(spark, tables))


FREQUENT_UNPARSED_VALUES_SQL = f"""{OBSERVATIONS}
SELECT measure, text AS token, count(*) AS occurrences,
       CAST(sum(count(*)) OVER (PARTITION BY measure) AS BIGINT) AS unparsed
FROM texts WHERE text IS NOT NULL AND number IS NULL GROUP BY measure, text
QUALIFY occurrences * 50 >= unparsed
"""


def latest_reports(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the observations, keeping the latest version of each report.

    Reports are keyed by station, observation time and report type. The latest row by arrival time
    is written with all its columns, and ``versions`` is the number of input rows with that key.
    """
    output = output or new_folder(spark, "reports")
    return compact_reports(load_observations(spark, tables), output).select(
        *report_key_columns(),
        "arrived_at",
        F.col(WIND_SPEED).alias("wind_speed"),
        F.col(TEMPERATURE).alias("temperature"),
        "versions",
    )


LATEST_REPORTS_SQL = f"""{OBSERVATIONS}
SELECT station, observed_at, REPORT_TYPE AS report_type, arrived_at, {WIND_SPEED} AS wind_speed,
       {TEMPERATURE} AS temperature, count(*) OVER report AS versions
FROM reported WINDOW report AS (PARTITION BY station, observed_at, REPORT_TYPE)
QUALIFY row_number() OVER (report ORDER BY arrived_at DESC, {WIND_SPEED} DESC NULLS LAST,
                                           {TEMPERATURE} DESC NULLS LAST) = 1
"""


def monthly_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Measure wind speed completeness per location and month, including months with no data.

    Returns one row for every month from a location's first report to its last. ``coverage`` is the
    fraction of hours in the month that have a wind speed reading.
    """
    return profiling.monthly_completeness(load_observations(spark, tables))


MONTHLY_COMPLETENESS_SQL = f"""{OBSERVATIONS},
spans AS (
    SELECT lat, lon,
           unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH))
               AS first
    FROM dated GROUP BY lat, lon
)
SELECT s.lat, s.lon, strftime(first, '%Y-%m') AS month, count(day) AS reports,
       count(DISTINCT day) FILTER (wind IS NOT NULL) AS wind_days,
       count(DISTINCT date_trunc('hour', observed_at)) FILTER (wind IS NOT NULL) AS wind_hours,
       wind_hours / (24 * day(last_day(first))) AS coverage
FROM spans s LEFT JOIN dated d ON s.lat IS NOT DISTINCT FROM d.lat
     AND s.lon IS NOT DISTINCT FROM d.lon AND d.month = strftime(first, '%Y-%m')
GROUP BY s.lat, s.lon, first
"""


def arrival_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Measure arrival delays and how late-arriving data changes the first published monthly mean.

    Returns one row per location and month. A report is late if it arrives on or after the third day
    of the next month. ``first_mean`` excludes late reports and ``final_mean`` includes them.
    """
    return profiling.arrival_delays(load_observations(spark, tables))


ARRIVAL_DELAYS_SQL = f"""{OBSERVATIONS}
SELECT lat, lon, month, count(*) AS reports, count(*) FILTER (late) AS late_reports,
       CAST(floor(max(epoch(arrived_at - observed_at))) AS BIGINT) AS max_delay_seconds,
       avg(wind) FILTER (NOT late) AS first_mean, avg(wind) AS final_mean
FROM (SELECT *, arrived_at >= date_trunc('month', day) + INTERVAL '1 month 2 days' AS late
      FROM dated)
GROUP BY ALL
"""


def implausible_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Find readings that are physically impossible or inconsistent with the rest of their report.

    Returns one row per report and violated ``rule``, with the offending ``value``. Valid ranges are
    inclusive.
    """
    return checks.find_implausible_readings(load_observations(spark, tables))


IMPLAUSIBLE_READINGS_SQL = f"""{OBSERVATIONS}
SELECT STATION AS station, "DATE" AS date_text,
       CASE WHEN field = '{TEMPERATURE}' AND number NOT BETWEEN -130 AND 135 THEN 'temperature'
            WHEN field = '{HUMIDITY}' AND number NOT BETWEEN 0 AND 100 THEN 'humidity'
            WHEN field = '{WIND_DIRECTION}' AND number NOT BETWEEN 0 AND 360 THEN 'direction'
            WHEN field = '{WIND_SPEED}' AND number NOT BETWEEN 0 AND 200 THEN 'wind'
            WHEN field = '{DEW_POINT}' AND number > temperature THEN 'dew_point'
            WHEN field = '{WIND_GUST}' AND number < wind THEN 'gust' END AS rule,
       number AS value
FROM texts WHERE rule IS NOT NULL
"""


def temperature_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Detect isolated temperature spikes relative to the previous and next readings.

    A spike is more than 20 degrees above both or below both adjacent readings, each at most three
    hours away. If several readings share a timestamp, the maximum is used.
    """
    return checks.temperature_spikes(load_observations(spark, tables))


TEMPERATURE_SPIKES_SQL = f"""{TEMPERATURE_SERIES_CTE}
SELECT *, lag(temperature) OVER w AS previous_temperature,
       lead(temperature) OVER w AS next_temperature
FROM series WINDOW w AS (PARTITION BY station ORDER BY observed_at)
QUALIFY lag(observed_at) OVER w >= observed_at - INTERVAL 3 HOUR
    AND lead(observed_at) OVER w <= observed_at + INTERVAL 3 HOUR
    AND (temperature - greatest(previous_temperature, next_temperature) > 20
         OR least(previous_temperature, next_temperature) - temperature > 20)
"""


def stuck_sensor_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Detect periods of at least 18 hours in which a station reports a constant temperature.

    Returns one row per run of at least four distinct timestamps with no gap longer than six hours.
    """
    return checks.stuck_sensor_runs(load_observations(spark, tables))


STUCK_SENSOR_RUNS_SQL = f"""{TEMPERATURE_SERIES_CTE},
marked AS (
    SELECT *, if(lag(temperature) OVER w = temperature
                 AND lag(observed_at) OVER w >= observed_at - INTERVAL 6 HOUR, 0, 1) AS begins
    FROM series WINDOW w AS (PARTITION BY station ORDER BY observed_at)
)
SELECT station, min(observed_at) AS started_at, max(observed_at) AS ended_at, temperature,
       count(*) AS readings
FROM (SELECT *, sum(begins) OVER (PARTITION BY station ORDER BY observed_at) AS run FROM marked)
GROUP BY station, run, temperature
HAVING readings >= 4 AND ended_at >= started_at + INTERVAL 18 HOUR
"""


def neighbour_check(spark: SparkSession, tables: str) -> DataFrame:
    """Compare daily mean temperatures between neighbours to detect faulty or mislocated stations.

    Returns one row per location and day with at least two neighbours within 100 km. A row is
    ``suspect`` if its temperature differs from their exact median by more than 15 degrees.
    """
    return checks.check_against_neighbours(load_observations(spark, tables))


NEIGHBOUR_CHECK_SQL = f"""{OBSERVATIONS},
daily AS (
    SELECT lat, lon, x, y, day, avg(temperature) AS temperature
    FROM dated WHERE on_globe AND temperature IS NOT NULL GROUP BY ALL
)
SELECT a.lat, a.lon, day, a.temperature, count(*) AS neighbours,
       median(b.temperature) AS neighbour_median,
       round(abs(a.temperature - neighbour_median), 6) > 15 AS suspect
FROM daily a JOIN daily b USING (day)
WHERE (a.lat, a.lon) <> (b.lat, b.lon) AND {distance_km("a", "b")} <= 100
GROUP BY a.lat, a.lon, day, a.temperature HAVING neighbours >= 2
"""


def daily_summary_check(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile published daily minimum and maximum temperatures with the hourly readings.

    Returns one row per station and day with a published minimum or maximum. ``conflict`` is true if
    an hourly reading is more than 2 degrees outside the published range.
    """
    return checks.daily_summary_check(load_observations(spark, tables))


DAILY_SUMMARY_CHECK_SQL = f"""{OBSERVATIONS}
SELECT station, day, max({number("DailyMaximumDryBulbTemperature")}) AS published_max,
       min({number("DailyMinimumDryBulbTemperature")}) AS published_min,
       max(temperature) AS hourly_max, min(temperature) AS hourly_min,
       coalesce(hourly_max - published_max > 2 OR published_min - hourly_min > 2, false) AS conflict
FROM reported GROUP BY station, day HAVING coalesce(published_max, published_min) IS NOT NULL
"""


def monthly_summary_check(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the bias of the computed monthly means against those published by the stations.

    Returns one row per station and month with a published mean wind speed or temperature.
    Corrections supersede previously published values.
    """
    return checks.monthly_summary_check(load_observations(spark, tables))


MONTHLY_SUMMARY_CHECK_SQL = f"""{OBSERVATIONS}
SELECT station, month, count(*) AS reports,
       arg_max(speed, (arrived_at, speed)) AS published_wind, avg(wind) AS mean_wind,
       arg_max(warmth, (arrived_at, warmth)) AS published_temperature,
       avg(temperature) AS mean_temperature, mean_wind - published_wind AS wind_bias,
       mean_temperature - published_temperature AS temperature_bias
FROM (SELECT *, {number("AWND")} AS speed, {number("MonthlyMeanTemperature")} AS warmth
      FROM reported)
GROUP BY station, month
HAVING coalesce(published_wind, published_temperature) IS NOT NULL
"""


def publish_clean_temperatures(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish quality-controlled temperatures and report monthly means before and after cleaning.

    Returns one row per station and month, with reading counts by status: ``superseded`` (by a
    correction or duplicate), ``impossible``, ``spikes``, ``stuck`` and ``kept``.
    """
    output = output or new_folder(spark, "temperatures")
    return cleaning.publish_clean_temperatures(load_observations(spark, tables), output)


PUBLISH_CLEAN_TEMPERATURES_SQL = f"""{OBSERVATIONS},
ranked AS (
    SELECT station, month, epoch(observed_at) AS second, temperature AS value,
           row_number() OVER (
               PARTITION BY station, observed_at ORDER BY arrived_at DESC, temperature DESC) AS rank
    FROM reported WHERE temperature IS NOT NULL
),
steps AS (
    SELECT *, second - lag(second) OVER series AS since, lead(second) OVER series - second AS until,
           value - lag(value) OVER series AS rise, value - lead(value) OVER series AS fall
    FROM ranked WHERE rank = 1 AND value BETWEEN -130 AND 135
    WINDOW series AS (PARTITION BY station ORDER BY second)
),
runs AS (
    SELECT *, sum(if(rise = 0 AND since <= 21600, 0, 1))
              OVER (PARTITION BY station ORDER BY second) AS run
    FROM steps
),
fates AS (
    SELECT station, month, value, if(rank > 1, 'superseded', 'impossible') AS fate
    FROM ranked WHERE rank > 1 OR value NOT BETWEEN -130 AND 135
    UNION ALL
    SELECT station, month, value, CASE
        WHEN since <= 10800 AND until <= 10800
            AND (least(rise, fall) > 20 OR greatest(rise, fall) < -20) THEN 'spike'
        WHEN count(*) OVER run >= 4 AND max(second) OVER run - min(second) OVER run >= 64800
            THEN 'stuck'
        ELSE 'kept' END
    FROM runs WINDOW run AS (PARTITION BY station, run)
)
SELECT station, month, count(*) FILTER (fate = 'superseded') AS superseded,
       count(*) FILTER (fate = 'impossible') AS impossible,
       count(*) FILTER (fate = 'spike') AS spikes, count(*) FILTER (fate = 'stuck') AS stuck,
       count(*) FILTER (fate = 'kept') AS kept,
       avg(value) AS raw_mean, avg(value) FILTER (fate = 'kept') AS clean_mean
FROM fates GROUP BY ALL
"""
