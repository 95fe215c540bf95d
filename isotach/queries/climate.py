"""Climate queries: diurnal cycles, anomalies, trends, degree days, precipitation, weather, cloud."""

from pyspark.sql import DataFrame, SparkSession

from isotach.operators import climate, sky
from isotach.queries.sql_fragments import OBSERVATIONS, number
from isotach.schema import HUMIDITY, PRECIPITATION, PRESSURE, SKY, WEATHER_TYPE
from isotach.sources.tables import load_observations


def daily_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate hourly reports into one weather summary per location and day.

    ``peak_at`` is the earliest timestamp with the day's maximum wind speed. The daily summary
    fields published by the stations are not used.
    """
    return climate.daily_summaries(load_observations(spark, tables))


DAILY_SUMMARIES_SQL = f"""{OBSERVATIONS}
SELECT lat, lon, day, count(*) AS reports, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS mean_temperature,
       avg(wind) AS mean_wind, max(wind) AS peak_wind,
       first(observed_at ORDER BY wind DESC, observed_at) FILTER (wind IS NOT NULL) AS peak_at
FROM dated GROUP BY ALL
"""


def diurnal_cycle(spark: SparkSession, tables: str) -> DataFrame:
    """Compute mean wind speed and temperature by hour of day for each location and season.

    Returns one row per location, season and hour of day, aggregated across all years. Seasons are
    labelled with their month initials, such as DJF.
    """
    return climate.diurnal_cycle(load_observations(spark, tables))


DIURNAL_CYCLE_SQL = f"""{OBSERVATIONS}
SELECT lat, lon, ['DJF', 'MAM', 'JJA', 'SON', 'DJF'][month(day) // 3 + 1] AS season,
       CAST(hour(observed_at) AS INT) AS hour, count(*) AS reports,
       avg(wind) AS mean_wind, avg(temperature) AS mean_temperature
FROM dated GROUP BY ALL
"""


def monthly_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Compute monthly mean temperature anomalies relative to each location's normal.

    The normal is the mean for that calendar month across all years. The anomaly is null if only one
    year is available.
    """
    return climate.monthly_anomalies(load_observations(spark, tables))


MONTHLY_ANOMALIES_SQL = f"""{OBSERVATIONS}
SELECT lat, lon, month, mean AS mean_temperature, count(*) OVER w AS years,
       avg(mean) OVER w AS normal, if(years > 1, mean - normal, NULL) AS anomaly
FROM monthly WHERE measure = 'DryBulbTemperature' AND readings > 0
WINDOW w AS (PARTITION BY lat, lon, month[6:])
"""


def temperature_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each location's temperature trend with the seasonal Theil-Sen estimator.

    The trend is the median change per year over all pairs of means for the same calendar month.
    Locations with no such pair are omitted.
    """
    return climate.temperature_trends(load_observations(spark, tables))


TEMPERATURE_TRENDS_SQL = f"""{OBSERVATIONS},
means AS (
    SELECT lat, lon, CAST(month[:4] AS INT) AS year, month[6:] AS calendar_month, mean
    FROM monthly WHERE measure = 'DryBulbTemperature' AND readings > 0
)
SELECT a.lat, a.lon, count(*) AS pairs,
       median((b.mean - a.mean) / (b.year - a.year)) AS trend_per_year
FROM means a JOIN means b USING (calendar_month)
WHERE a.lat IS NOT DISTINCT FROM b.lat AND a.lon IS NOT DISTINCT FROM b.lon AND a.year < b.year
GROUP BY ALL
"""


def monthly_degree_days(spark: SparkSession, tables: str) -> DataFrame:
    """Compute heating and cooling degree days per location and month, with year-to-date totals.

    Daily temperature is the midpoint of the minimum and maximum, and the base temperature is 65
    degrees Fahrenheit. Missing days are not imputed.
    """
    return climate.monthly_degree_days(load_observations(spark, tables))


MONTHLY_DEGREE_DAYS_SQL = f"""{OBSERVATIONS},
daily AS (
    SELECT lat, lon, month, day, (min(temperature) + max(temperature)) / 2 AS middle
    FROM dated WHERE temperature IS NOT NULL GROUP BY ALL
)
SELECT *, sum(heating) OVER w AS heating_to_date, sum(cooling) OVER w AS cooling_to_date
FROM (SELECT lat, lon, month, count(*) AS days, sum(greatest(65 - middle, 0)) AS heating,
             sum(greatest(middle - 65, 0)) AS cooling
      FROM daily GROUP BY ALL)
WINDOW w AS (PARTITION BY lat, lon, month[:4] ORDER BY month)
"""


def monthly_precipitation(spark: SparkSession, tables: str) -> DataFrame:
    """Sum precipitation per location and month without double-counting overlapping reports.

    Each hour contributes its maximum reported amount. Trace amounts are treated as zero and counted
    separately in ``trace_hours``.
    """
    return climate.monthly_precipitation(load_observations(spark, tables))


MONTHLY_PRECIPITATION_SQL = f"""{OBSERVATIONS},
hourly AS (
    SELECT lat, lon, month, day, hour(observed_at), max(amount) AS amount, bool_or(trace) AS trace
    FROM (SELECT *, trim({PRECIPITATION}, ' ') = 'T' AS trace,
                 if(trace, 0, {number(PRECIPITATION)}) AS amount FROM dated)
    WHERE amount >= 0 GROUP BY ALL
)
SELECT lat, lon, month, count(*) AS hours, sum(amount) AS total,
       count(*) FILTER (amount > 0) AS wet_hours,
       count(*) FILTER (amount = 0 AND trace) AS trace_hours, max(day_total) AS wettest_day_total
FROM (SELECT *, sum(amount) OVER (PARTITION BY lat, lon, day) AS day_total FROM hourly)
GROUP BY ALL
"""


def weather_type_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Count hours and days with rain, snow, fog and other weather from the present-weather codes.

    Returns one row per location, month and two-letter ``code``. ``heavy_hours`` counts the hours in
    which the code has a ``+`` prefix.
    """
    return sky.weather_type_frequencies(load_observations(spark, tables))


WEATHER_TYPE_FREQUENCIES_SQL = f"""{OBSERVATIONS}
SELECT lat, lon, month, ltrim(piece, '+-')[:2] AS code, count(DISTINCT hour) AS hours,
       count(DISTINCT hour) FILTER (piece LIKE '+%') AS heavy_hours, count(DISTINCT day) AS days
FROM (SELECT *, date_trunc('hour', observed_at) AS hour,
             unnest(string_split(split_part({WEATHER_TYPE}, '|', 1), ' ')) AS piece FROM dated)
WHERE regexp_full_match(piece, '[+-]?[A-Z][A-Z]:[0-9]+') GROUP BY ALL
"""


def cloud_ceilings(spark: SparkSession, tables: str) -> DataFrame:
    """Parse cloud layers and count low-ceiling reports per location and month.

    The ceiling is the lowest broken, overcast or obscured layer. It counts as low below 1,000 feet.
    """
    return sky.cloud_ceilings(load_observations(spark, tables))


CLOUD_CEILINGS_SQL = f"""{OBSERVATIONS},
ceilings AS (
    SELECT *, 100 * list_min([TRY_CAST(pieces[i + 1] AS INT) FOR i IN range(1, len(pieces))
                              IF regexp_matches(pieces[i], '^(BKN|OVC|VV):')
                              AND regexp_full_match(pieces[i + 1], '[0-9][0-9]?[0-9]?')]) AS feet
    FROM (SELECT *, [p FOR p IN string_split({SKY}, ' ') IF p <> ''] AS pieces
          FROM dated WHERE {SKY} IS NOT NULL)
)
SELECT lat, lon, month, count(*) AS sky_reports, count(feet) AS ceiling_reports,
       count(*) FILTER (feet < 1000) AS low_reports, min(feet) AS lowest_feet
FROM ceilings GROUP BY ALL
"""


def measure_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute pairwise correlations of temperature, humidity, pressure and wind per location.

    Returns six rows per location, one per pair. The correlation is null if there are fewer than
    three readings or either measure is constant.
    """
    return climate.measure_correlations(load_observations(spark, tables))


MEASURE_CORRELATIONS_SQL = f"""{OBSERVATIONS},
pairs AS (
    SELECT lat, lon, unnest([1, 1, 1, 2, 2, 3]) AS i, unnest([2, 3, 4, 3, 4, 4]) AS j,
           ['DryBulbTemperature', 'RelativeHumidity', 'SeaLevelPressure', 'WindSpeed'] AS labels,
           [temperature, {number(HUMIDITY)}, {number(PRESSURE)}, wind] AS numbers
    FROM typed
)
SELECT lat, lon, labels[i] AS measure_a, labels[j] AS measure_b,
       count(numbers[i] + numbers[j]) AS readings,
       if(readings >= 3 AND isfinite(corr(numbers[i], numbers[j])),
          corr(numbers[i], numbers[j]), NULL) AS correlation
FROM pairs GROUP BY lat, lon, measure_a, measure_b
"""
