"""Wind queries: rankings, rollups, resampled series, episodes, directions and distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.joins import null_safe_join
from isotach.operators import means, storms, wind
from isotach.operators.sampling import sample_readings
from isotach.queries.sql_fragments import OBSERVATIONS, distance_km, number
from isotach.schema import LOCATION, WIND_DIRECTION
from isotach.sources.store import publish
from isotach.sources.tables import load_observations
from isotach.workspace import checkpoint, new_folder


def windiest_locations_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten locations by mean wind speed for each month.

    Only locations with valid coordinates and at least ten speed readings that month are ranked.
    Ties are broken by coordinate strings.
    """
    return means.windiest_locations(load_observations(spark, tables))


WINDIEST_LOCATIONS_BY_MONTH_SQL = f"""{OBSERVATIONS}
SELECT month, CAST(row_number() OVER w AS INT) AS rank, lat, lon, readings, mean AS mean_wind
FROM monthly WHERE measure = 'WindSpeed' AND on_globe AND readings >= 10
WINDOW w AS (PARTITION BY month ORDER BY round(mean, 6) DESC, lat, lon) QUALIFY rank <= 10
"""


def period_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate wind speed by location, by year, by both and overall, weighting months equally.

    ``level`` identifies the grouping set, which distinguishes a null coordinate from a total.
    """
    return means.period_rollup(load_observations(spark, tables))


PERIOD_ROLLUP_SQL = f"""{OBSERVATIONS}
SELECT ['location_year', 'location', 'year', 'all'][grouping(lat, year) + 1] AS level,
       lat, lon, year, count(*) AS months, CAST(sum(readings) AS BIGINT) AS readings,
       avg(mean) AS mean_wind, max(mean) AS highest_month
FROM (SELECT *, CAST(month[:4] AS INT) AS year
      FROM monthly WHERE measure = 'WindSpeed' AND readings > 0)
GROUP BY CUBE ((lat, lon), year) HAVING months > 0
"""


def hourly_series_filled(spark: SparkSession, tables: str) -> DataFrame:
    """Resample irregular wind reports to an hourly series, interpolating short gaps.

    Each observed hour holds its mean speed. Gaps between observed hours at most six hours apart are
    linearly interpolated; longer gaps are not filled.
    """
    return wind.hourly_series(load_observations(spark, tables))


HOURLY_SERIES_FILLED_SQL = f"""{OBSERVATIONS},
spans AS (
    SELECT *, coalesce(lead(wind) OVER w - wind, 0) AS rise,
           date_diff('hour', hour, lead(hour) OVER w) AS gap, if(gap <= 6, gap, 1) AS steps
    FROM (SELECT lat, lon, date_trunc('hour', observed_at) AS hour, avg(wind) AS wind
          FROM dated WHERE wind IS NOT NULL GROUP BY ALL)
    WINDOW w AS (PARTITION BY lat, lon ORDER BY hour)
)
SELECT lat, lon, hour + to_hours(step) AS hour_start, wind + rise * step / steps AS wind,
       step > 0 AS interpolated
FROM (SELECT *, unnest(range(steps)) AS step FROM spans)
"""


def rolling_wind_24h(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the trailing 24-hour mean and peak wind speed per location and report timestamp.

    The window uses wall-clock time at second precision. It includes its end but not its start.
    """
    return wind.rolling_wind(load_observations(spark, tables))


ROLLING_WIND_24H_SQL = f"""{OBSERVATIONS}
SELECT DISTINCT ON (lat, lon, observed_at) lat, lon, observed_at, count(*) OVER w AS readings,
       avg(wind) OVER w AS mean_wind, max(wind) OVER w AS peak_wind
FROM dated WHERE wind IS NOT NULL
WINDOW w AS (PARTITION BY lat, lon ORDER BY observed_at RANGE INTERVAL 86399 SECOND PRECEDING)
"""


def high_wind_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Find each location's high-wind episodes, with their duration and peak speed.

    An episode continues while the speed is at least 25 mph and consecutive readings are at most
    three hours apart. If readings share a timestamp, the maximum speed is used.
    """
    return wind.high_wind_episodes(load_observations(spark, tables))


HIGH_WIND_EPISODES_SQL = f"""{OBSERVATIONS},
marked AS (
    SELECT *, if(lag(wind) OVER w >= 25
                 AND lag(observed_at) OVER w >= observed_at - INTERVAL 3 HOUR, 0, 1) AS begins
    FROM (SELECT lat, lon, observed_at, max(wind) AS wind
          FROM dated WHERE wind IS NOT NULL GROUP BY ALL)
    WINDOW w AS (PARTITION BY lat, lon ORDER BY observed_at)
)
SELECT lat, lon, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS readings,
       max(wind) AS peak_wind, first(observed_at ORDER BY wind DESC, observed_at) AS peak_at
FROM (SELECT *, sum(begins) OVER (PARTITION BY lat, lon ORDER BY observed_at) AS run FROM marked)
WHERE wind >= 25 GROUP BY lat, lon, run
"""


def wind_rose(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each location's wind frequency distribution by compass sector and speed band.

    One row per observed combination of location, ``sector`` and ``band``. The sectors are the eight
    compass points plus CALM and UNKNOWN.
    """
    return wind.wind_rose(load_observations(spark, tables))


WIND_ROSE_SQL = f"""{OBSERVATIONS},
classed AS (
    SELECT lat, lon, {number(WIND_DIRECTION)} AS direction,
           CASE WHEN wind = 0 THEN 'CALM'
                WHEN direction BETWEEN 0 AND 360
                THEN string_split('N NE E SE S SW W NW N', ' ')[round(direction / 45)::INT + 1]
                ELSE 'UNKNOWN' END AS sector,
           list_max([b FOR b IN [0, 5, 10, 20, 30] IF b <= wind]) AS band
    FROM typed WHERE wind >= 0
)
SELECT lat, lon, sector, band, count(*) AS readings,
       count(*) / sum(count(*)) OVER (PARTITION BY lat, lon) AS share
FROM classed GROUP BY lat, lon, sector, band
"""


def monthly_wind_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Compute monthly mean wind vectors, since an arithmetic mean of directions is misleading.

    One row per location and month. ``steadiness`` ranges from 0 (the vectors cancel out) to 1 (all
    have the same direction).
    """
    return wind.monthly_wind_vectors(load_observations(spark, tables))


MONTHLY_WIND_VECTORS_SQL = f"""{OBSERVATIONS}
SELECT lat, lon, month, count(*) AS readings, avg(-wind * sin(radians(direction))) AS eastward,
       avg(-wind * cos(radians(direction))) AS northward, avg(wind) AS mean_speed,
       sqrt(eastward ** 2 + northward ** 2) / nullif(mean_speed, 0) AS steadiness
FROM (SELECT *, {number(WIND_DIRECTION)} AS direction FROM dated)
WHERE wind >= 0 AND direction BETWEEN 0 AND 360 GROUP BY lat, lon, month
"""


def approx_wind_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the median and upper percentiles of wind speed using bounded-size sketches.

    One row per location with speed readings. The rank error is at most 0.05 percent.
    """
    return wind.wind_percentiles(load_observations(spark, tables))


def sampled_location_means(
    spark: SparkSession, tables: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Preview the wind heatmap from a stored random sample of 200 readings per location.

    Readings are sampled without replacement, so the mean is exact for locations with at most 200.
    The sample is deterministic for a given ``seed``.
    """
    speed_counts = checkpoint(wind.wind_speed_counts(load_observations(spark, tables)))
    sample = sample_readings(speed_counts, seed=seed)
    stored_sample = publish(
        sample, output or new_folder(spark, "sample"), "sampled_readings"
    )
    totals = speed_counts.groupBy(*LOCATION).agg(F.sum("readings").alias("readings"))
    estimates = stored_sample.groupBy(*LOCATION).agg(
        F.count("*").alias("sampled"), F.avg("value").alias("sample_mean")
    )
    return null_safe_join(totals, estimates, LOCATION)


def storm_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster readings of 25 mph or more into storms, linking those within 100 km and three hours.

    One row per storm that spans at least two locations, with its duration, extent and peak speed.
    """
    return storms.storm_catalog(load_observations(spark, tables))


STORM_CATALOG_SQL = f"""{OBSERVATIONS},
sightings AS (
    SELECT *, row_number() OVER (ORDER BY observed_at, lat, lon) AS id
    FROM (SELECT observed_at, lat, lon, x, y, max(wind) AS speed
          FROM dated WHERE on_globe AND wind BETWEEN 25 AND 200 GROUP BY ALL)
),
links AS (
    SELECT a.id, b.id AS other FROM sightings a JOIN sightings b
    ON b.observed_at BETWEEN a.observed_at - INTERVAL 3 HOURS AND a.observed_at + INTERVAL 3 HOURS
    WHERE {distance_km("a", "b")} <= 100
),
reached(id, origin) AS (
    SELECT id, id FROM links GROUP BY id HAVING min(other) = id
    UNION SELECT other, origin FROM reached JOIN links USING (id)
)
SELECT min(observed_at) AS started_at, arg_min(lat, id) AS first_lat, arg_min(lon, id) AS first_lon,
       max(observed_at) AS ended_at, count(*) AS sightings,
       count(DISTINCT (lat, lon)) AS locations, max(speed) AS peak_wind
FROM sightings JOIN (SELECT id, min(origin) AS storm FROM reached GROUP BY id) USING (id)
GROUP BY storm HAVING locations > 1
"""


def wind_at_places(spark: SparkSession, tables: str) -> DataFrame:
    """Impute missing wind speeds from the nearest reading in the preceding three hours.

    One row per valid location and timestamp that has reports but no speed. The source must be
    within 100 km and may be the same location. If there is no match, the source columns are null.
    """
    wind_reports = checkpoint(wind.reported_winds(load_observations(spark, tables)))
    return wind.wind_at_places(
        wind_reports.filter(F.isnull("value")).drop("value"), wind_reports
    )


WIND_AT_PLACES_SQL = f"""{OBSERVATIONS},
moments AS (
    SELECT lat, lon, x, y, observed_at, max(wind) AS wind FROM dated WHERE on_globe GROUP BY ALL
),
offers AS (
    SELECT a.lat, a.lon, a.observed_at, b.lat AS source_lat, b.lon AS source_lon,
           b.observed_at AS source_at, {distance_km("a", "b")} AS km,
           CAST(round(km * 1000) AS BIGINT) AS distance_m, b.wind AS wind_speed
    FROM moments a JOIN moments b
      ON b.observed_at BETWEEN a.observed_at - INTERVAL 3 HOUR AND a.observed_at
    WHERE a.wind IS NULL AND b.wind IS NOT NULL AND km <= 100
    UNION ALL BY NAME
    SELECT lat, lon, observed_at FROM moments WHERE wind IS NULL
)
SELECT DISTINCT ON (lat, lon, observed_at) * EXCLUDE (km)
FROM offers ORDER BY distance_m NULLS LAST, source_at DESC, source_lat, source_lon
"""
