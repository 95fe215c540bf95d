"""DuckDB SQL fragments shared by the SQL equivalents of the queries."""

from isotach.schema import HOURLY_MEASURES, TEMPERATURE, WIND_SPEED

HOURLY_COLUMN_LIST = ", ".join(HOURLY_MEASURES)


def number(expr: str) -> str:
    """Build SQL that parses a string expression as a double, or null if not a finite number."""
    trimmed = f"trim({expr}, ' ')"
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    value = f"TRY_CAST({trimmed} AS DOUBLE)"
    return f"if(regexp_full_match({trimmed}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def distance_km(a: str, b: str) -> str:
    """Build SQL for the haversine distance between two relations' ``x`` and ``y`` coordinates."""
    return f"""2 * 6371 * asin(least(1, sqrt(sin(radians({a}.y - {b}.y) / 2) ** 2
        + cos(radians({a}.y)) * cos(radians({b}.y)) * sin(radians({a}.x - {b}.x) / 2) ** 2)))"""


# WITH clause defining the shared CTEs over the observations. Unused CTEs are not evaluated.
OBSERVATIONS = f"""
WITH RECURSIVE
typed AS (
    SELECT *, LATITUDE AS lat, LONGITUDE AS lon,
           {number("LONGITUDE")} AS x, {number("LATITUDE")} AS y,
           coalesce(abs(x) <= 180 AND abs(y) <= 90, false) AS on_globe,
           {number(WIND_SPEED)} AS wind, {number(TEMPERATURE)} AS temperature,
           try_strptime("DATE", '%Y-%m-%dT%H:%M:%S') AS parsed,
           if(strftime(parsed, '%Y-%m-%dT%H:%M:%S') = "DATE" AND year(parsed) > 0, parsed, NULL)
               AS observed_at,
           CAST(observed_at AS DATE) AS day, strftime(observed_at, '%Y-%m') AS month
    FROM observations WHERE LATITUDE IS DISTINCT FROM 'LATITUDE'
),
dated AS (FROM typed WHERE observed_at IS NOT NULL),
reported AS (SELECT * RENAME (STATION AS station) FROM dated WHERE STATION IS NOT NULL),
places AS (SELECT DISTINCT lat, lon, x, y FROM typed WHERE on_globe),
texts AS (
    SELECT *, replace(field, 'Hourly', '') AS measure, {number("text")} AS number
    FROM typed UNPIVOT INCLUDE NULLS (text FOR field IN ({HOURLY_COLUMN_LIST}))
),
monthly AS (
    SELECT field, measure, lat, lon, x, y, on_globe, month,
           count(number) AS readings, avg(number) AS mean
    FROM texts WHERE month IS NOT NULL GROUP BY ALL
),
mapped AS (
    SELECT *, measure || ' Heatmap' AS title,
           min(value) OVER (PARTITION BY measure) AS vmin,
           max(value) OVER (PARTITION BY measure) AS vmax,
           if(vmax = vmin, value * 0, (value - vmin) / (vmax - vmin)) AS intensity
    FROM (SELECT field, measure, lat, lon, x, y, on_globe, avg(mean) AS value
          FROM monthly GROUP BY ALL)
)"""
