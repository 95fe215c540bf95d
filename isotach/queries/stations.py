"""Station network queries: catalog, location history, outages and proximity."""

from pyspark.sql import DataFrame, SparkSession

from isotach.operators import profiling, proximity, stations
from isotach.operators.observations import places
from isotach.queries.sql_fragments import OBSERVATIONS, distance_km
from isotach.sources.store import publish
from isotach.sources.tables import load_observations
from isotach.workspace import new_folder


def station_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """List each station's current name and location, period of record and activity counts.

    One row per station. Name and location each come from the latest report where they are non-null.
    """
    return stations.station_catalog(load_observations(spark, tables))


STATION_CATALOG_SQL = f"""{OBSERVATIONS}
SELECT station, last(NAME ORDER BY observed_at, NAME) FILTER (NAME IS NOT NULL) AS name,
       last(lat ORDER BY observed_at, lat, lon) FILTER (lat || lon IS NOT NULL) AS lat,
       last(lon ORDER BY observed_at, lat, lon) FILTER (lat || lon IS NOT NULL) AS lon,
       min(observed_at) AS first_at, max(observed_at) AS last_at, count(*) AS reports,
       count(DISTINCT day) AS active_days
FROM reported GROUP BY station
"""


def station_location_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build each station's SCD Type 2 location history, since a move splits its series on the map.

    One row per contiguous period at a location. Any change in the coordinate strings starts a new
    ``period``, including reformatting or a return to an earlier location. The current period has a
    null ``valid_to``.
    """
    return stations.station_location_history(load_observations(spark, tables))


STATION_LOCATION_HISTORY_SQL = f"""{OBSERVATIONS},
moves AS (
    FROM (SELECT station, observed_at, min([lat, lon]) AS place
          FROM reported WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL)
    QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY station ORDER BY observed_at)
)
SELECT station, CAST(row_number() OVER w AS INT) AS period, place[1] AS lat, place[2] AS lon,
       observed_at AS valid_from, lead(observed_at) OVER w AS valid_to
FROM moves WINDOW w AS (PARTITION BY station ORDER BY observed_at)
"""


def shared_points(spark: SparkSession, tables: str) -> DataFrame:
    """Find map points with multiple stations or multiple string representations.

    One row per point, compared numerically, with counts of representations, stations and reports.
    """
    return stations.shared_points(load_observations(spark, tables))


SHARED_POINTS_SQL = f"""{OBSERVATIONS}
SELECT x + 0.0 AS x, y + 0.0 AS y, count(DISTINCT (lat, lon)) AS spellings,
       count(DISTINCT STATION) AS stations, count(*) AS reports
FROM typed WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL HAVING spellings > 1 OR stations > 1
"""


def reporting_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find outages in which a station sent no report for more than a day.

    One row per gap between consecutive reports, measured in the station's local time.
    """
    return stations.reporting_gaps(load_observations(spark, tables))


REPORTING_GAPS_SQL = f"""{OBSERVATIONS}
SELECT station, lag(observed_at) OVER (PARTITION BY station ORDER BY observed_at) AS gap_start,
       observed_at AS gap_end, date_diff('second', gap_start, gap_end) AS gap_seconds
FROM reported QUALIFY gap_seconds > 86400
"""


def approx_network_coverage(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct stations and station-hours by month, year and overall from stored sketches.

    One row per ``period``. Report counts are exact; the estimates have a standard error of 0.8
    percent.
    """
    sketches = profiling.monthly_sketches(load_observations(spark, tables))
    stored_sketches = publish(
        sketches, output or new_folder(spark, "coverage"), "monthly_sketches"
    )
    return profiling.network_coverage(stored_sketches)


def nearest_locations(spark: SparkSession, tables: str) -> DataFrame:
    """Find each location's five nearest neighbours, with no distance limit.

    Neighbours are ranked by great-circle distance in whole metres, then by coordinate strings. The
    same point with differently formatted coordinates is a neighbour at distance 0.
    """
    return proximity.nearest_locations(places(load_observations(spark, tables)))


NEAREST_LOCATIONS_SQL = f"""{OBSERVATIONS},
pairs AS (
    SELECT a.lat, a.lon, b.lat AS neighbour_lat, b.lon AS neighbour_lon,
           CAST(round(1000 * {distance_km("a", "b")}) AS BIGINT) AS distance_m
    FROM places a JOIN places b ON (a.lat, a.lon) <> (b.lat, b.lon)
)
SELECT lat, lon, CAST(row_number() OVER w AS INT) AS rank, neighbour_lat, neighbour_lon, distance_m
FROM pairs WINDOW w AS (PARTITION BY lat, lon ORDER BY distance_m, neighbour_lat, neighbour_lon)
QUALIFY rank <= 5
"""


def location_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster nearby locations so that a dense area can be weighted as one site.

    One row per location with valid coordinates. Clusters are connected components, with edges
    between locations at most 25 km apart. Each is identified by its lexicographically smallest
    location.
    """
    return proximity.location_clusters(places(load_observations(spark, tables)))


LOCATION_CLUSTERS_SQL = f"""{OBSERVATIONS},
links AS MATERIALIZED (
    SELECT [a.lat, a.lon] AS member, [b.lat, b.lon] AS other
    FROM places a JOIN places b ON {distance_km("a", "b")} <= 25
),
chains AS (
    FROM links UNION SELECT c.member, l.other FROM chains c JOIN links l ON l.member = c.other
)
SELECT member[1] AS lat, member[2] AS lon, min(other)[1] AS cluster_lat,
       min(other)[2] AS cluster_lon, count(*) AS cluster_size
FROM chains GROUP BY member
"""


def station_lineages(spark: SparkSession, tables: str) -> DataFrame:
    """Link station IDs that share coordinates so that a renumbered station has a single history.

    One row per station. A lineage is identified by its smallest station ID.
    """
    return stations.station_lineages(load_observations(spark, tables))


STATION_LINEAGES_SQL = f"""{OBSERVATIONS},
visits AS MATERIALIZED (
    SELECT DISTINCT STATION AS station, lat, lon, on_globe AND (x <> 0 OR y <> 0) AS real
    FROM typed WHERE STATION IS NOT NULL
),
chains AS (
    SELECT station, station AS other FROM visits
    UNION
    SELECT c.station, b.station
    FROM chains c JOIN visits a ON a.station = c.other AND a.real JOIN visits b USING (lat, lon)
)
SELECT station, min(other) AS lineage, count(*) AS lineage_size FROM chains GROUP BY station
"""
