"""Queries that backfill the streaming jobs from stored tables in multiple micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotach.functions.clock import to_epoch_seconds
from isotach.operators.heatmaps import SCALE_COLUMNS
from isotach.plans.analysis import KEPT_FIELDS
from isotach.queries.sql_fragments import OBSERVATIONS
from isotach.queries.staging import archives_to_zip_files, restore_archive_names
from isotach.schema import LOCATION, TEMPERATURE, WIND_SPEED
from isotach.sources.files import write_files
from isotach.sources.store import Store
from isotach.sources.tables import load_table
from isotach.streaming import deliveries, observations
from isotach.streaming.runner import replay_table
from isotach.workspace import new_folder

STREAMED_FIELDS = [*KEPT_FIELDS, "REPORT_TYPE", WIND_SPEED, TEMPERATURE, "arrived_at"]


def ingest_arrivals(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Ingest each archive exactly once, in two batches with a stream restart between them.

    One row per record, with its source archive and member. A file that is delivered in two archives
    appears under both.
    """
    output = output or new_folder(spark, "ingested")
    archives = load_table(spark, tables, "zip_archives")
    arrival = to_epoch_seconds("arrived_at")
    latest_expr = F.max(F.struct("arrived_at", "archive_name"))["archive_name"]
    midpoint, latest_name = archives.agg(
        (F.min(arrival) + F.max(arrival)) / 2, latest_expr
    ).first()
    in_second_batch = (arrival > midpoint) | (F.col("archive_name") == latest_name)
    # The stream tracks processed archives by path, so a restart must use the same directory.
    landing_dir = f"{output}/landing"
    for batch_filter in (~in_second_batch, in_second_batch):
        write_files(archives_to_zip_files(archives.filter(batch_filter)), landing_dir)
        deliveries.ingest_arrivals(
            spark, landing_dir, output, suffix=""
        ).awaitTermination()
    return restore_archive_names(deliveries.read_ingested(spark, output)).select(
        "archive_name",
        "member",
        F.col("STATION").alias("station"),
        F.col("DATE").alias("date_text"),
        F.col("LATITUDE").alias("lat"),
        F.col("LONGITUDE").alias("lon"),
        F.col(WIND_SPEED).alias("wind_speed"),
    )


def stream_heatmap(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain one wind heatmap across all archives without double-counting redelivered files.

    One row per location. For each member name and month, only the latest archive with matching
    records is used.
    """
    store = _run_stream_to_completion(
        deliveries.keep_heatmap, spark, tables, output, "zip_archives"
    )
    return store.read("heatmap").select(*LOCATION, *SCALE_COLUMNS)


def replace_refetched_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain monthly mean wind speeds as each new download of a file replaces the previous one.

    One row per location and month with current records. A rejected download replaces nothing, and
    an accepted download with no records removes all of that file's previous records.
    """
    store = _run_stream_to_completion(
        deliveries.keep_current_downloads, spark, tables, output, "station_files"
    )
    return store.read("means")


def stream_monthly_means(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain monthly means per location, including arbitrarily late reports.

    One row per location and month, with the mean wind speed and temperature of all its reports.
    """
    return _run_stream_to_completion(
        observations.keep_monthly_means, spark, tables, output
    ).read("monthly_means")


STREAM_MONTHLY_MEANS_SQL = f"""{OBSERVATIONS}
SELECT lat, lon, month, count(*) AS reports, avg(wind) AS mean_wind,
       avg(temperature) AS mean_temperature
FROM dated GROUP BY ALL
"""


def stream_latest_wind(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain each station's latest wind reading from an out-of-order stream.

    One row per station. A correction replaces the latest reading; a late-arriving older reading
    does not.
    """
    return _run_stream_to_completion(
        observations.keep_latest_wind, spark, tables, output
    ).read("latest_wind")


STREAM_LATEST_WIND_SQL = f"""{OBSERVATIONS}
SELECT DISTINCT ON (station) station, observed_at, arrived_at, wind AS wind_speed
FROM reported WHERE wind IS NOT NULL ORDER BY observed_at DESC, arrived_at DESC, wind DESC
"""


def stream_distinct_reports(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Deduplicate a stream with repeated and redelivered rows, emitting each report exactly once.

    One row per station, timestamp and report type. Emitted rows are never updated.
    """
    store = _run_stream_to_completion(
        observations.keep_distinct_reports, spark, tables, output
    )
    return store.read("reports").drop("day")


def stream_wind_windows(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Aggregate wind speed over six-hour sliding windows and flag sustained high wind.

    One row per location and window, with a three-hour slide. ``alert`` is set when a window has at
    least two readings and none is below 25 mph.
    """
    store = _run_stream_to_completion(
        observations.keep_wind_windows, spark, tables, output
    )
    return store.read("windows").select(
        *LOCATION, "window_start", "readings", "mean_wind", "peak_wind", "alert"
    )


STREAM_WIND_WINDOWS_SQL = f"""{OBSERVATIONS}
SELECT lat, lon, time_bucket(INTERVAL 3 HOUR, observed_at) - to_hours(back) AS window_start,
       count(*) AS readings, avg(wind) AS mean_wind, max(wind) AS peak_wind,
       count(*) >= 2 AND min(wind) >= 25 AS alert
FROM (SELECT *, unnest([0, 3]) AS back FROM dated WHERE wind IS NOT NULL) GROUP BY ALL
"""


def stream_reporting_sessions(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Sessionize each station's reports, merging sessions when late reports fill a gap.

    One row per session. A gap of more than six hours starts a new session.
    """
    return _run_stream_to_completion(
        observations.keep_sessions, spark, tables, output
    ).read("sessions")


STREAM_REPORTING_SESSIONS_SQL = f"""{OBSERVATIONS},
marked AS (
    SELECT *, if(lag(observed_at) OVER w >= observed_at - INTERVAL 6 HOUR, 0, 1) AS begins
    FROM reported WINDOW w AS (PARTITION BY station ORDER BY observed_at)
)
SELECT station, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(*) AS reports
FROM (SELECT *, sum(begins) OVER (PARTITION BY station ORDER BY observed_at) AS run FROM marked)
GROUP BY station, run
"""


def _run_stream_to_completion(
    job: Callable[[DataFrame, str], StreamingQuery],
    spark: SparkSession,
    tables: str,
    output: str | None,
    table_name: str = "observations",
) -> Store:
    output = output or new_folder(spark, "stream")
    columns = STREAMED_FIELDS if table_name == "observations" else ["*"]
    job(
        replay_table(spark, tables, table_name, output, columns), output
    ).awaitTermination()
    return Store(spark, output)
