"""Queries that validate, load, compare and analyse downloaded station CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.functions.clock import is_valid_timestamp
from isotach.joins import null_safe_join
from isotach.operators.deliveries import file_revisions
from isotach.operators.means import explode_series
from isotach.operators.observations import readings
from isotach.operators.reports import report_key_columns
from isotach.plans import analysis, loading, upkeep
from isotach.queries.staging import downloads_to_csv_files, staged
from isotach.schema import FIELDS, LOCATION, WIND_SPEED
from isotach.sources import files
from isotach.sources.publishing import publish_files
from isotach.sources.station_csv import audit_station_files
from isotach.sources.tables import load_for_parsing, load_observations, load_table
from isotach.workspace import new_folder


def write_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish each download as a file, then read it back and fingerprint its content.

    One row per file, with its size and digest. Empty files are included. If the job fails, no files
    are published.
    """
    export_dir = f"{output or new_folder(spark, 'export')}/files"
    publish_files(_load_csv_files(spark, tables), export_dir)
    return files.fingerprint_content(files.read_folder(spark, export_dir))


def published_file_coverage(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the latest downloads by year, load them via the manifest and report their coverage.

    One row per ``path`` that has records, with the record count and the earliest and latest valid
    timestamps.
    """
    output = output or new_folder(spark, "published")
    loading.export_station_files(
        load_table(spark, tables, "station_files"), f"{output}/files"
    )
    time = F.when(is_valid_timestamp("DATE"), F.col("DATE").try_cast("timestamp_ntz"))
    records = loading.load_station_tree(spark, f"{output}/files", output)
    return records.groupBy("path").agg(
        F.count("*").alias("records"),
        F.min(time).alias("first_at"),
        F.max(time).alias("last_at"),
    )


def station_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Validate each file's header and count its malformed lines.

    One row per file. The ``verdict`` is ``accepted``, ``empty``, ``reordered`` or ``no_header``,
    and only accepted files have counts.
    """
    return audit_station_files(
        _load_station_files(spark, tables).select("file_id", "content")
    )


def read_observations(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the files into a 125-field table and return the main fields and a non-null field count.

    One row per record from files with a valid header. Nothing is trimmed, cast or deduplicated.
    Other files are quarantined with a rejection reason.
    """
    downloads = _load_station_files(spark, tables).select("file_id", "content")
    return loading.load_station_files(
        downloads, output or new_folder(spark, "loaded")
    ).select(
        "file_id",
        F.col("STATION").alias("station"),
        F.col("DATE").alias("date_text"),
        F.col("LATITUDE").alias("lat"),
        F.col("LONGITUDE").alias("lon"),
        F.col("NAME").alias("name"),
        F.col("REPORT_TYPE").alias("report_type"),
        F.col(WIND_SPEED).alias("wind_speed"),
        F.size(F.array_compact(F.array(FIELDS))).alias("filled"),
    )


def file_revision_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Diff consecutive downloads of a file for added, removed and corrected records.

    One row per accepted download that follows another with the same name and year. Line order,
    duplicate lines, quoting and line endings are ignored.
    """
    return file_revisions(_load_station_files(spark, tables))


def collect_location_readings(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Store the raw wind readings from staged files by location and count each distinct value.

    One row per location and raw value, including null and flagged values, with the location's total
    reading count.
    """
    output = output or new_folder(spark, "readings")
    with staged(_load_csv_files(spark, tables)) as staging_dir:
        stored_readings = analysis.collect_location_readings(spark, staging_dir, output)
    value_counts = (
        readings(stored_readings, reading=WIND_SPEED)
        .groupBy(*LOCATION, "reading")
        .agg(F.count("*").alias("occurrences"))
    )
    totals = value_counts.groupBy(*LOCATION).agg(
        F.sum("occurrences").alias("location_total")
    )
    return null_safe_join(value_counts, totals, LOCATION)


def store_monthly_series(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Compute monthly mean wind speeds from staged files and store them as JSON Lines.

    One row per location and month, with its ``pos`` in the stored series. A month that has records
    but no valid speed is kept, with a null mean.
    """
    with staged(_load_csv_files(spark, tables)) as staging_dir:
        series = analysis.store_monthly_series(
            spark, staging_dir, output or new_folder(spark, "series")
        )
    return explode_series(series).withColumnRenamed(WIND_SPEED, "mean_wind")


def merge_downloaded_reports(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert downloaded reports into the report table and return the action taken for each.

    One row per station, timestamp and report type. The ``action`` is ``inserted``, ``updated`` if
    the download is strictly newer than the stored row, or ``kept``.
    """
    output = output or new_folder(spark, "reports")
    upkeep.create_report_table(load_observations(spark, tables), output)
    upserted = upkeep.merge_downloads(_load_station_files(spark, tables), output)
    return upkeep.reports_with_actions(upserted, output).select(
        *report_key_columns(),
        "action",
        "version_at",
        F.col(WIND_SPEED).alias("wind_speed"),
    )


def _load_station_files(spark: SparkSession, tables: str) -> DataFrame:
    return load_for_parsing(spark, tables, "station_files")


def _load_csv_files(spark: SparkSession, tables: str) -> DataFrame:
    return downloads_to_csv_files(load_table(spark, tables, "station_files"))
