"""Keep stored tables up to date as reports are corrected and files are re-downloaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.functions.numbers import to_number
from isotach.joins import null_safe_join, filter_newer_records, get_latest_records
from isotach.operators.deliveries import DOWNLOAD_ORDER, STATION_FILE_KEY
from isotach.operators.observations import dated_readings
from isotach.operators.reports import (
    REPORT_KEY,
    aggregate_latest_reports,
    get_latest_reports,
    get_rejected_rows,
    filter_valid_reports,
)
from isotach.schema import LOCATION, TEMPERATURE, WIND_SPEED
from isotach.sources.parts import year_partition_expr, read_matching_rows
from isotach.sources.station_csv import filter_accepted_files, read_observations
from isotach.sources.store import Store
from isotach.workspace import checkpoint, run_concurrently, spooled

LOCATION_MONTH_KEY = [*LOCATION, "month"]


def compact_reports(observations: DataFrame, output: str) -> DataFrame:
    """Write and return ``reports``, deduplicated to the full latest-arriving row per report.

    Ties within a load are broken by the greater wind string, then the greater temperature string.
    Rows that are not valid reports are written to the ``quarantine`` table.
    """
    store = Store(observations.sparkSession, output)
    store.replace_all(
        reports=get_latest_reports(
            observations, ["arrived_at", WIND_SPEED, TEMPERATURE]
        ),
        quarantine=get_rejected_rows(observations),
    )
    store.commit()
    return store.read("reports")


def create_report_table(observations: DataFrame, output: str) -> None:
    """Create the ``reports`` table for :func:`merge_downloads`, versioned by arrival time."""
    reports = _with_version_timestamp(
        get_latest_reports(observations, ["arrived_at", WIND_SPEED]), "arrived_at"
    )
    reports = reports.withColumn(
        "replaced_version_at", F.lit(None).cast("timestamp_ntz")
    )
    store = Store(observations.sparkSession, output)
    partition_expr = year_partition_expr(store.spark, "DATE", "STATION")
    num_partitions = (
        filter_valid_reports(observations)
        .select(F.expr(partition_expr))
        .distinct()
        .count()
    )
    store.create("reports", reports, partition_expr, num_partitions)
    store.commit()


def merge_downloads(files: DataFrame, output: str) -> DataFrame:
    """Upsert the files' records into ``reports`` if they are new or strictly newer.

    Only those rows are written, with ``replaced_version_at`` set to the version they replace. Like
    the files, the table is partitioned by year and station, so only keys and versions from the
    matching partitions are read. Returns the written rows.
    """
    store = Store(files.sparkSession, output)
    downloaded = read_observations(files.select("fetched_at", "content"))
    latest_reports = _with_version_timestamp(
        aggregate_latest_reports(downloaded, ["fetched_at", WIND_SPEED]), "fetched_at"
    )
    version = F.col("version_at")
    replaced_version = F.col("replaced_version_at")
    with spooled(latest_reports) as incoming:
        existing = read_matching_rows(incoming, store, "reports", REPORT_KEY)
        existing = checkpoint(
            existing.select(*REPORT_KEY, version.alias("replaced_version_at"))
        )
        joined = null_safe_join(
            incoming, existing, REPORT_KEY, "left", existing.count()
        )
        upserts = joined.filter(
            replaced_version.isNull() | (replaced_version < version)
        )
        written = store.upsert("reports", upserts, REPORT_KEY)
    store.commit()
    return written


def reports_with_actions(written: DataFrame, output: str) -> DataFrame:
    """Return all reports, each with the ``action`` taken by the merge that produced ``written``."""
    action = F.when(F.isnull("replaced_version_at"), "inserted").otherwise("updated")
    actions = written.select(*REPORT_KEY, action.alias("action"))
    reports = Store(written.sparkSession, output).read("reports")
    merged = null_safe_join(reports, actions, REPORT_KEY, "left", actions.count())
    return merged.withColumn("action", F.coalesce("action", F.lit("kept")))


def apply_downloads(store: Store, files: DataFrame) -> None:
    """Upsert each station file's latest accepted download, replacing all data from older ones.

    The store holds the current download per name and year with its ``months`` (``files``), their
    ``records``, each file's ``sums`` per location and month, and the ``means`` across all files.
    Only the years and months affected by the old or new version of a file are read. The caller
    commits, so all four tables are updated atomically. Batches are idempotent and can be applied in
    any order.
    """
    incoming = filter_accepted_files(files).select(*STATION_FILE_KEY, *DOWNLOAD_ORDER)
    latest_files, stale_months = (
        checkpoint(get_latest_records(incoming, STATION_FILE_KEY, DOWNLOAD_ORDER)),
        None,
    )
    if "files" in store:
        existing = read_matching_rows(latest_files, store, "files", STATION_FILE_KEY)
        latest_files = checkpoint(
            filter_newer_records(
                latest_files, existing, STATION_FILE_KEY, DOWNLOAD_ORDER
            )
        )
        replaced_files = null_safe_join(
            existing, latest_files, STATION_FILE_KEY, "left_semi"
        )
        stale_months = checkpoint(
            replaced_files.select(*STATION_FILE_KEY, F.explode("months").alias("month"))
        )

    contents = null_safe_join(
        files,
        latest_files.select("file_id"),
        ["file_id"],
        "left_semi",
        latest_files.count(),
    )
    records = read_observations(contents.select(*STATION_FILE_KEY, "content"))
    partition_expr = year_partition_expr(store.spark, "data_year", "file_name")
    records = store.upsert(
        "records", records, STATION_FILE_KEY, latest_files, partition_expr
    )
    sums = checkpoint(_monthly_sums(records))
    months = sums.groupBy(*STATION_FILE_KEY).agg(F.collect_set("month").alias("months"))
    file_updates = null_safe_join(latest_files, months, STATION_FILE_KEY, "left")
    run_concurrently(
        store.spark,
        lambda: store.upsert(
            "files", file_updates, STATION_FILE_KEY, part=partition_expr
        ),
        lambda: _update_means(store, sums, stale_months),
    )


def _update_means(
    store: Store, sums: DataFrame, stale_months: DataFrame | None
) -> None:
    """Replace the per-file sums for ``stale_months`` with ``sums`` and recompute affected means."""
    file_month_key = [*STATION_FILE_KEY, "month"]
    affected_keys = None
    if stale_months is not None:
        stale_sums = read_matching_rows(stale_months, store, "sums", file_month_key)
        affected_keys = checkpoint(
            sums.unionByName(stale_sums).select(LOCATION_MONTH_KEY).distinct()
        )
    store.upsert(
        "sums",
        sums,
        file_month_key,
        stale_months,
        year_partition_expr(store.spark, "month"),
    )
    if affected_keys is not None:
        sums = read_matching_rows(affected_keys, store, "sums", LOCATION_MONTH_KEY)
    means = sums.groupBy(*LOCATION_MONTH_KEY).agg(
        F.sum("records").alias("records"),
        F.try_divide(F.sum("total"), F.sum("readings")).alias("mean_wind"),
    )
    store.upsert(
        "means",
        means,
        LOCATION_MONTH_KEY,
        affected_keys,
        year_partition_expr(store.spark, "month"),
    )


def _with_version_timestamp(reports: DataFrame, timestamp_column: str) -> DataFrame:
    return reports.withColumnRenamed(timestamp_column, "version_at").drop("versions")


def _monthly_sums(records: DataFrame) -> DataFrame:
    file_key_columns = {name: name for name in STATION_FILE_KEY}
    return (
        dated_readings(records, wind=to_number(WIND_SPEED), **file_key_columns)
        .groupBy(*STATION_FILE_KEY, *LOCATION_MONTH_KEY)
        .agg(
            F.count("*").alias("records"),
            F.count("wind").alias("readings"),
            F.sum("wind").alias("total"),
        )
    )
