"""Streaming jobs that process whole files: incoming archives and repeated downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotach.functions.numbers import to_number
from isotach.joins import null_safe_join, filter_newer_records, get_latest_records
from isotach.operators.heatmaps import heatmap_points
from isotach.operators.means import (
    series_mean_columns,
    monthly_series,
    unpivot_measures,
)
from isotach.operators.observations import dated_readings
from isotach.plans.upkeep import LOCATION_MONTH_KEY, apply_downloads
from isotach.schema import (
    COORDINATES,
    FIELDS,
    LOCATION,
    WIND_SPEED,
    build_string_schema,
)
from isotach.sources.archives import parse_archives
from isotach.sources.files import list_visible_files, read_folder_stream
from isotach.sources.parts import year_partition_expr, read_matching_rows
from isotach.sources.station_csv import flag_undated, problems, records, with_status
from isotach.sources.store import Store
from isotach.streaming.runner import (
    validate_checkpoint,
    commit_batches,
    with_trigger_and_checkpoint,
)
from isotach.workspace import checkpoint, run_concurrently, spooled

MEMBER_MONTH = ["member", "month"]
ARRIVAL_ORDER = ["arrived_at", "archive_name"]


def ingest_arrivals(
    spark: SparkSession,
    landing_dir: str,
    output: str,
    every: str | None = None,
    suffix: str = ".zip",
) -> StreamingQuery:
    """Start appending the records of each new archive in ``landing_dir`` to a table, exactly once.

    Archives are tracked by name and must be moved into the directory atomically. A bad archive or
    member is quarantined without failing the query. Use :func:`read_ingested` to read the result.
    """
    validate_checkpoint(Store(spark, output))
    archives = read_folder_stream(spark, landing_dir, suffix).withColumnRenamed(
        "path", "archive_name"
    )
    writer = with_status(parse_archives(archives)).writeStream.partitionBy("status")
    query = with_trigger_and_checkpoint(writer, output, every).start(
        f"{output}/observations", format="parquet"
    )
    quarantine_empty_archives(spark, landing_dir, output, suffix)
    return query


def quarantine_empty_archives(
    spark: SparkSession, landing_dir: str, output: str, suffix: str = ".zip"
) -> None:
    """Quarantine each zero-byte file in ``landing_dir`` once, since file streams skip them.

    :func:`ingest_arrivals` calls this at startup. Call it periodically while that job is running.
    """
    store = Store(spark, output)
    original_notes = dict(store.notes)
    validate_checkpoint(store)
    empty_files_df = list_visible_files(spark, landing_dir, suffix).filter(
        F.col("size") == 0
    )
    empty_files_df = empty_files_df.select(F.col("path").alias("archive_name"))
    if "empty_archives" in store:
        empty_files_df = empty_files_df.subtract(store.read("empty_archives"))
    if has_new_files := not empty_files_df.isEmpty():
        store.append("empty_archives", empty_files_df)
    if has_new_files or store.notes != original_notes:
        store.commit()


def read_ingested(
    spark: SparkSession, output: str, status: str = "accepted"
) -> DataFrame:
    """Read ingested records with their source columns, or errors if ``status="quarantined"``."""
    schema = build_string_schema(
        ["archive_name", "member", "problem", *FIELDS, "status"]
    )
    df = spark.read.schema(schema).parquet(f"{output}/observations")
    df = df.filter(F.col("status") == status).drop("status")
    if status == "quarantined" and "empty_archives" in (store := Store(spark, output)):
        problem = F.lit("unreadable_archive: the file is empty")
        empty_files_df = store.read("empty_archives").withColumn("problem", problem)
        return df.unionByName(empty_files_df, allowMissingColumns=True)
    return df


def keep_heatmap(
    archives: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start maintaining one wind ``heatmap`` across all archives, which must have ``arrived_at``.

    Station files are redelivered as they grow. Only the latest archive's ``sums`` are kept for each
    member name and month, which avoids double counting and rereading old archives. Each batch reads
    the sums for the years it covers and updates the ``series`` of the affected locations.
    """
    return commit_batches(archives, output, _update_heatmap, every)


def keep_current_downloads(
    files: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start maintaining ``records`` and monthly ``means`` for each station file's latest download."""
    return commit_batches(files, output, apply_downloads, every)


def _update_heatmap(store: Store, archives: DataFrame) -> None:
    with spooled(
        parse_archives(archives, ["DATE", *COORDINATES, WIND_SPEED])
    ) as parsed_df:
        latest_df = get_latest_records(
            _aggregate_member_sums(records(parsed_df)), MEMBER_MONTH, ARRIVAL_ORDER
        )
        invalid_df = problems(flag_undated(parsed_df))
        incoming_df, _ = run_concurrently(
            store.spark,
            lambda: checkpoint(latest_df),
            lambda: store.append(
                "quarantine", invalid_df, year_partition_expr(store.spark, "arrived_at")
            ),
        )
    _update_series(store, *_update_monthly_sums(store, incoming_df))
    wind_df = store.read("series").select(*LOCATION, WIND_SPEED)
    store.replace("heatmap", heatmap_points(unpivot_measures(wind_df, [WIND_SPEED])))


def _update_monthly_sums(
    store: Store, incoming_df: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Upsert monthly sums and return the current sums and keys of the affected location-months.

    The keys are ``None`` on the initial load, when all location-months are affected.
    """
    if "sums" not in store:
        store.create("sums", incoming_df, year_partition_expr(store.spark, "month"))
        return _explode_location_sums(incoming_df), None
    existing_df = checkpoint(
        read_matching_rows(incoming_df, store, "sums", MEMBER_MONTH)
    )
    store.upsert(
        "sums",
        filter_newer_records(incoming_df, existing_df, MEMBER_MONTH, ARRIVAL_ORDER),
        MEMBER_MONTH,
    )
    affected_keys_df = checkpoint(
        _explode_location_sums(incoming_df.unionByName(existing_df))
        .select(LOCATION_MONTH_KEY)
        .distinct()
    )
    sums_df = _explode_location_sums(
        read_matching_rows(
            affected_keys_df.select("month").distinct(), store, "sums", ["month"]
        )
    )
    return (
        null_safe_join(
            sums_df,
            affected_keys_df,
            LOCATION_MONTH_KEY,
            "left_semi",
            affected_keys_df.count(),
        ),
        affected_keys_df,
    )


def _update_series(
    store: Store, sums_df: DataFrame, affected_keys_df: DataFrame | None
) -> None:
    mean = F.try_divide(F.sum("total"), F.sum("readings")).alias(WIND_SPEED)
    monthly_df = sums_df.groupBy(*LOCATION_MONTH_KEY).agg(mean)
    if affected_keys_df is not None:
        existing_df = read_matching_rows(affected_keys_df, store, "series", LOCATION)
        existing_monthly_df = existing_df.select(*LOCATION, F.inline("series"))
        monthly_df = monthly_df.unionByName(
            null_safe_join(
                existing_monthly_df, affected_keys_df, LOCATION_MONTH_KEY, "left_anti"
            )
        )
    series_df = monthly_series(monthly_df, [WIND_SPEED])
    store.upsert(
        "series",
        series_df.withColumns(series_mean_columns(series_df)),
        LOCATION,
        remove=affected_keys_df,
    )


def _explode_location_sums(sums_df: DataFrame) -> DataFrame:
    return sums_df.select("month", F.inline("sums"))


def _aggregate_member_sums(observations_df: DataFrame) -> DataFrame:
    """Return one row per member, month and delivery, with an array of per-location sums."""
    source_columns = {name: name for name in ("member", *ARRIVAL_ORDER)}
    return (
        dated_readings(observations_df, wind=to_number(WIND_SPEED), **source_columns)
        .groupBy(*MEMBER_MONTH, *ARRIVAL_ORDER, *LOCATION)
        .agg(F.count("wind").alias("readings"), F.sum("wind").alias("total"))
        .groupBy(*MEMBER_MONTH, *ARRIVAL_ORDER)
        .agg(F.collect_list(F.struct(*LOCATION, "readings", "total")).alias("sums"))
    )
