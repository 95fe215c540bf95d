"""Streaming jobs over observations. Each starts a query that maintains one table in ``output``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotach.functions.clock import HOUR, from_epoch_seconds, slot, to_epoch_seconds
from isotach.functions.numbers import to_number
from isotach.joins import null_safe_join
from isotach.operators.climate import monthly_weather
from isotach.operators.observations import dated_readings, station_readings
from isotach.operators.wind import STRONG_WIND_THRESHOLD
from isotach.schema import LOCATION, WIND_SPEED
from isotach.sources.parts import (
    month_partition_expr,
    year_partition_expr,
    read_matching_rows,
)
from isotach.sources.store import Store
from isotach.streaming.runner import commit_batches
from isotach.workspace import checkpoint

WINDOW_SLIDE = 3 * HOUR
SESSION_GAP = 6 * HOUR
REPORT_KEY_COLUMNS = ["day", "station", "observed_at", "report_type"]


def keep_monthly_means(
    stream: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``monthly_means``: mean wind speed and temperature per location and month."""

    def upsert(store: Store, updates_df: DataFrame) -> None:
        partition_expr = year_partition_expr(store.spark, "month")
        store.upsert(
            "monthly_means", updates_df, [*LOCATION, "month"], part=partition_expr
        )

    return commit_batches(monthly_weather(stream), output, upsert, every)


def keep_latest_wind(
    stream: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``latest_wind``: the latest wind speed per station. Corrections overwrite it."""
    reading = F.struct("observed_at", "arrived_at", "wind_speed")
    latest_df = (
        station_readings(
            stream, arrived_at="arrived_at", wind_speed=to_number(WIND_SPEED)
        )
        .dropna(subset="wind_speed")
        .groupBy("station")
        .agg(F.max(reading).alias("reading"))
        .select("station", "reading.*")
    )

    def upsert(store: Store, updates_df: DataFrame) -> None:
        store.upsert("latest_wind", updates_df, ["station"])

    return commit_batches(latest_df, output, upsert, every)


def keep_distinct_reports(
    stream: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``reports``: deduplicated reports as first seen, however late duplicates arrive."""
    reports_df = station_readings(
        stream, report_type="REPORT_TYPE", wind_speed=WIND_SPEED
    )
    return commit_batches(
        reports_df.select(*REPORT_KEY_COLUMNS, "wind_speed"),
        output,
        _append_new_reports,
        every,
    )


def keep_wind_windows(
    stream: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``windows``: wind statistics over six-hour windows that slide every three hours.

    ``alert`` is set if a window has at least two readings and all meet the strong wind threshold.
    """
    speeds_df = dated_readings(stream, wind=to_number(WIND_SPEED)).drop("day", "month")
    return commit_batches(speeds_df, output, _merge_windows, every)


def keep_sessions(
    stream: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``sessions``: session windows per station, split at gaps of more than six hours."""
    events_df = station_readings(stream).select("station", "observed_at")
    return commit_batches(events_df, output, _merge_sessions, every)


def _append_new_reports(store: Store, batch: DataFrame) -> None:
    """Append new reports, shuffling the batch once to both deduplicate and drop stored reports."""
    if "reports" in store:
        batch = checkpoint(batch)
    reports_df = batch.groupBy(_report_key()).agg(
        F.max("wind_speed").alias("wind_speed")
    )
    if "reports" in store:
        existing_df = _read_matching_days(batch, store, "reports", ["station"]).select(
            _report_key()
        )
        # Avoid an anti join: Spark may push it below the aggregation and shuffle every duplicate.
        flagged_df = existing_df.withColumn("stored", F.lit(True))
        reports_df = null_safe_join(
            reports_df, flagged_df, existing_df.columns, "left", never_null=True
        )
        reports_df = reports_df.filter(F.isnull("stored"))
    derived_columns = {
        "day": F.col("observed_at").cast("date"),
        "report_type": F.when(F.col("has_type"), F.col("type_text")),
    }
    reports_df = reports_df.withColumns(derived_columns).select(
        *REPORT_KEY_COLUMNS, "wind_speed"
    )
    store.append(
        "reports", reports_df, month_partition_expr(store.spark, "day", "station")
    )


def _report_key() -> list[Column]:
    """Return the non-null deduplication key. Sorting by station first compresses best."""
    return [
        F.col("station"),
        F.col("observed_at"),
        F.col("report_type").isNotNull().alias("has_type"),
        F.coalesce("report_type", F.lit("")).alias("type_text"),
    ]


def _read_matching_days(
    batch: DataFrame, store: Store, table_name: str, key_columns: list[str]
) -> DataFrame:
    """Read stored rows matching the batch's distinct days and keys (far fewer than its rows)."""
    keys_df = checkpoint(batch.select("day", *key_columns).distinct())
    return read_matching_rows(keys_df, store, table_name, keys_df.columns)


def _merge_windows(store: Store, batch: DataFrame) -> None:
    key_columns = ["day", *LOCATION, "window_start"]
    windows_df = _assign_wind_windows(batch)
    if "windows" in store:
        windows_df = checkpoint(windows_df)
        existing_df = _read_matching_days(
            windows_df, store, "windows", LOCATION
        ).select(windows_df.columns)
        windows_df = (
            windows_df.withColumn("fresh", F.lit(True))
            .unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*key_columns)
            .agg(F.max("fresh").alias("fresh"), *_window_agg_exprs())
            .filter("fresh")
            .drop("fresh")
        )
    derived_columns = {
        "mean_wind": F.col("total") / F.col("readings"),
        "alert": (F.col("readings") >= 2)
        & (F.col("least_wind") >= STRONG_WIND_THRESHOLD),
    }
    partition_expr = month_partition_expr(store.spark, "day", *LOCATION)
    store.upsert(
        "windows",
        windows_df.withColumns(derived_columns),
        key_columns,
        part=partition_expr,
    )


def _assign_wind_windows(batch: DataFrame) -> DataFrame:
    """Aggregate each reading into the window starting at its time slot and the previous window."""
    slot_col = F.col("slot")
    return (
        batch.withColumn("slot", slot("observed_at", WINDOW_SLIDE))
        .withColumn("slot", F.explode(F.array(slot_col, slot_col - 1)))
        .withColumn("readings", F.col("wind").isNotNull().cast("int"))
        .withColumns(
            {name: F.col("wind") for name in ("total", "least_wind", "peak_wind")}
        )
        .groupBy(*LOCATION, "slot")
        .agg(*_window_agg_exprs())
        .filter(F.col("readings") > 0)
        .withColumn("window_start", from_epoch_seconds(slot_col * WINDOW_SLIDE))
        .withColumn("day", F.col("window_start").cast("date"))
        .drop("slot")
    )


def _window_agg_exprs() -> list[Column]:
    """Return window aggregations that combine single readings or stored partial aggregates."""
    return [
        F.sum("readings").alias("readings"),
        F.sum("total").alias("total"),
        F.min("least_wind").alias("least_wind"),
        F.max("peak_wind").alias("peak_wind"),
    ]


def _merge_sessions(store: Store, batch: DataFrame) -> None:
    """Sessionize the batch and merge it into the stored sessions.

    A slot as long as the session gap cannot contain a session break, so pre-aggregating by slot
    leaves at most four partial sessions per station and day.
    """
    partials_df = (
        batch.groupBy("station", slot("observed_at", SESSION_GAP).alias("slot"))
        .agg(
            F.min("observed_at").alias("started_at"),
            F.max("observed_at").alias("ended_at"),
            F.count("*").alias("reports"),
        )
        .drop("slot")
        .withColumn("fresh", F.lit(True))
    )
    if "sessions" in store:
        partials_df = checkpoint(partials_df)
        # Sessions are partitioned by end time. Any that ended before the cutoff cannot be extended.
        cutoff = from_epoch_seconds(
            to_epoch_seconds(F.min("started_at")) - SESSION_GAP
        ).alias("ended_at")
        cutoffs_df = checkpoint(partials_df.groupBy("station").agg(cutoff))
        existing_df = read_matching_rows(
            cutoffs_df, store, "sessions", ["station"], onwards=True
        )
        partials_df = partials_df.unionByName(
            existing_df.withColumn("fresh", F.lit(False))
        )

    station_window = Window.partitionBy("station").orderBy("started_at", "fresh")
    max_prior_end = F.max("ended_at").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        to_epoch_seconds("started_at") - to_epoch_seconds(max_prior_end) <= SESSION_GAP
    )
    changed_df = checkpoint(
        partials_df.withColumn("begins", F.when(is_within_gap, 0).otherwise(1))
        .withColumn("session", F.sum("begins").over(station_window))
        .withColumn(
            "changed", F.max("fresh").over(Window.partitionBy("station", "session"))
        )
        .filter("changed")
    )
    sessions_df = changed_df.groupBy("station", "session").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("reports").alias("reports"),
    )
    superseded_df = changed_df.filter(~F.col("fresh"))
    partition_expr = month_partition_expr(store.spark, "ended_at", "station")
    store.upsert(
        "sessions",
        sessions_df.drop("session"),
        ["station", "ended_at"],
        superseded_df,
        partition_expr,
    )
