"""Quality control for temperature readings, with an audit trail of every dropped reading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.functions.clock import from_epoch_seconds, to_epoch_seconds
from isotach.functions.numbers import to_number
from isotach.joins import null_safe_join
from isotach.operators.checks import flag_sensor_faults
from isotach.operators.observations import station_readings
from isotach.schema import LOCATION, VALID_RANGES, TEMPERATURE
from isotach.sources.store import Store
from isotach.workspace import spools

READING_KEY = ["station", "month", "second"]
VERSION_ORDER = ["arrived_at", "value", *LOCATION]
# Maps each monthly count column to the drop reason it counts.
DROP_REASONS = {
    "superseded": "superseded",
    "impossible": "impossible",
    "spikes": "spike",
    "stuck": "stuck",
}


def publish_clean_temperatures(observations: DataFrame, output: str) -> DataFrame:
    """Clean temperatures in three stages, each applied only to rows that passed the previous one.

    First deduplicate by station and time, keeping the latest arrival and breaking ties by highest
    value. Then drop out-of-range values, and finally spikes and stuck runs.

    Writes valid rows to ``readings``, dropped rows to ``quarantine`` with their ``reason`` and
    number of ``copies``, and a summary to ``months``, all under ``output``. Returns ``months``:
    the counts per outcome and the mean before and after cleaning.
    """
    readings = station_readings(
        observations, arrived_at="arrived_at", value=to_number(TEMPERATURE)
    )
    readings = readings.dropna(subset="value").withColumn(
        "second", to_epoch_seconds("observed_at")
    )
    store = Store(observations.sparkSession, output)
    with spools() as materialise:
        versions = materialise(
            readings.groupBy(*READING_KEY, *VERSION_ORDER).agg(
                F.count("*").alias("copies")
            )
        )
        latest_version = F.max(F.struct(*VERSION_ORDER)).alias("newest")
        latest_readings = materialise(
            versions.groupBy(*READING_KEY).agg(
                latest_version, F.sum("copies").alias("sent")
            )
        )
        outcomes = materialise(
            _find_superseded_readings(versions, latest_readings).unionByName(
                _with_drop_reason(latest_readings)
            )
        )
        output_rows = outcomes.select(
            "station",
            from_epoch_seconds("second").alias("observed_at"),
            *LOCATION,
            F.col("value").alias("temperature"),
            "arrived_at",
            "reason",
            "copies",
        )
        store.replace_all(
            readings=output_rows.filter(F.isnull("reason")).drop("reason", "copies"),
            quarantine=output_rows.filter(F.isnotnull("reason")),
            months=_summarise_monthly_outcomes(outcomes),
        )
    store.commit()
    return store.read("months")


def _find_superseded_readings(
    versions: DataFrame, latest_readings: DataFrame
) -> DataFrame:
    duplicates = latest_readings.filter(F.col("sent") > 1)
    duplicate_versions = null_safe_join(
        versions, duplicates, READING_KEY, right_rows=duplicates.count()
    )
    dropped_copies = F.col("copies") - (
        F.struct(*VERSION_ORDER) == F.col("newest")
    ).cast("long")
    superseded = duplicate_versions.select(
        *READING_KEY, *VERSION_ORDER, dropped_copies.alias("copies")
    ).filter(F.col("copies") > 0)
    return superseded.withColumn("reason", F.lit("superseded"))


def _with_drop_reason(latest_readings: DataFrame) -> DataFrame:
    current = latest_readings.select(*READING_KEY, "newest.*", F.lit(1).alias("copies"))
    in_range = F.col("value").between(*VALID_RANGES[TEMPERATURE])
    out_of_range = current.filter(~in_range).withColumn("fault", F.lit("impossible"))
    flagged = out_of_range.unionByName(flag_sensor_faults(current.filter(in_range)))
    return flagged.withColumnRenamed("fault", "reason")


def _summarise_monthly_outcomes(outcomes: DataFrame) -> DataFrame:
    def count_for_reason(reason: str | None) -> Column:
        return F.sum(
            F.when(F.col("reason").eqNullSafe(reason), F.col("copies")).otherwise(0)
        )

    return outcomes.groupBy("station", "month").agg(
        *[
            count_for_reason(reason).alias(name)
            for name, reason in DROP_REASONS.items()
        ],
        count_for_reason(None).alias("kept"),
        (F.sum(F.col("value") * F.col("copies")) / F.sum("copies")).alias("raw_mean"),
        F.avg(F.when(F.isnull("reason"), F.col("value"))).alias("clean_mean"),
    )
