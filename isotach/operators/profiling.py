"""Profile the observation table for missing values, numeric validity, coverage and timeliness."""

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.clock import month_of
from isotach.functions.measures import measure_label
from isotach.functions.numbers import is_flagged, is_number, to_number
from isotach.operators.observations import (
    dated_readings,
    drop_header_rows,
    station_readings,
)
from isotach.schema import FIELDS, HOURLY_MEASURES, LOCATION, WIND_SPEED

# 2**14 registers: about 8 KB per sketch and a standard error of 0.8 percent.
SKETCH_PRECISION = 14
# Spark uses whole-stage codegen for narrow scans, but processes very wide ones row by row.
FIELDS_PER_SCAN = 25
VALUE_KINDS = ["blank", "numbers", "flagged", "other"]


def column_profile(observations: DataFrame) -> DataFrame:
    """Compute non-null, null, distinct and numeric counts and the maximum length per source field.

    Values are pre-aggregated, so each distinct value is shuffled and inspected once.
    """
    data_rows = drop_header_rows(observations)
    scans = [
        _count_field_values(data_rows, start)
        for start in range(0, len(FIELDS), FIELDS_PER_SCAN)
    ]
    profiles = (
        functools.reduce(DataFrame.union, scans)
        .groupBy("pos")
        .agg(
            F.sum("count").alias("filled"),
            F.count("text").alias("distinct_values"),
            F.sum(F.when(is_number("text"), F.col("count"))).alias("numbers"),
            F.max(F.length("text")).alias("max_length"),
        )
    )
    fields = data_rows.agg(F.count("*").alias("rows")).select(
        "rows", F.posexplode(F.lit(FIELDS)).alias("pos", "field")
    )
    # Safe to broadcast: at most one row for each of the 125 fields.
    return (
        fields.join(F.broadcast(profiles), "pos", "left")
        .fillna(0, ["filled", "distinct_values", "numbers"])
        .withColumn("missing", F.col("rows") - F.col("filled"))
        .select(
            "field",
            "pos",
            "filled",
            "missing",
            "distinct_values",
            "numbers",
            "max_length",
        )
    )


def measure_quality(observations: DataFrame) -> DataFrame:
    """Count blank, numeric, flagged and other values per station and hourly measure."""
    text = F.col("text")
    kind = (
        F.when(text.isNull() | (F.trim(text) == ""), "blank")
        .when(is_number(text), "numbers")
        .when(is_flagged(text), "flagged")
        .otherwise("other")
    )
    return (
        _unpivot_hourly_measures(observations)
        .withColumn("kind", kind)
        .groupBy("station", "pos")
        .agg(*[F.count_if(F.col("kind") == name).alias(name) for name in VALUE_KINDS])
        .select("station", _measure_label_at("pos"), *VALUE_KINDS)
    )


def frequent_unparsed_values(
    observations: DataFrame, percent: float = 2.0
) -> DataFrame:
    """Return the tokens that make up at least ``percent`` of a measure's non-numeric values."""
    raw_values = _unpivot_hourly_measures(observations).dropna(subset="text")
    # Inside the aggregation, the numeric check runs once per distinct value instead of per row.
    occurrences = F.when(~is_number("text"), F.count("*")).alias("occurrences")
    token_counts = (
        raw_values.groupBy("pos", "text").agg(occurrences).dropna(subset="occurrences")
    )
    # Safe to broadcast: at most one row for each of the 16 hourly measures.
    totals = F.broadcast(
        token_counts.groupBy("pos").agg(F.sum("occurrences").alias("unparsed"))
    )
    return (
        token_counts.join(totals, "pos")
        .filter(F.col("occurrences") * 100 >= F.col("unparsed") * percent)
        .select(
            _measure_label_at("pos"),
            F.col("text").alias("token"),
            "occurrences",
            "unparsed",
        )
    )


def monthly_completeness(observations: DataFrame) -> DataFrame:
    """Count the days and hours contributing to each monthly wind mean, including empty months."""
    dated = dated_readings(observations, measured=is_number(WIND_SPEED))
    # Track each day's hours with a reading in a bitmask to avoid a distinct count.
    hour_bit = F.when(
        F.col("measured"), F.expr("shiftleft(1, hour(observed_at))")
    ).otherwise(0)
    hour_count = F.bit_count("hours")
    monthly = (
        dated.groupBy(*LOCATION, "day")
        .agg(F.count("*").alias("reports"), F.bit_or(hour_bit).alias("hours"))
        .groupBy(*LOCATION, F.trunc("day", "month").alias("first"))
        .agg(
            F.sum("reports").alias("reports"),
            F.count_if(hour_count > 0).alias("wind_days"),
            F.sum(hour_count).alias("wind_hours"),
        )
    )
    month_index = F.year("first") * 12 + F.month("first")
    months_to_next = (
        F.lead(month_index).over(Window.partitionBy(*LOCATION).orderBy("first"))
        - month_index
    )
    offsets = F.explode(F.sequence(F.lit(0), F.coalesce("until_next", F.lit(1)) - 1))
    counts = {
        name: F.when(F.col("offset") == 0, F.col(name)).otherwise(0)
        for name in ("reports", "wind_days", "wind_hours")
    }
    first_day = F.add_months("first", "offset")
    coverage = F.col("wind_hours") / (24 * F.dayofmonth(F.last_day(first_day)))
    return (
        monthly.withColumn("until_next", months_to_next)
        .withColumn("offset", offsets)
        .withColumns(counts)
        .select(
            *LOCATION,
            month_of(first_day).alias("month"),
            *counts,
            coverage.alias("coverage")
        )
    )


def arrival_delays(observations: DataFrame, grace_days: int = 2) -> DataFrame:
    """Summarize late-arriving reports and their effect on the wind mean per location and month.

    A report is late if it arrives more than ``grace_days`` after the end of its month.
    """
    dated = dated_readings(
        observations, wind=to_number(WIND_SPEED), arrived_at="arrived_at"
    )
    is_late = F.col("arrived_at").cast("date") > F.date_add(
        F.last_day("day"), grace_days
    )
    max_delay = F.max(F.col("arrived_at") - F.col("observed_at")).cast("decimal(20, 6)")
    return dated.groupBy(*LOCATION, "month").agg(
        F.count("*").alias("reports"),
        F.count_if(is_late).alias("late_reports"),
        F.floor(max_delay).cast("long").alias("max_delay_seconds"),
        F.avg(F.when(~is_late, F.col("wind"))).alias("first_mean"),
        F.avg("wind").alias("final_mean"),
    )


def monthly_sketches(observations: DataFrame) -> DataFrame:
    """Compute monthly report counts and HyperLogLog sketches of stations and station-hours."""
    dated = station_readings(observations, hour=F.substring("DATE", 1, 13))
    return dated.groupBy("month").agg(
        F.count("*").alias("reports"),
        F.hll_sketch_agg(F.xxhash64("station"), SKETCH_PRECISION).alias("stations"),
        F.hll_sketch_agg(F.xxhash64("station", "hour"), SKETCH_PRECISION).alias(
            "station_hours"
        ),
    )


def network_coverage(sketches: DataFrame) -> DataFrame:
    """Roll up :func:`monthly_sketches` into monthly, yearly and overall coverage estimates."""
    periods = F.array("month", F.substring("month", 1, 4), F.lit("all"))
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("stations", "station_hours")
    ]
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(F.sum("reports").alias("reports"), *estimates)
    )


def _unpivot_hourly_measures(observations: DataFrame) -> DataFrame:
    """Unpivot to one row per report and hourly measure: ``station``, index ``pos`` and ``text``."""
    return drop_header_rows(observations).select(
        F.col("STATION").alias("station"),
        F.posexplode(F.array(HOURLY_MEASURES)).alias("pos", "text"),
    )


def _measure_label_at(pos: str) -> Column:
    return measure_label(F.get(F.lit(HOURLY_MEASURES), pos)).alias("measure")


def _count_field_values(df: DataFrame, start: int) -> DataFrame:
    """Count each non-null ``text`` by field index ``pos`` for the batch of fields at ``start``."""
    field_values = F.posexplode(F.array(FIELDS[start : start + FIELDS_PER_SCAN])).alias(
        "offset", "text"
    )
    non_null = df.select(field_values).dropna(subset="text")
    return non_null.groupBy((F.col("offset") + start).alias("pos"), "text").count()
