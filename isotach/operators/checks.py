"""Data quality checks for readings that are numeric but implausible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.functions.clock import HOUR, from_epoch_seconds, to_epoch_seconds
from isotach.functions.numbers import to_number
from isotach.joins import null_safe_join
from isotach.operators.neighbours import neighbour_medians
from isotach.operators.observations import dated_readings, readings, station_readings
from isotach.operators.timeline import (
    explode_time_blocks,
    find_runs,
    with_time_block,
    with_adjacent_readings,
)
from isotach.schema import (
    DEW_POINT,
    HUMIDITY,
    LOCATION,
    VALID_RANGES,
    TEMPERATURE,
    WIND_DIRECTION,
    WIND_GUST,
    WIND_SPEED,
)
from isotach.workspace import checkpoint

RANGE_RULES = {
    "temperature": TEMPERATURE,
    "humidity": HUMIDITY,
    "direction": WIND_DIRECTION,
    "wind": WIND_SPEED,
}
SPIKE_JUMP, SPIKE_STEP = 20.0, 3 * HOUR
STUCK_READINGS = 4
STUCK_SPAN = 18 * HOUR
STUCK_STEP = 6 * HOUR


def find_implausible_readings(observations: DataFrame) -> DataFrame:
    """Return one row per report and violated rule.

    The rules flag out-of-range values, dew point above air temperature and gust below wind speed.
    """
    measures = {**RANGE_RULES, "dew_point": DEW_POINT, "gust": WIND_GUST}
    numeric_cols = {rule: to_number(measure) for rule, measure in measures.items()}
    conditions = {
        rule: ~F.col(rule).between(*VALID_RANGES[measure])
        for rule, measure in RANGE_RULES.items()
    }
    conditions["dew_point"] = F.col("dew_point") > F.col("temperature")
    conditions["gust"] = F.col("gust") < F.col("wind")
    pairs = [
        (F.lit(rule), F.when(is_invalid, F.col(rule)))
        for rule, is_invalid in conditions.items()
    ]
    violations = F.stack(
        F.lit(len(pairs)), *[column for pair in pairs for column in pair]
    )
    return (
        readings(observations, station="STATION", date_text="DATE", **numeric_cols)
        .select("station", "date_text", violations.alias("rule", "value"))
        .filter(F.col("value").isNotNull())
    )


def temperature_spikes(
    observations: DataFrame, jump: float = SPIKE_JUMP, max_step: int = SPIKE_STEP
) -> DataFrame:
    """Find temperatures more than ``jump`` above, or below, both the previous and next readings."""
    series = with_adjacent_readings(
        _temperature_series(observations), ["station"], max_step
    )
    return series.filter(_is_spike(jump)).select(
        "station",
        from_epoch_seconds("second").alias("observed_at"),
        F.col("value").alias("temperature"),
        F.col("previous.value").alias("previous_temperature"),
        F.col("following.value").alias("next_temperature"),
    )


def stuck_sensor_runs(
    observations: DataFrame,
    min_readings: int = STUCK_READINGS,
    min_span: int = STUCK_SPAN,
    max_step: int = STUCK_STEP,
) -> DataFrame:
    """Find long runs in which a station reports a constant temperature."""
    return _find_stuck_runs(
        _temperature_series(observations), min_readings, min_span, max_step
    ).select(
        "station",
        from_epoch_seconds("start").alias("started_at"),
        from_epoch_seconds("end").alias("ended_at"),
        F.col("state").alias("temperature"),
        "readings",
    )


def flag_sensor_faults(series: DataFrame) -> DataFrame:
    """Add a ``fault`` column (``spike``, ``stuck`` or null) using the default thresholds.

    Expects one temperature ``value`` per ``station`` and ``second``. Each reading is joined only to
    the stuck runs in its own weekly time block.
    """
    runs = _find_stuck_runs(series, STUCK_READINGS, STUCK_SPAN, STUCK_STEP)
    by_block = explode_time_blocks(runs, "start", "end").groupBy("station", "block")
    spans = checkpoint(
        by_block.agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    with_adjacent = with_time_block(
        with_adjacent_readings(series, ["station"], SPIKE_STEP)
    )
    is_stuck = F.exists(
        "spans", lambda span: F.col("second").between(span["start"], span["end"])
    )
    fault = (
        F.when(_is_spike(SPIKE_JUMP), "spike").when(is_stuck, "stuck").alias("fault")
    )
    joined = null_safe_join(
        with_adjacent, spans, ["station", "block"], "left", spans.count()
    )
    return joined.select(*series.columns, fault)


def check_against_neighbours(
    observations: DataFrame, radius_km: float = 100.0, tolerance: float = 15.0
) -> DataFrame:
    """Compare each daily mean temperature with the same-day median of at least two neighbours."""
    daily = (
        dated_readings(observations, value=to_number(TEMPERATURE))
        .groupBy(*LOCATION, "month", "day")
        .agg(F.avg("value").alias("value"))
        .dropna(subset="value")
    )
    with_medians = neighbour_medians(daily, radius_km).filter(F.col("neighbours") >= 2)
    return with_medians.select(
        *LOCATION,
        "day",
        F.col("value").alias("temperature"),
        "neighbours",
        F.col("median").alias("neighbour_median"),
        (F.round(F.abs(F.col("value") - F.col("median")), 6) > tolerance).alias(
            "suspect"
        ),
    )


def daily_summary_check(observations: DataFrame, tolerance: float = 2.0) -> DataFrame:
    """Compare each station's published daily extremes with its hourly temperatures."""
    temperatures = station_readings(
        observations,
        high=to_number("DailyMaximumDryBulbTemperature"),
        low=to_number("DailyMinimumDryBulbTemperature"),
        hourly=to_number(TEMPERATURE),
    )
    has_conflict = (F.col("hourly_max") - F.col("published_max") > tolerance) | (
        F.col("published_min") - F.col("hourly_min") > tolerance
    )
    return (
        temperatures.groupBy("station", "day")
        .agg(
            F.max("high").alias("published_max"),
            F.min("low").alias("published_min"),
            F.max("hourly").alias("hourly_max"),
            F.min("hourly").alias("hourly_min"),
        )
        .dropna(how="all", subset=["published_max", "published_min"])
        .withColumn("conflict", F.coalesce(has_conflict, F.lit(False)))
    )


def monthly_summary_check(observations: DataFrame) -> DataFrame:
    """Compare each station's published monthly means with the means of its hourly readings.

    Each ``bias`` is the computed mean minus the published one. A large bias means the readings used
    for the map are not representative of the month. Published values are deduplicated by latest
    arrival, with ties within a load broken by the highest value.
    """
    fields = {
        "published_wind": "AWND",
        "mean_wind": WIND_SPEED,
        "published_temperature": "MonthlyMeanTemperature",
        "mean_temperature": TEMPERATURE,
    }

    def aggregate_field(name: str) -> Column:
        latest = F.max(F.when(F.isnotnull(name), F.struct("arrived_at", name)))[name]
        return (latest if name.startswith("published") else F.avg(name)).alias(name)

    numeric_cols = {name: to_number(field) for name, field in fields.items()}
    biases = {
        f"{name}_bias": F.col(f"mean_{name}") - F.col(f"published_{name}")
        for name in ("wind", "temperature")
    }
    return (
        station_readings(observations, arrived_at="arrived_at", **numeric_cols)
        .groupBy("station", "month")
        .agg(F.count("*").alias("reports"), *map(aggregate_field, fields))
        .dropna(how="all", subset=["published_wind", "published_temperature"])
        .withColumns(biases)
    )


def _is_spike(jump: float) -> Column:
    prev_diff = F.col("value") - F.col("previous.value")
    next_diff = F.col("value") - F.col("following.value")
    return ((prev_diff > jump) & (next_diff > jump)) | (
        (prev_diff < -jump) & (next_diff < -jump)
    )


def _find_stuck_runs(
    series: DataFrame, min_readings: int, min_span: int, max_step: int
) -> DataFrame:
    is_long_run = (F.col("readings") >= min_readings) & (
        F.col("end") - F.col("start") >= min_span
    )
    return find_runs(series, ["station"], F.col("value"), max_step, is_long_run)


def _temperature_series(observations: DataFrame) -> DataFrame:
    """Return the maximum reported temperature per station and epoch second."""
    return (
        station_readings(observations, value=to_number(TEMPERATURE))
        .groupBy("station", to_epoch_seconds("observed_at").alias("second"))
        .agg(F.max("value").alias("value"))
        .dropna(subset="value")
    )
