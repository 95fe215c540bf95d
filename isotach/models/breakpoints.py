"""Detect and correct breakpoints in station temperature series, relative to nearby stations."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.geo import is_valid_coordinate, position
from isotach.functions.numbers import parse_valid_measure
from isotach.operators.grid import with_neighbourhood_aggregates, with_neighbour_totals
from isotach.operators.observations import station_readings, with_point
from isotach.schema import LOCATION, TEMPERATURE
from isotach.workspace import checkpoint

NEARBY_KM = 120.0
# With only two stations, a shift cannot be attributed to either one.
MIN_STATIONS = 3
MIN_SEGMENT_MONTHS = 4
# Minimum t statistic for a shift. Set high because the maximum over all candidate months is tested.
CRITICAL_T = 5.0


def homogenise_series(observations: DataFrame, min_shift: float = 1.5) -> DataFrame:
    """Return each station's monthly mean temperatures with breakpoints and adjusted values.

    ``difference`` is the monthly anomaly relative to nearby stations on the same days, which
    removes weather and seasonal effects. The reference is their median, which is robust to a few
    shifted stations. A second pass recomputes it from the stations without breakpoints or, if there
    are too few, from the adjusted series of all stations. Where ``difference`` steps by at least
    ``min_shift`` degrees, ``shift`` holds the step in the first month after it.
    ``adjusted_temperature`` aligns all earlier months with the most recent segment.
    """
    weighted_mean = F.sum(F.col("value") * F.col("readings")) / F.sum("readings")
    day_with_anomaly = F.when(F.col("departure").isNotNull(), F.col("day"))
    grouped = _with_anomalies(_aggregate_station_days(observations)).groupBy(
        "station", "month"
    )
    monthly_df = grouped.agg(
        weighted_mean.alias("mean_temperature"),
        F.avg("departure").alias("departure"),
        F.max_by("position", day_with_anomaly).alias("position"),
    )
    first_pass_df = _with_breakpoints(
        monthly_df, F.col("departure"), F.lit(True), min_shift
    )
    adjusted = F.col("departure") + F.col("adjustment")
    window = Window.partitionBy("station")
    is_homogeneous = F.count("shift").over(window) == 0
    second_pass_df = _with_breakpoints(
        first_pass_df,
        adjusted - F.avg(adjusted).over(window),
        is_homogeneous,
        min_shift,
    )
    return second_pass_df.select(
        "station",
        "month",
        "mean_temperature",
        "difference",
        F.col("shift").isNotNull().alias("breakpoint"),
        "shift",
        "adjustment",
        (F.col("mean_temperature") + F.col("adjustment")).alias("adjusted_temperature"),
    )


def _with_breakpoints(
    monthly_df: DataFrame, reference: Column, is_trusted: Column, min_shift: float
) -> DataFrame:
    """Add the ``difference`` from the median ``reference``, ``shift`` and ``adjustment``."""

    def detect_shifts(differences: pa.Array) -> pa.Array:
        shifts = [
            _compute_shifts(values, min_shift) for values in differences.to_pylist()
        ]
        return pa.array(shifts, pa.list_(pa.float64()))

    monthly_df = checkpoint(
        monthly_df.withColumns({"reference": reference, "trusted": is_trusted})
    )
    trusted_reference = F.when(F.col("trusted"), F.col("reference"))
    median = F.when(
        F.count(trusted_reference) >= MIN_STATIONS - 1, F.median(trusted_reference)
    )
    median = median.otherwise(F.median("reference")).alias("median")
    aggregates = [F.count("reference").alias("around"), median]
    neighbourhood_df = with_neighbourhood_aggregates(
        monthly_df, aggregates, ["month"], NEARBY_KM
    )
    difference = F.when(
        F.col("around") >= MIN_STATIONS, F.col("departure") - F.col("median")
    )
    month_struct = F.struct(
        "month", "mean_temperature", "departure", "position", "difference"
    )
    latest_first = Window.partitionBy("station").orderBy(F.desc("month"))
    adjustment = F.sum("shift").over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        neighbourhood_df.withColumn("difference", difference)
        .groupBy("station")
        .agg(F.sort_array(F.collect_list(month_struct)).alias("months"))
        .withColumn(
            "shift", F.arrow_udf(detect_shifts, "array<double>")("months.difference")
        )
        .select("station", F.inline(F.arrays_zip("months", "shift")))
        .select("station", "months.*", "shift")
        .withColumn("adjustment", F.coalesce(adjustment, F.lit(0.0)))
    )


def _aggregate_station_days(observations: DataFrame) -> DataFrame:
    """Compute the mean temperature and most frequently reported position per station and day."""
    value = F.col("value")
    location_totals_df = (
        station_readings(observations, value=parse_valid_measure(TEMPERATURE))
        .groupBy("station", "month", "day", *LOCATION)
        .agg(F.count(value).alias("readings"), F.sum(value).alias("value"))
        .filter(F.col("readings") > 0)
    )
    daily_df = (
        with_point(location_totals_df)
        .groupBy("station", "month", "day")
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum(value) / F.sum("readings")).alias("value"),
            F.max(F.when(is_valid_coordinate(), F.struct("readings", "x", "y"))).alias(
                "site"
            ),
        )
    )
    site_position = F.when(F.col("site").isNotNull(), position("site.x", "site.y"))
    return checkpoint(daily_df.withColumn("position", site_position).drop("site"))


def _with_anomalies(daily_df: DataFrame) -> DataFrame:
    """Add each day's anomaly relative to the neighbourhood mean.

    Station offsets are removed first; otherwise outages would bias that mean.
    """
    num_neighbours = F.col("others")
    total = F.col("others_total")

    def local_anomaly(column: str, min_stations: int) -> Column:
        return F.when(
            num_neighbours + 1 >= min_stations,
            F.col(column) - (total + F.col(column)) / (num_neighbours + 1),
        )

    station_offset = F.avg(local_anomaly("value", 2)).over(
        Window.partitionBy("station")
    )
    debiased_df = with_neighbour_totals(daily_df, "value", ["day"], NEARBY_KM).select(
        *daily_df.columns, (F.col("value") - station_offset).alias("levelled")
    )
    totals_df = with_neighbour_totals(
        checkpoint(debiased_df), "levelled", ["day"], NEARBY_KM
    )
    return totals_df.withColumn("departure", local_anomaly("levelled", MIN_STATIONS))


def _compute_shifts(
    differences: list[float | None], min_shift: float
) -> list[float | None]:
    """Return the change in segment mean at each breakpoint, and None for all other months."""
    series = np.array(differences, dtype=float)
    valid_indices = np.flatnonzero(~np.isnan(series))
    breakpoints = _find_breakpoints(series[valid_indices], min_shift)
    segments = np.split(series[valid_indices], breakpoints)
    shifts = [None] * len(series)
    for split, before, after in zip(breakpoints, segments, segments[1:]):
        shifts[valid_indices[split]] = float(after.mean() - before.mean())
    return shifts


def _find_breakpoints(values: np.ndarray, min_shift: float) -> list[int]:
    """Find breakpoints by binary segmentation: split at the most significant step and recurse."""
    size = len(values)
    splits = np.arange(MIN_SEGMENT_MONTHS, size - MIN_SEGMENT_MONTHS + 1)
    if not len(splits):
        return []
    left_sums = np.cumsum(values)[splits - 1]
    shifts = np.abs((values.sum() - left_sums) / (size - splits) - left_sums / splits)
    scores = shifts * np.sqrt(splits * (size - splits) / size)
    best = scores.argmax()
    split = int(splits[best])
    # First differences estimate the noise even if either side contains further breakpoints.
    noise_std = np.sqrt(np.mean(np.delete(np.diff(values), split - 1) ** 2) / 2)
    if shifts[best] < min_shift or scores[best] < CRITICAL_T * noise_std:
        return []
    right_breakpoints = [
        split + offset for offset in _find_breakpoints(values[split:], min_shift)
    ]
    return [*_find_breakpoints(values[:split], min_shift), split, *right_breakpoints]
