"""Maximum-likelihood Weibull fits of wind speed, for all locations at once."""

import functools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.joins import null_safe_join
from isotach.schema import LOCATION
from isotach.workspace import checkpoint

# Newton's method converges quadratically, so a step this small gives about ten correct digits.
CONVERGENCE_TOLERANCE = 1e-5


def fit_weibull(
    histogram: DataFrame, min_readings: int = 30, max_speed: float = 200.0
) -> DataFrame:
    """Fit ``shape`` and ``scale`` per location from the count of ``readings`` per speed ``value``.

    Calm readings are counted but excluded from the fit. A location needs at least ``min_readings``
    non-zero speeds, not all equal. Each Newton iteration is a single aggregation over the
    histograms of the locations that have not yet converged.
    """
    histogram = checkpoint(histogram.filter(F.col("value").between(0, max_speed)))
    weighted = histogram.select(
        *LOCATION, F.col("readings").alias("n"), F.log("value").alias("log")
    )
    log_speeds = weighted.dropna(subset="log")
    pending = checkpoint(
        _estimate_initial_shape(weighted).filter(F.col("readings") >= min_readings)
    )
    converged_fits = []
    while (count := pending.count()) or not converged_fits:
        updated = checkpoint(_newton_step(log_speeds, pending, count))
        converged_fits.append(updated.filter("settled"))
        pending = updated.filter(~F.col("settled")).drop("settled", "scale")
    fits = functools.reduce(DataFrame.union, converged_fits)
    return fits.select(*LOCATION, "readings", "calm_readings", "shape", "scale")


def _estimate_initial_shape(weighted: DataFrame) -> DataFrame:
    """Estimate the initial shape from the variance of the log speeds (Menon, 1963)."""
    n, log_speed = F.col("n"), F.col("log")
    reading_count = F.sum(F.when(log_speed.isNotNull(), n))
    mean = F.sum(n * log_speed) / reading_count
    variance = F.greatest(
        F.sum(n * log_speed * log_speed) / reading_count - mean * mean, F.lit(1e-14)
    )
    return (
        weighted.groupBy(*LOCATION)
        .agg(
            reading_count.alias("readings"),
            F.sum(F.when(log_speed.isNull(), n).otherwise(0)).alias("calm_readings"),
            F.max(log_speed).alias("top"),
            F.when(
                F.max(log_speed) > F.min(log_speed), math.pi / F.sqrt(6 * variance)
            ).alias("shape"),
        )
        .dropna(subset="shape")
        .withColumns({"low": F.lit(0.0), "high": F.lit(math.inf)})
    )


def _newton_step(log_speeds: DataFrame, fits: DataFrame, count: int) -> DataFrame:
    """Run one Newton iteration, falling back to bisection if the step leaves the bracket.

    The score function increases with the shape, so ``low`` and ``high`` bracket its root.
    """
    n = F.col("n")
    shape = F.col("shape")
    low = F.col("low")
    high = F.col("high")
    # Normalise by the maximum speed to prevent overflow when exponentiating.
    log_ratio = F.col("log") - F.col("top")
    weight = n * F.exp(shape * log_ratio)
    tilted_mean = F.sum(weight * log_ratio) / F.sum(weight)
    tilted_variance = (
        F.sum(weight * log_ratio * log_ratio) / F.sum(weight)
        - tilted_mean * tilted_mean
    )
    score = tilted_mean - F.sum(n * log_ratio) / F.sum(n) - 1 / shape
    step = F.col("step")
    candidate = shape + step
    in_bracket = (low < candidate) & (candidate < high)
    converged = F.abs(step) <= CONVERGENCE_TOLERANCE * shape
    log_mean_power = F.col("log_mean_power") + step * F.col("tilted_mean")
    return (
        null_safe_join(log_speeds, fits, LOCATION, right_rows=count)
        .groupBy(fits.columns)
        .agg(
            (-score / (tilted_variance + 1 / (shape * shape))).alias("step"),
            tilted_mean.alias("tilted_mean"),
            F.log(F.sum(weight) / F.sum(n)).alias("log_mean_power"),
        )
        .withColumn("low", F.when(step > 0, shape).otherwise(low))
        .withColumn("high", F.when(step < 0, shape).otherwise(high))
        .withColumns(
            {
                "settled": converged,
                "scale": F.exp(F.col("top") + F.try_divide(log_mean_power, candidate)),
                "shape": F.when(converged | in_bracket, candidate).otherwise(
                    (low + high) / 2
                ),
            }
        )
        .drop("step", "tilted_mean", "log_mean_power")
    )
