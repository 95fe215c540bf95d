"""Decompose monthly means into location and month fixed effects."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotach.models.month_matrix import MonthMatrix
from isotach.operators.means import monthly_measure_means
from isotach.schema import LOCATION, WIND_SPEED

# Convergence threshold for the relative residual norm.
TOLERANCE = 1e-11


def fit_month_effects(observations: DataFrame) -> DataFrame:
    """Fit mean wind as ``location_level`` plus ``month_effect`` by least squares.

    A location's optimal level is its mean residual. Substituting it leaves one equation per month.
    The solver is matrix-free, so it needs only a few values per month for a record of any length.
    The effects of months that are connected through shared locations sum to zero.
    """
    monthly_df = monthly_measure_means(observations, WIND_SPEED).withColumnRenamed(
        "mean", "value"
    )
    matrix = MonthMatrix(monthly_df)
    effects_df = matrix.per_month(month_effect=_solve_conjugate_gradient(matrix))
    level = F.avg(F.col("value") - F.col("month_effect")).over(
        Window.partitionBy(*LOCATION)
    )
    # Safe to broadcast: one row per month, and four-digit years allow fewer than 120,000 months.
    fitted_df = matrix.rows.select(*LOCATION, F.inline("entries")).join(
        F.broadcast(effects_df), "month"
    )
    return fitted_df.select(
        *LOCATION,
        "month",
        F.col("value").alias("mean_wind"),
        level.alias("location_level"),
        "month_effect",
    )


def _sum_monthly_deviations(block: np.ndarray) -> np.ndarray:
    """Subtract each location's mean and sum the deviations per month."""
    return np.nansum(block - np.nanmean(block, axis=1, keepdims=True), axis=0)


def _solve_conjugate_gradient(matrix: MonthMatrix) -> np.ndarray:
    """Solve for the month effects by conjugate gradients, with one data pass per iteration.

    Each iteration preserves the sum of the effects within a connected component.
    """

    def matvec(vector: np.ndarray) -> np.ndarray:
        return matrix.total(
            lambda block: _sum_monthly_deviations(
                np.where(np.isnan(block), np.nan, vector)
            )
        )

    residual = direction = matrix.total(_sum_monthly_deviations)
    effects = np.zeros_like(residual)
    threshold = TOLERANCE**2 * max(residual @ residual, 1.0)
    while (squared_norm := residual @ residual) > threshold:
        product = matvec(direction)
        step = squared_norm / (direction @ product)
        effects = effects + step * direction
        residual = residual - step * product
        direction = residual + (residual @ residual) / squared_norm * direction
    return effects
