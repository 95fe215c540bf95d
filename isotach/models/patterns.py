"""Fit the leading spatial patterns of monthly temperature anomalies and use them to fill gaps.

An anomaly is modelled as the sum over patterns of location loading times monthly amplitude. Both
are fitted to the observed months by alternating ridge regressions until convergence, which solves
matrix completion under a nuclear-norm penalty (Hastie, Mazumder, Lee and Zadeh, 2015). The penalty
shrinks patterns that only explain noise to zero, so the result does not rely on early stopping.
"""

import functools
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.arrays import from_matrix
from isotach.functions.clock import month_key
from isotach.functions.numbers import parse_valid_measure
from isotach.joins import null_safe_join
from isotach.models.month_matrix import MonthMatrix
from isotach.operators.climate import with_anomalies
from isotach.operators.observations import on_globe, readings
from isotach.schema import LOCATION, TEMPERATURE
from isotach.workspace import checkpoint

REGION = ["region_lat", "region_lon"]
TOLERANCE = 1e-3
# A station's short record is noisy, so shrink its loadings strongly towards those of its region.
LOCAL_PENALTY = 6.0


class Patterns(NamedTuple):
    """The completed anomaly maps, per-location loadings and per-month amplitudes."""

    maps: DataFrame
    loadings: DataFrame
    amplitudes: DataFrame


def complete_anomaly_maps(
    observations: DataFrame,
    count: int = 24,
    shrinkage: float = 0.2,
    region_degrees: float = 5.0,
) -> Patterns:
    """Fit up to ``count`` patterns and fill missing months for locations with valid coordinates.

    Amplitudes are fitted to anomalies averaged per grid cell, so densely sampled areas do not
    dominate the patterns. Each location uses its cell's loadings as a prior, adjusted by its own
    anomalies. If neither has any anomalies, the estimate is zero, i.e. the climatological normal.
    """
    readings_df = readings(
        observations, month=month_key("DATE"), value=parse_valid_measure(TEMPERATURE)
    )
    monthly_df = readings_df.groupBy(*LOCATION, "month").agg(
        F.avg("value").alias("mean")
    )
    region_cols = {
        name: F.floor(F.col(axis) / region_degrees).cast("string")
        for name, axis in zip(REGION, ["y", "x"])
    }
    gridded_df = checkpoint(
        on_globe(monthly_df).withColumns(region_cols).drop("x", "y", "position")
    )
    anomalies_df = with_anomalies(gridded_df.dropna(subset=["month", "mean"])).dropna(
        subset="anomaly"
    )
    regional_df = anomalies_df.groupBy(*REGION, "month").agg(F.avg("anomaly"))
    matrix = MonthMatrix(regional_df.toDF(*LOCATION, "month", "value"))
    amplitudes, penalty = _fit_amplitudes(matrix, count, shrinkage)

    priors_df = matrix.with_arrays(
        lambda block: [_fit_loadings(block, amplitudes, penalty)], "start"
    )
    priors_df = checkpoint(priors_df.toDF(*REGION, "start"))
    entry = F.struct("month", F.col("anomaly").alias("value"))
    entries_df = anomalies_df.groupBy(*LOCATION).agg(
        F.collect_list(entry).alias("entries")
    )
    locations_df = null_safe_join(
        gridded_df.select(*LOCATION, *REGION).distinct(), entries_df, LOCATION, "left"
    )
    rows = null_safe_join(
        locations_df, priors_df, REGION, "left", priors_df.count()
    ).select(
        *LOCATION,
        F.coalesce("entries", F.array()).alias("entries"),
        F.coalesce("start", F.array_repeat(F.lit(0.0), count)).alias("start"),
    )
    return _build_patterns(matrix, rows, amplitudes, LOCAL_PENALTY * penalty)


def fit_patterns(
    anomalies_df: DataFrame, count: int = 3, shrinkage: float = 0.1
) -> Patterns:
    """Fit up to ``count`` patterns to one ``anomaly`` per location and ``month``, strongest first.

    ``maps`` has a row for every location and month, with the observed ``anomaly`` if any, the model
    ``estimate``, and ``completed``, which coalesces the two in that order.
    ``shrinkage`` is the penalty as a fraction of the top singular value expected from pure noise.
    It also shrinks real patterns, so use less for a low-rank fit, which cannot overfit the noise.
    """
    matrix = MonthMatrix(
        anomalies_df.dropna(subset="anomaly").withColumnRenamed("anomaly", "value")
    )
    rows = matrix.rows.withColumn("start", F.array_repeat(F.lit(0.0), count))
    return _build_patterns(matrix, rows, *_fit_amplitudes(matrix, count, shrinkage))


def _build_patterns(
    matrix: MonthMatrix, rows: DataFrame, amplitudes: np.ndarray, penalty: float
) -> Patterns:
    def fit_block(block: np.ndarray, prior: np.ndarray) -> tuple:
        loadings = prior + _fit_loadings(
            block - prior @ amplitudes.T, amplitudes, penalty
        )
        return loadings, block, loadings @ amplitudes.T

    fitted_df = checkpoint(
        matrix.with_arrays(fit_block, "loadings", "anomaly", "estimate", rows=rows)
    )
    months = F.regexp_extract_all(
        F.lit(" ".join(matrix.months)), F.lit(r"\S+"), 0
    ).alias("month")
    maps_df = fitted_df.select(
        *LOCATION, F.inline(F.arrays_zip(months, "anomaly", "estimate"))
    )
    amplitudes_df = matrix.per_month(amplitudes=from_matrix(amplitudes))
    return Patterns(
        maps_df.withColumn("completed", F.coalesce("anomaly", "estimate")),
        fitted_df.select(
            *LOCATION, F.posexplode("loadings").alias("pattern", "loading")
        ),
        amplitudes_df.select(
            "month", F.posexplode("amplitudes").alias("pattern", "amplitude")
        ),
    )


def _fit_amplitudes(
    matrix: MonthMatrix, count: int, shrinkage: float
) -> tuple[np.ndarray, float]:
    """Return the fitted amplitudes and the penalty used. Each iteration takes one data pass."""
    num_locations, num_observed, sum_squares = matrix.total(
        lambda block: np.array(
            [len(block), np.isfinite(block).sum(), np.nansum(block**2)]
        )
    )
    num_months = len(matrix.months)
    if not sum_squares:
        return np.zeros((num_months, count)), 1.0
    penalty = shrinkage * (
        np.sqrt(sum_squares / num_locations) + np.sqrt(sum_squares / num_months)
    )
    amplitudes = np.random.default_rng(0).normal(
        0, np.sqrt(penalty), (num_months, count)
    )
    while True:
        previous, amplitudes = amplitudes, _update_amplitudes(
            matrix, amplitudes, penalty
        )
        norm_sq, prev_norm_sq, cross_term = (
            np.sum((a.T @ b) ** 2)
            for a, b in (
                (amplitudes, amplitudes),
                (previous, previous),
                (amplitudes, previous),
            )
        )
        # Test convergence on the month covariance, which is invariant to rotating the patterns.
        if norm_sq + prev_norm_sq - 2 * cross_term <= TOLERANCE**2 * (
            norm_sq + penalty**2
        ):
            flip_sign = amplitudes.max(axis=0) < -amplitudes.min(axis=0)
            return np.where(flip_sign, -amplitudes, amplitudes), penalty


def _fit_loadings(
    block: np.ndarray, amplitudes: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit each row's loadings by ridge regression on the amplitudes of its observed months."""
    rhs = np.nan_to_num(block) @ amplitudes
    return _solve_ridge(_gram_matrices(~np.isnan(block), amplitudes), rhs, penalty)


def _gram_matrices(mask: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return mask @ np.einsum("ni,nj->nij", factors, factors).reshape(
        -1, factors.shape[1] ** 2
    )


def _solve_ridge(grams: np.ndarray, rhs: np.ndarray, penalty: float) -> np.ndarray:
    count = rhs.shape[1]
    lhs = grams.reshape(-1, count, count) + penalty * np.eye(count)
    return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]


def _compute_moments(
    block: np.ndarray, amplitudes: np.ndarray, penalty: float
) -> np.ndarray:
    """Compute the sufficient statistics for each month's regression on the loadings.

    An extra final row holds the Gram matrix of the loadings over all locations.
    """
    loadings = _fit_loadings(block, amplitudes, penalty)
    padded = np.pad(block, ((0, 0), (0, 1))).T
    return np.hstack(
        [np.nan_to_num(padded) @ loadings, _gram_matrices(~np.isnan(padded), loadings)]
    )


def _update_amplitudes(
    matrix: MonthMatrix, amplitudes: np.ndarray, penalty: float
) -> np.ndarray:
    """Return new orthogonal amplitudes, strongest first, scaled to the norm of their loadings."""
    count = amplitudes.shape[1]
    moments = matrix.total(
        functools.partial(_compute_moments, amplitudes=amplitudes, penalty=penalty)
    )
    rhs, grams = np.hsplit(moments, [count])
    eigvals, eigvecs = np.linalg.eigh(grams[-1].reshape(count, count))
    scaled = _solve_ridge(grams[:-1], rhs[:-1], penalty) @ (
        eigvecs * np.sqrt(eigvals.clip(min=0))
    )
    u, singular_values, _ = np.linalg.svd(scaled, full_matrices=False)
    return np.pad(
        u * np.sqrt(singular_values), ((0, 0), (0, count - len(singular_values)))
    )
