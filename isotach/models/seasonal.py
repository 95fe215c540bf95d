"""Least-squares harmonic regression of annual and diurnal temperature cycles per location."""

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.arrays import from_matrix, to_matrix
from isotach.functions.numbers import to_number
from isotach.operators.observations import dated_readings
from isotach.schema import LOCATION, TEMPERATURE

CYCLE_COLUMNS = ["year_cos", "year_sin", "day_cos", "day_sin"]
# Eigenvalues of the harmonics' covariance matrix at or below this are treated as zero.
SINGULARITY_TOLERANCE = 1e-12


def fit_seasonal_cycles(
    observations: DataFrame, min_months: int = 6, min_hours: int = 4
) -> DataFrame:
    """Return the intercept ``base``, four harmonic coefficients and ``rmse`` per location.

    Locations with too few distinct months or hours are dropped. A single aggregation reduces each
    location's readings to twenty moments, which are sufficient statistics for the fit. The
    coefficients are null if the solution is not unique.
    """
    year_angle = F.dayofyear("day") * (2 * math.pi / 365.25)
    day_angle = F.hour("observed_at") * (2 * math.pi / 24)
    harmonics = [
        trig_fn(angle)
        for angle in (year_angle, day_angle)
        for trig_fn in (F.cos, F.sin)
    ]
    terms = [F.col(name) for name in (*CYCLE_COLUMNS, "temperature")]
    products = [a * b for a, b in itertools.combinations_with_replacement(terms, 2)]
    fit = F.arrow_udf(_solve_normal_equations, "array<double>")("moments")
    return (
        dated_readings(observations, temperature=to_number(TEMPERATURE))
        .dropna(subset="temperature")
        .withColumns(dict(zip(CYCLE_COLUMNS, harmonics)))
        .groupBy(*LOCATION)
        .agg(
            F.count("*").alias("readings"),
            F.expr("bit_count(bit_or(shiftleft(1, month(day))))").alias("months"),
            F.expr("bit_count(bit_or(shiftleft(1, hour(observed_at))))").alias("hours"),
            F.array(*[F.avg(term) for term in terms + products]).alias("moments"),
        )
        .filter((F.col("months") >= min_months) & (F.col("hours") >= min_hours))
        .select(
            *LOCATION,
            "readings",
            *[
                fit[index].alias(name)
                for index, name in enumerate(["base", *CYCLE_COLUMNS, "rmse"])
            ],
        )
    )


def _solve_normal_equations(moments: pa.Array) -> pa.Array:
    """Solve the centred normal equations for a batch of locations."""
    means, products = np.split(to_matrix(moments), [5], axis=1)
    rows, columns = np.triu_indices(5)
    covariance = np.empty((len(means), 5, 5))
    covariance[:, rows, columns] = covariance[:, columns, rows] = products
    covariance -= means[:, :, None] * means[:, None, :]

    eigenvalues, eigenvectors = np.linalg.eigh(covariance[:, :4, :4])
    projections = np.einsum("lij,li->lj", eigenvectors, covariance[:, :4, 4])
    weights = projections / np.where(
        eigenvalues > SINGULARITY_TOLERANCE, eigenvalues, np.inf
    )
    slopes = np.einsum("lij,lj->li", eigenvectors, weights)
    coefficients = np.column_stack(
        [means[:, 4] - (slopes * means[:, :4]).sum(axis=1), slopes]
    )
    coefficients[eigenvalues[:, 0] <= SINGULARITY_TOLERANCE] = np.nan
    residual_variance = covariance[:, 4, 4] - (weights * projections).sum(axis=1)
    return from_matrix(
        np.column_stack([coefficients, np.sqrt(residual_variance.clip(min=0))])
    )
