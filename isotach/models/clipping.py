"""Robust means using iterative sigma clipping.

A naive implementation scans the data once per iteration. Here a single pass aggregates each
location's values into a bounded number of bins, and clipping runs on the bins as long as every
threshold falls between them. A location needs another pass only if a threshold falls inside a bin.
The result is exact, and integer-valued speeds need only one pass.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from isotach.arrays import to_matrix
from isotach.joins import null_safe_join
from isotach.schema import LOCATION
from isotach.workspace import checkpoint

# Bins are 0.1 wide. Values beyond the limit go into the outermost bins.
BIN_LIMIT = 1000.0
BINS_PER_UNIT = 10
TOLERANCE = 1e-9
CLIP_RESULT_SCHEMA = (
    "settled boolean, rounds int, kept bigint,"
    " mean double, deviation double, low double, high double"
)


def sigma_clipped_means(values: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Average ``value`` per location, iteratively clipping at ``sigmas`` standard deviations."""
    result_type = to_arrow_type(StructType.fromDDL(CLIP_RESULT_SCHEMA))

    @F.arrow_udf(CLIP_RESULT_SCHEMA)
    def clip(histograms: pa.Array) -> pa.Array:
        return pa.array(
            [_clip_bins(to_matrix(bins.values), sigmas) for bins in histograms],
            result_type,
        )

    value = F.col("value")
    clamped = F.least(F.greatest(value, F.lit(-BIN_LIMIT)), F.lit(BIN_LIMIT))
    bin_stats = F.array(
        F.count(value), F.avg(value), F.var_pop(value), F.min(value), F.max(value)
    )
    group_cols = [*LOCATION, "readings", "earlier_rounds"]

    pending_df = values.withColumns(
        {"readings": F.lit(None).cast("long"), "earlier_rounds": F.lit(0)}
    )
    converged_dfs = []
    while True:
        result_df = checkpoint(
            pending_df.groupBy(*group_cols, F.floor(clamped * BINS_PER_UNIT))
            .agg(F.count(value).alias("size"), bin_stats.alias("bin"))
            .where(F.col("size") > 0)
            .groupBy(*group_cols)
            .agg(F.sum("size").alias("size"), F.collect_list("bin").alias("bins"))
            .withColumns(
                {"readings": F.coalesce("readings", "size"), "outcome": clip("bins")}
            )
            .select(*group_cols, "outcome.*")
            .withColumn("rounds", F.col("earlier_rounds") + F.col("rounds"))
        )
        converged_dfs.append(result_df.where("settled"))
        unconverged_df = result_df.where(~F.col("settled"))
        if not (count := unconverged_df.count()):
            break
        pending_df = checkpoint(
            null_safe_join(
                pending_df.select(*LOCATION, value),
                unconverged_df,
                LOCATION,
                right_rows=count,
            )
            .where(value.between(F.col("low"), F.col("high")))
            .where(
                F.abs(value - F.col("mean")) <= sigmas * F.col("deviation") + TOLERANCE
            )
            .select(
                *LOCATION, value, "readings", F.col("rounds").alias("earlier_rounds")
            )
        )
    return functools.reduce(DataFrame.union, converged_dfs).select(
        *LOCATION,
        "readings",
        "kept",
        "rounds",
        F.col("mean").alias("clipped_mean"),
        F.col("deviation").alias("clipped_deviation"),
    )


def _clip_bins(bins: np.ndarray, sigmas: float) -> tuple:
    """Clip whole bins until convergence, or until a threshold falls inside a bin."""
    iterations = 0
    while True:
        counts, means, variances, mins, maxs = bins.T
        mean = np.average(means, weights=counts)
        stddev = np.sqrt(np.average(variances + (means - mean) ** 2, weights=counts))
        threshold = sigmas * stddev + TOLERANCE
        has_outliers = (mean - mins > threshold) | (maxs - mean > threshold)
        all_outliers = (mean - maxs > threshold) | (mins - mean > threshold)
        iterations += int(has_outliers.any())
        if not has_outliers.any() or (has_outliers != all_outliers).any():
            stats = map(float, (mean, stddev, mins.min(), maxs.max()))
            return not has_outliers.any(), iterations, int(counts.sum()), *stats
        bins = bins[~all_outliers]
