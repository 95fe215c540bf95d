"""Estimate extreme wind return levels from each location's monthly maxima."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.numbers import parse_valid_measure
from isotach.operators.observations import dated_readings
from isotach.schema import LOCATION, WIND_GUST, WIND_SPEED


def wind_return_levels(
    observations: DataFrame, years: Sequence[int] = (1, 10, 50), min_months: int = 6
) -> DataFrame:
    """Fit a Gumbel distribution to each location's monthly peak wind and compute return levels.

    A peak is the month's maximum valid speed or gust. ``mode`` and ``spread`` (the scale) are
    fitted by L-moments (Hosking, 1990), which are unbiased on short records. ``level_10y`` is the
    speed exceeded in one month per ten years on average; ``record`` is the observed maximum.
    """
    max_speed = F.greatest(
        parse_valid_measure(WIND_SPEED), parse_valid_measure(WIND_GUST)
    )
    peak, num_months = F.col("peak"), F.count("*")
    # Sum of absolute pairwise differences between peaks, computed from ranks to avoid a self-join.
    pairwise_diff_sum = 2 * F.sum(F.col("rank") * peak) - (num_months + 1) * F.sum(peak)
    scale = F.try_divide(pairwise_diff_sum, num_months * (num_months - 1)) / math.log(2)
    return_levels = {
        f"level_{period}y": F.col("mode")
        - F.col("spread") * math.log(-math.log1p(-1 / (12 * period)))
        for period in years
    }
    return (
        dated_readings(observations, speed=max_speed)
        .groupBy(*LOCATION, "month")
        .agg(F.max("speed").alias("peak"))
        .dropna(subset="peak")
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy(*LOCATION).orderBy(peak))
        )
        .groupBy(*LOCATION)
        .agg(
            num_months.alias("months"),
            F.max(peak).alias("record"),
            (F.avg(peak) - scale * np.euler_gamma).alias("mode"),
            scale.alias("spread"),
        )
        .filter(F.col("months") >= min_months)
        .withColumns(return_levels)
    )
