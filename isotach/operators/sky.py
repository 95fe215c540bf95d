"""Aggregate present weather and sky conditions, the two coded measures that cannot be averaged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.operators.observations import dated_readings
from isotach.schema import LOCATION, SKY, WEATHER_TYPE

# Match whole space-delimited tokens: a weather type such as -RA:02, or a ceiling such as BKN:07 49.
WEATHER_CODE_PATTERN = r"(?<![^ ])([+-]?[A-Z]{2}):[0-9]+(?![^ ])"
CEILING_LAYER_PATTERN = r"(?<![^ ])(?:BKN|OVC|VV):[^ ]* +([0-9]{1,3})(?![^ ])"
LOW_CEILING_FEET = 1000


def weather_type_frequencies(observations: DataFrame) -> DataFrame:
    """Count the hours and days in which each weather code was reported, per location and month."""
    tokens = F.regexp_extract_all(
        F.substring_index("text", "|", 1), F.lit(WEATHER_CODE_PATTERN)
    )
    # Track each day's hours with the code in a bitmask to avoid two distinct counts.
    hour_bit = F.expr("shiftleft(1, hour(observed_at))")
    heavy_bit = F.when(F.col("piece").startswith("+"), hour_bit).otherwise(0)
    return (
        dated_readings(
            observations.filter(F.col(WEATHER_TYPE).isNotNull()), text=WEATHER_TYPE
        )
        .withColumn("piece", F.explode(tokens))
        .groupBy(*LOCATION, "month", "day", F.substring("piece", -2, 2).alias("code"))
        .agg(
            F.bit_or(hour_bit).alias("hours"), F.bit_or(heavy_bit).alias("heavy_hours")
        )
        .groupBy(*LOCATION, "month", "code")
        .agg(
            F.sum(F.bit_count("hours")).alias("hours"),
            F.sum(F.bit_count("heavy_hours")).alias("heavy_hours"),
            F.count("*").alias("days"),
        )
    )


def cloud_ceilings(
    observations: DataFrame, low_feet: int = LOW_CEILING_FEET
) -> DataFrame:
    """Count the sky reports with a ceiling and with a low ceiling, per location and month.

    A ceiling is the lowest base of a broken, overcast or obscured layer.
    """
    layer_bases = F.regexp_extract_all(SKY, F.lit(CEILING_LAYER_PATTERN)).cast(
        "array<int>"
    )
    sky_reports = observations.filter(F.col(SKY).isNotNull())
    return (
        dated_readings(sky_reports, ceiling=F.array_min(layer_bases) * 100)
        .groupBy(*LOCATION, "month")
        .agg(
            F.count("*").alias("sky_reports"),
            F.count("ceiling").alias("ceiling_reports"),
            F.count_if(F.col("ceiling") < low_feet).alias("low_reports"),
            F.min("ceiling").alias("lowest_feet"),
        )
    )
