import random
import statistics

from pyspark.sql import functions as F

from isotach.functions.geo import position
from isotach.models import breakpoints
from tests.support import assert_same_rows


def test_median_is_exact_for_thousands_of_neighbours(spark):
    rng = random.Random(0)
    departures = {str(station): rng.gauss(0, 5) for station in range(3000)}
    series_df = spark.createDataFrame(
        departures.items(), "station string, departure double"
    )
    series_df = series_df.selectExpr(
        "*", "'2023-01' month", "50D mean_temperature", "11D x", "48D y"
    )
    series_df = series_df.withColumn("position", position("x", "y"))
    result_df = breakpoints._with_breakpoints(
        series_df, F.col("departure"), F.lit(True), 1.5
    )
    median = statistics.median(departures.values())
    expected = [
        (station, departure - median) for station, departure in departures.items()
    ]
    assert_same_rows(result_df.select("station", "difference"), expected)
