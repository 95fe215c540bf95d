"""Check block-partitioned time series operators against plain Python loops over each series."""

import random

import pytest
from pyspark.sql import functions as F

from isotach.operators import timeline, wind
from tests.support import assert_same_rows, at, observations, report

RNG = random.Random(4)
SECONDS = range(-150, 150)
SERIES = {
    key: [(second, RNG.choice(values)) for second in sorted(RNG.sample(SECONDS, size))]
    for key, size, values in [
        ("dense", 280, [1.0, 1.0, 2.0, 3.0]),
        ("steady", 200, [2.0] * 30 + [1.0]),
        ("sparse", 40, [2.0, 3.0]),
        ("single", 1, [2.0]),
    ]
}


@pytest.fixture(params=[1, 7, 1000])
def series(spark, request, monkeypatch):
    monkeypatch.setattr(timeline, "BLOCK_SECONDS", request.param)
    rows = [(key, *point) for key, points in SERIES.items() for point in points]
    return spark.createDataFrame(rows, "key string, second long, value double")


def iter_points_with_neighbours():
    for key, points in SERIES.items():
        seconds = [None, *[second for second, _ in points], None]
        for row_num in range(1, len(points) + 1):
            yield key, seconds[row_num], row_num, seconds[row_num - 1], seconds[
                row_num + 1
            ]


def test_with_lag_and_lead(series):
    for blocks_df in (
        timeline.with_time_block(series),
        timeline.with_balanced_blocks(series, ["key", "second"]),
    ):
        actual = timeline.with_lag_and_lead(
            blocks_df, ["key"], ["second"], F.col("second")
        )
        assert_same_rows(actual.drop("value"), iter_points_with_neighbours())


def test_with_adjacent_readings(series):
    expected = [
        (
            key,
            second,
            *[s if s is not None and abs(s - second) <= 3 else None for s in adjacent],
        )
        for key, second, _, *adjacent in iter_points_with_neighbours()
    ]
    actual = timeline.with_adjacent_readings(series, ["key"], 3)
    assert_same_rows(
        actual.select("key", "second", "previous.second", "following.second"), expected
    )


def test_find_runs(series):
    expected = []
    for key, points in SERIES.items():
        runs = []
        for second, value in points:
            if (
                not runs
                or second - runs[-1][-1][0] > 3
                or (value > 1) != (runs[-1][-1][1] > 1)
            ):
                runs.append([])
            runs[-1].append((second, value))
        for run in (run for run in runs if len(run) >= 3):
            peak_second, peak = max(run, key=lambda point: point[1])
            expected.append(
                (key, peak > 1, run[0][0], run[-1][0], len(run), peak, peak_second)
            )
    actual = timeline.find_runs(
        series, ["key"], F.col("value") > 1, 3, F.col("readings") >= 3
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("span", [1, 3, 7, 1000])
def test_rolling_summary(series, span):
    expected = [
        (key, second, len(window), sum(window), max(window))
        for key, points in SERIES.items()
        for second, _ in points
        for window in [[value for ts, value in points if second - span < ts <= second]]
    ]
    totals_df = series.selectExpr(
        "key", "second", "1L readings", "value total", "value peak"
    )
    assert_same_rows(timeline.rolling_summary(totals_df, ["key"], span), expected)


def count_rows_per_shuffle(df) -> list[int]:
    """Execute a join-free plan and return the row count written by each shuffle, in order."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan().executedPlan()
    counts = []
    while node.nodeName().endswith("QueryStage") or node.children().nonEmpty():
        if node.nodeName() == "Exchange":
            counts.insert(0, node.metrics().apply("shuffleRecordsWritten").value())
        node = (
            node.plan()
            if node.nodeName().endswith("QueryStage")
            else node.children().head()
        )
    return counts


def test_rolling_wind_shuffle_replicates_only_one_day_per_week(spark):
    hours = 4 * 7 * 24
    rows = [report(date=at("2023-01-01", hours=hour), wind=5) for hour in range(hours)]
    rolling_df = wind.rolling_wind(observations(spark, rows))
    assert count_rows_per_shuffle(rolling_df) == [hours, hours + hours // 7]


def test_rolling_wind_aggregates_duplicate_timestamps_before_shuffle(spark):
    rolling_df = wind.rolling_wind(observations(spark, [report(wind=5)] * 1000))
    assert (
        max(count_rows_per_shuffle(rolling_df)) <= spark.sparkContext.defaultParallelism
    )
    assert_same_rows(rolling_df.select("readings", "mean_wind"), [(1000, 5)])


def test_rolling_wind_handles_dirty_data_at_block_boundary(spark):
    boundary = "1970-01-01"
    speeds = [(-12, 8), (-12, 8), (0, 2), (3, None), (4, ""), (5, "7s"), (12, 4)]
    rows = [
        report(lat=None, date=at(boundary, hours=hour), wind=speed)
        for hour, speed in speeds
    ]
    rows += [
        report(lat="", date=at(boundary), wind=1),
        report(lat=None, date=None, wind=9),
    ]
    expected = [
        (None, at(boundary, hours=-12), 2, 8, 8),
        (None, at(boundary), 3, 6, 8),
        (None, at(boundary, hours=12), 2, 3, 4),
        ("", at(boundary), 1, 1, 1),
    ]
    assert_same_rows(wind.rolling_wind(observations(spark, rows)).drop("lon"), expected)
