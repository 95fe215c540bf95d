"""Test that sketch and sample estimates stay within their documented error bounds."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from isotach.operators import profiling
from isotach.operators.sampling import sample_readings
from isotach.queries import stations, wind
from isotach.sources.store import Store
from tests import brute_force as slow
from tests.support import assert_same_rows


def test_approx_percentiles_are_within_rank_error(spark, tables):
    winds = slow.winds_by_location(tables)
    rows = wind.approx_wind_percentiles(spark, tables).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(winds[key])) for key in winds]
    )
    for row in rows:
        sorted_winds = sorted(winds[row.lat, row.lon])
        count = row.readings
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.001) * count), 1)
            max_rank = min(math.ceil((quantile + 0.001) * count) + 1, count)
            assert sorted_winds[min_rank - 1] <= estimate <= sorted_winds[max_rank - 1]


def test_approx_network_coverage_is_within_tolerance(spark, tables):
    rows = [
        (period, row["STATION"], row["DATE"][:13])
        for row in slow.table(tables, "observations")
        if row["STATION"] is not None
        and row["LATITUDE"] != "LATITUDE"
        and slow.time(row["DATE"])
        for period in (row["DATE"][:7], row["DATE"][:4], "all")
    ]
    by_period = slow.group_by(rows, lambda row: row[0])
    estimates = stations.approx_network_coverage(spark, tables).collect()
    assert_same_rows(
        [row[:2] for row in estimates],
        [(key, len(by_period[key])) for key in by_period],
    )
    for period, _, station_count, station_hours in estimates:
        assert station_count == pytest.approx(
            len({row[1] for row in by_period[period]}), rel=0.04
        )
        assert station_hours == pytest.approx(len(set(by_period[period])), rel=0.04)


def test_monthly_sketch_size_is_bounded(spark):
    df = spark.range(200_000).selectExpr(
        "string(id) STATION",
        "'2023-01-01T00:00:00' DATE",
        "'1' LATITUDE",
        "'1' LONGITUDE",
    )
    [sketch] = profiling.monthly_sketches(df).collect()
    assert len(sketch.stations) < 20_000 and len(sketch.station_hours) < 20_000


def test_sampled_means_are_within_tolerance(spark, tables, output):
    winds = slow.winds_by_location(tables)
    rows = wind.sampled_location_means(spark, tables, output).collect()
    expected_sizes = [
        (*key, len(values), min(len(values), 200)) for key, values in winds.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected_sizes)
    samples = slow.group_by(
        Store(spark, output).read("sampled_readings").collect(), lambda r: r[:2]
    )
    for row in rows:
        values, sample = winds[row[:2]], [reading.value for reading in samples[row[:2]]]
        assert all(sample.count(value) <= values.count(value) for value in set(sample))
        tolerance = 0.3 * statistics.pstdev(values) if len(values) > 200 else 1e-9
        assert abs(row.sample_mean - statistics.fmean(values)) <= tolerance


def test_sampling_is_uniform_and_deterministic(spark):
    frequencies_df = spark.range(3000).selectExpr(
        "string(id) lat",
        "'0' lon",
        "stack(3, 1D, 1L, 2D, 9L, 3D, 30L) AS (value, readings)",
    )
    sample_df = sample_readings(frequencies_df, size=10)
    counts = dict(sample_df.groupBy("value").count().collect())
    assert counts == pytest.approx({1: 750, 2: 6750, 3: 22500}, abs=200)
    checksum = F.bit_xor(F.xxhash64("*"))
    repartitioned_df = sample_readings(frequencies_df.repartition(3), 10)
    reseeded_df = sample_readings(frequencies_df, 10, seed=1)
    assert (
        sample_df.agg(checksum).first()
        == repartitioned_df.agg(checksum).first()
        != reseeded_df.agg(checksum).first()
    )
