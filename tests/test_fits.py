"""Test statistical fits against NumPy reference solutions and on synthetic signals."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotach.functions.numbers import parse_valid_measure
from isotach.models import (
    breakpoints,
    clipping,
    extremes,
    month_effects,
    month_matrix,
    patterns,
    seasonal,
    weibull,
)
from isotach.operators.climate import measure_correlations, monthly_anomalies
from isotach.queries import models
from isotach.queries.sql_fragments import OBSERVATIONS
from isotach.schema import COORDINATES, PRESSURE, TEMPERATURE, WIND_SPEED
from isotach.sources.store import Store
from isotach.sources.tables import load_observations
from tests import brute_force as slow
from tests.support import assert_same_rows, at, observations, report, run_sql


def clip(values) -> tuple:
    inliers, iterations = np.array(values), 0
    while (
        is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
    ).any():
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return len(values), len(inliers), iterations, inliers.mean(), inliers.std()


def fit_weibull(values) -> tuple | None:
    speeds = np.array([value for value in values if 0 < value <= 200])
    if len(speeds) < 30 or speeds.min() == speeds.max():
        return None
    normalized = speeds / speeds.max()
    low = 1e-4
    high = 1e9
    logs = np.log(normalized)
    for _ in range(100):
        shape = math.sqrt(low * high)
        score = np.average(logs, weights=normalized**shape) - logs.mean() - 1 / shape
        low, high = (shape, high) if score < 0 else (low, shape)
    scale = speeds.max() * np.mean(normalized**shape) ** (1 / shape)
    return len(speeds), list(values).count(0), shape, scale


def fit_cycles(rows) -> list[tuple]:
    fits = []
    valid_rows = [
        row for row in rows if row["LATITUDE"] != "LATITUDE" and slow.time(row["DATE"])
    ]
    temperature_rows = [
        row for row in valid_rows if slow.number(row[TEMPERATURE]) is not None
    ]
    for location, group in slow.group_by(temperature_rows, slow.location).items():
        times = [slow.time(row["DATE"]) for row in group]
        if (
            len({time.month for time in times}) >= 6
            and len({time.hour for time in times}) >= 4
        ):
            annual = (
                np.array([time.timetuple().tm_yday for time in times])
                * 2
                * np.pi
                / 365.25
            )
            diurnal = np.array([time.hour for time in times]) * 2 * np.pi / 24
            design = np.column_stack(
                [
                    annual * 0 + 1,
                    np.cos(annual),
                    np.sin(annual),
                    np.cos(diurnal),
                    np.sin(diurnal),
                ]
            )
            values = np.array([slow.number(row[TEMPERATURE]) for row in group])
            solution, _, rank, _ = np.linalg.lstsq(design, values, rcond=1e-9)
            rmse = np.sqrt(np.mean((values - design @ solution) ** 2))
            fits.append(
                (*location, len(group), *(solution if rank == 5 else [None] * 5), rmse)
            )
    return fits


def create_values_df(spark, samples: dict):
    rows = [
        (name, None, float(value))
        for name, values in samples.items()
        for value in values
    ]
    return spark.createDataFrame(rows, "lat string, lon string, value double")


def test_constant_measure_has_null_correlation_across_partitions(spark):
    rows = [
        report(lat=size, pressure=29.92, wind=n % 7)
        for size in range(3, 40)
        for n in range(size)
    ]
    result_df = measure_correlations(
        observations(spark, rows).repartition(5), [PRESSURE, WIND_SPEED]
    )
    assert_same_rows(
        result_df.select("readings", "correlation"), [(n, None) for n in range(3, 40)]
    )


def test_clipped_wind_means(spark, tables):
    expected = [
        (*location, *clip(values))
        for location, values in slow.winds_by_location(tables).items()
    ]
    assert_same_rows(models.clipped_wind_means(spark, tables), expected)


def test_clipping_is_exact_when_thresholds_fall_inside_bins(spark):
    rng = np.random.default_rng(1)
    samples = {
        "continuous": rng.lognormal(0, 1, 1500),
        "narrow": [*rng.normal(5.05, 0.001, 100), 5.09],
        "vast": [*range(100), 2000, 1e6, 1e9, -1e12, 1e100],
        "constant": [0.1] * 50,
        "on the limit": [0] * 9 + [10],
    }
    expected = [(name, None, *clip(values)) for name, values in samples.items()]
    assert_same_rows(
        clipping.sigma_clipped_means(create_values_df(spark, samples)), expected
    )


def test_weibull_wind_fit(spark, tables):
    fits = {
        location: fit_weibull(values)
        for location, values in slow.winds_by_location(tables).items()
    }
    expected = [(*location, *fit) for location, fit in fits.items() if fit]
    assert_same_rows(models.weibull_wind_fit(spark, tables), expected)


def test_weibull_converges_on_skewed_samples(spark):
    samples = {
        "one high": [5] * 2000 + [200],
        "one low": [5] * 2000 + [1e-30],
        "nearly equal": [100] * 20 + [100.001] * 20,
        "continuous": np.random.default_rng(2).weibull(0.4, 500),
        "equal": [5] * 40 + [0, 201],
        "few": [*range(30), -1],
    }
    counts_df = create_values_df(spark, samples).groupBy("lat", "lon", "value").count()
    fits_df = weibull.fit_weibull(counts_df.withColumnRenamed("count", "readings"))
    expected = [
        (name, None, *fit) for name in samples if (fit := fit_weibull(samples[name]))
    ]
    assert len(expected) == 4
    assert_same_rows(fits_df, expected, tolerance=1e-8)


def test_return_levels_recover_known_gumbel_parameters(spark):
    peaks = np.random.default_rng(5).gumbel(30, 6, 3000)
    rows = [
        report(
            date=f"{1700 + n // 12}-{n % 12 + 1:02d}-01T00:00:00",
            wind=peak / 2,
            gust=peak,
        )
        for n, peak in enumerate(peaks)
    ]
    [fit] = extremes.wind_return_levels(
        observations(spark, [*rows, report(wind=999)])
    ).collect()
    assert (fit.months, fit.mode, fit.spread) == pytest.approx((3000, 30, 6), abs=0.3)
    assert np.mean(peaks > fit.level_1y) == pytest.approx(1 / 12, abs=0.01)


def test_seasonal_temperature_fit(spark, sample_tables):
    expected = fit_cycles(slow.table(sample_tables, "observations"))
    assert_same_rows(
        models.seasonal_temperature_fit(spark, sample_tables), expected, 1e-7
    )


def test_seasonal_fit_requires_minimum_months_and_hours(spark):
    rows = [
        report(
            lat=lat,
            date=f"2023-{n + 1:02d}-15T{n % hours:02d}:00:00",
            temperature=value_fn(n),
        )
        for lat, months, hours, value_fn in [
            (None, 6, 4, lambda n: n * n),
            ("constant", 12, 12, lambda n: 50),
            ("five months", 5, 5, float),
            ("three hours", 12, 3, float),
        ]
        for n in range(months)
    ]
    expected = fit_cycles(rows)
    assert len(expected) == 2
    assert_same_rows(
        seasonal.fit_seasonal_cycles(observations(spark, rows)), expected, 1e-5
    )


def test_seasonal_coefficients_are_null_when_rank_deficient(spark):
    rows = [
        report(date=at("2023-01-01", days=30 * (n // 2)), temperature=n % 2)
        for n in range(24)
    ]
    fit_df = seasonal.fit_seasonal_cycles(observations(spark, rows), min_hours=1)
    assert_same_rows(fit_df.drop("lat", "lon"), [(24, *[None] * 5, 0.5)])


def test_month_effect_residuals_sum_to_zero_by_location_and_month(spark, tables):
    fitted = models.network_month_effects(spark, tables).collect()
    rows = [
        row
        for row in slow.table(tables, "observations")
        if row["LATITUDE"] != "LATITUDE"
    ]
    means = [
        (*key, slow.mean(winds)) for key, winds in slow.monthly_winds(rows).items()
    ]
    assert_same_rows(
        [row[:4] for row in fitted], [row for row in means if row[3] is not None]
    )
    for key in (lambda row: row[:2], lambda row: row.month):
        for group in slow.group_by(fitted, key).values():
            assert (
                abs(sum(r.mean_wind - r.location_level - r.month_effect for r in group))
                < 1e-8
            )
    assert abs(sum({row.month: row.month_effect for row in fitted}.values())) < 1e-8


@pytest.fixture
def small_blocks(monkeypatch):
    """Limit each matrix block to a few locations, as happens with centuries of data."""
    monkeypatch.setattr(month_matrix, "BLOCK_CELLS", 500)


def test_month_effects_are_centred_per_connected_component(spark, small_blocks):
    winds = [("a", 1, 1), ("a", 2, 3), ("b", 2, 10), ("b", 3, 12)]
    winds += [(None, 7, 5), (None, 8, 9), ("d", 9, 4)]
    rows = [
        report(lat=lat, date=f"2023-{m:02d}-01T00:00:00", wind=wind)
        for lat, m, wind in winds
    ]
    fitted_df = month_effects.fit_month_effects(observations(spark, rows))
    expected = [
        (1, 3, -2),
        (3, 3, 0),
        (10, 10, 0),
        (12, 10, 2),
        (5, 7, -2),
        (9, 7, 2),
        (4, 4, 0),
    ]
    assert_same_rows(
        fitted_df.select("mean_wind", "location_level", "month_effect"), expected
    )


def test_patterns_impute_masked_months(spark, small_blocks):
    rng = np.random.default_rng(3)
    loadings = rng.normal(size=(150, 2)) * [3, 1]
    ground_truth = loadings @ rng.normal(size=(2, 36)) + rng.normal(0, 0.2, (150, 36))
    months = [f"{2020 + n // 12}-{n % 12 + 1:02d}" for n in range(36)]
    is_observed = rng.random(ground_truth.shape) < 0.6
    rows = [
        (str(i), None, months[m], float(ground_truth[i, m]))
        for i, m in np.argwhere(is_observed)
    ]
    anomalies_df = spark.createDataFrame(
        rows, "lat string, lon string, month string, anomaly double"
    )
    fitted = patterns.fit_patterns(anomalies_df, count=2)

    completed = np.full(ground_truth.shape, np.nan)
    for row in fitted.maps.collect():
        completed[int(row.lat), months.index(row.month)] = row.completed
    assert (completed[is_observed] == ground_truth[is_observed]).all()
    assert (
        np.sqrt(np.mean((completed - ground_truth)[~is_observed] ** 2))
        < 0.15 * ground_truth.std()
    )
    first_loadings = {
        int(row.lat): row.loading
        for row in fitted.loadings.filter("pattern = 0").collect()
    }
    assert (
        abs(np.corrcoef([first_loadings[i] for i in range(150)], loadings[:, 0])[0, 1])
        > 0.98
    )


def test_anomaly_patterns_cover_every_location_and_month(spark, tables, output):
    maps = models.anomaly_patterns(spark, tables, output).collect()
    locations = {row[:2] for row in maps}
    months = {row.month for row in maps}
    assert len(maps) == len(locations) * len(months) > 0
    assert all(math.isfinite(row.completed) for row in maps)
    observed = np.array(
        [(row.anomaly, row.estimate) for row in maps if row.anomaly is not None]
    )
    assert np.std(observed[:, 0] - observed[:, 1]) < np.std(observed[:, 0])
    assert_same_rows(
        locations, run_sql(tables, f"{OBSERVATIONS} SELECT lat, lon FROM places")
    )
    assert Store(spark, output).read("loadings").count() == 24 * len(locations)


def test_patterns_converge_and_vary_within_a_region(spark, sample_tables, monkeypatch):
    def compute_estimates() -> dict:
        maps_df = patterns.complete_anomaly_maps(
            load_observations(spark, sample_tables)
        ).maps
        return {row[:3]: row.estimate for row in maps_df.collect()}

    baseline = compute_estimates()
    monkeypatch.setattr(patterns, "TOLERANCE", patterns.TOLERANCE / 10)
    assert compute_estimates() == pytest.approx(baseline, abs=0.3)
    regions = slow.group_by(
        baseline, lambda key: (float(key[0]) // 5, float(key[1]) // 5, key[2])
    )
    assert (
        max(np.ptp([baseline[key] for key in keys]) for keys in regions.values()) > 0.3
    )


def test_completed_maps_outperform_climate_normals_on_holdout_months(
    spark, sample_tables
):
    df = load_observations(spark, sample_tables).filter(
        parse_valid_measure(TEMPERATURE).isNotNull()
    )
    is_holdout = F.xxhash64(*COORDINATES, F.substring("DATE", 1, 7)) % 4 == 0
    maps_df = patterns.complete_anomaly_maps(df.filter(~is_holdout)).maps
    estimates = {row[:3]: row.estimate for row in maps_df.collect()}
    train, holdout = (
        monthly_anomalies(df.filter(mask)).collect()
        for mask in (~is_holdout, is_holdout)
    )
    normals = {(row.lat, row.lon, row.month[5:]): row.normal for row in train}
    anomaly, estimate = np.array(
        [
            (row.mean_temperature - normals[key], estimates[row[:3]])
            for row in holdout
            if (key := (row.lat, row.lon, row.month[5:])) in normals
            and row[:3] in estimates
        ]
    ).T
    assert len(anomaly) > 50
    assert np.mean((anomaly - estimate) ** 2) < np.mean(anomaly**2)


def test_injected_shifts_are_detected_and_corrected(spark):
    rng = np.random.default_rng(4)
    shifts = {"2022-11": 4.0, "2024-03": -3.0}
    rows = []
    for day in range(0, 1095, 3):
        time = at("2022-01-01T12:00:00", days=day)
        regional_temp = 55 - 20 * math.cos(day / 58) + rng.normal(0, 6)
        for station in range(9):
            value = regional_temp - 3 * station + rng.normal(0, 1)
            if station == 0:
                value += sum(
                    shift for month, shift in shifts.items() if f"{time:%Y-%m}" >= month
                )
            # The coldest station stops reporting midway; this must not cause breakpoints elsewhere.
            if station < 8 or day < 500:
                lat = 50 + station / 20
                rows.append(
                    report(station=station, date=time, lat=lat, temperature=value)
                )
        rows.append(
            report(
                station="lost",
                date=time,
                lat=None,
                temperature=regional_temp + day / 50,
            )
        )
    series = breakpoints.homogenise_series(observations(spark, rows)).collect()
    detected = {(row.station, row.month): row.shift for row in series if row.breakpoint}
    assert detected == pytest.approx(
        {("0", month): shift for month, shift in shifts.items()}, abs=0.5
    )
    adjusted = [row.difference + row.adjustment for row in series if row.station == "0"]
    assert np.std(adjusted) < 0.5
    assert {
        row.adjustment for row in series if row.station != "0" or row.month >= "2024-03"
    } == {0}


def test_simultaneous_neighbour_shifts_cause_no_false_breakpoints(spark):
    rng, rows = np.random.default_rng(6), []
    for day in range(0, 1095, 3):
        time = at("2022-01-01T12:00:00", days=day)
        regional_temp = rng.normal(55, 9)
        for station in range(9):
            value = (
                regional_temp
                + rng.normal(0, 2)
                + 6 * (station < 4 and time >= at("2023-07-01"))
            )
            lat = 50 + station / 20
            rows.append(report(station=station, date=time, lat=lat, temperature=value))
    detected = (
        breakpoints.homogenise_series(observations(spark, rows))
        .filter("breakpoint")
        .collect()
    )
    expected = pytest.approx(
        {(str(station), "2023-07"): 6 for station in range(4)}, abs=0.7
    )
    assert {(row.station, row.month): row.shift for row in detected} == expected


def test_series_breakpoints_preserve_every_station_month(spark, tables):
    rows = [
        (row["STATION"], row["DATE"][:7], value)
        for row in slow.table(tables, "observations")
        if row["STATION"] is not None
        and row["LATITUDE"] != "LATITUDE"
        and slow.time(row["DATE"])
        if (value := slow.number(row[TEMPERATURE])) is not None and -130 <= value <= 135
    ]
    station_months = slow.group_by(rows, lambda row: row[:2])
    expected = [
        (*key, slow.mean(row[2] for row in group))
        for key, group in station_months.items()
    ]
    series_df = models.series_breakpoints(spark, tables)
    assert_same_rows(series_df.select("station", "month", "mean_temperature"), expected)
