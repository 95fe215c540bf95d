"""Test ML models for holdout accuracy, data leakage, and empty or constant training data."""

import datetime

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from isotach.models.forecast import forecast_next_day
from isotach.models.imputation import impute_daily_wind
from isotach.models.precipitation import classify_precipitation
from isotach.models.zones import fit_climate_zones
from isotach.queries import models
from isotach.queries.sql_fragments import OBSERVATIONS, number
from isotach.schema import PRECIPITATION, WIND_SPEED
from isotach.sources.store import Store
from isotach.sources.tables import load_observations
from tests import brute_force as slow
from tests.support import assert_same_rows, at, observations, report, run_sql

DAILY_WIND_CTE = f"""{OBSERVATIONS},
daily AS (SELECT lat, lon, day, avg(wind) AS actual FROM dated GROUP BY ALL)"""


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = [points[labels == label] for label in set(labels)]
    return sum(cluster.var(axis=0).sum() * len(cluster) for cluster in clusters)


def assert_compact_clusters(rows):
    points, zones = np.array([row[2:5] for row in rows]), np.array(
        [row.zone for row in rows]
    )
    points = (points - points.mean(axis=0)) / np.where(
        points.std(axis=0), points.std(axis=0), 1
    )
    assert set(zones) == set(range(5))
    centroids = np.array([points[zones == zone].mean(axis=0) for zone in range(5)])
    assert (
        np.mean(
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == zones
        )
        > 0.95
    )
    for feature in points.T:
        quintiles = feature.argsort().argsort() * 5 // len(points)
        assert (
            within_cluster_sum_of_squares(points, zones)
            <= within_cluster_sum_of_squares(points, quintiles) + 1e-9
        )


def test_climate_zones_are_compact_and_deterministic(spark, tables, output):
    rows = models.climate_zones(spark, tables, output).collect()
    features_sql = f"""{OBSERVATIONS}
        SELECT lat, lon, max(value) FILTER (measure = 'DryBulbTemperature') AS t,
               max(value) FILTER (measure = 'RelativeHumidity') AS h,
               max(value) FILTER (measure = 'WindSpeed') AS w
        FROM mapped GROUP BY ALL HAVING t + h + w IS NOT NULL"""
    assert_same_rows([row[:5] for row in rows], run_sql(tables, features_sql))
    assert_compact_clusters(rows)
    assert_same_rows(
        fit_climate_zones(load_observations(spark, tables).repartition(5), output), rows
    )
    store = Store(spark, output)
    assert (store.read("scaling").count(), store.read("centres").count()) == (3, 5)


def test_zones_with_a_single_varying_feature(spark, output):
    rows = [report(lat=n, temperature=n, humidity=50, wind=5) for n in range(60)]
    assert_compact_clusters(
        fit_climate_zones(observations(spark, rows), output).collect()
    )


@pytest.mark.parametrize(
    "temperatures", [[7], [1, 1, 2], [0] * 40 + [1, 2, 3, 1000]], ids=len
)
def test_each_distinct_climate_gets_its_own_zone_up_to_cluster_count(
    spark, output, temperatures
):
    rows = [
        report(lat=n, temperature=t, humidity=50, wind=0.1)
        for n, t in enumerate(temperatures)
    ]
    zones_df = fit_climate_zones(observations(spark, rows), output).select(
        "zone", "temperature"
    )
    assert_same_rows(zones_df.distinct(), enumerate(sorted(set(temperatures))))


def test_forecast_rows(spark, tables):
    rows = models.next_day_wind_forecast(spark, tables).collect()
    expected_sql = f"""{DAILY_WIND_CTE}
        SELECT a.*, b.actual FROM daily a JOIN daily b ON b.day = a.day - 1
             AND a.lat IS NOT DISTINCT FROM b.lat AND a.lon IS NOT DISTINCT FROM b.lon
        WHERE year(a.day) >= 2024 AND a.actual + b.actual IS NOT NULL"""
    assert_same_rows([row[:5] for row in rows], run_sql(tables, expected_sql))
    assert all(0 <= row.forecast < 1000 for row in rows)


def test_forecast_outperforms_persistence_baseline_without_lookahead(
    spark, sample_tables, output
):
    forecasts_df = models.next_day_wind_forecast(spark, sample_tables, output)
    actual, previous, forecast = np.array([row[3:] for row in forecasts_df.collect()]).T
    errors = np.abs(forecast - actual).mean(), np.abs(previous - actual).mean()
    assert errors[0] < 0.95 * errors[1]
    store = Store(spark, output)
    assert_same_rows(store.read("errors"), [(len(actual), *errors)])
    model = LinearRegressionModel.load(store.folders("model")[0])
    assert model.numFeatures == len(store.notes["features"])

    cutoff = sorted(row.day for row in forecasts_df.collect())[len(actual) // 2]
    perturbed_wind = F.when(F.col("DATE") >= str(cutoff), "60").otherwise(
        F.col(WIND_SPEED)
    )
    perturbed_df = load_observations(spark, sample_tables).withColumn(
        WIND_SPEED, perturbed_wind
    )
    rerun_df = forecast_next_day(perturbed_df, output)
    before, after = (
        {row[:3]: row.forecast for row in df.collect()}
        for df in (forecasts_df, rerun_df)
    )
    assert all(
        after[key] == pytest.approx(before[key]) for key in before if key[2] <= cutoff
    )


def test_models_fit_hurricane_winds_and_ignore_out_of_range_values(spark, output):
    rows = [
        report(
            lat=wind,
            date=at("2023-11-01", days=day),
            wind=999 if day % 9 == 0 else wind,
        )
        for wind in (9, 49, 144)
        for day in range(70)
    ]
    forecasts_df = forecast_next_day(observations(spark, rows), output).select(
        "lat", "forecast"
    )
    imputed_df = impute_daily_wind(observations(spark, rows), output).select(
        "lat", "imputed"
    )
    for wind, estimate in forecasts_df.union(imputed_df).collect():
        assert estimate == pytest.approx(int(wind), rel=0.1)


HOLDOUT_CTE = f"""{DAILY_WIND_CTE}, marked AS (
    SELECT lat, lon, day,
           (day(day) + count(*) OVER (PARTITION BY lat, lon)) % 5 = 0 AS hidden, actual
    FROM daily
)"""


def test_imputation_rows(spark, tables):
    rows = models.impute_wind_speed(spark, tables).collect()
    expected = run_sql(
        tables, f"{HOLDOUT_CTE} FROM marked WHERE hidden OR actual IS NULL"
    )
    assert_same_rows([row[:5] for row in rows], expected)
    assert all(0 <= row.imputed < 1000 for row in rows)


def test_imputation_outperforms_mean_baseline_without_holdout_leakage(
    spark, sample_tables, output
):
    rows = models.impute_wind_speed(spark, sample_tables, output).collect()
    mae = slow.mean(
        abs(row.imputed - row.actual) for row in rows if row.actual is not None
    )
    baseline_sql = f"""{HOLDOUT_CTE} SELECT count(actual), avg(abs(actual - guess)) FROM (
        SELECT *, coalesce(avg(actual) FILTER (NOT hidden) OVER (PARTITION BY lat, lon),
                           avg(actual) FILTER (NOT hidden) OVER ()) AS guess FROM marked)
        WHERE hidden"""
    num_days, baseline_mae = (
        run_sql(sample_tables, baseline_sql).to_pylist()[0].values()
    )
    assert mae < 0.8 * baseline_mae
    assert_same_rows(
        Store(spark, output).read("errors"), [(num_days, mae, baseline_mae)]
    )
    LinearRegressionModel.load(Store(spark, output).folders("model")[0])

    holdout_keys = {(row.lat, row.lon, str(row.day)) for row in rows if row.hidden}
    perturbed_rows = [
        (
            {**row, WIND_SPEED: "60"}
            if (*slow.location(row), str(row["DATE"])[:10]) in holdout_keys
            else row
        )
        for row in slow.table(sample_tables, "observations")
    ]
    rerun_df = impute_daily_wind(observations(spark, perturbed_rows), output).drop(
        "hidden", "actual"
    )
    assert_same_rows(rerun_df, [(*row[:3], row.imputed) for row in rows])


def test_classifier_rows(spark, tables):
    rows = models.precipitation_classifier(spark, tables).collect()
    expected_sql = f"""{OBSERVATIONS}
        SELECT station, observed_at,
               CASE WHEN amount > 0 OR trim({PRECIPITATION}, ' ') = 'T' THEN true
                    WHEN amount = 0 THEN false END
        FROM (SELECT *, {number(PRECIPITATION)} AS amount FROM dated) WHERE year(day) >= 2024"""
    assert_same_rows([row[:3] for row in rows], run_sql(tables, expected_sql))
    assert all(0 <= row.probability <= 1 for row in rows)


def test_classifier_has_high_auc_on_holdout_year(spark, sample_tables, output):
    rows = models.precipitation_classifier(spark, sample_tables, output).collect()
    wet_probs, dry_probs = (
        np.array([r.probability for r in rows if r.wet is label])
        for label in (True, False)
    )
    auc = (np.sign(wet_probs[:, None] - dry_probs).mean() + 1) / 2
    assert auc > 0.85
    store = Store(spark, output)
    assert_same_rows(
        store.read("accuracy"), [(len(wet_probs), len(dry_probs), auc)], tolerance=1e-3
    )
    LogisticRegressionModel.load(store.folders("model")[0])


@pytest.mark.parametrize("start", ["2024-01-01", "2023-12-28"])
def test_models_handle_empty_or_constant_training_data(spark, output, start):
    reports = [report(date=at(start, days=n), wind=4, rain="0.00") for n in range(10)]
    df = observations(
        spark, [*reports, report(lat=None, date=datetime.datetime(2024, 5, 1))]
    )
    forecasts = [row.forecast for row in forecast_next_day(df, output).collect()]
    imputed = [row.imputed for row in impute_daily_wind(df, output).collect()]
    assert forecasts and imputed and np.allclose(forecasts + imputed, 4)
    probabilities = {
        row.probability for row in classify_precipitation(df, output).collect()
    }
    assert len(probabilities) == 1 and 0 <= probabilities.pop() <= 0.5
