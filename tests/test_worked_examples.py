"""Check queries on small inputs against hand-computed results, independent of the reference SQL."""

import datetime

import pyarrow.parquet as pq
import pytest

from isotach.queries import catalog
from isotach.sources.store import Store
from isotach.sources.tables import table_path
from tests.support import assert_same_rows, at, make_observation_table, report


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that drops ``lat`` and ``lon``, as most tests use the defaults."""

    def run_query(name: str, rows: list[dict], *args):
        pq.write_table(
            make_observation_table(rows), table_path(tmp_path, "observations")
        )
        return catalog()[name](spark, str(tmp_path), *args).drop("lat", "lon")

    return run_query


def hourly(field: str, values: dict) -> list[dict]:
    return [
        report(date=at("2023-01-01", hours=hour), **{field: v})
        for hour, v in values.items()
    ]


def test_temperature_trends(run):
    means = {"2020-01": 30, "2021-01": 32, "2023-01": 42, "2020-07": 80, "2022-07": 78}
    means["2020-03"] = 5
    rows = [
        report(date=f"{month}-09T00:00:00", temperature=t) for month, t in means.items()
    ]
    # The slopes are 2, 4 and 5 in January and -1 in July.
    assert_same_rows(run("temperature_trends", rows), [(4, 3)])


def test_monthly_precipitation(run):
    amounts = {
        0: "0.10",
        0.5: "0.25",
        1: " T ",
        2: "0",
        3: "-1",
        24: "0.2",
        24.5: "T",
        25: "0.1",
    }
    actual = run("monthly_precipitation", hourly("rain", amounts) * 2)
    assert_same_rows(actual, [("2023-01", 5, 0.55, 3, 1, 0.3)])


def test_cloud_ceilings(run):
    sky_conditions = [
        "FEW:02 5 BKN:07 49 OVC:08  12",
        "VV:09 9",
        "BKN:07 26s",
        "OVC:08 10",
        "",
        None,
    ]
    actual = run("cloud_ceilings", hourly("sky", dict(enumerate(sky_conditions))))
    assert_same_rows(actual, [("2023-01", 5, 3, 1, 900)])


def test_arrival_delays(run):
    loads = {
        "2023-02-02T23:59:59": 4,
        "2023-02-03T00:00:00": 10,
        "2023-01-30T00:00:00": "M",
    }
    rows = [
        report(at(arrived_at), date="2023-01-31T00:00:00", wind=wind)
        for arrived_at, wind in loads.items()
    ]
    assert_same_rows(run("arrival_delays", rows), [("2023-01", 3, 1, 3 * 86400, 4, 7)])


def test_monthly_degree_days(run):
    rows = hourly(
        "temperature", {0: 40, 1: 41, 2: 60, 24: 70, 24 * 31: 64, 24 * 365: 55}
    )
    expected = [("2023-01", 2, 15, 5, 15, 5), ("2023-02", 1, 1, 0, 16, 5)]
    assert_same_rows(
        run("monthly_degree_days", rows), [*expected, ("2024-01", 1, 10, 0, 10, 0)]
    )


def test_wind_rose(run):
    winds = [(0, 90), (5, 22.5), (9.9, 60), (31, "VRB"), (10, 360), (-1, 90)]
    actual = run(
        "wind_rose", [report(wind=wind, direction=angle) for wind, angle in winds]
    )
    expected = [
        ("CALM", 0, 1, 0.2),
        ("NE", 5, 2, 0.4),
        ("UNKNOWN", 30, 1, 0.2),
        ("N", 10, 1, 0.2),
    ]
    assert_same_rows(actual, expected)


def test_monthly_wind_vectors(run):
    rows = [
        report(wind=wind, direction=angle)
        for wind, angle in [(6, 270), (8, 360), (9, 361)]
    ]
    assert_same_rows(
        run("monthly_wind_vectors", rows), [("2023-01", 2, 3, -4, 7, 5 / 7)]
    )


def test_weather_type_frequencies(run):
    weather = {
        0: "-RA:02 BR:1 |SN:03",
        0.5: "+RA:02",
        1: "RA:02 ra:02 RAIN:02",
        24: "RA:02",
    }
    actual = run("weather_type_frequencies", hourly("weather", weather))
    assert_same_rows(actual, [("2023-01", "RA", 3, 1, 2), ("2023-01", "BR", 1, 0, 1)])


def test_daily_summary_check(run):
    rows = hourly("temperature", {1: 52, 25: 53, 49: 99})
    rows += hourly("DailyMaximumDryBulbTemperature", {23: 50, 47: 50})
    actual = run("daily_summary_check", rows).select("day", "hourly_max", "conflict")
    days = datetime.date(2023, 1, 1), datetime.date(2023, 1, 2)
    assert_same_rows(actual, zip(days, [52, 53], [False, True]))


def test_corrected_monthly_summary_replaces_earlier_versions(run):
    loads = {"2023-02-01": 10, "2023-02-02": 10, "2023-02-03": 4, "2023-02-04": "M"}
    rows = [
        report(wind=4),
        *[report(at(arrived_at), AWND=wind) for arrived_at, wind in loads.items()],
    ]
    actual = run("monthly_summary_check", rows)
    assert_same_rows(actual.select("published_wind", "wind_bias"), [(4, 0)])


def test_cleaning_stages_exclude_previously_rejected_rows(spark, run, output):
    # After the out-of-range 150 is removed, 75 lies between two low readings and is a spike.
    rows = hourly(
        "temperature", {0: 40, 1: 150, 2: 75, 3: 42, 6: 50, 12: 50, 18: 50, 24: 50}
    )
    rows += [
        rows[0],
        report(at("2024-01-01"), date=at("2023-01-01", hours=12), temperature=53),
    ]
    actual = run("publish_clean_temperatures", rows, output)
    assert_same_rows(actual, [("A", "2023-01", 2, 1, 1, 4, 2, 60, 41)])
    store = Store(spark, output)
    valid_df = store.read("readings").select("lat", "temperature")
    assert_same_rows(valid_df, [("10.5", 40), ("10.5", 42)])
    rejected = [
        ("superseded", 40),
        ("superseded", 53),
        ("impossible", 150),
        ("spike", 75),
    ]
    quarantine_df = store.read("quarantine").select("reason", "temperature")
    assert_same_rows(quarantine_df, rejected + [("stuck", 50)] * 4)


def test_storm_is_tracked_across_antimeridian(run):
    # At the equator, 0.8 degrees of longitude is 89 km.
    track = [(0, "179.6", 30), (3, "-179.6", 55), (3, "-179.6", 41), (6, "-178.8", 25)]
    excluded = [
        (9.01, "-178.8", 99),
        (10, "-178.8", 99),
        (0, "178.6", 99),
        (1, "179.7", 201),
    ]
    rows = [
        report(date=at("2023-01-01", hours=hour), lat="0", lon=lon, wind=wind)
        for hour, lon, wind in track + excluded
    ]
    expected = at("2023-01-01"), "0", "179.6", at("2023-01-01", hours=6), 3, 3, 55
    assert_same_rows(run("storm_catalog", rows), [expected])
