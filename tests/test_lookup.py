"""The nearest recent reading, in networks of very uneven density."""

import datetime
import random

import numpy as np
import pytest

from isotach.operators import lookup
from isotach.operators.lookup import nearest_recent_readings
from tests.support import assert_same_rows, at

READINGS_SCHEMA = "lat string, lon string, observed_at timestamp_ntz, value double"
REQUESTS_SCHEMA = "lat double, lon double, observed_at timestamp_ntz, position string"
HOUR = datetime.timedelta(hours=1)
# Times on both sides of 1970 show whether slots are rounded the same way throughout.
START = "1969-12-31T21:00:00"


def brute_force_lookup(requests, readings, radius_km, max_age):
    y, x = np.radians([[float(row[0]), float(row[1])] for row in readings]).T
    for lat, lon, time, name in requests:
        north, east = np.radians([lat, lon])
        across = np.cos(y) * np.cos(north) * np.sin((x - east) / 2) ** 2
        km = (
            2
            * 6371
            * np.arcsin(np.sqrt(np.sin((y - north) / 2) ** 2 + across).clip(max=1))
        )
        offers = [
            (round(distance * 1000), time - row[2], row[0], row[1], -row[3], row[2])
            for distance, row in zip(km.tolist(), readings)
            if distance <= radius_km and row[2] <= time <= row[2] + max_age
        ]
        if offers:
            metres, _, *source, value, source_at = min(offers)
            yield lat, lon, time, name, *source, source_at, metres, -value
        else:
            yield lat, lon, time, name, *[None] * 5


def generate_random_points(chance: random.Random, count: int) -> list[tuple]:
    """Places in a yard, a town, its country, by longitude 180 and by a pole, each with a time."""
    centres = [
        (48, 11, 0.0003),
        (48, 11, 0.05),
        (48, 11, 2),
        (0, 180, 0.5),
        (89.5, 0, 0.5),
    ]
    points = []
    for lat, lon, spread in chance.choices(centres, k=count):
        east = lon + chance.uniform(-1, 1) * (180 if lat > 89 else spread)
        time = at(START, minutes=15 * chance.randrange(24))
        points.append(
            (lat + chance.uniform(-spread, spread), (east + 180) % 360 - 180, time)
        )
    return points


@pytest.mark.parametrize("radius_km, max_age", [(100, HOUR), (0.01, 0 * HOUR)])
def test_lookups_equal_brute_force(spark, radius_km, max_age):
    chance = random.Random(1)
    readings = [
        (
            f"{lat:.5f}{spelling}",
            f"{lon:.5f}",
            time + later * HOUR,
            float(chance.randrange(9)),
        )
        for lat, lon, time in generate_random_points(chance, 1200)
        for spelling, later in chance.choices(
            [("", 0), ("0", 0), ("", 0.25), ("", 2)], k=2
        )
    ]
    requests = [
        (*place, str(n)) for n, place in enumerate(generate_random_points(chance, 400))
    ]
    tables = spark.createDataFrame(requests, REQUESTS_SCHEMA), spark.createDataFrame(
        readings, READINGS_SCHEMA
    )
    expected = list(brute_force_lookup(requests, readings, radius_km, max_age))
    assert {row[-1] is None for row in expected} == {True, False}
    assert_same_rows(nearest_recent_readings(*tables, radius_km, max_age), expected)


def test_bounds_ties_and_unusable_rows(spark):
    then = at("2023-03-12T02:30:00")
    tick = datetime.timedelta(microseconds=1)
    readings = [
        ("0", "180", then, 1.0),
        ("0", "-180", then, 2.0),
        ("0", "-180", then, 3.0),
    ]
    readings += [
        ("0", "-180", then + tick, None),
        ("0", "540", then, 9.0),
        ("0", "180", None, 9.0),
    ]
    hits = [(0.0, 180.0, time, "hit") for time in (then, then + HOUR, then + HOUR)]
    misses = [
        (0.0, 180.0, time, "miss") for time in (then - tick, then + HOUR + tick, None)
    ]
    misses += [(None, 180.0, then, "miss"), (0.0, 540.0, then, "miss")]
    requests = spark.createDataFrame(hits + misses, REQUESTS_SCHEMA)
    found = nearest_recent_readings(
        requests, spark.createDataFrame(readings, READINGS_SCHEMA), 0, HOUR
    )
    answered = [(*row, "0", "-180", then, 0, 3.0) for row in hits]
    assert_same_rows(found, answered + [(*row, *[None] * 5) for row in misses])


def test_a_request_meets_few_of_the_sites_of_a_crowded_town(spark, monkeypatch):
    met, join = [], lookup.salted_lookup

    def counting(rows, table, *others):
        joined = join(rows, table, *others)
        if {"site", "since"} <= set(table.columns):
            met.append(joined.count())
        return joined

    monkeypatch.setattr(lookup, "salted_lookup", counting)
    now = "TIMESTAMP_NTZ '2023-01-01 00:00' AS observed_at"
    grid = "id % 100 / 200 lat", "id div 100 / 200 lon"
    town = spark.range(10_000).selectExpr(*grid, now, "id value")
    requests = spark.range(500).selectExpr("id / 499 lat", "id % 23 / 22 lon", now)
    assert nearest_recent_readings(requests, town, 100, HOUR).dropna().count() == 500
    assert sum(met) < 500 * 200


@pytest.mark.parametrize(
    "block_rows, radius_km, max_age",
    [(0, 100, HOUR), (400, 100, HOUR), (3, 0.01, 0 * HOUR)],
)
def test_answers_are_the_same_whichever_blocks_are_crowded(
    spark, monkeypatch, block_rows, radius_km, max_age
):
    monkeypatch.setattr(lookup, "BLOCK_ROWS", block_rows)
    test_lookups_equal_brute_force(spark, radius_km, max_age)


def test_bounds_and_ties_hold_in_crowded_blocks(spark, monkeypatch):
    monkeypatch.setattr(lookup, "BLOCK_ROWS", 0)
    test_bounds_ties_and_unusable_rows(spark)


def test_the_readings_of_a_sparse_network_are_shuffled_once_and_never_stored(
    spark, monkeypatch
):
    stored, checkpoint = [], lookup.checkpoint

    def noting(rows):
        stored.append(checkpoint(rows))
        return stored[-1]

    monkeypatch.setattr(lookup, "checkpoint", noting)
    readings = [
        (str(n % 20), "0", at(START, hours=n // 20), float(n)) for n in range(1000)
    ]
    requests = [
        (n % 23 + 0.3, 0.0, at(START, minutes=35 * n), str(n)) for n in range(100)
    ]
    tables = spark.createDataFrame(requests, REQUESTS_SCHEMA), spark.createDataFrame(
        readings, READINGS_SCHEMA
    )
    found = nearest_recent_readings(*tables, 100, HOUR)
    assert sum(rows.count() for rows in stored) == 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(block") == 1
    assert_same_rows(found, brute_force_lookup(requests, readings, 100, HOUR))


def test_a_task_collects_each_reading_once_and_without_its_position(spark):
    readings = spark.createDataFrame([("0", "0", at(START), 1.0)], READINGS_SCHEMA)
    requests = spark.createDataFrame([(0.0, 0.0, at(START), "here")], REQUESTS_SCHEMA)
    found = nearest_recent_readings(requests, readings, 100, HOUR)
    plan = found._jdf.queryExecution().executedPlan().toString()
    held = plan[
        plan.index("partial_collect_list") : plan.index(
            "Exchange hashpartitioning(block"
        )
    ]
    assert "Generate" not in held and "position" not in held


@pytest.mark.parametrize("with_readings", [True, False])
def test_repeated_rows_across_slots_and_blocks(spark, with_readings):
    # One reading every five hours leaves some slots without any, and only one place has requests.
    times = [at(START, hours=hours) for hours in range(0, 40, 5)]
    usable = [
        (lat, "0", time, float(time.hour)) for lat in ("0", "50") for time in times
    ] * 2
    odd = [
        (None, "0", at(START), 9.0),
        ("0", "", at(START), 9.0),
        (None, None, None, None),
    ]
    requests = [(0.1, 0.0, at(START, minutes=30 * n), None) for n in range(-2, 100)] * 2
    readings = spark.createDataFrame(
        usable + odd if with_readings else [], READINGS_SCHEMA
    )
    found = nearest_recent_readings(
        spark.createDataFrame(requests, REQUESTS_SCHEMA), readings, 100, HOUR
    )
    unanswered = [(*row, *[None] * 5) for row in requests]
    expected = (
        brute_force_lookup(requests, usable, 100, HOUR) if with_readings else unanswered
    )
    assert_same_rows(found, expected)
