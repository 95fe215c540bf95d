"""Test column expressions on edge-case strings that a plain cast mishandles."""

import datetime
import itertools
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from isotach.functions import clock, geo, measures, names, numbers
from isotach.schema import FIELDS, HOURLY_MEASURES
from tests import brute_force as slow
from tests.odd_tables import INVALID_DATES, INVALID_NUMBERS


def evaluate(spark, expression, values, data_type="string"):
    df = spark.createDataFrame(
        [(value,) for value in values], f"text {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(expression).collect()]


def test_schema_lists_hourly_measures_after_identifier_columns():
    assert len(set(FIELDS)) == 125
    assert (
        FIELDS[8:24] == HOURLY_MEASURES == [name for name in FIELDS if "Hourly" in name]
    )


def test_to_number_parses_valid_input_and_nulls_invalid_input(spark):
    texts = ["  5 ", "5.", ".5", "+0.02", "1e2", "-1E-2", "1e-999", "9" * 400]
    expected = [5, 5, 0.5, 0.02, 100, -0.01, 0, None]
    assert evaluate(spark, numbers.to_number("text"), texts) == expected
    assert set(evaluate(spark, numbers.to_number("text"), INVALID_NUMBERS)) == {None}


def test_to_number_matches_python_reference_on_short_strings(spark):
    alphabet = ["", *"09+-.eE dfx\t,"]
    texts = sorted({"".join(chars) for chars in itertools.product(alphabet, repeat=4)})
    assert evaluate(spark, numbers.to_number("text"), texts) == list(
        map(slow.number, texts)
    )


def test_flags_and_bounds(spark):
    texts = ["7s", " 2.50V ", "7", "7S", "7 s", "7ss", "s", "1e999s"]
    assert (
        evaluate(spark, numbers.is_flagged("text"), texts) == [True] * 2 + [False] * 6
    )
    bounded = evaluate(
        spark, numbers.to_number_in_range("text", 0, 100), ["0", "100", "101", "5d"]
    )
    assert bounded == [0, 100, None, None]


def test_month_key(spark):
    valid_dates = ["2023-01-31T23:59:59", "2024-02-29T00:00:00"]
    valid_dates += ["2023-03-12T02:30:00", "0001-01-01T00:00:00"]
    assert evaluate(spark, clock.month_key("text", strict=True), valid_dates) == [
        d[:7] for d in valid_dates
    ]
    assert set(evaluate(spark, clock.month_key("text"), INVALID_DATES)) == {None}
    assert set(evaluate(spark, clock.is_valid_timestamp("text"), INVALID_DATES)) == {
        False
    }


def test_timestamp_validation_uses_gregorian_calendar(spark):
    days = itertools.product((1900, 2000, 2023, 2024), range(14), range(33))
    times = itertools.product(range(26), (0, 59, 60), (0, 59, 60))
    texts = [f"{year}-{month:02d}-{day:02d}T12:00:00" for year, month, day in days]
    texts += [
        f"2023-06-15T{hour:02d}:{minute:02d}:{second:02d}"
        for hour, minute, second in times
    ]
    assert evaluate(spark, clock.is_valid_timestamp("text"), texts) == [
        bool(slow.time(t)) for t in texts
    ]


@pytest.mark.parametrize("text", [None, "2023-02-30T00:00:00"])
def test_strict_month_key_raises_on_invalid_date(spark, text):
    with pytest.raises(PySparkException, match="not a valid DATE"):
        evaluate(spark, clock.month_key("text", strict=True), [text])


def test_epoch_seconds_ignore_session_time_zone(spark):
    dst_gap_time = datetime.datetime(2023, 3, 12, 2, 30, 1)
    seconds = clock.to_epoch_seconds("text")
    assert evaluate(spark, seconds, [dst_gap_time], "timestamp_ntz") == [1678588201]
    round_trip = clock.from_epoch_seconds(seconds)
    assert evaluate(spark, round_trip, [dst_gap_time], "timestamp_ntz") == [
        dst_gap_time
    ]


@pytest.mark.parametrize(
    "patterns, positions",
    [
        (measures.DEFAULT_PATTERNS, [23]),
        (["wind"], [21, 22, 23]),
        ("wind", [21, 22, 23]),
        (["WindSpeed", "temperature"], [9, 10, 20, 23]),
        (["wind", "speed", None], [21, 22, 23]),
        ([""], range(8, 24)),
    ],
)
def test_resolve_measures_returns_matching_fields(patterns, positions):
    assert measures.resolve_measures(patterns) == [FIELDS[pos] for pos in positions]


@pytest.mark.parametrize("patterns", [["DailySnowfall"], [" wind"], ["W.nd"], []])
def test_resolve_measures_raises_when_nothing_matches(patterns):
    with pytest.raises(ValueError, match="matches no hourly measure"):
        measures.resolve_measures(patterns)


@pytest.mark.parametrize(
    "a, b, degrees",
    [
        ((179.5, 0), (-179.5, 0), 1),
        ((10, 89), (-170, 89), 2),
        ((3, 4), (-177, -4), 180),
    ],
)
def test_great_circle_distance_handles_antimeridian_pole_and_antipodes(
    spark, a, b, degrees
):
    origin, destination = (
        geo.position(F.lit(float(x)), F.lit(float(y))) for x, y in (a, b)
    )
    [km] = evaluate(spark, geo.great_circle_km(origin, destination), [""])
    assert km == pytest.approx(math.radians(degrees) * 6371, abs=1e-9)


def test_source_url(spark):
    url = names.source_url("text", F.lit(2023), F.lit("A.csv"))
    base_urls = ["https://x.example/access", "https://x.example/access/"]
    assert set(evaluate(spark, url, base_urls)) == {
        "https://x.example/access/2023/A.csv"
    }


def test_escaped_names_are_path_safe_and_reversible(spark):
    texts = ["a-1_b.zip", "", "%", ".", "..", "_x", "a/b\\c", "é :*+?[%41"]
    escaped = evaluate(spark, names.escape_name("text"), texts)
    assert escaped[0] == texts[0]
    assert all(
        name[0] not in "._" and not set(name) & set("/\\:*?[ ") for name in escaped
    )
    assert evaluate(spark, names.unescape_name("text"), escaped) == texts
