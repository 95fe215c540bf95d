"""Tests for writing series in Hilbert curve order and reading them by region."""

import random

import pytest
from pyspark.sql import functions as F

from isotach.functions.geo import hilbert_index
from isotach.sources.regions import read_regions, write_series_by_location
from isotach.sources.series import read_series, build_series_schema
from isotach.sources.store import publish
from tests.brute_force import number
from tests.support import assert_same_rows

REGIONS = {
    "town": (48.2, 48.3, 11.5, 11.6),
    "date line": (-20, 10, 170, -175),
    "east edge": (-90, 90, 180, 180),
    "point": (10.5, 10.5, -20.25, -20.25),
    "world": (-90, 90, -180, 180),
}


@pytest.fixture(scope="module")
def rows():
    """Return skewed series rows, with a third of the locations in a single one-degree cell."""
    rng = random.Random(0)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(4000)]
    points += [(48 + rng.random(), 11 + rng.random()) for _ in range(2000)]
    locations = [(f"{lat:.4f}", f"{lon:.4f}") for lat, lon in points]
    locations += [
        ("10.5", "-20.25"),
        (" 10.50", "-2025e-2"),
        ("0", "180"),
        ("0", "-180"),
        ("90", "0"),
    ]
    locations += [(None, None), ("north", "1"), ("91", "0"), ("0", "181")]
    return [
        (*location, [("2023-01", None), ("2023-02", 1.5)])
        for location in dict.fromkeys(locations)
    ]


@pytest.fixture(scope="module")
def stored(spark, rows, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("by place"))
    write_series_by_location(
        spark.createDataFrame(rows, build_series_schema()), folder, 100
    )
    return folder


def inside(row, south, north, west, east) -> bool:
    y, x = number(row[0]), number(row[1])
    if None in (x, y) or abs(x) > 180 or not south <= y <= north:
        return False
    return west <= x <= east if west <= east else not east < x < west


def test_hilbert_curve_visits_every_cell_in_unit_steps(spark):
    cells_df = spark.range(256).selectExpr("id % 16 AS column", "id div 16 AS row")
    x = (F.col("column") + 0.5) * 22.5 - 180
    y = (F.col("row") + 0.5) * 11.25 - 90
    curve = sorted(
        cells_df.select(hilbert_index(x, y, levels=4), "column", "row").collect()
    )
    assert [cell[0] for cell in curve] == list(range(256))
    assert {abs(a[1] - b[1]) + abs(a[2] - b[2]) for a, b in zip(curve, curve[1:])} == {
        1
    }


def test_region_reads_match_full_scan(spark, rows, stored, output):
    series_df = read_series(spark, stored).drop("x", "y")
    assert sorted(map(repr, series_df.collect())) == sorted(
        map(repr, spark.createDataFrame(rows, build_series_schema()).collect())
    )
    publish(series_df, output, "series")
    small_regions = {name: box for name, box in REGIONS.items() if name != "world"}
    for folder, boxes in (
        (stored, small_regions),
        (stored, REGIONS),
        (output, REGIONS),
        (stored, {}),
    ):
        expected = [
            (name, *row[:2])
            for name in boxes
            for row in rows
            if inside(row, *boxes[name])
        ]
        assert_same_rows(read_regions(spark, folder, boxes).drop("series"), expected)


@pytest.mark.parametrize("name", ["town", "date line", "point"])
def test_small_region_read_prunes_files(spark, stored, name):
    assert len(read_series(spark, stored).inputFiles()) > 55
    assert (
        1 <= len(read_regions(spark, stored, {name: REGIONS[name]}).inputFiles()) <= 5
    )


def test_rejects_inverted_bounding_box(spark, stored):
    with pytest.raises(ValueError, match="south must not exceed"):
        read_regions(spark, stored, {"wrong": (10, 0, 0, 10)})
