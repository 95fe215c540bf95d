"""Test contour lines against known surfaces and a brute-force scan of adjacent cell pairs."""

import itertools
import math
from collections import Counter

import pytest

from isotach.operators.contours import BEAUFORT_THRESHOLDS, contour_segments
from isotach.queries import maps
from tests.support import assert_same_rows


def make_surface_df(spark, cells):
    rows = [(x, y, float(value)) for x, y, value in cells]
    return spark.createDataFrame(rows, "cell_x int, cell_y int, estimate double")


def collect_endpoints(segments_df) -> list[tuple]:
    return [
        (row.level, *end)
        for row in segments_df.collect()
        for end in (row[1:3], row[3:5])
    ]


def test_cone_contours_are_closed_rings(spark):
    cells = itertools.product(range(-12, 12), repeat=2)
    cone_df = make_surface_df(
        spark, [(x, y, math.hypot(x + 0.5, y + 0.5)) for x, y in cells]
    )
    endpoints = collect_endpoints(
        contour_segments(cone_df, [5, 10, 99], cells_per_degree=1)
    )
    assert {level for level, _, _ in endpoints} == {5, 10}
    assert all(
        math.hypot(x, y) == pytest.approx(level, abs=0.03) for level, x, y in endpoints
    )
    assert set(
        Counter((round(x, 9), round(y, 9)) for _, x, y in endpoints).values()
    ) == {2}


def test_saddle_across_antimeridian_is_resolved_by_corner_mean(spark):
    saddle_df = make_surface_df(
        spark, [(179, 0, 8), (-180, 0, 0), (-180, 1, 8), (179, 1, 0), (178, 0, 99)]
    )
    low_segments = [(2, 180.25, 0.5, 180.5, 0.75), (2, 179.75, 1.5, 179.5, 1.25)]
    high_segments = [(6, 179.5, 0.75, 179.75, 0.5), (6, 180.5, 1.25, 180.25, 1.5)]
    assert_same_rows(
        contour_segments(saddle_df, [2, 6], 1), low_segments + high_segments
    )


def test_plateau_at_contour_level_has_no_segments(spark):
    plateau_df = make_surface_df(spark, [(x, y, 8) for x in range(3) for y in range(3)])
    assert contour_segments(plateau_df).isEmpty()


def test_wind_contours_cross_every_edge_spanning_a_level(spark, tables):
    cells = maps.interpolated_wind_surface(spark, tables).collect()
    grid = {(row.cell_x, row.cell_y): row.estimate for row in cells}
    expected = []
    for x, y in grid:
        corners = [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)]
        values = [
            grid.get(((cell_x + 720) % 1440 - 720, cell_y))
            for cell_x, cell_y in corners
        ]
        if None in values:
            continue
        for (start, start_value), (end, end_value) in itertools.pairwise(
            zip(corners, values)
        ):
            for level in BEAUFORT_THRESHOLDS:
                if min(start_value, end_value) < level <= max(start_value, end_value):
                    fraction = (level - start_value) / (end_value - start_value)
                    point = [
                        (a + fraction * (b - a) + 0.5) / 4 for a, b in zip(start, end)
                    ]
                    expected.append((level, *point))
    assert expected
    assert_same_rows(collect_endpoints(maps.wind_contours(spark, tables)), expected)
