"""Contour lines of a gridded surface, computed with marching squares.

Every four adjacent cell centres form a square whose contour segments depend only on its corners.
This takes a single aggregation over groups of four rows, regardless of grid size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lower bounds of Beaufort forces 1 to 12, in miles per hour.
BEAUFORT_THRESHOLDS = (1, 4, 8, 13, 19, 25, 32, 39, 47, 55, 64, 73)
# A square's corners, anticlockwise, with their (east, north) offsets from the south-west corner.
CORNERS = {
    "south_west": (0, 0),
    "south_east": (1, 0),
    "north_east": (1, 1),
    "north_west": (0, 1),
}


def contour_segments(
    surface: DataFrame,
    levels: Sequence[float] = BEAUFORT_THRESHOLDS,
    cells_per_degree: int = 4,
) -> DataFrame:
    """Return the contour segments per ``level`` of ``estimate`` on a ``cell_x``, ``cell_y`` grid.

    A segment runs from ``x1``, ``y1`` to ``x2``, ``y2``, in degrees. Segments that cross the
    antimeridian are not wrapped, so they can be drawn directly. Contours end at the surface's edge.
    """
    level = F.col("level")
    corner_names = list(CORNERS)
    edges = zip(corner_names, [*corner_names[1:], corner_names[0]])
    crossings = F.array_compact(
        F.array(*[_edge_crossing(start, end) for start, end in edges])
    )

    def to_degrees(endpoint: str, axis: str) -> Column:
        return (F.col(f"cell_{axis}") + 0.5 + F.col(endpoint)[axis]) / cells_per_degree

    return (
        _build_grid_squares(surface, 180 * cells_per_degree)
        .withColumn("level", F.explode(F.lit([float(value) for value in levels])))
        .filter((F.least(*corner_names) < level) & (level <= F.greatest(*corner_names)))
        .withColumn("crossings", crossings)
        .select(
            "level",
            "cell_x",
            "cell_y",
            F.inline(_segments_from_crossings(F.col("crossings"))),
        )
        .select(
            "level",
            to_degrees("start", "x").alias("x1"),
            to_degrees("start", "y").alias("y1"),
            to_degrees("end", "x").alias("x2"),
            to_degrees("end", "y").alias("y2"),
        )
    )


def _build_grid_squares(surface: DataFrame, half_width: int) -> DataFrame:
    """Return the four corner values of each complete square, keyed by its south-west cell."""
    square_keys = [
        F.struct(
            F.lit(name).alias("corner"),
            (
                F.pmod(F.col("cell_x") - dx + half_width, 2 * half_width) - half_width
            ).alias("cell_x"),
            (F.col("cell_y") - dy).alias("cell_y"),
        )
        for name, (dx, dy) in CORNERS.items()
    ]
    corners = surface.select("estimate", F.inline(F.array(*square_keys)))
    values = [
        F.max(F.when(F.col("corner") == name, F.col("estimate"))).alias(name)
        for name in CORNERS
    ]
    return corners.groupBy("cell_x", "cell_y").agg(*values).dropna()


def _edge_crossing(start: str, end: str) -> Column:
    """Interpolate where ``level`` crosses an edge, relative to the square; null if it does not."""
    level = F.col("level")
    start_value = F.col(start)
    end_value = F.col(end)
    fraction = F.try_divide(level - start_value, end_value - start_value)
    x, y = (p0 + fraction * (p1 - p0) for p0, p1 in zip(CORNERS[start], CORNERS[end]))
    return F.when(
        (start_value >= level) != (end_value >= level),
        F.struct(x.alias("x"), y.alias("y")),
    )


def _segments_from_crossings(crossings: Column) -> Column:
    """Pair crossings into segments, using the square's mean to resolve saddles (four crossings)."""

    def segment(start: int, end: int) -> Column:
        return F.struct(
            F.get(crossings, start).alias("start"), F.get(crossings, end).alias("end")
        )

    level = F.col("level")
    centre = sum(map(F.col, CORNERS)) / len(CORNERS)
    centre_matches_south_west = (centre >= level) == (F.col("south_west") >= level)
    return (
        F.when(F.size(crossings) == 2, F.array(segment(0, 1)))
        .when(centre_matches_south_west, F.array(segment(0, 1), segment(2, 3)))
        .otherwise(F.array(segment(3, 0), segment(1, 2)))
    )
