"""Points and distances on a spherical Earth.

Proximity calculations use 3D Cartesian positions, so the antimeridian and the poles need no
special handling.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotach.functions import as_column
from isotach.functions.numbers import to_number

EARTH_RADIUS_KM = 6371.0
# Earth-centred axes, pointing to longitudes 0 and 90 on the equator and to the North Pole.
AXES = ("front", "side", "up")
# Hilbert curve state machine with one state for each of the four orientations. Indexed by state
# and quadrant (SW, NW, SE, NE), the tables give the quadrant's visit order and the next state.
HILBERT_QUADRANT_ORDER = [[0, 1, 3, 2], [2, 1, 3, 0], [2, 3, 1, 0], [0, 3, 1, 2]]
HILBERT_STATE_TRANSITIONS = [[3, 0, 1, 0], [1, 1, 0, 2], [2, 3, 2, 1], [0, 2, 3, 3]]


def to_point(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """Parse strings into a struct of ``x`` (longitude) and ``y`` (latitude), null if non-numeric."""
    return F.struct(to_number(lon).alias("x"), to_number(lat).alias("y"))


def is_valid_coordinate(x: Column | str = "x", y: Column | str = "y") -> Column:
    """Return whether longitude and latitude are within their valid ranges."""
    return (F.abs(x) <= 180) & (F.abs(y) <= 90)


def hilbert_index(
    x: Column | str = "x", y: Column | str = "y", levels: int = 24
) -> Column:
    """Return the Hilbert curve index of a point. Points with close indices are spatially close."""
    grid_size = 1 << levels
    cell_x, cell_y = (
        F.least(
            F.floor((as_column(degrees) / span + 0.5) * grid_size), F.lit(grid_size - 1)
        )
        for degrees, span in ((x, 360), (y, 180))
    )

    def encode_level(acc: Column, level: Column) -> Column:
        quadrant = 2 * F.getbit(cell_x, level) + F.getbit(cell_y, level)
        order, next_state = (
            F.lit(table)[acc["way"]][quadrant]
            for table in (HILBERT_QUADRANT_ORDER, HILBERT_STATE_TRANSITIONS)
        )
        return F.struct(
            (4 * acc["index"] + order).alias("index"), next_state.alias("way")
        )

    initial = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("way"))
    return F.aggregate(F.lit(list(reversed(range(levels)))), initial, encode_level)[
        "index"
    ]


def position(x: Column | str = "x", y: Column | str = "y") -> Column:
    """Convert a point to a struct of Earth-centred Cartesian coordinates in km.

    Equivalent coordinates (-180 and 180, any longitude at a pole) give equal results.
    """
    x, y = as_column(x), as_column(y)
    lon_rad = F.radians(F.when(F.abs(y) == 90, 0.0).when(x == -180, 180.0).otherwise(x))
    lat_rad = F.radians(y)
    parallel_radius = F.cos(lat_rad) * EARTH_RADIUS_KM
    return vector(
        [
            parallel_radius * F.cos(lon_rad),
            parallel_radius * F.sin(lon_rad),
            F.sin(lat_rad) * EARTH_RADIUS_KM,
        ]
    )


def vector(components: list[Column]) -> Column:
    """Pack three vector components into a struct with one field per axis."""
    return F.struct(
        *[component.alias(axis) for axis, component in zip(AXES, components)]
    )


def length(components: list[Column]) -> Column:
    """Return the Euclidean norm of a 3D vector."""
    x, y, z = components
    return F.sqrt(x * x + y * y + z * z)


def chord_distance_km(a: Column | str, b: Column | str) -> Column:
    """Return the straight-line (chord) distance between two positions."""
    a, b = as_column(a), as_column(b)
    return length([a[axis] - b[axis] for axis in AXES])


def great_circle_km(a: Column | str, b: Column | str) -> Column:
    """Return the great-circle distance between two positions, accurate even if antipodal."""
    a, b = as_column(a), as_column(b)
    sum_norm = length([a[axis] + b[axis] for axis in AXES])
    return F.atan2(chord_distance_km(a, b), sum_norm) * (2 * EARTH_RADIUS_KM)


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
