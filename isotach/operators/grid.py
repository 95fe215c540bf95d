"""A 3D grid index that turns proximity searches into equi-joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.functions.geo import AXES, length, vector
from isotach.joins import null_safe_join

# Edge length of a cube enclosing the Earth. Its corner is the grid origin.
WORLD_KM = 16384.0
CELL_COLUMNS = ["cell_0", "cell_1", "cell_2"]


def cell_indices(
    cell_size: Column | float, offset: Column | float = 0.0
) -> list[Column]:
    """Return the grid cell indices of ``position`` after adding ``offset`` along every axis."""
    return [
        F.floor((F.col("position")[axis] + WORLD_KM / 2 + offset) / cell_size)
        for axis in AXES
    ]


def with_grid_cell(points: DataFrame, cell_size: Column | float) -> DataFrame:
    """Add the indices of the cell containing each row's ``position``."""
    return points.withColumns(dict(zip(CELL_COLUMNS, cell_indices(cell_size))))


def explode_nearby_cells(
    points: DataFrame, cell_size: Column | float, reach: Column | float
) -> DataFrame:
    """Replicate each row to every cell that may contain a point within distance ``reach``."""
    for name, first, last in zip(
        CELL_COLUMNS, cell_indices(cell_size, -reach), cell_indices(cell_size, reach)
    ):
        points = points.withColumn(name, F.explode(F.sequence(first, last)))
    return points


def bounding_box() -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` corners of a group's bounding box."""
    return [
        vector([agg_func(F.col("position")[axis]) for axis in AXES]).alias(name)
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]


def min_box_distance(a: Column, b: Column) -> Column:
    """Return the minimum distance between two bounding boxes."""
    axis_gaps = [
        F.greatest(a["low"][i] - b["high"][i], b["low"][i] - a["high"][i]) for i in AXES
    ]
    return length([F.greatest(gap, F.lit(0)) for gap in axis_gaps])


def with_neighbour_totals(
    points: DataFrame, value_col: str, by: Sequence[str], radius_km: float
) -> DataFrame:
    """Add the count (``others``) and sum (``others_total``) of neighbours' non-null values.

    Uses :func:`with_neighbourhood_aggregates` and subtracts the row's own contribution.
    """
    aggregates = [
        F.count(value_col).alias("others"),
        F.sum(value_col).alias("others_total"),
    ]
    own_value = F.col(value_col)
    excluding_self = {
        "others": F.coalesce(
            F.col("others") - own_value.isNotNull().cast("long"), F.lit(0)
        ),
        "others_total": F.coalesce(
            F.col("others_total") - F.coalesce(own_value, F.lit(0)), F.lit(0.0)
        ),
    }
    return with_neighbourhood_aggregates(points, aggregates, by, radius_km).withColumns(
        excluding_self
    )


def with_neighbourhood_aggregates(
    points: DataFrame, aggregates: Sequence[Column], by: Sequence[str], radius_km: float
) -> DataFrame:
    """Add aggregates over nearby rows with the same ``by`` keys, including the row itself.

    The neighbourhood extends ``radius_km`` beyond the row's cell, which is ``2 * radius_km`` wide.
    Aggregating per cell avoids a pairwise join. Rows without a position get null aggregates.
    """
    cell_size = 2 * radius_km
    replicated = explode_nearby_cells(
        points.dropna(subset="position"), cell_size, radius_km
    )
    cells = replicated.groupBy(*CELL_COLUMNS, *by).agg(*aggregates)
    return null_safe_join(
        with_grid_cell(points, cell_size), cells, [*CELL_COLUMNS, *by], "left"
    ).drop(*CELL_COLUMNS)
