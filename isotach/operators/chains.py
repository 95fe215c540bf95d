"""Build a spatiotemporal connectivity graph without a pairwise self-join of the points.

Grid cells are small enough that all points in a cell are linked without being compared. Only the
cells are joined, so a dense cell is a single graph node regardless of how many points it holds.
"""

import functools
import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.functions.geo import arc_to_chord_km, chord_distance_km
from isotach.joins import shuffle_join
from isotach.operators.grid import (
    CELL_COLUMNS,
    bounding_box,
    min_box_distance,
    cell_indices,
    with_grid_cell,
    explode_nearby_cells,
)
from isotach.workspace import checkpoint

# Distances below a micrometre are treated as floating-point error.
DISTANCE_EPSILON_KM = 1e-9
BOX_SPLIT_FACTOR = 4


def link_cells(
    points: DataFrame, link_km: float, link_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points (``position``, ``second``) with their ``home`` cell, and the linked cell pairs.

    Cells ``a`` and ``b`` are linked if a point in one is within ``link_km`` and ``link_seconds`` of
    a point in the other. A pair of bounding boxes is accepted if their sample points are linked,
    and pruned if the boxes are too far apart. Unresolved pairs are subdivided and checked again.
    """
    reach = arc_to_chord_km(link_km)
    cell_size = reach / math.sqrt(3)

    def build_box_id(depth: int) -> Column:
        time_slot = F.floor(F.col("second") / (link_seconds / BOX_SPLIT_FACTOR**depth))
        return F.array(time_slot, *cell_indices(cell_size / BOX_SPLIT_FACTOR**depth))

    points = checkpoint(points.withColumn("home", build_box_id(0).cast("string")))
    pairs = _find_nearby_cells(
        checkpoint(_build_bounding_boxes(points, build_box_id(-1), build_box_id(0))),
        reach + cell_size,
    )
    a, b, edges = F.col("a"), F.col("b"), []
    time_gap = F.greatest(a["first"] - b["last"], b["first"] - a["last"])
    is_linked = (
        chord_distance_km("a.sample.position", "b.sample.position")
        <= reach + DISTANCE_EPSILON_KM
    ) & (F.abs(F.col("a.sample.second") - F.col("b.sample.second")) <= link_seconds)
    for depth in itertools.count(1):
        candidates = pairs.filter(
            (min_box_distance(a, b) <= reach) & (time_gap <= link_seconds)
        ).select(
            is_linked.alias("linked"),
            a["id"].alias("a_box"),
            b["id"].alias("b_box"),
            a["home"].alias("a"),
            b["home"].alias("b"),
        )
        candidates = checkpoint(candidates)
        edges.append(candidates.filter("linked").select("a", "b").distinct())
        pairs = shuffle_join(candidates, edges[-1], ["a", "b"], "left_anti").select(
            "a_box", "b_box"
        )
        if pairs.isEmpty():
            return points, functools.reduce(DataFrame.union, edges)
        child_boxes = _build_bounding_boxes(
            points, build_box_id(depth - 1), build_box_id(depth)
        )
        for side in ("a", "b"):
            pairs = shuffle_join(
                pairs, child_boxes.toDF(f"{side}_box", side), [f"{side}_box"]
            )


def _find_nearby_cells(cells: DataFrame, reach: float) -> DataFrame:
    """Return candidate cell pairs by self-joining on a coarser grid, with bounded fan-out per cell."""
    corners = cells.withColumns(
        {"position": F.col("box.low"), "slot": F.col("box.id")[0]}
    )
    nearby_slots = F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1)).alias(
        "slot"
    )
    left = explode_nearby_cells(corners, 2 * reach, reach)
    left = left.select(*CELL_COLUMNS, nearby_slots, F.col("box").alias("a"))
    right = with_grid_cell(corners, 2 * reach).select(
        *CELL_COLUMNS, "slot", F.col("box").alias("b")
    )
    return shuffle_join(left, right, [*CELL_COLUMNS, "slot"]).filter(
        F.col("a.home") < F.col("b.home")
    )


def _build_bounding_boxes(
    points: DataFrame, parent_id: Column, box_id: Column
) -> DataFrame:
    """Return the non-empty bounding boxes at one grid level, each with its ``parent`` id."""
    boxes = points.groupBy(parent_id.alias("parent"), "home", box_id.alias("id")).agg(
        F.min(F.struct("position", "second")).alias("sample"),
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        *bounding_box(),
    )
    return boxes.select("parent", F.struct(*boxes.columns[1:]).alias("box"))
