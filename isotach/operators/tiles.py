"""Adaptive octree tiling that bounds the number of locations near each tile's search boundary.

Relative to a tile, a cell of locations is fully outside the search radius (``reach``), fully inside
it, or on the boundary. Only boundary cells need per-location distance checks. A tile with too many
such locations is bisected along every axis, together with its boundary cells, so dense clusters end
up fully inside the radius.
"""

import functools
import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.geo import AXES, length
from isotach.joins import shuffle_join
from isotach.operators.grid import bounding_box, min_box_distance, cell_indices
from isotach.workspace import checkpoint

OFFSETS = [[0, *offset] for offset in itertools.product((-1, 0, 1), repeat=len(AXES))]


def cell_id_at_level(level: int, reach: float) -> Column:
    """Return the ID of the grid cell containing ``position`` at the given subdivision level."""
    return F.array(F.lit(level).cast("long"), *cell_indices(2 * reach / 2**level))


def tile_links(locations: DataFrame, reach: float, limit: int) -> tuple[DataFrame, int]:
    """Return the ``tile`` and ``source`` cell pairs within ``reach``, and the number of levels.

    ``whole`` is true when every source location is within ``reach`` of every tile location.
    ``unsure`` counts the locations in the tile's other sources and is at most ``limit``. ``size``
    counts the locations in the tile itself.
    """
    boxes = checkpoint(_build_bounding_boxes(locations, 0, reach))
    adjacent = boxes.select(
        F.col("box").alias("source"), F.explode(F.lit(OFFSETS)).alias("offset")
    )
    adjacent = adjacent.withColumn(
        "cell", F.zip_with("source.cell", "offset", lambda a, b: a + b)
    )
    pairs = shuffle_join(
        adjacent, boxes.select("box.cell", F.col("box").alias("tile")), ["cell"]
    )

    tile = F.col("tile")
    source = F.col("source")
    links_by_level = []
    max_distance = length(
        [
            F.greatest(
                tile["high"][i] - source["low"][i], source["high"][i] - tile["low"][i]
            )
            for i in AXES
        ]
    )
    boundary_count = F.sum(F.when(F.col("whole"), 0).otherwise(source["size"]))
    for level in itertools.count():
        # Pre-aggregating a source cell is only worthwhile once per-location checks have proved
        # too expensive, so ``whole`` is never set at level 0.
        nearby = pairs.filter(min_box_distance(tile, source) <= reach).select(
            tile, source, ((max_distance <= reach) & (level > 0)).alias("whole")
        )
        counted = checkpoint(
            nearby.withColumn(
                "unsure", boundary_count.over(Window.partitionBy("tile.cell"))
            )
        )
        links_by_level.append(counted.filter(F.col("unsure") <= limit))
        over_limit = counted.filter(F.col("unsure") > limit)
        if not over_limit.count():
            break
        pairs = _subdivide_pairs(
            over_limit, checkpoint(_build_bounding_boxes(locations, level + 1, reach))
        )
    links = functools.reduce(DataFrame.union, links_by_level)
    cell_cols = [tile["cell"].alias("tile"), source["cell"].alias("source")]
    return links.select(*cell_cols, "whole", "unsure", "tile.size"), len(links_by_level)


def _build_bounding_boxes(locations: DataFrame, level: int, reach: float) -> DataFrame:
    cell_cols = cell_id_at_level(level - 1, reach).alias("parent"), cell_id_at_level(
        level, reach
    ).alias("cell")
    boxes = locations.groupBy(*cell_cols).agg(
        F.count("*").alias("size"), *bounding_box()
    )
    return boxes.select("parent", F.struct("cell", "size", "low", "high").alias("box"))


def _subdivide_pairs(pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    def split(df: DataFrame, side: str) -> DataFrame:
        children = shuffle_join(
            df.withColumn("parent", F.col(f"{side}.cell")), child_boxes, ["parent"]
        )
        return children.withColumn(side, F.col("box")).select(df.columns)

    return split(
        pairs.filter("whole").union(split(pairs.filter("NOT whole"), "source")), "tile"
    )
