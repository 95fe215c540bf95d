"""Render point maps as images in batches, fitting each map to the extent of its locations."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.arrays import to_matrix
from isotach.functions.geo import is_valid_coordinate
from isotach.functions.measures import heatmap_title
from isotach.functions.names import escape_name
from isotach.joins import null_safe_join
from isotach.operators.canvas import CENTRE_X, CENTRE_Y, MAP_HEIGHT, MAP_WIDTH, draw_map
from isotach.operators.observations import with_point
from isotach.schema import HOURLY_MEASURES
from isotach.workspace import checkpoint, get_task_count

EXTENT_COLUMNS = ["west", "east", "south", "north"]
# Degrees per pixel on a map of a single point.
POINT_SCALE = 0.01


def place_markers(values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``EXTENT_COLUMNS`` and ``scale`` per map, and ``pixel_x`` and ``pixel_y`` per location.

    There is one map per ``measure`` and ``by`` group. Both axes use the same scale, and the extent
    fills the map's width or height. Locations with invalid coordinates get null pixel coordinates.
    """
    keys = ["measure", *by]
    points = checkpoint(with_point(values))
    x, y = (F.when(is_valid_coordinate(), F.col(axis)) for axis in "xy")
    bounds = [F.min(x), F.max(x), F.min(y), F.max(y)]
    extents = points.groupBy(*keys).agg(
        *[bound.alias(name) for bound, name in zip(bounds, EXTENT_COLUMNS)]
    )
    west, east, south, north = map(F.col, EXTENT_COLUMNS)
    fit_scale = F.greatest((east - west) / MAP_WIDTH, (north - south) / MAP_HEIGHT)
    extents = extents.withColumn(
        "scale", F.when(fit_scale > 0, fit_scale).otherwise(POINT_SCALE)
    )

    def to_pixel_offset(coordinate: Column, low: Column, high: Column) -> Column:
        return F.round((coordinate - low - (high - low) / 2) / F.col("scale")).cast(
            "int"
        )

    with_extents = null_safe_join(
        points, extents, keys, right_rows=None if by else len(HOURLY_MEASURES)
    )
    return with_extents.withColumns(
        {
            "pixel_x": CENTRE_X + to_pixel_offset(x, west, east),
            "pixel_y": CENTRE_Y - to_pixel_offset(y, south, north),
        }
    )


def render_maps(markers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Render one PNG (``path``, ``content``) per map in the output of :func:`place_markers`.

    Spark first averages the locations that share a pixel, so the task that renders a map gets at
    most one row per pixel, regardless of network size. Each map has its own colour scale, from
    ``vmin`` to ``vmax``; ``points`` is the number of locations plotted.
    """
    keys = ["measure", *by]
    is_visible = F.col("pixel_x").isNotNull()
    value = F.when(is_visible, F.col("value"))
    pixels = markers.groupBy(*keys, *EXTENT_COLUMNS, "scale", "pixel_x", "pixel_y").agg(
        F.count_if(is_visible).alias("points"),
        F.avg(value).alias("value"),
        F.min(value).alias("vmin"),
        F.max(value).alias("vmax"),
    )
    maps = (
        pixels.repartition(get_task_count(markers.sparkSession), *keys)
        .groupBy(*keys, *EXTENT_COLUMNS, "scale")
        .agg(
            F.sum("points").alias("points"),
            F.min("vmin").alias("vmin"),
            F.max("vmax").alias("vmax"),
            F.collect_list(
                F.when(is_visible, F.array("pixel_x", "pixel_y", "value"))
            ).alias("markers"),
        )
    )
    title = F.concat_ws(" ", heatmap_title("measure"), *by)
    path = F.concat(F.concat_ws("/", *map(escape_name, keys)), F.lit(".png"))
    frame = F.expr("array(vmin, vmax, (west + east) / 2, (south + north) / 2, scale)")
    content = F.arrow_udf(_render_png_batch, "binary")(title, "markers", frame)
    rendered = maps.withColumns({"title": title, "path": path, "content": content})
    return rendered.drop("markers", "scale")


def image_size() -> dict[str, Column]:
    """Extract ``width`` and ``height`` from the PNG header in ``content``."""
    return {
        name: F.conv(F.hex(F.substring("content", start, 4)), 16, 10).cast("int")
        for name, start in (("width", 17), ("height", 21))
    }


def _render_png_batch(
    titles: pa.Array, markers: pa.Array, frames: pa.Array
) -> pa.Array:
    images = [
        draw_map(
            title, to_matrix(points.values) if len(points) else np.empty((0, 3)), *frame
        )
        for title, points, frame in zip(titles.to_pylist(), markers, to_matrix(frames))
    ]
    return pa.array(images, pa.binary())
