"""Spatially clustered series storage, so that a region can be read without a full scan.

Locations are sorted along a Hilbert curve and range-partitioned into files of equal row count. Each
file then covers a compact area, which is small where the network is dense. The ``extents`` table
holds each file's bounding box, and a read skips files that intersect none of the requested regions.
"""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.functions.geo import hilbert_index, is_valid_coordinate
from isotach.operators.observations import with_point
from isotach.schema import LOCATION
from isotach.sources.series import read_series
from isotach.sources.store import Store
from isotach.workspace import spooled

LOCATIONS_PER_FILE = 2_000
BBOX_SIDES = ("south", "north", "west", "east")


def write_series_by_location(
    series_df: DataFrame, output: str, locations_per_file: int = LOCATIONS_PER_FILE
) -> DataFrame:
    """Write all series clustered by location, and return them with ``x`` and ``y`` added.

    Coordinate strings and nulls are preserved. Locations with invalid coordinates are stored but
    never match a region. Use :func:`~isotach.sources.series.read_series` to read the full table.
    """
    store = Store(series_df.sparkSession, output)
    sort_cols = ["curve", *LOCATION]
    curve_index = F.when(is_valid_coordinate(), hilbert_index())
    with spooled(with_point(series_df).withColumn("curve", curve_index)) as indexed_df:
        num_files = max(math.ceil(indexed_df.count() / locations_per_file), 1)
        clustered_df = indexed_df.repartitionByRange(
            num_files, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        stored_df = store.replace("series", clustered_df.drop("curve"))
    bounds = F.min("y"), F.max("y"), F.min("x"), F.max("x")
    by_file = stored_df.filter(is_valid_coordinate()).groupBy("_metadata.file_name")
    store.replace("extents", by_file.agg(*bounds).toDF("file", *BBOX_SIDES))
    store.notes["extents_of"] = _version(store)
    store.commit()
    return stored_df


def read_regions(
    spark: SparkSession, folder: str, regions: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Read the series inside each ``region``, given as (south, north, west, east) in degrees.

    Bounds are inclusive, and a box whose west exceeds its east crosses the antimeridian. A location
    is returned once per matching region, from a single scan. Series that were not written by
    :func:`write_series_by_location` fall back to a full scan with the same result.
    """
    boxes = [
        box
        for name, bounds in regions.items()
        for box in _split_at_antimeridian(name, *bounds)
    ]
    bbox_ddl = ", ".join(f"{side} double" for side in BBOX_SIDES)
    query_boxes = F.from_json(
        F.lit(json.dumps(boxes)), f"array<struct<region string, {bbox_ddl}>>"
    )

    store = Store(spark, folder)
    if "series" in store and store.notes.get("extents_of") == _version(store):
        matching_extents_df = store.read("extents").filter(
            F.exists(query_boxes, lambda box: _intersects(box, *BBOX_SIDES))
        )
        # Collect only the matching file names, which the driver needs to plan the scan.
        [root] = store.folders("series")
        file_paths = [
            f"{root}/{row.file}" for row in matching_extents_df.select("file").collect()
        ]
        series_df = spark.read.load(
            file_paths, "parquet", store.read("series", lambda _: False).schema
        )
    else:
        series_df = with_point(read_series(spark, folder))

    matching_regions = F.filter(
        query_boxes, lambda box: _intersects(box, "y", "y", "x", "x")
    )["region"]
    candidates_df = series_df.filter(is_valid_coordinate() & _within_envelope(boxes))
    return candidates_df.select(F.explode(matching_regions).alias("region"), "*").drop(
        "x", "y"
    )


def _version(store: Store) -> str:
    return store.folders("series")[0].rpartition("/")[2]


def _split_at_antimeridian(
    region: str, south: float, north: float, west: float, east: float
) -> list[dict]:
    """Return the region as one bounding box, or two if it crosses the antimeridian."""
    if not (south <= north and math.isfinite(south + north + west + east)):
        raise ValueError(
            f"{region!r} needs finite bounds, and its south must not exceed its north"
        )
    spans = [(west, east)] if west <= east else [(west, 180), (-180, east)]
    return [
        {"region": region, **dict(zip(BBOX_SIDES, map(float, (south, north, *span))))}
        for span in spans
    ]


def _intersects(box: Column, south: str, north: str, west: str, east: str) -> Column:
    overlaps_latitude = (box["south"] <= F.col(north)) & (box["north"] >= F.col(south))
    return (
        overlaps_latitude & (box["west"] <= F.col(east)) & (box["east"] >= F.col(west))
    )


def _within_envelope(boxes: list[dict]) -> Column:
    """Build an envelope predicate that can be pushed down to Parquet row groups and pages."""
    if not boxes:
        return F.lit(False)
    south, north, west, east = ([box[side] for box in boxes] for side in BBOX_SIDES)
    return F.col("y").between(min(south), max(north)) & F.col("x").between(
        min(west), max(east)
    )
