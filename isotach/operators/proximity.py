"""Exact nearest-neighbour search and distance clustering for networks of very uneven density.

Both operators take ``places``: distinct locations with their ``position``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.functions.geo import AXES, great_circle_km, length, chord_distance_km
from isotach.joins import null_safe_join, shuffle_join, top_n_per_group
from isotach.operators.chains import link_cells
from isotach.operators.components import label_components
from isotach.operators.grid import (
    CELL_COLUMNS,
    WORLD_KM,
    bounding_box,
    with_grid_cell,
    explode_nearby_cells,
)
from isotach.schema import LOCATION
from isotach.workspace import checkpoint

# The cell size halves at each grid level, down to about two metres at this one.
FINEST_LEVEL = 23
# Distances that round to the same metre are tied, so pad the search radius to include them.
TIE_TOLERANCE_KM = 0.0011


def nearest_locations(places: DataFrame, count: int = 5) -> DataFrame:
    """Find each location's nearest neighbours, ranked by whole metres, then by coordinate strings.

    The smallest cell containing a location and ``count`` others bounds its search radius, and the
    search uses a grid of matching resolution. The radius ranges from metres in dense areas to
    thousands of kilometres for isolated locations, so the number of candidates grows linearly with
    the network size rather than quadratically.
    """
    places = checkpoint(places)
    level = F.col("level")
    levels = F.explode(F.sequence(F.lit(0), F.lit(FINEST_LEVEL)))
    cell_size = WORLD_KM / F.pow(2, level)
    cell_key = ["level", *CELL_COLUMNS]

    # When many coordinate strings denote one point, only the first few in sort order can win a tie.
    candidates = top_n_per_group(places, ["position"], LOCATION, count + 1).drop("rank")
    indexed = with_grid_cell(candidates.withColumn("level", levels), cell_size)
    dense_cells = (
        indexed.groupBy(*cell_key)
        .agg(F.count("*").alias("locations"), *bounding_box())
        .filter((F.col("locations") > count) | (level == 0))
    )
    position = F.col("position")
    low = F.col("low")
    high = F.col("high")
    max_corner_distance = length(
        [F.greatest(position[i] - low[i], high[i] - position[i]) for i in AXES]
    )
    search_radius = F.col("reach")
    search_level = F.floor(F.log2(WORLD_KM / search_radius)).cast("int")
    queries = (
        null_safe_join(
            with_grid_cell(places.withColumn("level", levels), cell_size),
            dense_cells,
            cell_key,
        )
        .groupBy(*LOCATION, "position")
        .agg((F.min(max_corner_distance) + TIE_TOLERANCE_KM).alias("reach"))
        .withColumn(
            "level", F.least(F.greatest(search_level, F.lit(0)), F.lit(FINEST_LEVEL))
        )
    )

    neighbour_cols = ["neighbour_lat", "neighbour_lon"]
    neighbours = indexed.withColumnsRenamed(
        {**dict(zip(LOCATION, neighbour_cols)), "position": "there"}
    )
    pairs = (
        shuffle_join(
            explode_nearby_cells(queries, cell_size, search_radius),
            neighbours,
            cell_key,
        )
        .filter(
            (F.col("lat") != F.col("neighbour_lat"))
            | (F.col("lon") != F.col("neighbour_lon"))
        )
        .filter(chord_distance_km(position, "there") <= search_radius)
        .withColumn(
            "distance_m", F.floor(great_circle_km(position, "there") * 1000 + 0.5)
        )
        .select(*LOCATION, *neighbour_cols, "distance_m")
    )
    nearest = top_n_per_group(pairs, LOCATION, ["distance_m", *neighbour_cols], count)
    return nearest.select(*LOCATION, "rank", *neighbour_cols, "distance_m")


def location_clusters(places: DataFrame, link_km: float = 25.0) -> DataFrame:
    """Cluster locations by single linkage, connecting those at most ``link_km`` apart."""
    indexed, edges = link_cells(
        places.withColumn("second", F.lit(0)), link_km, link_seconds=1
    )
    return label_components(indexed, "home", edges, LOCATION).select(
        *LOCATION,
        F.col("least.lat").alias("cluster_lat"),
        F.col("least.lon").alias("cluster_lon"),
        F.col("size").alias("cluster_size"),
    )
