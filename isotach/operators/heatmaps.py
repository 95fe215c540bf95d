"""Heatmap datasets: colour-scaled points, animation frames, grid cells and interpolated surfaces."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotach.functions.geo import EARTH_RADIUS_KM, great_circle_km, position
from isotach.functions.measures import heatmap_title, matching_measures, measure_label
from isotach.joins import null_safe_join
from isotach.operators.means import heatmap_values, monthly_means, unpivot_measures
from isotach.operators.observations import on_globe, with_point
from isotach.schema import HOURLY_MEASURES, LOCATION, WIND_SPEED
from isotach.workspace import get_task_count

SCALE_COLUMNS = ["value", "vmin", "vmax", "intensity"]
ZOOM_LEVELS = (16.0, 4.0, 1.0, 0.25)


def heatmap_points(values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the title, point coordinates and colour scale for each ``measure`` and location.

    ``intensity`` is the value min-max scaled to [0, 1] within each map. ``by`` lists additional
    grouping keys, with a separate map for each group.
    """
    keys = [*by, "measure"]
    scales = values.groupBy(*keys).agg(
        F.min("value").alias("vmin"), F.max("value").alias("vmax")
    )
    scaled = null_safe_join(
        values, scales, keys, "left", right_rows=None if by else len(HOURLY_MEASURES)
    )
    return with_point(scaled).withColumns(
        {"title": heatmap_title("measure"), "intensity": _intensity()}
    )


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Add ``measures``, the possibly empty array of measures matching a request's ``patterns``."""
    return requests.withColumn("measures", matching_measures("patterns"))


def heatmaps_per_request(observations: DataFrame, requests: DataFrame) -> DataFrame:
    """Return heatmap points for each request's measures, aggregating each measure only once."""
    selections = resolve_requests(requests).select(
        "request_id", F.posexplode("measures").alias("pos", "measure")
    )
    requested_measures, selection_count = selections.agg(
        F.collect_set("measure"), F.count("*")
    ).first()
    measures = [name for name in HOURLY_MEASURES if name in requested_measures] or [
        WIND_SPEED
    ]
    points = heatmap_points(heatmap_values(observations, measures))
    labelled = selections.withColumn("measure", measure_label("measure"))
    request_points = null_safe_join(
        points, labelled, ["measure"], right_rows=selection_count
    )
    return request_points.select(
        "request_id", "measure", "pos", *LOCATION, "value", "intensity"
    )


def monthly_frames(observations: DataFrame, measure: str = WIND_SPEED) -> DataFrame:
    """Build one frame per month, numbered chronologically and sharing one colour scale."""
    points = on_globe(
        unpivot_measures(monthly_means(observations, [measure]), [measure])
    )
    measure_window = Window.partitionBy("measure")
    # Safe to broadcast: one row per month, and four-digit years allow fewer than 120,000 months.
    frames = (
        points.groupBy("measure", "month")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .select(
            "month",
            (F.row_number().over(measure_window.orderBy("month")) - 1).alias("frame"),
            F.min("low").over(measure_window).alias("vmin"),
            F.max("high").over(measure_window).alias("vmax"),
        )
    )
    frame_points = points.join(F.broadcast(frames), "month").withColumn(
        "intensity", _intensity()
    )
    return frame_points.select("month", "frame", *LOCATION, "x", "y", *SCALE_COLUMNS)


def drawable_values(observations: DataFrame, measure: str = WIND_SPEED) -> DataFrame:
    """Return locations with valid coordinates and a non-null value for the measure."""
    return on_globe(heatmap_values(observations, [measure]).dropna(subset="value"))


def aggregate_grid_levels(
    points: DataFrame, cell_sizes: Sequence[float] = ZOOM_LEVELS
) -> DataFrame:
    """Aggregate points per grid cell, for each cell size in degrees."""
    return (
        points.withColumn(
            "cell_size", F.explode(F.lit([float(size) for size in cell_sizes]))
        )
        .groupBy(
            "cell_size",
            F.floor(F.col("x") / F.col("cell_size")).cast("int").alias("cell_x"),
            F.floor(F.col("y") / F.col("cell_size")).cast("int").alias("cell_y"),
        )
        .agg(
            F.count("*").alias("locations"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def interpolate_surface(
    points: DataFrame, radius_km: float = 50.0, cells_per_degree: int = 4
) -> DataFrame:
    """Interpolate values at cell centres using inverse-distance-squared weighting.

    Only cells with a point within ``radius_km`` of their centre are returned. Each point is
    exploded to the cells in range and partially aggregated map-side. Points are never joined to
    each other, so the cost per point is independent of density.
    """
    distance = F.col("distance")
    # Null out points beyond the radius, because a filter would recompute each distance.
    value = F.when(distance <= radius_km, F.col("value"))
    weight = F.when(
        distance <= radius_km, 1 / F.pow(F.greatest(distance, F.lit(1.0)), 2)
    )
    estimate = F.sum(weight * value) / F.sum(weight)
    centre = position(
        *[(F.col(name) + 0.5) / cells_per_degree for name in ("cell_x", "cell_y")]
    )
    repartitioned = points.repartition(get_task_count(points.sparkSession), *LOCATION)
    return (
        _cells_within_radius(
            repartitioned, radius_km / EARTH_RADIUS_KM, cells_per_degree
        )
        .withColumn("centre", centre)
        .withColumn("distance", great_circle_km("position", "centre"))
        .groupBy("cell_x", "cell_y")
        .agg(
            F.count(value).alias("sources"),
            F.least(F.greatest(estimate, F.min(value)), F.max(value)).alias("estimate"),
        )
        .filter(F.col("sources") > 0)
    )


def _cells_within_radius(
    points: DataFrame, radius_rad: float, cells_per_degree: int
) -> DataFrame:
    """Explode each point to the cells within its angular radius, by grid row and then column."""
    x, y = F.col("x"), F.col("y")
    half_grid_width = 180 * cells_per_degree

    def to_cell_index(degrees: Column) -> Column:
        return F.floor(degrees * cells_per_degree).cast("int")

    y_indices = F.sequence(
        F.greatest(
            to_cell_index(y - math.degrees(radius_rad)), F.lit(-half_grid_width // 2)
        ),
        F.least(
            to_cell_index(y + math.degrees(radius_rad)), F.lit(half_grid_width // 2 - 1)
        ),
    )
    point_lat = F.radians(y)
    cell_lat = F.radians((F.col("cell_y") + 0.5) / cells_per_degree)
    cosine = (math.cos(radius_rad) - F.sin(point_lat) * F.sin(cell_lat)) / (
        F.cos(point_lat) * F.cos(cell_lat)
    )
    half_width = F.degrees(F.acos(F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0))))
    west = to_cell_index(x - F.col("half_width"))
    x_indices = F.sequence(
        west,
        F.least(to_cell_index(x + F.col("half_width")), west + 2 * half_grid_width - 1),
    )
    return (
        points.withColumn("cell_y", F.explode(y_indices))
        .withColumn("half_width", half_width)
        .withColumn("cell_x", F.explode(x_indices))
        .withColumn(
            "cell_x",
            F.pmod(F.col("cell_x") + half_grid_width, 2 * half_grid_width)
            - half_grid_width,
        )
    )


def _intensity() -> Column:
    """Min-max scale ``value``, returning 0 if all values are equal and null for a null value."""
    offset = F.col("value") - F.col("vmin")
    value_range = F.col("vmax") - F.col("vmin")
    return F.when(value_range == 0, offset).otherwise(offset / value_range)
