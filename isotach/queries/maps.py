"""Queries for heatmap tables, layers, animation frames, grids and images."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.functions.measures import resolve_measures
from isotach.operators import contours, heatmaps, means, nesting
from isotach.plans import analysis
from isotach.queries.sql_fragments import OBSERVATIONS, distance_km
from isotach.schema import HOURLY_MEASURES, WIND_SPEED
from isotach.sources.series import write_series
from isotach.sources.store import Store, publish
from isotach.sources.tables import load_observations, load_table
from isotach.workspace import new_folder


def analyse_observations(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the full analysis: write readings and monthly series, and build the wind heatmap.

    Returns one row per location. ``value`` is the mean of its monthly means, and ``intensity`` is
    that value min-max scaled to [0, 1] across the map.
    """
    output = output or new_folder(spark, "analysis")
    return analysis.analyse_observations(load_observations(spark, tables), output).drop(
        "measure"
    )


ANALYSE_OBSERVATIONS_SQL = f"""{OBSERVATIONS},
per_month AS (
    SELECT lat, lon, x, y, month, count(*) AS readings, avg(wind) AS mean FROM typed GROUP BY ALL
)
SELECT 'WindSpeed Heatmap' AS title, *, min(value) OVER () AS vmin, max(value) OVER () AS vmax,
       if(vmax = vmin, value * 0, (value - vmin) / (vmax - vmin)) AS intensity
FROM (SELECT lat, lon, CAST(sum(readings) AS BIGINT) AS readings, count(month) AS months, x, y,
             avg(mean) FILTER (month IS NOT NULL) AS value
      FROM per_month GROUP BY lat, lon, x, y)
"""


def heatmap_points(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the colour-scaled wind heatmap points in a single pass, without writing output.

    Returns one row per location with dated reports, including locations with no value or with
    invalid coordinates.
    """
    values = means.heatmap_values(load_observations(spark, tables), [WIND_SPEED])
    return heatmaps.heatmap_points(values).select(
        "measure", "title", *analysis.POINT_COLUMNS
    )


HEATMAP_POINTS_SQL = f"""{OBSERVATIONS}
SELECT measure, title, lat, lon, x, y, value, vmin, vmax, intensity
FROM mapped WHERE measure = 'WindSpeed'
"""


def heatmap_from_stored_series(
    spark: SparkSession, tables: str, output: str | None = None, format: str = "parquet"
) -> DataFrame:
    """Write temperature and wind series, then map them in a second job that reads only that output.

    Returns one row per measure and location, with a separate colour scale for each measure.
    ``format`` is the file format of the series, either ``parquet`` or ``json``.
    """
    output = output or new_folder(spark, "series")
    measures = resolve_measures(["WindSpeed", "temperature"])
    store = Store(spark, output)
    write_series(
        store, analysis.build_series(load_observations(spark, tables), measures), format
    )
    store.commit()
    return analysis.heatmap_from_series(spark, output, output)


HEATMAP_FROM_STORED_SERIES_SQL = f"{HEATMAP_POINTS_SQL} OR measure LIKE '%Temperature'"


def measure_layers(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write one map layer per hourly measure, partitioned by measure.

    Returns the layers exploded to one row per measure and location. Every layer includes all
    locations, even those with no value.
    """
    layers = nesting.measure_layers(_all_heatmap_values(spark, tables))
    published_df = publish(
        layers, output or new_folder(spark, "layers"), "layers", ["measure"]
    )
    return published_df.select(
        "measure", F.inline("points"), F.col("total").alias("layer_points")
    )


MEASURE_LAYERS_SQL = f"""{OBSERVATIONS}
SELECT measure, lat, lon, value, count(*) OVER (PARTITION BY measure) AS layer_points FROM mapped
"""


def heatmaps_per_request(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build heatmaps for a batch of requests, writing unmatched requests to a separate table.

    Returns one row per request, selected measure and location. ``pos`` is the measure's index among
    those selected by the request, in source column order.
    """
    requests = load_table(spark, tables, "measure_requests")
    unmatched = heatmaps.resolve_requests(requests).filter(F.size("measures") == 0)
    publish(
        unmatched.drop("measures"), output or new_folder(spark, "requests"), "unmatched"
    )
    return heatmaps.heatmaps_per_request(load_observations(spark, tables), requests)


HEATMAPS_PER_REQUEST_SQL = f"""{OBSERVATIONS},
selected AS (
    SELECT request_id, unnest(fields) AS field, generate_subscripts(fields, 1) - 1 AS pos
    FROM (SELECT request_id,
                 [f FOR f IN {HOURLY_MEASURES}
                  IF list_bool_or([contains(lower(f), lower(p)) FOR p IN patterns])] AS fields
          FROM measure_requests)
)
SELECT request_id, measure, CAST(pos AS INT) AS pos, lat, lon, value, intensity
FROM selected JOIN mapped USING (field)
"""


def monthly_heatmap_frames(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write monthly wind heatmaps as animation frames with a shared colour scale.

    Returns one row per month and location with valid coordinates. ``frame`` is the zero-based index
    of the month.
    """
    frames = heatmaps.monthly_frames(load_observations(spark, tables)).hint(
        "rebalance", "month"
    )
    return publish(frames, output or new_folder(spark, "frames"), "frames", ["month"])


MONTHLY_HEATMAP_FRAMES_SQL = f"""{OBSERVATIONS}
SELECT month, CAST(dense_rank() OVER (ORDER BY month) - 1 AS INT) AS frame, lat, lon, x, y,
       mean AS value, min(mean) OVER () AS vmin, max(mean) OVER () AS vmax,
       if(vmax = vmin, mean * 0, (mean - vmin) / (vmax - vmin)) AS intensity
FROM monthly WHERE measure = 'WindSpeed' AND on_globe
"""


def grid_heatmap_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Bin the wind heatmap into grids at four zoom levels, for networks too dense for point maps.

    Returns one row per non-empty cell at cell sizes of 16, 4, 1 and 0.25 degrees. Locations are
    weighted equally.
    """
    return heatmaps.aggregate_grid_levels(
        heatmaps.drawable_values(load_observations(spark, tables))
    )


GRID_HEATMAP_LEVELS_SQL = f"""{OBSERVATIONS}
SELECT cell_size, CAST(floor(x / cell_size) AS INT) AS cell_x,
       CAST(floor(y / cell_size) AS INT) AS cell_y, count(*) AS locations,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, unnest(CAST([16, 4, 1, 0.25] AS DOUBLE[])) AS cell_size FROM mapped)
WHERE measure = 'WindSpeed' AND on_globe AND value IS NOT NULL GROUP BY ALL
"""


def interpolated_wind_surface(spark: SparkSession, tables: str) -> DataFrame:
    """Interpolate wind speed onto a quarter-degree grid using inverse-distance weighting.

    Returns one row per cell that has a location within 50 km of its centre. Each location is
    weighted by its inverse squared distance, with the distance clamped to a minimum of 1 km.
    """
    return heatmaps.interpolate_surface(
        heatmaps.drawable_values(load_observations(spark, tables))
    )


INTERPOLATED_WIND_SURFACE_SQL = f"""{OBSERVATIONS},
centres AS (
    SELECT CAST(i % 1440 - 720 AS INT) AS cell_x, CAST(i // 1440 - 360 AS INT) AS cell_y,
           (cell_x + 0.5) / 4 AS x, (cell_y + 0.5) / 4 AS y
    FROM range(1440 * 720) AS cells(i)
)
SELECT cell_x, cell_y, count(*) AS sources,
       sum(value / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS estimate
FROM (SELECT cell_x, cell_y, value, {distance_km("m", "c")} AS km
      FROM mapped m JOIN centres c ON c.y BETWEEN m.y - 0.5 AND m.y + 0.5
      WHERE measure = 'WindSpeed' AND on_globe AND value IS NOT NULL)
WHERE km <= 50 GROUP BY ALL
"""


def wind_contours(spark: SparkSession, tables: str) -> DataFrame:
    """Compute isotachs (wind speed contours) of the wind surface at the Beaufort scale thresholds.

    Returns one row per line segment, with the wind speed in ``level`` and the endpoints in degrees.
    """
    return contours.contour_segments(interpolated_wind_surface(spark, tables))


def render_measure_maps(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Render a PNG map with a title and legend for each hourly measure over the full time range.

    Returns one row per image, with its ``path`` in the run's ``images`` and its colour scale.
    """
    return analysis.draw_maps(
        _all_heatmap_values(spark, tables), output or new_folder(spark, "maps")
    )


def render_heatmap_images(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Render a PNG map with a title and legend for each hourly measure and month.

    Returns one row per image, with its ``path`` in the run's ``images``, its colour scale and its
    ``points`` count. Locations with no value are drawn in grey.
    """
    monthly_means = means.monthly_means(
        load_observations(spark, tables), HOURLY_MEASURES
    )
    values = means.unpivot_measures(monthly_means, HOURLY_MEASURES)
    return analysis.draw_maps(values, output or new_folder(spark, "maps"), by=["month"])


def _all_heatmap_values(spark: SparkSession, tables: str) -> DataFrame:
    return means.heatmap_values(load_observations(spark, tables), HOURLY_MEASURES)
