"""Climate zones: k-means over each location's typical temperature, humidity and wind.

Each iteration updates all runs in a single aggregation over the locations. Initial centroids are
sampled as in k-means++, but using a hash of the location, so they do not depend on partitioning.
One extra run per feature is initialised from its quantile bins, so the clustering cost is never
higher than that of such a binning.
"""

import itertools
import json
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from isotach.operators.means import location_means, monthly_means
from isotach.schema import HUMIDITY, LOCATION, TEMPERATURE, WIND_SPEED
from isotach.sources.store import Store
from isotach.workspace import checkpoint

FEATURES = {TEMPERATURE: "temperature", HUMIDITY: "humidity", WIND_SPEED: "wind"}
FEATURE_NAMES = list(FEATURES.values())
# A run has converged once the relative decrease in its sum of squared distances is below this.
TOLERANCE = 1e-6
QUANTILE_STEPS = 10_000

Centroids = list[list[float]]


def fit_climate_zones(
    observations: DataFrame,
    output_path: str,
    num_zones: int = 5,
    seed: int = 0,
    num_starts: int = 3,
) -> DataFrame:
    """Assign a ``zone`` to each location with all three features, numbered coldest to warmest.

    Features are standardised, and the best of the ``num_starts`` random runs and the quantile runs
    is kept. Writes the ``scaling`` and ``centres`` tables to ``output_path``; these are sufficient
    to assign a zone to a new location.
    """
    measures = list(FEATURES)
    means = location_means(monthly_means(observations, measures), measures)
    features_df = checkpoint(
        means.withColumnsRenamed(FEATURES).dropna(subset=FEATURE_NAMES)
    )

    store = Store(observations.sparkSession, output_path)
    scaling = {
        row.feature: row
        for row in store.replace(
            "scaling", _compute_scaling_stats(features_df)
        ).collect()
    }
    point = F.array(
        *[_standardise_feature(name, scaling.get(name)) for name in FEATURE_NAMES]
    )
    points = features_df.withColumn("point", point)
    centroids = (
        _fit_best_centroids(points, num_zones, seed, num_starts) if scaling else []
    )
    store.replace("centres", _centroids_to_df(store.spark, centroids))
    store.commit()
    return _assign_clusters(points, _centroids_literal(centroids)).select(
        *features_df.columns, "zone"
    )


def _compute_scaling_stats(features_df: DataFrame) -> DataFrame:
    """Return the count, mean and standard deviation per feature, or no rows for empty input."""
    return (
        features_df.unpivot([], FEATURE_NAMES, "feature", "value")
        .groupBy("feature")
        .agg(
            F.count("*").alias("locations"),
            F.avg("value").alias("mean"),
            F.round(F.stddev_pop("value"), 12).alias("deviation"),
        )
    )


def _standardise_feature(name: str, stats: Row | None) -> Column:
    """Return the feature's z-score, or zero if it is constant or has no statistics."""
    return (
        (F.col(name) - stats.mean) / stats.deviation
        if stats and stats.deviation
        else F.lit(0.0)
    )


def _centroids_to_df(spark: SparkSession, centres: Centroids) -> DataFrame:
    columns = dict(zip(FEATURE_NAMES, np.reshape(centres, (-1, len(FEATURE_NAMES))).T))
    zone_ids = np.arange(len(centres), dtype=np.int32)
    return spark.createDataFrame(pa.table({"zone": zone_ids, **columns}))


def _fit_best_centroids(
    points: DataFrame, num_zones: int, seed: int, num_starts: int
) -> Centroids:
    """Run k-means from each initialisation and return the sorted centroids with the lowest cost.

    In each iteration, a run with too few clusters samples one more centroid. Otherwise it updates
    its centroids to the cluster means.
    """
    initial_centroids = [
        [[0.0] * len(FEATURE_NAMES)]
    ] * num_starts + _quantile_centroids(points, num_zones)
    runs, converged_runs = [
        (math.inf, centroids) for centroids in initial_centroids
    ], []
    for iteration in itertools.count():
        if not runs:
            return sorted(min(converged_runs)[1])
        summaries = _summarise_clusters(
            points, [centroids for _, centroids in runs], f"{seed}:{iteration}"
        )
        previous_runs, runs = runs, []
        for run_id, (previous_cost, centroids) in enumerate(previous_runs):
            clusters = [cluster for cluster in summaries if cluster.run == run_id]
            centroids = [centroids[cluster.zone] for cluster in clusters]
            candidates = [
                cluster.draw for cluster in clusters if cluster.mixed and cluster.draw
            ]
            cost = round(sum(cluster.cost for cluster in clusters), 9)
            if len(centroids) < num_zones and candidates:
                runs.append((math.inf, [*centroids, min(candidates).point]))
            elif cost < previous_cost * (1 - TOLERANCE):
                runs.append((cost, [cluster.mean for cluster in clusters]))
            else:
                converged_runs.append((cost, centroids))


def _quantile_centroids(points: DataFrame, num_zones: int) -> list[Centroids]:
    """Return one set of initial centroids per feature: the mean points of its quantile bins."""
    exploded = points.select("point", F.posexplode("point").alias("axis", "value"))
    # The arctangent maps any value into a fixed number of buckets, which bounds the window size.
    bucket = F.floor(F.atan("value") * QUANTILE_STEPS).alias("step")
    histogram = exploded.groupBy("axis", bucket).agg(
        F.count("*").alias("size"), _mean_point()
    )
    size = F.col("size")
    feature_window = Window.partitionBy("axis")
    rank = F.sum(size).over(feature_window.orderBy("step")) - size / 2
    binned = histogram.withColumn(
        "band", F.floor(num_zones * rank / F.sum(size).over(feature_window))
    )
    mean = F.array(
        *[
            F.sum(size * F.col("mean")[n]) / F.sum(size)
            for n in range(len(FEATURE_NAMES))
        ]
    )
    means = sorted(binned.groupBy("axis", "band").agg(mean.alias("mean")).collect())
    return [
        [row.mean for row in means if row.axis == axis]
        for axis in range(len(FEATURE_NAMES))
    ]


def _mean_point() -> Column:
    return F.array(
        *[F.avg(F.col("point")[axis]) for axis in range(len(FEATURE_NAMES))]
    ).alias("mean")


def _summarise_clusters(
    points: DataFrame, runs: list[Centroids], salt: str
) -> list[Row]:
    """Collect one summary row per run and non-empty cluster.

    Taking the minimum ``draw`` samples a point weighted by its squared distance.
    """
    exploded = points.select(
        "*",
        F.posexplode(F.array(*map(_centroids_literal, runs))).alias("run", "centres"),
    )
    uniform = (F.pmod(F.xxhash64(F.lit(salt), "run", *LOCATION), 2**52) + 0.5) / 2**52
    sampling_key = F.try_divide(-F.log(uniform), F.col("distance"))
    clusters = _assign_clusters(exploded, F.col("centres")).groupBy("run", "zone")
    summaries = clusters.agg(
        _mean_point(),
        F.sum("distance").alias("cost"),
        (F.min("point") != F.max("point")).alias("mixed"),
        F.min(F.when(sampling_key.isNotNull(), F.struct(sampling_key, "point"))).alias(
            "draw"
        ),
    )
    return sorted(summaries.collect())


def _centroids_literal(centres: Centroids) -> Column:
    return F.from_json(F.lit(json.dumps(centres)), "array<array<double>>")


def _assign_clusters(points: DataFrame, centres: Column) -> DataFrame:
    """Add the index of the nearest centroid as ``zone``, and the squared ``distance`` to it."""

    def squared_distance(centroid: Column) -> Column:
        return sum(
            (F.col("point")[axis] - centroid[axis]) ** 2
            for axis in range(len(FEATURE_NAMES))
        )

    min_distance = F.array_min("distances")
    zone = (F.array_position("distances", min_distance) - 1).cast("int")
    with_distances = points.withColumn(
        "distances", F.transform(centres, squared_distance)
    )
    return with_distances.withColumns({"distance": min_distance, "zone": zone})
