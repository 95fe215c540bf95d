"""Analysis pipeline: cluster raw readings by location, then build monthly series and heatmaps.

It can run end to end on a table or on archives, or one stage at a time.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.functions.clock import is_valid_timestamp
from isotach.functions.geo import is_valid_coordinate
from isotach.functions.measures import DEFAULT_PATTERNS, measure_label, resolve_measures
from isotach.joins import null_safe_join
from isotach.operators import means
from isotach.operators.heatmaps import SCALE_COLUMNS, heatmap_points
from isotach.operators.nesting import cluster_by_location
from isotach.operators.observations import select_measures, with_point
from isotach.operators.rendering import image_size, place_markers, render_maps
from isotach.schema import COORDINATES, HOURLY_MEASURES, LOCATION
from isotach.sources.archives import parse_archives, read_archives
from isotach.sources.files import load_files, list_visible_files, write_files
from isotach.sources.series import read_series, build_series_schema, write_series
from isotach.sources.station_csv import (
    flag_undated,
    parse_station_folder,
    problems,
    records,
)
from isotach.sources.store import Store, publish
from isotach.workspace import cached, checkpoint, run_concurrently, spooled

KEPT_FIELDS = ["STATION", "DATE", *COORDINATES]
POINT_COLUMNS = [*LOCATION, "x", "y", *SCALE_COLUMNS]
RUN_COLUMNS = "archive_name string, arrived_at timestamp_ntz"
RUN_SERIES = f"{RUN_COLUMNS}, {build_series_schema()}"


class RejectedInputError(ValueError):
    """Raised in strict mode for a file or record that would otherwise be quarantined."""


def analyse_observations(
    observations: DataFrame, output: str, patterns: Sequence[str] = DEFAULT_PATTERNS
) -> DataFrame:
    """Analyse a table of observations for the measures matching ``patterns``.

    The input is scanned once; later stages read the narrow ``readings`` table. Also writes
    ``quarantine`` (rows without a valid DATE), ``series`` and ``heatmap`` to ``output``. Returns
    the heatmap, which includes every location with its counts of ``readings`` and ``months``.
    """
    measures = resolve_measures(patterns)
    store = Store(observations.sparkSession, output)
    selected = select_measures(observations, patterns, keep=KEPT_FIELDS)
    raw = store.replace("readings", cluster_by_location(selected))
    rejected = raw.filter(~is_valid_timestamp("DATE")).withColumn(
        "problem", F.lit("invalid_date")
    )

    with cached(means.monthly_series_with_counts(raw, measures)) as locations:
        series = locations.filter(F.size("series") > 0).drop("readings")
        store.replace_all(series=series, quarantine=rejected)
        values = means.location_means_from_series(
            locations.withColumn("months", F.size("series").cast("long"))
        )
        points = heatmap_points(means.unpivot_measures(values, measures)).select(
            "measure",
            "title",
            *LOCATION,
            "readings",
            "months",
            "x",
            "y",
            *SCALE_COLUMNS,
        )
        heatmap = store.replace("heatmap", points)
    store.commit()
    return heatmap


def analyse_archives(
    spark: SparkSession,
    landing: str,
    output: str,
    patterns: Iterable[str] = DEFAULT_PATTERNS,
    suffix: str = ".zip",
) -> DataFrame:
    """Analyse each archive in ``landing`` independently, extracting in memory only.

    Upserts ``readings``, ``quarantine``, ``series`` and ``heatmap`` in ``output``, keyed by
    ``archive_name``. Rows of reprocessed archives are replaced, and rows of archives no longer in
    the landing folder are retained. The selected measures may change between runs: the schemas
    cover every hourly measure, and each series lists the ``measures`` that were analysed. Returns
    this run's heatmaps.
    """
    measures = resolve_measures(patterns)
    by = ["archive_name"]
    store = Store(spark, output)
    replaced = _replaced_archives(store, landing, suffix)

    def upsert(table_name: str, df: DataFrame) -> DataFrame:
        return store.upsert(table_name, df, by, remove=replaced)

    archives = read_archives(spark, landing, suffix)
    with spooled(parse_archives(archives, KEPT_FIELDS + measures)) as parsed:
        padded = _pad_missing_measures(parsed)
        series = build_series(records(parsed), measures, by).withColumn(
            "measures", F.lit(measures)
        )
        series, *_ = run_concurrently(
            spark,
            lambda: upsert(
                "series", means.align_series_measures(series, HOURLY_MEASURES)
            ),
            # An archive's rows are already co-located, so clustering them needs no shuffle.
            lambda: upsert(
                "readings", records(padded).sortWithinPartitions(*by, *COORDINATES)
            ),
            lambda: upsert("quarantine", problems(flag_undated(padded))),
        )
    heatmap = upsert(
        "heatmap", build_heatmap(means.align_series_measures(series, measures), by)
    )
    store.commit()
    return heatmap


def collect_location_readings(
    spark: SparkSession,
    folder: str,
    output: str,
    patterns: Iterable[str] = DEFAULT_PATTERNS,
) -> DataFrame:
    """Write and return the raw ``readings`` from a folder of CSV files, clustered by location.

    Files with an invalid header are recorded in the ``quarantine`` table.
    """
    fields = KEPT_FIELDS + resolve_measures(patterns)
    store = Store(spark, output)
    with spooled(parse_station_folder(spark, folder, fields)) as parsed:
        store.replace_all(
            readings=cluster_by_location(records(parsed)),
            quarantine=problems(parsed).select("file", "problem"),
        )
    store.commit()
    return store.read("readings")


def store_monthly_series(
    spark: SparkSession,
    folder: str,
    output: str,
    patterns: Iterable[str] = DEFAULT_PATTERNS,
    format: str = "json",
    strict: bool = False,
) -> DataFrame:
    """Write the monthly ``series`` for a folder of CSV files, and return the stored table.

    Rejected files and records without a valid date go to the ``quarantine`` table. If ``strict``,
    they raise :class:`RejectedInputError` instead and nothing is written.
    """
    measures = resolve_measures(patterns)
    store = Store(spark, output)
    with spooled(parse_station_folder(spark, folder, KEPT_FIELDS + measures)) as parsed:
        rejected = problems(flag_undated(parsed))
        if strict and (first_rejected := rejected.first()):
            raise RejectedInputError(f"{first_rejected.file}: {first_rejected.problem}")
        series, _ = run_concurrently(
            spark,
            lambda: write_series(
                store, build_series(records(parsed), measures), format
            ),
            lambda: store.replace("quarantine", rejected),
        )
    store.commit()
    return series


def heatmap_from_series(
    spark: SparkSession,
    series_folder: str,
    output: str,
    patterns: Iterable[str] = DEFAULT_PATTERNS,
    format: str = "json",
) -> DataFrame:
    """Write and return the ``heatmap`` of stored series, partitioned by measure.

    ``patterns`` and ``format`` apply to a plain folder of shards; a job's output folder is read
    using its own metadata.
    """
    series = read_series(
        spark, series_folder, build_series_schema(resolve_measures(patterns)), format
    )
    return publish(build_heatmap(series), output, "heatmap", partition_by=["measure"])


def merge_series_shards(
    spark: SparkSession,
    folder: str,
    output: str,
    schema: str = RUN_SERIES,
    format: str = "json",
) -> DataFrame:
    """Merge a plain folder of series shards from multiple runs into one history per location.

    Each input series has an ``archive_name`` and ``arrived_at``. Writes ``series`` (the latest
    means) and ``months`` (the result of :func:`~means.merge_archive_series`) to ``output``, and
    returns ``months``.
    """
    shards = read_series(spark, folder, schema, format)
    store = Store(spark, output)
    months = store.replace("months", means.merge_archive_series(shards))
    measures = means.series_measures(shards)
    latest_means = months.withColumns(
        {measure: F.col(measure)["mean"] for measure in measures}
    )
    write_series(store, means.monthly_series(latest_means, measures), format)
    store.commit()
    return months


def draw_maps(values: DataFrame, output: str, by: Sequence[str] = ()) -> DataFrame:
    """Render one PNG per measure and ``by`` group, and return the ``maps`` index table.

    Each run publishes a new ``images`` folder, so it contains no stale images from earlier runs.
    """
    markers = place_markers(values.select("measure", *by, *LOCATION, "value"), by)
    images = render_maps(markers, by).withColumn(
        "size", F.length("content").cast("long")
    )
    store = Store(values.sparkSession, output)
    index = store.replace("maps", write_files(images, store.new_folder("images")))
    store.commit()
    return index


def map_archives(
    spark: SparkSession,
    landing: str,
    output: str,
    patterns: Iterable[str] = DEFAULT_PATTERNS,
    suffix: str = ".zip",
) -> DataFrame:
    """Render one PNG per archive in ``landing`` and selected measure that has data to plot.

    Writes ``images``, ``quarantine``, ``undrawn`` (skipped locations with their ``problem``) and
    ``markers`` (plotted locations with their pixel position and image ``path``) to ``output``. As
    in :func:`analyse_archives`, results of reprocessed archives are replaced, and results of
    archives no longer in the landing folder are retained. Each run publishes a new ``images``
    folder and copies the retained images into it, so none are stale. Returns this run's markers.
    """
    measures = resolve_measures(patterns)
    by = ["archive_name"]
    store = Store(spark, output)
    replaced = _replaced_archives(store, landing, suffix)

    def upsert(table_name: str, df: DataFrame) -> DataFrame:
        return store.upsert(table_name, df, by, remove=replaced)

    archives = read_archives(spark, landing, suffix)
    with spooled(parse_archives(archives, KEPT_FIELDS + measures)) as parsed:
        monthly = means.monthly_means(records(parsed), measures, by)
        values = means.unpivot_measures(
            means.location_means(monthly, measures, by), measures
        )
        values, _ = run_concurrently(
            spark,
            lambda: checkpoint(with_point(values)),
            lambda: upsert(
                "quarantine", problems(flag_undated(_pad_missing_measures(parsed)))
            ),
        )
    problem = F.when(~is_valid_coordinate().eqNullSafe(True), "off_globe")
    validated = values.withColumn(
        "problem", problem.when(F.isnull("value"), "no_value")
    )
    markers = place_markers(records(validated), by)
    old_folders = store.folders("images") if "markers" in store else []
    folder = store.new_folder("images")
    image_keys = ["measure", *by]
    for old_folder in old_folders:
        images = store.read("markers").select(*by, "path").distinct()
        write_files(
            load_files(null_safe_join(images, replaced, by, "left_anti"), old_folder),
            folder,
        )
    written = write_files(render_maps(markers, by), folder).select(*image_keys, "path")
    sizes = load_files(written, folder).withColumns(image_size()).drop("content")
    rendered = null_safe_join(markers, sizes, image_keys, right_rows=written.count())
    stored_markers, _ = run_concurrently(
        spark,
        lambda: upsert("markers", rendered),
        lambda: upsert("undrawn", problems(validated)),
    )
    store.commit()
    return stored_markers


def build_series(
    observations: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate observations into a series of monthly means per location."""
    return means.monthly_series(
        means.monthly_means(observations, measures, by), measures, by
    )


def build_heatmap(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build heatmap points for each measure, filtered by the ``measures`` column if present."""
    values = means.unpivot_measures(
        means.location_means_from_series(series), means.series_measures(series)
    )
    if "measures" in series.columns:
        labels = F.transform("measures", measure_label)
        values = values.filter(F.array_contains(labels, F.col("measure")))
    return heatmap_points(values, by).select(*by, "measure", "title", *POINT_COLUMNS)


def _replaced_archives(store: Store, landing: str, suffix: str) -> DataFrame | None:
    """Return each ``archive_name`` whose stored rows this run replaces, or None on a first run."""
    if not store.tables():
        return None
    landing_files = list_visible_files(store.spark, landing, suffix)
    return checkpoint(landing_files.select(F.col("path").alias("archive_name")))


def _pad_missing_measures(parsed: DataFrame) -> DataFrame:
    missing_measures = set(HOURLY_MEASURES) - set(parsed.columns)
    padded = parsed.withColumns(
        dict.fromkeys(missing_measures, F.lit(None).cast("string"))
    )
    return padded.select(
        "archive_name", "member", "problem", *KEPT_FIELDS, *HOURLY_MEASURES
    )
