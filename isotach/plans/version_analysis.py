"""Daily analysis of archives that are overwritten under a fixed name.

Runs downstream of :func:`~isotach.streaming.versions.ingest_versions`, with its own schedule and
output folder. Each version is analysed once, independently of the others, so its heatmap remains
available after the archive is overwritten.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotach.functions.measures import DEFAULT_PATTERNS, resolve_measures
from isotach.joins import null_safe_join, get_latest_records
from isotach.plans.analysis import build_heatmap, build_series
from isotach.schema import LOCATION
from isotach.sources.parts import month_partition_expr
from isotach.sources.store import Store
from isotach.streaming.names import SEQUENCE
from isotach.streaming.versions import VERSION_KEY, read_versions
from isotach.workspace import checkpoint

ARCHIVE = ["folder", "name"]
AGE = ["sweep", "version"]
# Tolerance for floating-point error when the same readings are summed in a different order.
VALUE_TOLERANCE = 1e-9


def analyse_versions(
    spark: SparkSession,
    ingest_dir: str,
    output: str,
    patterns: Iterable[str] = DEFAULT_PATTERNS,
) -> DataFrame:
    """Analyse versions in ``ingest_dir`` that are not yet in ``output`` and return their log rows.

    Appends to ``series`` and ``heatmap`` by ``folder`` and ``version``, in the same commit as the
    ``analysed`` log. Reads only the loads that contain new versions, and writes nothing if there
    are none. Raises ``ValueError`` if ``output`` was created with a different list of measures.
    """
    measures = resolve_measures(patterns)
    store = Store(spark, output)
    if store.notes.setdefault("measures", measures) != measures:
        raise ValueError(f"{output} holds the analysis of {store.notes['measures']}")
    version_log = Store(spark, ingest_dir).read("versions")
    if resumed := "analysed" in store:
        version_log = null_safe_join(
            version_log,
            store.read("analysed").select(VERSION_KEY),
            VERSION_KEY,
            "left_anti",
        )
    pending = checkpoint(version_log)
    if resumed and pending.isEmpty():
        return pending

    def append_to_table(table: str, df: DataFrame) -> DataFrame:
        dated = df.withColumn("analysed_on", F.current_date())
        return store.append(
            table, dated, month_partition_expr(spark, "analysed_on")
        ).drop("analysed_on")

    records = read_versions(spark, ingest_dir, versions=pending)
    series = append_to_table("series", build_series(records, measures, VERSION_KEY))
    append_to_table("heatmap", build_heatmap(series, VERSION_KEY))
    append_to_table("analysed", pending)
    store.commit()
    return pending


def latest_heatmaps(spark: SparkSession, output: str) -> DataFrame:
    """Return the heatmap of the latest readable version first seen at each ``folder`` and ``name``."""
    store = Store(spark, output)
    latest_versions = checkpoint(
        get_latest_records(_readable_versions(store), ARCHIVE, AGE)
    )
    return null_safe_join(
        store.read("heatmap"),
        latest_versions,
        VERSION_KEY,
        right_rows=latest_versions.count(),
    )


def current_heatmaps(spark: SparkSession, ingest_dir: str, output: str) -> DataFrame:
    """Return heatmaps like :func:`latest_heatmaps`, for an ingestion that tracks archive names.

    Redelivering earlier content, or a copy of another archive, makes that content's existing
    heatmap current for the name. Deliveries that are unreadable or not yet analysed are skipped.
    """
    store = Store(spark, output)
    deliveries = (
        Store(spark, ingest_dir)
        .read("deliveries")
        .select(*ARCHIVE, *SEQUENCE, "version")
    )
    analysed_deliveries = null_safe_join(
        deliveries,
        _readable_versions(store).select(VERSION_KEY),
        VERSION_KEY,
        "left_semi",
    )
    current_versions = checkpoint(
        get_latest_records(analysed_deliveries, ARCHIVE, SEQUENCE).drop("turn")
    )
    return null_safe_join(
        store.read("heatmap"),
        current_versions,
        VERSION_KEY,
        right_rows=current_versions.count(),
    )


def heatmap_changes(spark: SparkSession, output: str) -> DataFrame:
    """Compare each readable version's heatmap with the previous one for the same archive name.

    Returns one row per version, measure and location in either heatmap, with ``value``,
    ``previous_value`` and ``change`` (``added``, ``withdrawn``, ``revised`` or ``unchanged``). All
    locations in a first version count as added. Unreadable versions are skipped.
    """
    store = Store(spark, output)
    previous_version = F.lag("version").over(Window.partitionBy(ARCHIVE).orderBy(AGE))
    version_pairs = checkpoint(
        _readable_versions(store).withColumn("previous", previous_version)
    )
    pair_count = version_pairs.count()
    point_key = ["measure", *LOCATION]
    points = store.read("heatmap").select(*VERSION_KEY, *point_key, "value")
    renamed_points = points.withColumnsRenamed(
        {"version": "previous", "value": "previous_value"}
    )
    current_points = null_safe_join(
        points, version_pairs, VERSION_KEY, right_rows=pair_count
    ).withColumn("now", F.lit(True))
    previous_points = null_safe_join(
        renamed_points, version_pairs, ["folder", "previous"], right_rows=pair_count
    )

    value = F.max("value")
    previous_value = F.max("previous_value")
    change = (
        F.when(F.count("now") == 0, "withdrawn")
        .when(F.count("*") == 1, "added")
        .when(
            value.eqNullSafe(previous_value)
            | (F.abs(value - previous_value) < VALUE_TOLERANCE),
            "unchanged",
        )
        .otherwise("revised")
    )
    grouped_points = current_points.unionByName(
        previous_points, allowMissingColumns=True
    ).groupBy(*ARCHIVE, *AGE, *point_key)
    return grouped_points.agg(
        value.alias("value"),
        previous_value.alias("previous_value"),
        change.alias("change"),
    )


def _readable_versions(store: Store) -> DataFrame:
    return store.read("analysed").filter("readable").select(*ARCHIVE, *AGE)
