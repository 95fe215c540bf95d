"""Resumable backfill of one year, from listings to heatmap. A restart skips completed stages."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.functions.measures import DEFAULT_PATTERNS, resolve_measures
from isotach.functions.names import escape_name
from isotach.operators.deliveries import get_latest_listing_entries
from isotach.plans.acquisition import failures
from isotach.plans.analysis import KEPT_FIELDS, build_heatmap, build_series
from isotach.sources import archives
from isotach.sources.downloads import Source, fetch_urls
from isotach.sources.station_csv import flag_undated, problems, records
from isotach.sources.store import Store
from isotach.workspace import run_concurrently, spooled


def backfill_year(
    pages: DataFrame,
    source: Source,
    output: str,
    year: int,
    patterns: Iterable[str] = DEFAULT_PATTERNS,
    max_archive_bytes: int = archives.MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Download, archive and analyse every file in the year's latest listings.

    Writes ``downloads``, ``failed_downloads``, ``archives``, ``quarantine``, ``series`` and
    ``heatmap`` to ``output/<year>``, and returns the heatmap. Each of the three stages commits on
    completion and is skipped on rerun; changing the selected measures reruns only the analysis.
    """
    measures = resolve_measures(patterns)
    store = Store(pages.sparkSession, f"{output}/{year}")
    if "downloads" not in store:
        _download(store, pages.filter(F.col("data_year") == year), source)
    if "archives" not in store:
        _archive_downloads(store, year, max_archive_bytes)
    if store.notes.get("measures") != measures:
        _analyse_archives(store, measures)
    return store.read("heatmap")


def _download(store: Store, pages: DataFrame, source: Source) -> None:
    store.replace("downloads", fetch_urls(get_latest_listing_entries(pages), source))
    store.commit()


def _archive_downloads(store: Store, year: int, max_bytes: int) -> None:
    """Archive the downloads, naming members by URL because file names collide across sites."""
    downloads = store.read("downloads")
    successful = downloads.filter(F.col("outcome") == "stored")
    files = successful.select(escape_name("file_url").alias("member"), "content")
    bundles = archives.bundle_files(files, [])
    bundles = bundles.withColumn("bundle", F.concat(F.lit(f"{year}-"), "bundle"))
    run_concurrently(
        store.spark,
        lambda: archives.write_bundles(
            bundles, store.new_folder("archives"), max_bytes
        ),
        lambda: store.replace("failed_downloads", failures(downloads)),
    )
    store.commit()


def _analyse_archives(store: Store, measures: list[str]) -> None:
    [folder] = store.folders("archives")
    archive_files = archives.read_archives(store.spark, folder)
    with spooled(
        archives.parse_archives(archive_files, KEPT_FIELDS + measures, names="")
    ) as parsed:
        store.replace_all(
            series=build_series(records(parsed), measures),
            quarantine=problems(flag_undated(parsed)),
        )
    store.replace("heatmap", build_heatmap(store.read("series")))
    store.notes["measures"] = measures
    store.commit()
