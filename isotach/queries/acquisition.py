"""Listing and download queries. Network responses are replayed from the ``http_responses`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.functions import names
from isotach.operators import deliveries, sampling
from isotach.plans import acquisition, file_store
from isotach.plans.analysis import POINT_COLUMNS
from isotach.plans.backfill import backfill_year
from isotach.sources import downloads, listings
from isotach.sources.files import fingerprint_content
from isotach.sources.tables import load_for_parsing, load_table
from isotach.workspace import new_folder


def listing_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Return a manifest of file names and download URLs from all listing pages.

    One row per entry, with its zero-based ``pos`` on the page. Duplicate names and non-station
    files are kept. Failed fetches and error pages produce no rows.
    """
    entries = listings.listing_entries(_load_listing_pages(spark, tables))
    return entries.select("page_id", "data_year", "pos", "name", "file_url")


def source_url(spark: SparkSession, tables: str) -> DataFrame:
    """Build each file's URL from its site, year and name, and compare it with the listed URL.

    One row per distinct URL. ``as_listed`` is false for sites that do not use one folder per year,
    whose listings therefore cannot be looked up by year.
    """
    site = F.regexp_replace("url", r"[^/]*/\z", "")
    expected_url = names.source_url(site, "data_year", "name")
    entries = listings.listing_entries(_load_listing_pages(spark, tables))
    return entries.select(
        site.alias("site"),
        "data_year",
        "name",
        expected_url.alias("file_url"),
        (expected_url == F.col("file_url")).alias("as_listed"),
    ).distinct()


def listing_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the files added to or removed from each folder, for planning further downloads.

    One row per page and name that was ``added`` or ``removed`` since the folder's previous
    non-empty page. All names on a folder's first page count as added.
    """
    return deliveries.listing_changes(_load_listing_pages(spark, tables))


def download_backlog(spark: SparkSession, tables: str) -> DataFrame:
    """Return the listed station files that have no valid download yet.

    One row per URL in each folder's latest listing for which no download of that name and year has
    a valid header, with the count and latest timestamp of the invalid downloads.
    """
    files = load_table(spark, tables, "station_files")
    return deliveries.download_backlog(_load_listing_pages(spark, tables), files)


def sample_files(spark: SparkSession, tables: str) -> DataFrame:
    """Sample ten files per year across all sites, uniformly and with replacement.

    One row per year and ``draw``. Each distinct URL is equally likely regardless of how often it is
    listed. ``population`` is the number of distinct URLs.
    """
    return sampling.sample_files(
        listings.listing_entries(_load_listing_pages(spark, tables))
    )


def fetch_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Download every listed file without storing it, and return its attempts, outcome and digest.

    One row per distinct URL. A request that does not return status 200 is retried once. For
    failures, ``error`` holds the cause.
    """
    entries = listings.listing_entries(_load_listing_pages(spark, tables))
    return fingerprint_content(
        downloads.fetch_urls(entries, _load_recorded_source(spark, tables))
    )


def host_reliability(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise download reliability per host, for setting request budgets.

    One row per host, based on downloading every URL that has a recorded response. Each file is
    counted as ``succeeded`` or under the cause of its last failure.
    """
    source = _load_recorded_source(spark, tables)
    urls = source.responses.select(F.col("url").alias("file_url"))
    return downloads.summarize_host_reliability(downloads.fetch_urls(urls, source))


HOST_RELIABILITY_SQL = r"""
WITH answered AS (
    SELECT url, list(status ORDER BY response_id) AS statuses FROM http_responses GROUP BY url
), downloads AS (
    SELECT regexp_extract(url, '^[^:/?#]*://(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#]*)', 1) AS machine,
           if(statuses[1] = 200, 1, 2) AS attempts, statuses[attempts] AS status
    FROM answered
)
SELECT rtrim(lower(machine), '.') AS host, count(*) AS files,
       CAST(sum(attempts) AS BIGINT) AS requests,
       count(*) FILTER (status = 200) AS succeeded,
       count(*) FILTER (status = 200 AND attempts > 1) AS saved_by_retry,
       count(*) FILTER (status = 404) AS not_found,
       count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status // 100 = 5) AS server_errors,
       count(*) FILTER (status NOT IN (200, 404, 429) AND status // 100 != 5) AS other_statuses,
       count(*) FILTER (status IS NULL) AS unanswered
FROM downloads GROUP BY ALL
"""


def acquire_station_archives(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the daily acquisition: sample ten files from each listing, then download and zip them.

    One row per page and ``draw``, with member metadata read back from the page's archive. A name
    sampled twice produces two rows but only one archive member.
    """
    output = output or new_folder(spark, "acquisition")
    pages = _load_listing_pages(spark, tables)
    source = _load_recorded_source(spark, tables)
    return acquisition.acquire_station_archives(pages, source, output)


def mirror_listed_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run a resumable download of every listed file to a folder and return the download log.

    One row per distinct URL, with its ``attempts``, last ``status`` and ``outcome``. ``size`` and
    ``md5`` are set only for stored files.
    """
    output = output or new_folder(spark, "mirror")
    download_log = acquisition.mirror_listed_files(
        _load_listing_pages(spark, tables), _load_recorded_source(spark, tables), output
    )
    return download_log.drop("error", "message")


def sync_station_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Sync the station file store by downloading only the missing files.

    One row per folder and station file in its latest listing. ``outcome`` is ``held``, ``added`` or
    ``failed``. For failures, ``error`` holds the cause; other rows have the stored file's ``md5``
    and number of ``records``.
    """
    output = output or new_folder(spark, "files")
    file_store.initialise_file_store(load_table(spark, tables, "station_files"), output)
    return file_store.sync_station_files(
        _load_listing_pages(spark, tables), _load_recorded_source(spark, tables), output
    )


def refresh_growing_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Re-download stored station files fetched before their data year ended and report changes.

    One row per file name and year. ``outcome`` is ``complete`` or ``unlisted`` for files that are
    not requested, and otherwise ``unchanged``, ``replaced`` or ``failed``. ``records`` and ``md5``
    describe the stored copy after the refresh.
    """
    output = output or new_folder(spark, "files")
    file_store.initialise_file_store(load_table(spark, tables, "station_files"), output)
    return file_store.refresh_growing_files(
        _load_listing_pages(spark, tables), _load_recorded_source(spark, tables), output
    )


def year_listing_to_heatmap(
    spark: SparkSession, tables: str, output: str | None = None, year: int = 2023
) -> DataFrame:
    """Backfill one year's wind heatmap by downloading and archiving the files in its listings.

    One row per location in the files from each folder's latest listing. Restarting with the same
    ``output`` skips completed stages.
    """
    output = output or new_folder(spark, "backfill")
    heatmap = backfill_year(
        _load_listing_pages(spark, tables),
        _load_recorded_source(spark, tables),
        output,
        year,
    )
    return heatmap.select(POINT_COLUMNS)


def _load_listing_pages(spark: SparkSession, tables: str) -> DataFrame:
    return load_for_parsing(spark, tables, "listing_pages")


def _load_recorded_source(spark: SparkSession, tables: str) -> downloads.RecordedSource:
    return downloads.RecordedSource(load_table(spark, tables, "http_responses"))
