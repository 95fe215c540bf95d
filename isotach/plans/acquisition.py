"""Station file ingestion: a daily random sample, and a full mirror of all listed files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotach.functions.names import NOAA_BASE_URL, source_url
from isotach.joins import (
    join_files,
    null_safe_join,
    get_latest_records,
    add_salt,
    shuffle_join,
)
from isotach.operators.sampling import sample_from_pages
from isotach.sources.archives import (
    StoredArchives,
    describe_members,
    repartition_by_bundle,
)
from isotach.sources.downloads import Source, fetch_urls
from isotach.sources.files import SharedFolder, fingerprint_content, load_files
from isotach.sources.listings import extract_listing_names, listing_entries
from isotach.sources.mirror import Mirror, list_mirrored_files, with_digest
from isotach.sources.publishing import publish_bundles
from isotach.sources.store import Store, publish
from isotach.sources.web import OK
from isotach.workspace import checkpoint, spooled

PAGES_PER_COPY = 64


def fetch_listings(
    spark: SparkSession,
    years: Sequence[int],
    source: Source,
    base_url: str = NOAA_BASE_URL,
) -> DataFrame:
    """Eagerly fetch each year's directory listing as a listing table row; failures have null html.

    ``page_id`` encodes today's date and the data year, so a same-day rerun samples the same files.
    """
    folders = spark.createDataFrame(
        [(year,) for year in sorted(set(years))], "data_year int"
    )
    folders = folders.withColumn("file_url", source_url(F.lit(base_url), "data_year"))
    now = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.localtimestamp())
    date_key = (F.year(now) * 100 + F.month(now)) * 100 + F.dayofmonth(now)
    pages = join_files(folders, fetch_urls(folders, source), ["file_url"]).select(
        (date_key.cast("long") * 10_000 + F.col("data_year")).alias("page_id"),
        F.col("file_url").alias("url"),
        "data_year",
        now.alias("fetched_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("html"),
    )
    return checkpoint(pages)


def acquire_station_archives(
    pages: DataFrame,
    source: Source,
    output: str,
    years: Sequence[int] | None = None,
    draws: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Sample files from each listing page, download them and write one ZIP archive per page.

    Archives are published to ``output/archives``; none become visible if the job fails while
    building them. Each URL is downloaded once, even if sampled repeatedly, and failures are written
    to the ``failed_downloads`` table instead of an archive. Returns the ``draws`` table, which
    holds each sampled member's metadata as read back from its archive.
    """
    if years is not None:
        pages = pages.filter(F.col("data_year").isin(list(years)))
    sampled = checkpoint(sample_from_pages(extract_listing_names(pages), draws, seed))
    store = Store(pages.sparkSession, output)
    folder = f"{output}/archives"
    with spooled(fetch_urls(sampled, source)) as downloads:
        bundles = repartition_by_bundle(_members(sampled, downloads))
        written = publish_bundles(bundles, folder, ledger=f"{output}/_ledger")
        members = read_archive_members(
            written.withColumnRenamed("path", "archive_name"), folder
        )
        store.replace_all(
            draws=_join_draws_to_members(sampled, members),
            failed_downloads=failures(downloads),
        )
    store.commit()
    return store.read("draws")


def mirror_listed_files(pages: DataFrame, source: Source, output: str) -> DataFrame:
    """Download every listed URL to a file under ``output/files``, and return the ``log`` table.

    Already mirrored URLs are skipped, so an interrupted run can be resumed. The log records each
    file's metadata as read back from storage, and the last response for each failure.
    """
    spark = pages.sparkSession
    folder = f"{output}/files"
    urls = checkpoint(with_digest(listing_entries(pages).select("file_url").distinct()))
    missing = shuffle_join(
        urls, list_mirrored_files(spark, folder), ["digest"], "left_anti"
    )
    failed = checkpoint(failures(fetch_urls(missing, source, Mirror(spark, folder))))

    fingerprints = fingerprint_content(
        load_files(list_mirrored_files(spark, folder), folder)
    )
    stored = shuffle_join(urls, fingerprints, ["digest"]).drop("digest", "path")
    stored = stored.withColumns({"status": F.lit(OK), "outcome": F.lit("stored")})
    # Deduplicate by URL: one task attempt may have stored a file while a concurrent one failed.
    outcomes = failed.unionByName(stored, allowMissingColumns=True)
    return publish(get_latest_records(outcomes, ["file_url"], ["size"]), output, "log")


def read_archive_members(archives: DataFrame, folder: str) -> DataFrame:
    """Read back newly written archives and return the metadata of each ``member``."""
    stored = StoredArchives(
        SharedFolder(archives.sparkSession, folder), archives.drop("size")
    )
    return describe_members(stored)


def failures(downloads: DataFrame) -> DataFrame:
    """Return the failed downloads, without the ``content`` column."""
    return downloads.filter(F.col("outcome") != "stored").drop("content")


def _members(sampled: DataFrame, downloads: DataFrame) -> DataFrame:
    """Join each page's distinct sampled files to their content, with one bundle per page.

    The join key is salted to avoid skew: a file sampled by many pages is replicated map-side, so
    no single task handles all of those pages.
    """
    files = sampled.select(
        "page_id", F.col("name").alias("member"), "file_url"
    ).distinct()
    files = checkpoint(add_salt(files, ["file_url"], ["page_id"], PAGES_PER_COPY))
    hot_keys = (
        files.filter(F.col("part") > 0)
        .groupBy("file_url")
        .agg(F.max("part").alias("last"))
    )
    replicas = null_safe_join(
        downloads, hot_keys, ["file_url"], "left", files.count() // PAGES_PER_COPY
    )
    replicas = replicas.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.nvl("last", F.lit(0))))
    )
    return join_files(files, replicas, ["file_url", "part"]).select(
        "page_id",
        F.format_string("page-%d", "page_id").alias("bundle"),
        "member",
        "content",
    )


def _join_draws_to_members(sampled: DataFrame, members: DataFrame) -> DataFrame:
    """Left join each draw to its archive member. Rows per page are bounded by its draw count."""
    metadata = members.select(
        "page_id", F.col("member").alias("name"), "member", "size", "md5"
    )
    member_count = F.size(F.collect_set("member").over(Window.partitionBy("page_id")))
    return (
        shuffle_join(sampled, metadata, ["page_id", "name"], "left")
        .withColumns({"fetched": F.col("member").isNotNull(), "members": member_count})
        .select(
            "page_id", "draw", "name", "file_url", "fetched", "size", "md5", "members"
        )
    )
