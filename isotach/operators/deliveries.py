"""Change detection across deliveries: directory listings, archives and repeated file downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.functions.names import is_station_filename
from isotach.joins import join_files, null_safe_join, get_latest_records, shuffle_join
from isotach.operators.timeline import with_balanced_blocks, with_lag_and_lead
from isotach.schema import HOURLY_MEASURES
from isotach.sources.archives import describe_members
from isotach.sources.listings import extract_listing_names, explode_listing_names
from isotach.sources.station_csv import (
    filter_accepted_files,
    classify_header,
    read_observations,
)
from isotach.workspace import checkpoint, spooled

STATION_FILE_KEY = ["file_name", "data_year"]
DOWNLOAD_ORDER = ["fetched_at", "file_id"]
PAGE_ORDER = ["fetched_at", "page_id"]


def get_latest_downloads(files: DataFrame, by: list[str]) -> DataFrame:
    """Return the latest download per ``by`` key, ranking without shuffling file content."""
    latest = get_latest_records(files.select(*by, *DOWNLOAD_ORDER), by, DOWNLOAD_ORDER)
    latest_ids = checkpoint(latest.select("file_id"))
    return null_safe_join(
        files, latest_ids, ["file_id"], "left_semi", latest_ids.count()
    )


def get_latest_listing_entries(pages: DataFrame) -> DataFrame:
    """Return the entries of each directory's latest non-empty listing."""
    return explode_listing_names(
        get_latest_records(extract_listing_names(pages), ["url"], PAGE_ORDER)
    )


def download_backlog(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Return currently listed station files with no accepted download for their name and year.

    ``rejected_downloads`` counts the rejected attempts; ``last_tried_at`` is the time of the latest.
    """
    listed = get_latest_listing_entries(pages).filter(is_station_filename("name"))
    expected_files = listed.select(
        "file_url", F.col("name").alias("file_name"), "data_year"
    ).distinct()
    history = files.groupBy(*STATION_FILE_KEY).agg(
        F.bool_or(classify_header() == "accepted").alias("done"),
        F.count("*").alias("rejected_downloads"),
        F.max("fetched_at").alias("last_tried_at"),
    )
    return (
        shuffle_join(expected_files, history, STATION_FILE_KEY, "left")
        .fillna({"done": False, "rejected_downloads": 0})
        .filter(~F.col("done"))
        .select("file_url", *STATION_FILE_KEY, "rejected_downloads", "last_tried_at")
    )


def listing_changes(pages: DataFrame) -> DataFrame:
    """Return the names added to or removed from each directory since its previous listing.

    Empty pages are skipped, so a failed fetch is not reported as a removal.
    """
    with spooled(
        extract_listing_names(pages.select("url", *PAGE_ORDER, "html"))
    ) as listings:
        blocked = with_balanced_blocks(listings, ["url", *PAGE_ORDER])
    lagged = with_lag_and_lead(
        blocked, ["url"], PAGE_ORDER, F.struct("page_id", "names")
    )
    previous_names = F.coalesce("previous.names", F.array())
    changes = F.create_map(
        F.lit("added"),
        F.array_except("names", previous_names),
        F.lit("removed"),
        F.array_except(previous_names, "names"),
    )
    page_cols = ["url", "page_id", "previous_page_id"]
    return (
        lagged.withColumn("previous_page_id", F.col("previous.page_id"))
        .select(*page_cols, F.explode(changes).alias("change", "names"))
        .select(*page_cols, F.explode("names").alias("name"), "change")
    )


def find_duplicate_members(archives: DataFrame) -> DataFrame:
    """Find station files that are byte-identical across archives. Only digests are shuffled."""
    members = describe_members(archives).filter(
        is_station_filename("member") & ~F.col("superseded")
    )
    delivery = F.struct("arrived_at", "archive_name")
    # MD5 collisions can be crafted, so use SHA-256 to identify duplicates.
    return (
        members.groupBy(F.col("member").alias("name"), "md5", "size", "sha256")
        .agg(
            F.count("*").alias("deliveries"),
            F.min(delivery)["archive_name"].alias("first_archive"),
            F.max(delivery)["archive_name"].alias("last_archive"),
        )
        .filter(F.col("deliveries") > 1)
        .drop("sha256")
    )


def file_revisions(files: DataFrame) -> DataFrame:
    """Count reports added, withdrawn, corrected and unchanged between consecutive downloads.

    A report is keyed by DATE and REPORT_TYPE and compared on the set of its raw hourly measure
    strings. Records are shuffled once, partitioned by comparison, so a frequently downloaded file
    is distributed across many tasks.
    """
    with spooled(
        filter_accepted_files(files).select(*STATION_FILE_KEY, *DOWNLOAD_ORDER)
    ) as versions:
        blocked = with_balanced_blocks(versions, [*STATION_FILE_KEY, *DOWNLOAD_ORDER])
    version_links = with_lag_and_lead(
        blocked, STATION_FILE_KEY, DOWNLOAD_ORDER, F.col("file_id")
    )
    version_links = checkpoint(version_links.select("file_id", "previous", "following"))

    # Each file is the new version in its own comparison and the old version in the next one.
    comparison_id = F.when(F.col("previous").isNotNull(), F.col("file_id"))
    comparisons = version_links.select(
        "file_id", F.array_compact(F.array(comparison_id, "following")).alias("roles")
    )
    contents = files.select("file_id", "content")
    files_to_compare = join_files(
        comparisons.filter(F.size("roles") > 0), contents, ["file_id"]
    )
    report_key = ["comparison", "DATE", "REPORT_TYPE"]
    in_later = F.col("later")
    in_earlier = F.col("earlier")
    differs = F.col("differs")
    counts = (
        read_observations(files_to_compare, ["DATE", "REPORT_TYPE", *HOURLY_MEASURES])
        .withColumn("value", F.array_join(F.array(*HOURLY_MEASURES), "\n", ""))
        .select(
            "file_id",
            F.explode("roles").alias("comparison"),
            "DATE",
            "REPORT_TYPE",
            "value",
        )
        .withColumn("later", F.col("file_id") == F.col("comparison"))
        .repartition("comparison")
        .groupBy(*report_key, "value")
        .agg(F.bool_or(in_later).alias("later"), F.bool_or(~in_later).alias("earlier"))
        .groupBy(*report_key)
        .agg(
            F.bool_or(in_later).alias("later"),
            F.bool_or(in_earlier).alias("earlier"),
            F.bool_or(in_later != in_earlier).alias("differs"),
        )
        .groupBy(F.col("comparison").alias("file_id"))
        .agg(
            F.count_if(~in_earlier).alias("added"),
            F.count_if(~in_later).alias("withdrawn"),
            F.count_if(in_later & in_earlier & differs).alias("corrected"),
            F.count_if(~differs).alias("unchanged"),
        )
    )
    revisions = version_links.select(
        "file_id", F.col("previous").alias("previous_file_id")
    ).dropna()
    return shuffle_join(revisions, counts, ["file_id"], "left").fillna(0)
