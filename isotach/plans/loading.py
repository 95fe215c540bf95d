"""Convert station data between individual files, archives and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.functions.names import escape_name
from isotach.joins import null_safe_join
from isotach.operators.deliveries import STATION_FILE_KEY, get_latest_downloads
from isotach.plans.acquisition import read_archive_members
from isotach.sources import paths
from isotach.sources.archives import (
    MAX_ARCHIVE_BYTES,
    bundle_files,
    extract_members,
    list_members,
    open_archives,
    parse_archives,
    read_archives,
    write_bundles,
)
from isotach.sources.files import fingerprint_files, is_hidden, list_files
from isotach.sources.publishing import has_manifest, publish_files, read_manifest
from isotach.sources.station_csv import (
    parse_listed_files,
    parse_station_files,
    problems,
    with_status,
)
from isotach.sources.store import Store, publish

# Tens of gigabytes per archive, which a single task can write in minutes.
FILES_PER_YEARLY_ARCHIVE = 4_096


def pack_downloads(
    files: DataFrame, output: str, max_bytes: int = MAX_ARCHIVE_BYTES
) -> DataFrame:
    """Bundle downloads into ZIP files by data year and fetch day.

    If a file was downloaded more than once in a day, the latest is used. Each run publishes a new
    ``archives`` folder, so it never contains archives from earlier runs. Returns the ``members``
    table, with metadata read back from the written archives.
    """
    group_columns = ["data_year", "fetch_day"]
    dated_files = files.withColumn("fetch_day", F.col("fetched_at").cast("date"))
    latest_downloads = get_latest_downloads(
        dated_files, [*group_columns, "file_name"]
    ).withColumnRenamed("file_name", "member")
    store = Store(files.sparkSession, output)
    folder = store.new_folder("archives")
    members = read_archive_members(
        write_bundles(bundle_files(latest_downloads, group_columns), folder, max_bytes),
        folder,
    )
    members = members.select(
        *group_columns, F.col("member").alias("name"), "archive_name", "size", "md5"
    )
    store.replace("members", members)
    store.commit()
    return store.read("members")


def archive_years(
    files: DataFrame, output: str, files_per_archive: int = FILES_PER_YEARLY_ARCHIVE
) -> DataFrame:
    """Bundle each file's latest download into a few large archives per year for long-term storage.

    Archives are streamed to a new ``archives`` folder and have no size limit. Each is then read
    back in parallel to verify that it is readable. Returns the ``members`` table, with the number
    of ``records`` read from each archived file, or its ``problem``.
    """
    store = Store(files.sparkSession, output)
    folder = store.new_folder("archives")
    latest_downloads = get_latest_downloads(files, STATION_FILE_KEY).withColumnRenamed(
        "file_name", "member"
    )
    written = write_bundles(
        bundle_files(latest_downloads, ["data_year"], files_per_archive), folder
    )
    archives = open_archives(written, folder)
    member_key = ["data_year", "archive_name", "member"]
    parsed = parse_archives(archives, ["DATE"], names="")
    counts = parsed.groupBy(member_key).agg(
        F.count_if(F.isnull("problem")).alias("records"),
        F.max("problem").alias("problem"),
    )
    members = null_safe_join(
        list_members(archives).select(member_key), counts, member_key, "left"
    )
    store.replace("members", members.fillna({"records": 0}))
    store.commit()
    return store.read("members")


def export_station_files(files: DataFrame, folder: str) -> DataFrame:
    """Publish each file's latest download as ``<year>/<name>`` and return this job's manifest.

    Publishing is atomic. Invalid file names are escaped.
    """
    path = F.concat_ws("/", "data_year", escape_name("file_name")).alias("path")
    return publish_files(
        get_latest_downloads(files, STATION_FILE_KEY).select(path, "content"), folder
    )


def load_station_tree(
    spark: SparkSession, folder: str, output: str, manifest: DataFrame | None = None
) -> DataFrame:
    """Load the files under a folder like :func:`load_station_files`, identifying each by ``path``.

    The file list comes from ``manifest``, falling back to the folder's published manifest. If there
    is neither, the folder is scanned for ``.csv`` files with one task per subfolder.
    """
    if manifest is None and has_manifest(spark, folder):
        manifest = read_manifest(spark, folder)
    elif manifest is None:
        listed_files = list_files(spark, folder, levels=2)
        manifest = listed_files.filter(
            F.col("path").endswith(".csv") & ~is_hidden("path")
        )
    return _store_parsed(parse_listed_files(manifest, folder), output)


def extract_archives(
    spark: SparkSession, landing_dir: str, output: str, suffix: str = ".zip"
) -> DataFrame:
    """Extract each archive in ``landing_dir`` to a subfolder named after it, preserving paths.

    Each run publishes a new ``files`` folder, so a replaced archive leaves no stale files.
    Unreadable archives are skipped and member paths that would escape their folder are rejected;
    both are logged to the ``quarantine`` table. Returns ``extracted``, which lists the files found
    after extraction.
    """
    store = Store(spark, output)
    folder = store.new_folder("files")
    paths.create_folder(spark, folder)
    rejected = problems(
        extract_members(read_archives(spark, landing_dir, suffix), folder)
    )
    store.replace("quarantine", rejected.select("archive_name", "member", "problem"))
    path_parts = F.split("path", "/", 2)
    extracted = fingerprint_files(list_files(spark, folder), folder).select(
        path_parts[0].alias("archive_name"),
        F.get(path_parts, 1).alias("name"),
        "size",
        "md5",
    )
    store.replace("extracted", extracted)
    store.commit()
    return store.read("extracted")


def load_station_files(files: DataFrame, output: str) -> DataFrame:
    """Parse station files into the ``observations`` table and return the accepted records.

    Records keep all 125 fields plus the other columns of their source file. The same pass writes
    one row per rejected file, with its ``problem``, to the ``status=quarantined`` partition.
    """
    return _store_parsed(parse_station_files(files), output)


def _store_parsed(parsed: DataFrame, output: str) -> DataFrame:
    stored = publish(with_status(parsed), output, "observations", ["status"])
    return stored.filter(F.col("status") == "accepted").drop("status", "problem")
