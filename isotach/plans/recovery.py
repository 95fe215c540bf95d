"""Recover station files from a folder of archives using an index of their members.

Both load jobs write two tables. ``observations`` has all 125 fields along with ``archive_name`` and
``member``. ``members``, which the jobs return, has the index rows they considered, each with its
number of ``records`` or its ``problem``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.functions.names import is_station_filename
from isotach.joins import null_safe_join, get_latest_records
from isotach.schema import FIELDS
from isotach.sources.archives import read_first_lines, parse_archives
from isotach.sources.files import is_hidden, list_files_per_row
from isotach.sources.station_csv import judge_header, problems, records
from isotach.sources.store import Store
from isotach.sources.zip_index import check_members, index_archives, open_members
from isotach.workspace import checkpoint

ARCHIVE_VERSION_KEY = ["archive_name", "archive_size", "modified"]
MEMBER_KEY = ["archive_name", "member"]


def update_index(
    spark: SparkSession, folder: str, output: str, suffix: str = ".zip"
) -> DataFrame:
    """Incrementally update the ``index`` table from the archives under ``folder`` and return it.

    Opens only archives that are new or whose size or modification time changed. Rows for deleted
    archives are removed. Nothing is written if there are no changes.
    """
    store, stale = Store(spark, output), None
    files = list_files_per_row(spark.range(1, numPartitions=1), folder)
    files = files.filter(F.col("path").endswith(suffix) & ~is_hidden("path"))
    unindexed = listed = checkpoint(
        files.select("path", "size", "modified").toDF(*ARCHIVE_VERSION_KEY)
    )
    if "index" in store:
        indexed = checkpoint(store.read("index").select(ARCHIVE_VERSION_KEY).distinct())
        stale = checkpoint(
            null_safe_join(indexed, listed, ARCHIVE_VERSION_KEY, "left_anti")
        )
        unindexed = checkpoint(
            null_safe_join(listed, indexed, ARCHIVE_VERSION_KEY, "left_anti")
        )
        if stale.isEmpty() and unindexed.isEmpty():
            return store.read("index")
    store.upsert(
        "index", index_archives(unindexed, folder), ["archive_name"], remove=stale
    )
    store.commit()
    return store.read("index")


def load_latest_copies(
    index: DataFrame,
    folder: str,
    output: str,
    by: Sequence[str] = ("member",),
    age: Sequence[str] = ("modified", "archive_name"),
) -> DataFrame:
    """Load only the latest valid copy of each station file in ``index``.

    Rows with the same ``by`` key are copies of one file, and the ``age`` columns must order them
    uniquely. Only the latest copy is read unless it is corrupt or has an invalid header. In that
    case older copies are checked as fallbacks, and ``members`` also lists the skipped copies.
    """
    copies = _station_members(index)
    sort_key = F.struct(*age)
    validated = _validate_headers(
        check_members(get_latest_records(copies, by, age), folder), folder
    )
    failed = problems(validated).select(*by, sort_key.alias("_tried"))
    if failed_count := failed.count():
        older_copies = null_safe_join(
            copies, failed, by, right_rows=failed_count
        ).filter(sort_key < F.col("_tried"))
        older_copies = _validate_headers(
            check_members(older_copies.drop("_tried"), folder), folder
        )
        latest_valid = (
            records(older_copies).groupBy(*by).agg(F.max(sort_key).alias("_chosen"))
        )
        should_include = F.coalesce(sort_key >= F.col("_chosen"), F.lit(True))
        fallbacks = (
            null_safe_join(older_copies, latest_valid, by, "left", failed_count)
            .filter(should_include)
            .drop("_chosen")
        )
        validated = checkpoint(validated.unionByName(fallbacks))
    return _load_members(validated, folder, output)


def salvage_archives(index: DataFrame, folder: str, output: str) -> DataFrame:
    """Load intact station files from archives that other jobs quarantine entirely.

    These archives have no central directory or at least one corrupt member. A member must pass its
    checksum to be loaded, so one truncated by an interrupted download yields no records.
    """
    checked_members = check_members(index, folder)
    corrupt_archives = checked_members.filter(
        ~F.col("has_directory") | F.isnotnull("problem")
    )
    corrupt_archives = checkpoint(corrupt_archives.select("archive_name").distinct())
    members = null_safe_join(
        checked_members,
        corrupt_archives,
        ["archive_name"],
        "left_semi",
        corrupt_archives.count(),
    )
    return _load_members(
        _validate_headers(_station_members(members), folder), folder, output
    )


def _station_members(index: DataFrame) -> DataFrame:
    return index.filter(is_station_filename("member") & ~F.col("superseded"))


def _validate_headers(checked_members: DataFrame, folder: str) -> DataFrame:
    """Set ``problem`` for otherwise intact members that have an invalid header."""
    problem = F.coalesce("problem", F.nullif("verdict", F.lit("accepted")))
    headers = read_first_lines(open_members(checked_members, folder), judge_header)
    return checkpoint(headers.withColumn("problem", problem).drop("verdict"))


def _load_members(validated: DataFrame, folder: str, output: str) -> DataFrame:
    store = Store(validated.sparkSession, output)
    parsed = records(parse_archives(open_members(validated, folder)))
    stored = store.replace("observations", parsed.select(*MEMBER_KEY, *FIELDS))
    counts = stored.groupBy(MEMBER_KEY).agg(F.count("*").alias("records"))
    members = null_safe_join(validated, counts, MEMBER_KEY, "left").fillna(
        {"records": 0}
    )
    store.replace("members", members.drop("superseded"))
    store.commit()
    return store.read("members")
