"""A store of valid station files, kept in sync with the sites' listings.

The ``held`` table contains the initial downloads, keyed by file name and year. ``added`` contains
later downloads, keyed by ``file_url`` as well. Both contain only accepted files. Each has an index
of file metadata, computed by reading the files back after writing, so a run never has to open files
from an earlier run.

Each response is journaled on arrival. Rerunning an interrupted run resumes it and requests only the
URLs that have no response yet.
"""

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.functions.names import is_station_filename
from isotach.joins import null_safe_join, get_latest_records
from isotach.operators.deliveries import (
    PAGE_ORDER,
    STATION_FILE_KEY,
    get_latest_listing_entries,
    get_latest_downloads,
)
from isotach.sources.downloads import VALIDATORS, Source
from isotach.sources.journal import Journal
from isotach.sources.parts import period_partition_expr
from isotach.sources.station_csv import (
    filter_accepted_files,
    audit_station_files,
    classify_header,
)
from isotach.sources.store import Store
from isotach.sources.tables import SCHEMAS
from isotach.workspace import checkpoint, run_concurrently, spooled

SOURCE_COLUMNS = [*STATION_FILE_KEY, "file_url"]
TABLE_KEYS = {"held": STATION_FILE_KEY, "added": SOURCE_COLUMNS}
CONTENT_METADATA_COLUMNS = ["md5", "sha256", "records"]
INDEX_COLUMNS = [
    *SOURCE_COLUMNS,
    "fetched_at",
    "attempts",
    *VALIDATORS,
    *CONTENT_METADATA_COLUMNS,
]


def initialise_file_store(downloads: DataFrame, output: str) -> None:
    """Seed a new store with the latest accepted download per file name and year.

    Does nothing if the store is already initialised.
    """
    store = Store(downloads.sparkSession, output)
    if "held" in store:
        return
    null_string = F.lit(None).cast("string")
    latest_downloads = get_latest_downloads(
        filter_accepted_files(downloads), STATION_FILE_KEY
    )
    files = latest_downloads.select(
        *STATION_FILE_KEY, null_string.alias("file_url"), "fetched_at", "content"
    )
    index = _extract_content_metadata(
        store.create("held", files, _year_partition_expr(store.spark))
    )
    index = index.withColumns(
        {"attempts": F.lit(0), **dict.fromkeys(VALIDATORS, null_string)}
    )
    store.replace("held_index", index.select(INDEX_COLUMNS))
    store.commit()


def sync_station_files(
    pages: DataFrame, source: Source, output: str, now: datetime.datetime | None = None
) -> DataFrame:
    """Download missing station files from the latest listings and return the ``report`` table.

    Error pages, empty bodies and missing responses all count as failures. Each is logged to the
    ``failures`` table with its ``error`` and ``message``, and retried on the next run. ``now`` is
    the run timestamp in UTC.
    """
    transaction = _StoreTransaction(pages.sparkSession, output, "sync", now)
    listed = get_latest_listing_entries(pages).filter(is_station_filename("name"))
    listed = (
        listed.withColumnRenamed("name", "file_name")
        .select("url", *SOURCE_COLUMNS)
        .distinct()
    )
    held_index = transaction.index("held").select(*STATION_FILE_KEY, "md5", "records")
    listed = checkpoint(null_safe_join(listed, held_index, STATION_FILE_KEY, "left"))
    missing_from_held = listed.filter(F.isnull("md5")).drop("md5", "records")
    candidates = null_safe_join(
        missing_from_held.select(SOURCE_COLUMNS),
        transaction.index("added"),
        SOURCE_COLUMNS,
        "left",
    )
    fetched = transaction.fetch_into(
        "added", candidates.filter(F.isnull("md5")), source
    )

    failed = fetched.dropna(subset="error").select(*SOURCE_COLUMNS, "attempts", "error")
    attempted = transaction.index("added").unionByName(failed, allowMissingColumns=True)
    report_rows = null_safe_join(missing_from_held, attempted, SOURCE_COLUMNS)
    report_rows = report_rows.unionByName(
        listed.filter(F.isnotnull("md5")), allowMissingColumns=True
    )
    outcome = F.when(F.isnull("attempts"), "held").when(F.isnull("error"), "added")
    report = report_rows.select(
        "url",
        F.col("file_name").alias("name"),
        "data_year",
        outcome.otherwise("failed").alias("outcome"),
        F.zeroifnull("attempts").alias("attempts"),
        "error",
        "md5",
        "records",
    )
    return transaction.finish("report", report)


def refresh_growing_files(
    pages: DataFrame, source: Source, output: str, now: datetime.datetime | None = None
) -> DataFrame:
    """Re-download files fetched before their data year ended and return the ``refreshed`` table.

    The table has one row per stored file. ``outcome`` is ``complete`` if the file was fetched in a
    later year, and ``unlisted`` if it is not in any folder's latest listing. All other files are
    requested: ``held`` files from the latest listing that contains them, and ``added`` files from
    their own URL. Their outcome is ``unchanged``, ``replaced`` (by a different accepted file) or
    ``failed``. A failure keeps the stored copy and is logged to the ``failures`` table. If the URL
    returned HTTP validators for the stored copy, the request is conditional and no body is
    transferred for an unchanged file.

    Unchanged and replaced files have their fetch time set to ``now`` (UTC), so later runs keep
    requesting a file until a request succeeds after the end of its data year.
    """
    transaction = _StoreTransaction(pages.sparkSession, output, "refresh", now)
    entries = get_latest_listing_entries(pages).withColumnRenamed("name", "file_name")
    entries = checkpoint(entries.select(*SOURCE_COLUMNS, *PAGE_ORDER))
    report = _refresh_files(transaction, "held", entries, source)
    if "added" in transaction.store:
        report = report.union(_refresh_files(transaction, "added", entries, source))
    return transaction.finish("refreshed", report)


class _StoreTransaction:
    """A resumable run of a given ``kind`` that commits its tables atomically when it finishes.

    Until then, the store's notes record the journal path and timestamp for a restarted run to reuse.
    """

    def __init__(
        self, spark: SparkSession, output: str, kind: str, now: datetime.datetime | None
    ):
        initialise_file_store(
            spark.createDataFrame([], SCHEMAS["station_files"]), output
        )
        self.store = Store(spark, output)
        self._kind = kind
        if kind not in self.store.notes:
            now = now or datetime.datetime.now(datetime.timezone.utc)
            journal_path = f"_journals/{kind}-{uuid.uuid4().hex}"
            self.store.notes[kind] = {
                "journal": journal_path,
                "time": f"{now:%Y-%m-%d %H:%M:%S}",
            }
            self.store.commit()
        self._journal = f"{self.store.root}/{self.store.notes[kind]['journal']}"
        self._time = F.lit(self.store.notes[kind]["time"]).cast("timestamp_ntz")

    def index(self, table: str) -> DataFrame:
        """Return the table's file index, or an empty index if the table does not exist yet."""
        if table in self.store:
            return self.store.read(f"{table}_index")
        return self.store.read("held_index").limit(0)

    def fetch_into(
        self, table: str, requested_files: DataFrame, source: Source
    ) -> DataFrame:
        """Download the requested files and upsert those that are new or changed.

        Each input row includes the index metadata of its stored copy, if any. Returns each file's
        current metadata, with any ``error`` and the ``new`` flag.
        """
        store, key = self.store, TABLE_KEYS[table]
        requested_files = checkpoint(
            requested_files.select(
                *SOURCE_COLUMNS, *VALIDATORS, *CONTENT_METADATA_COLUMNS
            )
        )
        downloads = Journal(store.spark, f"{self._journal}/{table}").fetch(
            requested_files, source
        )
        with spooled(
            _validate_downloads(downloads).withColumn("fetched_at", self._time)
        ) as responses:
            files = responses.filter("new").select(
                *SOURCE_COLUMNS, "fetched_at", "content"
            )
            stored = store.upsert(
                table, files, key, part=_year_partition_expr(store.spark)
            ).drop("fetched_at")
            new_metadata = null_safe_join(
                responses.drop("content", *CONTENT_METADATA_COLUMNS),
                _extract_content_metadata(stored),
                SOURCE_COLUMNS,
            )
            results = checkpoint(
                new_metadata.unionByName(responses.filter("NOT new").drop("content"))
            )

        failed = results.dropna(subset="error").withColumn(
            "fetched_on", self._time.cast("date")
        )
        failed = failed.select(
            "file_url", "attempts", "status", "error", "message", "fetched_on"
        )
        index_updates = results.filter(F.isnull("error")).select(INDEX_COLUMNS)
        run_concurrently(
            store.spark,
            lambda: store.upsert(f"{table}_index", index_updates, key),
            lambda: store.append(
                "failures", failed, period_partition_expr(store.spark, "fetched_on")
            ),
        )
        return results

    def finish(self, name: str, report: DataFrame) -> DataFrame:
        """Write the report, commit the transaction and return the stored report."""
        stored = self.store.replace(name, report)
        del self.store.notes[self._kind]
        self.store.commit()
        return stored


def _refresh_files(
    transaction: _StoreTransaction, table: str, entries: DataFrame, source: Source
) -> DataFrame:
    key = TABLE_KEYS[table]
    listed_url = F.col("offer")
    latest_entries = get_latest_records(entries, key, PAGE_ORDER).select(
        *key, F.col("file_url").alias("offer")
    )
    is_complete = F.year("fetched_at") > F.col("data_year")
    skip_outcome = F.when(is_complete, "complete").when(listed_url.isNull(), "unlisted")
    files = null_safe_join(transaction.index(table), latest_entries, key, "left")
    files = checkpoint(files.withColumn("outcome", skip_outcome))

    # HTTP validators apply only to the URL that returned them.
    validators = {
        name: F.when(listed_url == F.col("file_url"), F.col(name))
        for name in VALIDATORS
    }
    to_refresh = files.filter(F.isnull("outcome")).withColumns(
        {**validators, "file_url": listed_url}
    )
    fetch_outcome = F.when(F.isnotnull("error"), "failed").when(
        F.col("new"), "replaced"
    )
    previous_counts = to_refresh.select(*key, F.col("records").alias("records_before"))
    requested = null_safe_join(
        transaction.fetch_into(table, to_refresh, source), previous_counts, key
    )
    requested = requested.withColumn("outcome", fetch_outcome.otherwise("unchanged"))

    skipped_defaults = {
        "file_url": F.lit(None),
        "attempts": F.lit(0),
        "records_before": F.col("records"),
    }
    skipped = files.dropna(subset="outcome").withColumns(skipped_defaults)
    columns = [
        *STATION_FILE_KEY,
        "outcome",
        "file_url",
        "attempts",
        "records_before",
        "records",
        "md5",
    ]
    return requested.select(columns).union(skipped.select(columns))


def _validate_downloads(downloads: DataFrame) -> DataFrame:
    """Flag invalid station files as errors and keep ``content`` only for ``new`` files."""
    header_status = F.when(F.isnotnull("content"), classify_header())
    validation_error = F.when(header_status == "empty", "empty").when(
        header_status != "accepted", "bad_header"
    )
    content_changed = ~F.sha2("content", 256).eqNullSafe(F.col("sha256"))
    validation_columns = {
        "error": F.coalesce("error", validation_error),
        "message": F.coalesce(
            "message", F.concat(F.lit("no station file: "), header_status)
        ),
        "new": header_status.eqNullSafe("accepted") & content_changed,
    }
    return downloads.withColumns(validation_columns).withColumn(
        "content", F.expr("if(new, content, NULL)")
    )


def _extract_content_metadata(files: DataFrame) -> DataFrame:
    """Replace ``content`` with its digests and its number of ``records``."""
    digests = {"md5": F.md5("content"), "sha256": F.sha2("content", 256)}
    audit = audit_station_files(files.withColumns(digests))
    return audit.select(*files.drop("content").columns, *CONTENT_METADATA_COLUMNS)


def _year_partition_expr(spark: SparkSession) -> str:
    """Partition by year, as only recent years have files replaced and need compaction."""
    return period_partition_expr(spark, "data_year", "file_name")
