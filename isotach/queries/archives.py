"""Queries for creating, validating, extracting and analysing ZIP archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.functions.names import escape_name
from isotach.operators import deliveries
from isotach.operators.rendering import EXTENT_COLUMNS
from isotach.plans import analysis, loading, recovery
from isotach.queries.staging import archives_to_zip_files, staged, restore_archive_names
from isotach.schema import LOCATION
from isotach.sources import archives
from isotach.sources.tables import load_for_parsing, load_table
from isotach.sources.zip_index import index_archives
from isotach.workspace import checkpoint, new_folder


def pack_archives(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Pack small downloaded files into ZIP archives, grouped by data year and download date.

    Returns one row per member, read back from the written archives. If a file name was downloaded
    more than once on the same day, only the latest download is packed.
    """
    files = load_table(spark, tables, "station_files")
    return loading.pack_downloads(files, output or new_folder(spark, "packed"))


def yearly_archives(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Stream each year's latest downloads into large archives and verify that they are readable.

    Returns one row per member, with the ``records`` count read back from the archive. Files with an
    invalid header are still archived, with the error reported in ``problem``.
    """
    files = load_table(spark, tables, "station_files")
    return loading.archive_years(files, output or new_folder(spark, "years"))


def unpack_archives(spark: SparkSession, tables: str) -> DataFrame:
    """List the size and digest of every entry in each readable archive.

    Returns one row per central directory entry. ``superseded`` is true if a later entry has the
    same name.
    """
    entries = archives.describe_members(
        _load_archives(spark, tables).drop("arrived_at")
    )
    return entries.dropna(subset="member").drop("problem", "sha256")


def archive_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each archive is readable and count its valid station files.

    Returns one row per archive. An archive is readable if its central directory can be read and
    every member passes its checksum. Counts are null for unreadable archives.
    """
    return archives.audit_archives(_load_archives(spark, tables))


def redelivered_members(spark: SparkSession, tables: str) -> DataFrame:
    """Find station files that are duplicated across archives and could be double-counted.

    Returns one row per member name and content found in at least two readable archives, with the
    first and last of those archives by arrival time.
    """
    return deliveries.find_duplicate_members(_load_archives(spark, tables))


def extract_archives(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Extract the members of every readable archive to files, skipping unsafe members.

    Returns one row per file present after extraction. Each archive is extracted to its own
    directory. If several members share a name, the last one is kept.
    """
    output = output or new_folder(spark, "extracted")
    with staged(
        archives_to_zip_files(load_table(spark, tables, "zip_archives"))
    ) as landing_dir:
        return restore_archive_names(
            loading.extract_archives(spark, landing_dir, output, suffix="")
        )


def newest_archived_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the latest valid file for each station without decompressing older copies.

    Returns one row per loaded member, with its ``records`` count, and one per newer copy that was
    skipped, with the reason in ``problem``. Archives are ordered by arrival time, then by name.
    """
    output = output or new_folder(spark, "newest")
    zip_df = load_table(spark, tables, "zip_archives")
    with staged(archives_to_zip_files(zip_df)) as landing_dir:
        index = _index(zip_df, landing_dir)
        order_by = ["arrived_at", "delivered_as"]
        return _member_outcomes(
            recovery.load_latest_copies(index, landing_dir, output, age=order_by)
        )


def salvage_archives(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Recover station files from truncated or corrupt archives.

    Returns one row per station file found in an unreadable archive. Intact files with a valid
    header have a ``records`` count; the others report their error in ``problem``.
    """
    output = output or new_folder(spark, "saved")
    zip_df = load_table(spark, tables, "zip_archives")
    with staged(archives_to_zip_files(zip_df)) as landing_dir:
        return _member_outcomes(
            recovery.salvage_archives(_index(zip_df, landing_dir), landing_dir, output)
        )


def analyse_archives(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the daily analysis, producing readings, monthly series and a wind heatmap per archive.

    Returns one row per archive and location. Each archive has its own colour scale, so its results
    are independent of other archives.
    """
    output = output or new_folder(spark, "analysis")
    with staged(
        archives_to_zip_files(load_table(spark, tables, "zip_archives"))
    ) as landing_dir:
        heatmaps = analysis.analyse_archives(spark, landing_dir, output, suffix="")
    return restore_archive_names(heatmaps.drop("measure"))


def render_archive_maps(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Render a PNG wind map for each archive, fitted to the bounding box of its stations.

    Returns one row per archive and marker, with the map extent in degrees, the dimensions read back
    from the image, and the marker centre in pixels from the top left.
    """
    output = output or new_folder(spark, "maps")
    with staged(
        archives_to_zip_files(load_table(spark, tables, "zip_archives"))
    ) as landing_dir:
        markers = restore_archive_names(
            analysis.map_archives(spark, landing_dir, output, suffix="")
        )
    pixel_columns = ["width", "height", "pixel_x", "pixel_y"]
    return markers.select(
        "archive_name", *LOCATION, "value", *EXTENT_COLUMNS, *pixel_columns
    )


def _load_archives(spark: SparkSession, tables: str) -> DataFrame:
    return load_for_parsing(spark, tables, "zip_archives")


def _index(zip_df: DataFrame, landing_dir: str) -> DataFrame:
    manifest = zip_df.select(escape_name("archive_name"), "archive_name", "arrived_at")
    manifest = manifest.toDF("archive_name", "delivered_as", "arrived_at")
    return checkpoint(index_archives(manifest, landing_dir))


def _member_outcomes(members: DataFrame) -> DataFrame:
    error_type = F.substring_index("problem", ":", 1).alias("problem")
    restored_df = restore_archive_names(members)
    return restored_df.select(
        "archive_name", "member", "has_directory", error_type, "records"
    )
