"""Pack, unpack and validate ZIP archives.

Archives are passed either as rows of ``archive_name`` and ``content``, or as
:class:`StoredArchives`, which are read in place and have no size limit. An archive is readable if
its central directory can be read and every member passes its checksum. Members are streamed, so
their uncompressed size is unlimited.
"""

import hashlib
import io
import math
import re
import zipfile
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.functions.names import (
    STATION_FILE_PATTERN,
    escape_name,
    is_station_filename,
    is_unsafe_path,
)
from isotach.joins import add_salt
from isotach.schema import FIELDS
from isotach.sources import paths
from isotach.sources.files import InvalidPathError, SharedFolder, list_visible_files
from isotach.sources.ranges import open_byte_range
from isotach.sources.station_csv import (
    split_at_line_boundaries,
    judge_header,
    parse_parts,
)
from isotach.sources.tasks import Rows, columns_except, map_files
from isotach.sources.zip_splits import (
    UNREADABLE_ARCHIVE_PREFIX,
    ZIP_ERRORS,
    MemberTask,
    Splits,
    split_archives,
)
from isotach.sources.zip_writer import group_by_archive, stream_archives, write_zip
from isotach.workspace import checkpoint, get_task_count

MAX_ARCHIVE_BYTES = 128 << 20
# Stored archives larger than this are always split across tasks.
SPLIT_BYTES = 160 << 20
# Archives smaller than this are faster to read than to split, even with idle cores.
MIN_SPLIT_BYTES = 8 << 20
FILES_PER_BUNDLE = 256
CHUNK_BYTES = 16 << 20
# Maximum bytes cached while verifying an archive, to avoid decompressing members twice.
HELD_BYTES = 64 << 20


@dataclass(frozen=True)
class StoredArchives:
    """Archives that tasks read in place: most are read ``whole``, large ones as ``splits``."""

    folder: SharedFolder
    whole: DataFrame
    splits: Splits | None = None


Archives = DataFrame | StoredArchives


def read_archives(
    spark: SparkSession,
    folder: str,
    suffix: str = ".zip",
    split_bytes: int = SPLIT_BYTES,
) -> StoredArchives:
    """Open the archives in a folder, using each file name as its ``archive_name``."""
    listing_df = list_visible_files(spark, folder, suffix).withColumnRenamed(
        "path", "archive_name"
    )
    return open_archives(listing_df, folder, split_bytes)


def open_archives(
    listing_df: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES
) -> StoredArchives:
    """Open the archives in ``listing_df``, which has one row of ``archive_name`` and ``size`` each.

    Other columns are passed through to every member. Archives larger than ``split_bytes``, or than
    one core's share of the total size, are verified here and then split across tasks. Splitting
    does not affect the results.
    """
    spark = listing_df.sparkSession
    size = F.col("size")
    shared_folder, listing_df, cores = (
        SharedFolder(spark, folder),
        checkpoint(listing_df),
        get_task_count(spark),
    )
    largest_bytes, total_bytes = (
        value or 0 for value in listing_df.agg(F.max(size), F.sum(size)).first()
    )
    threshold = min(split_bytes, max(math.ceil(total_bytes / cores), MIN_SPLIT_BYTES))
    small_df = listing_df.filter(size <= threshold)
    splits = None
    if largest_bytes > threshold:
        splits = split_archives(
            listing_df.filter(size > threshold).drop("size"),
            shared_folder,
            threshold,
            CHUNK_BYTES,
        )
        total_bytes = small_df.agg(F.sum(size)).first()[0] or 0
    unsplit_df = small_df.drop("size").repartition(
        max(math.ceil(total_bytes / threshold), cores), "archive_name"
    )
    return StoredArchives(shared_folder, unsplit_df, splits)


def pack_archives(
    files_df: DataFrame,
    by: Sequence[str],
    max_bytes: int = MAX_ARCHIVE_BYTES,
    files_per_bundle: int = FILES_PER_BUNDLE,
) -> DataFrame:
    """Zip the output of :func:`bundle_files` into rows of ``by``, ``archive_name`` and ``content``.

    The output is deterministic: the same files always produce the same archives.
    """
    return zip_bundles(bundle_files(files_df, by, files_per_bundle), max_bytes)


def bundle_files(
    files_df: DataFrame, by: Sequence[str], files_per_bundle: int = FILES_PER_BUNDLE
) -> DataFrame:
    """Assign each file (``member``, ``content``) to a ``bundle`` within its ``by`` group.

    Large groups are salted by member name into bundles of about ``files_per_bundle`` files, which
    are packed in parallel.
    """
    values = [
        F.coalesce(escape_name(F.col(name).cast("string")), F.lit("")) for name in by
    ]
    labels = [F.replace(value, F.lit("_"), F.lit("%5F")) for value in values]
    bundle = F.concat_ws("_", *labels, F.col("part").cast("string")).alias("bundle")
    return add_salt(files_df, by, ["member"], files_per_bundle).select(
        *by, bundle, "member", "content"
    )


def repartition_by_bundle(files_df: DataFrame) -> DataFrame:
    """Repartition files by ``bundle`` and sort each partition into packing order."""
    return files_df.repartition("bundle").sortWithinPartitions("bundle", "member")


def zip_bundles(files_df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Pack each ``bundle`` of files into an uncompressed archive named ``<bundle>.zip``.

    An archive that would exceed ``max_bytes`` rolls over to ``<bundle>-1.zip`` and so on. A row
    with null content adds no member, but its archive is still created. Other columns must be
    constant within a bundle and are passed through.
    """

    def zip_partition(rows: Rows) -> Rows:
        for _, members in group_by_archive(rows, max_bytes):
            buffer = io.BytesIO()
            yield {**write_zip(members, buffer), "content": buffer.getvalue()}

    passthrough_cols = columns_except(files_df, "bundle", "member", "content")
    return map_files(
        repartition_by_bundle(files_df),
        zip_partition,
        passthrough_cols,
        "archive_name string, content binary",
    )


def write_bundles(
    files_df: DataFrame, folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream the archives of :func:`zip_bundles` to a folder, returning ``size`` instead of content.

    Archives are never buffered in memory, so they have no size limit.
    """
    shared_folder = SharedFolder(files_df.sparkSession, folder)
    paths.create_folder(files_df.sparkSession, folder)

    def write_partition(rows: Rows) -> Rows:
        return stream_archives(rows, shared_folder, max_bytes)

    passthrough_cols = columns_except(files_df, "bundle", "member", "content")
    added_schema = "archive_name string, size bigint"
    return checkpoint(
        map_files(
            repartition_by_bundle(files_df),
            write_partition,
            passthrough_cols,
            added_schema,
        )
    )


def unpack_archives(archives: Archives, names: str = "") -> DataFrame:
    """Read the entries matching the ``names`` regex, keeping the archive's other columns.

    Each ``member`` is returned as one or more rows of ``content``, to be concatenated in ``chunk``
    order. ``superseded`` is true if a later entry has the same name. An archive with no matching
    entries yields one row with a null member. So does an unreadable archive, with ``problem`` set.
    """

    def read_chunks(entry: dict, member: BinaryIO) -> Rows:
        chunk_index = (
            member.seek(entry["start"]) // CHUNK_BYTES if entry["start"] else 0
        )
        yield {"chunk": chunk_index, "content": member.read(CHUNK_BYTES)}
        while (chunk_index + 1) * CHUNK_BYTES < entry["end"] and (
            content := member.read(CHUNK_BYTES)
        ):
            chunk_index += 1
            yield {"chunk": chunk_index, "content": content}

    return _map_members(
        archives, read_chunks, "chunk int, content binary", names, ranged=True
    )


def list_members(archives: Archives) -> DataFrame:
    """Like :func:`unpack_archives`, but return one row per entry, without content."""
    return _map_members(archives, lambda entry, member: iter([{}]))


def read_first_lines(
    archives: Archives, validator: Callable[[bytes], str] | None = None
) -> DataFrame:
    """Like :func:`unpack_archives`, but return one row per entry with its first line as ``content``.

    If ``validator`` is given, it checks the line inside the task and only its ``verdict`` is
    returned. Headers make up much of a small file, and a task that returns megabytes of them while
    still receiving archives can deadlock once its socket buffers fill in both directions.
    """

    def read_first_line(_: dict, member: BinaryIO) -> Rows:
        line = member.readline(CHUNK_BYTES)
        yield {"verdict": validator(line)} if validator else {"content": line}

    return _map_members(
        archives, read_first_line, "verdict string" if validator else "content binary"
    )


def describe_members(archives: Archives) -> DataFrame:
    """Like :func:`unpack_archives`, but return each entry's ``size``, ``md5`` and ``sha256``."""

    def hash_member(_: dict, member: BinaryIO) -> Rows:
        md5 = hashlib.md5(usedforsecurity=False)
        sha256 = hashlib.sha256()
        size = 0
        for chunk in _iter_chunks(member):
            md5.update(chunk)
            sha256.update(chunk)
            size += len(chunk)
        yield {"size": size, "md5": md5.hexdigest(), "sha256": sha256.hexdigest()}

    return _map_members(archives, hash_member, "size bigint, md5 string, sha256 string")


def extract_members(archives: Archives, folder: str) -> DataFrame:
    """Extract members to ``<archive_name>/<member>`` under ``folder``.

    Directories and superseded entries are skipped, and invalid paths are reported in ``problem``.
    Every action on the result repeats the extraction.
    """
    archives_df = archives.whole if isinstance(archives, StoredArchives) else archives
    shared_folder = SharedFolder(archives_df.sparkSession, folder)

    def extract_member(entry: dict, member: BinaryIO) -> Rows:
        try:
            if not entry["superseded"]:
                shared_folder.write(
                    entry["member"], _iter_chunks(member), within=entry["archive_name"]
                )
        except InvalidPathError as error:
            yield {"problem": error.args[0]}

    return _map_members(archives, extract_member, names=r"(?<!/)\Z")


def parse_archives(
    archives: Archives,
    fields: Sequence[str] = FIELDS,
    names: str = STATION_FILE_PATTERN,
) -> DataFrame:
    """Parse all station members into records, plus a ``problem`` row per bad archive or member.

    Large members are split at line boundaries, with the header repeated in each part.
    """

    def split_member(entry: dict, member: BinaryIO) -> Rows:
        if not entry["superseded"]:
            yield from split_at_line_boundaries(
                member, fields, CHUNK_BYTES, entry["start"], entry["end"]
            )

    parts_df = _map_members(
        archives, split_member, "first boolean, content binary", names, ranged=True
    )
    return parse_parts(parts_df.drop("superseded"), fields)


def audit_archives(archives: DataFrame) -> DataFrame:
    """Report whether each archive is readable and how many of its members are usable."""
    sized_df = archives.select(
        "archive_name", F.length("content").cast("long").alias("size"), "content"
    )
    is_station_member = is_station_filename("member") & ~F.col("superseded")
    count_conditions = {
        "members": F.col("member").isNotNull(),
        "repeated_names": F.col("superseded"),
        "unsafe_names": is_unsafe_path("member"),
        "station_members": is_station_member,
        "accepted_members": is_station_member & (F.col("verdict") == "accepted"),
    }
    counts = [
        F.when(F.col("readable"), F.count_if(condition)).cast("int").alias(name)
        for name, condition in count_conditions.items()
    ]
    entries_df = read_first_lines(sized_df, judge_header).withColumn(
        "readable", F.col("problem").isNull()
    )
    return entries_df.groupBy("archive_name", "size", "readable").agg(*counts)


def _iter_chunks(member: BinaryIO) -> Iterator[bytes]:
    return iter(lambda: member.read(CHUNK_BYTES), b"")


def _map_members(
    archives: Archives,
    member_fn: MemberTask,
    result_schema: str = "",
    names: str = "",
    ranged: bool = False,
) -> DataFrame:
    """Call ``member_fn`` with each entry matching ``names`` in a readable archive, and its stream.

    Set ``ranged`` if ``member_fn`` can process a member in separate byte ranges.
    """
    is_stored = isinstance(archives, StoredArchives)
    unsplit_df, folder = (
        (archives.whole, archives.folder) if is_stored else (archives, None)
    )

    def process_archive(row: dict, file: BinaryIO) -> Rows:
        try:
            archive = zipfile.ZipFile(file)
            matched_entries = _verify_entries(archive, names)
        except ZIP_ERRORS as error:
            yield {**row, "problem": f"{UNREADABLE_ARCHIVE_PREFIX}{error}"}
            return
        if not matched_entries:
            yield row
        for info, content in matched_entries.items():
            superseded = archive.getinfo(info.filename) is not info
            entry = {**row, "member": info.filename, "superseded": superseded}
            with (
                archive.open(info) if content is None else io.BytesIO(content)
            ) as member:
                results = member_fn({**entry, "start": 0, "end": math.inf}, member)
                yield from ({**entry, **result} for result in results)

    def process_partition(rows: Rows) -> Rows:
        for row in rows:
            if is_stored:
                with folder.open(row["archive_name"]) as file:
                    yield from process_archive(row, open_byte_range(file))
            else:
                yield from process_archive(row, io.BytesIO(row.pop("content")))

    passthrough_cols = columns_except(unsplit_df, "content")
    added_schema = (
        f"problem string, member string, superseded boolean, {result_schema}".rstrip(
            ", "
        )
    )
    members_df = map_files(
        unsplit_df, process_partition, passthrough_cols, added_schema
    )
    if is_stored and archives.splits:
        return members_df.union(
            archives.splits.map_members(
                member_fn, passthrough_cols, added_schema, names, ranged
            )
        )
    return members_df


def _verify_entries(
    archive: zipfile.ZipFile, names: str
) -> dict[zipfile.ZipInfo, bytes | None]:
    """Verify every entry's checksum and map matching entries to their cached content, or None."""
    matched_entries, remaining_bytes = {}, HELD_BYTES
    for info in archive.infolist():
        name_match = re.search(names, info.filename)
        should_cache = name_match and info.file_size <= remaining_bytes
        with archive.open(info) as member:
            content = b"".join(chunk for chunk in _iter_chunks(member) if should_cache)
        remaining_bytes -= len(content)
        if name_match:
            matched_entries[info] = content if should_cache else None
    return matched_entries
