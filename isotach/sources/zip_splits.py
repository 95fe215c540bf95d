"""Split a large ZIP archive across multiple tasks.

One task reads only the central directory and plans chunks: a compressed member is a single chunk,
while an uncompressed member is divided into byte ranges. Adjacent chunks form a split, which a task
fetches with range reads. A first pass validates all chunks, and Spark combines the partial
checksums of multi-chunk members. Any corruption therefore makes the whole archive unreadable, just
as it would in a single-task read.
"""

import itertools
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.joins import null_safe_join
from isotach.sources.files import SharedFolder
from isotach.sources.ranges import BUFFER_BYTES, open_byte_range
from isotach.sources.tasks import Rows, map_files
from isotach.workspace import checkpoint, get_shuffle_partitions, get_task_count

# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
UNREADABLE_ARCHIVE_PREFIX = "unreadable_archive: "

# ZIP format constants: the local file header (signature, flags, name and extra field lengths); the
# UTF-8 name flag; the flags for encrypted and patched data; and the reflected CRC-32 polynomial.
MEMBER_HEADER = "<4s2xH18xHH"
MEMBER_SIGNATURE = b"PK\x03\x04"
HEADER_BYTES = struct.calcsize(MEMBER_HEADER)
UTF8_FLAG, UNSUPPORTED_FLAGS = 0x800, 0x61
CRC_POLYNOMIAL = 0xEDB88320

# A corrupt archive can declare any size, so cap it and rely on the checksum of the actual data.
MAX_SIZE = 1 << 62

ENTRY_SCHEMA = """struct<
    name string, offset bigint, limit bigint, method int, flags int, packed bigint, size bigint,
    crc bigint
>"""
PIECE_SCHEMA = f"""
    problem string, member string, superseded boolean, split bigint, start bigint, end bigint,
    entry {ENTRY_SCHEMA}
"""
MEMBER_KEY = ["archive_name", "entry"]

# Takes a directory entry and its content stream. The entry's ``start`` and ``end`` define the byte
# range to process. If the range covers only part of the member, the stream is seekable.
MemberTask = Callable[[dict, BinaryIO], Rows]


@dataclass(frozen=True)
class Splits:
    """Member chunks to read, held in ``pieces``. A row with a null member represents its archive."""

    folder: SharedFolder
    pieces: DataFrame
    tasks: int
    # Maximum bytes one task should parse. Set only if a compressed member decompresses to more.
    bulky_bytes: int | None = None

    @classmethod
    def of(
        cls, folder: SharedFolder, chunks_df: DataFrame, split_bytes: int
    ) -> "Splits":
        """Create splits with one task per ``split_bytes`` of data and at least one per core."""
        estimated_bytes = (
            F.least(F.col("end") - F.col("start"), F.lit(split_bytes)) + HEADER_BYTES
        )
        members_df = chunks_df.dropna(subset="member")
        total_bytes, has_large_member = members_df.agg(
            F.sum(estimated_bytes), F.bool_or(_is_large_compressed_member(split_bytes))
        ).first()
        num_tasks = max(
            (total_bytes or 0) // split_bytes, get_task_count(chunks_df.sparkSession)
        )
        return cls(
            folder, chunks_df, num_tasks, split_bytes if has_large_member else None
        )

    def faults(self) -> DataFrame:
        """Read all chunks and return the ``MEMBER_KEY`` and ``fault`` of each corrupt member."""
        return _find_corrupt_members(
            _repartition_pieces(self.pieces.dropna(subset="member"), self.tasks),
            self.folder,
        )

    def map_members(
        self,
        task: MemberTask,
        keep: list[str],
        extra_schema: str,
        name_pattern: str,
        ranged: bool,
    ) -> DataFrame:
        """Apply ``task`` to each member matching ``name_pattern``, chunk by chunk if ``ranged``.

        A member must be decompressed by a single task, but that is cheap compared with parsing.
        The ``content`` rows that a ranged task produces from a large compressed member are
        therefore repartitioned to parallelize parsing.
        """
        folder = self.folder

        def process_partition(rows: Rows) -> Rows:
            for archive, chunk in iter_rows_with_archive(rows, folder):
                if chunk["member"] is None:
                    if chunk["problem"] or not archive.has_member(name_pattern):
                        yield chunk
                elif not re.search(name_pattern, chunk["member"]):
                    continue
                elif not chunk["problem"]:
                    with archive.member(chunk) as stream:
                        yield from (
                            {**chunk, **result} for result in task(chunk, stream)
                        )
                elif not chunk["start"]:
                    yield chunk

        def read_chunks(predicate: Column) -> DataFrame:
            return map_files(
                _repartition_pieces(self.pieces.filter(predicate), self.tasks),
                process_partition,
                keep,
                extra_schema,
            )

        if not (ranged and self.bulky_bytes):
            return read_chunks(F.lit(ranged) | (F.zeroifnull("start") == 0))
        is_large = _is_large_compressed_member(self.bulky_bytes)
        num_partitions = get_shuffle_partitions(self.pieces.sparkSession)
        return read_chunks(~is_large).union(
            read_chunks(is_large).repartition(num_partitions, "content")
        )


def split_archives(
    archives_df: DataFrame, folder: SharedFolder, split_bytes: int, chunk_bytes: int
) -> Splits:
    """Plan and validate splits for the archives in ``folder`` that are listed in ``archives_df``.

    Each ``archive_name`` must appear only once. A split holds about ``split_bytes`` of uncompressed
    data, unless a single compressed member is larger.
    """

    def plan_partition(rows: Rows) -> Rows:
        for archive, row in iter_rows_with_archive(rows, folder):
            try:
                directory = archive.directory()
            except ZIP_ERRORS as error:
                yield {**row, "problem": f"{UNREADABLE_ARCHIVE_PREFIX}{error}"}
                continue
            yield row
            yield from (
                {**row, **chunk}
                for chunk in _plan_pieces(directory, split_bytes, chunk_bytes)
            )

    repartitioned_df = archives_df.repartition(
        get_task_count(archives_df.sparkSession), "archive_name"
    )
    chunks_df = checkpoint(
        map_files(repartitioned_df, plan_partition, archives_df.columns, PIECE_SCHEMA)
    )
    splits = Splits.of(folder, chunks_df, split_bytes)
    first_error = F.concat(
        F.lit(UNREADABLE_ARCHIVE_PREFIX), F.min_by("fault", "entry.offset")
    )
    corrupt_df = checkpoint(
        splits.faults().groupBy("archive_name").agg(first_error.alias("damage"))
    )
    validated_df = null_safe_join(
        chunks_df, corrupt_df, ["archive_name"], "left", corrupt_df.count()
    )
    filtered_df = validated_df.filter(F.isnull("damage") | F.isnull("member"))
    return replace(
        splits,
        pieces=filtered_df.withColumn("problem", F.coalesce("problem", "damage")),
    )


class Archive:
    """An open archive that locates members from chunk metadata, bypassing the central directory."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self.whole = open_byte_range(file)

    def directory(self) -> zipfile.ZipFile:
        directory = zipfile.ZipFile(self.whole)
        for info in directory.infolist():
            if not 0 <= info.header_offset <= directory.start_dir - info.compress_size:
                raise zipfile.BadZipFile(f"{info.filename!r} lies outside the archive")
        return directory

    def has_member(self, name_pattern: str) -> bool:
        return any(
            re.search(name_pattern, name) for name in self.directory().namelist()
        )

    def member(self, chunk: dict) -> BinaryIO:
        entry = chunk["entry"]
        data_offset = self._find_content(entry)
        if _is_partial_member(chunk):
            return open_byte_range(self._file, data_offset, entry["size"])
        info = zipfile.ZipInfo(entry["name"])
        info.compress_type, info.compress_size = entry["method"], entry["packed"]
        info.file_size, info.CRC = entry["size"], entry["crc"]
        self.whole.seek(data_offset)
        return zipfile.ZipExtFile(self.whole, "r", info)

    def _find_content(self, entry: dict) -> int:
        self.whole.seek(entry["offset"])
        header = struct.unpack(MEMBER_HEADER, self.whole.read(HEADER_BYTES))
        signature, flags, name_bytes, extra_bytes = header
        name = self.whole.read(name_bytes).decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        data_offset = self.whole.tell() + extra_bytes
        if (signature, name) != (MEMBER_SIGNATURE, entry["name"]):
            raise zipfile.BadZipFile(f"the header of {entry['name']!r} is damaged")
        if entry["flags"] & UNSUPPORTED_FLAGS:
            raise zipfile.BadZipFile(f"{name!r} is encrypted or patched")
        if data_offset + entry["packed"] > entry["limit"]:
            raise zipfile.BadZipFile(f"{name!r} overlaps what follows it")
        return data_offset


def iter_rows_with_archive(
    rows: Rows, folder: SharedFolder
) -> Iterator[tuple[Archive, dict]]:
    """Yield ``(archive, row)`` pairs, keeping each archive open across its consecutive rows."""
    for name, archive_rows in itertools.groupby(rows, lambda row: row["archive_name"]):
        with folder.open(name) as file:
            yield from zip(itertools.repeat(Archive(file)), archive_rows)


def iter_directory_members(directory: zipfile.ZipFile) -> Rows:
    """Yield each ``member`` with its ``entry``, ordered by offset."""
    offsets = sorted({info.header_offset for info in directory.infolist()})
    limits = dict(itertools.pairwise([*offsets, directory.start_dir]))
    for info in sorted(directory.infolist(), key=lambda info: info.header_offset):
        entry = {
            "name": info.orig_filename,
            "offset": info.header_offset,
            "limit": limits[info.header_offset],
            "method": info.compress_type,
            "flags": info.flag_bits,
            "packed": info.compress_size,
            "size": min(info.file_size, MAX_SIZE),
            "crc": info.CRC,
        }
        superseded = directory.getinfo(info.filename) is not info
        yield {"member": info.filename, "superseded": superseded, "entry": entry}


def _plan_pieces(
    directory: zipfile.ZipFile, split_bytes: int, chunk_bytes: int
) -> Rows:
    planned_bytes = 0
    for member in iter_directory_members(directory):
        entry = member["entry"]
        size = member["entry"]["size"]
        is_splittable = (
            entry["method"] == zipfile.ZIP_STORED and size == entry["packed"]
        )
        boundaries = range(chunk_bytes, size, chunk_bytes) if is_splittable else ()
        for start, end in itertools.pairwise([0, *boundaries, size]):
            yield {
                **member,
                "split": planned_bytes // split_bytes,
                "start": start,
                "end": end,
            }
            planned_bytes += min(HEADER_BYTES + end - start, split_bytes)


def _is_partial_member(chunk: dict) -> bool:
    return chunk["end"] - chunk["start"] < chunk["entry"]["size"]


def _is_large_compressed_member(threshold_bytes: int) -> Column:
    is_compressed = F.col("entry.method") != zipfile.ZIP_STORED
    return (is_compressed & (F.col("entry.size") > threshold_bytes)).eqNullSafe(True)


def _repartition_pieces(chunks_df: DataFrame, num_partitions: int) -> DataFrame:
    repartitioned_df = chunks_df.repartition(num_partitions, "archive_name", "split")
    return repartitioned_df.sortWithinPartitions(
        "archive_name", "entry.offset", "start"
    )


def _find_corrupt_members(chunks_df: DataFrame, folder: SharedFolder) -> DataFrame:
    """Return members that fail validation. Valid single-chunk members add no rows to the shuffle."""

    def validate_chunks(rows: Rows) -> Rows:
        for archive, chunk in iter_rows_with_archive(rows, folder):
            try:
                with archive.member(chunk) as stream:
                    if _is_partial_member(chunk):
                        yield {**chunk, "share": _compute_partial_crc(chunk, stream)}
                        continue
                    while stream.read(BUFFER_BYTES):
                        pass
            except ZIP_ERRORS as error:
                yield {**chunk, "fault": str(error)}

    results_df = map_files(
        chunks_df, validate_chunks, [*MEMBER_KEY, "start"], "fault string, share bigint"
    ).distinct()
    crc_error = F.format_string("Bad CRC-32 for file '%s'", "entry.name")
    error_message = F.coalesce(
        F.min("fault"), F.when(F.bit_xor("share") != F.col("entry.crc"), crc_error)
    )
    return (
        results_df.groupBy(*MEMBER_KEY)
        .agg(error_message.alias("fault"))
        .dropna(subset="fault")
    )


def _compute_partial_crc(chunk: dict, stream: BinaryIO) -> int:
    """Return the chunk's CRC shifted by the remaining bytes. XORing these gives the member's CRC."""
    stream.seek(chunk["start"])
    partial_crc = zlib.crc32(stream.read(chunk["end"] - chunk["start"]))
    # Each trailing byte multiplies the CRC by x^8; squaring the factor doubles the bytes shifted.
    factor = 1 << 23
    remaining_bytes = chunk["entry"]["size"] - chunk["end"]
    while remaining_bytes:
        if remaining_bytes & 1:
            partial_crc = _crc_multiply(partial_crc, factor)
        factor = _crc_multiply(factor, factor)
        remaining_bytes = remaining_bytes >> 1
    return partial_crc


def _crc_multiply(a: int, b: int) -> int:
    product = 0
    for bit in reversed(range(32)):
        product ^= b * (a >> bit & 1)
        b = b >> 1 ^ CRC_POLYNOMIAL * (b & 1)
    return product
