"""Index large collections of ZIP archives and read only selected members.

The index has one row per member and is built from the central directories alone. It is a regular
table, so members can be selected with any filter or join. Tasks then fetch them with range reads.

Each member is validated against its own checksum, so corruption affects only that member. An
archive without a central directory, such as a truncated download, is indexed by scanning its local
file headers sequentially.
"""

import os
import struct
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotach.joins import null_safe_join
from isotach.sources import archives
from isotach.sources.files import SharedFolder
from isotach.sources.tasks import Rows, map_files
from isotach.sources.zip_splits import (
    ENTRY_SCHEMA,
    HEADER_BYTES,
    MAX_SIZE,
    MEMBER_KEY,
    MEMBER_SIGNATURE,
    UTF8_FLAG,
    ZIP_ERRORS,
    Splits,
    iter_directory_members,
    iter_rows_with_archive,
)
from isotach.workspace import checkpoint, get_task_count

DAMAGED_MEMBER_PREFIX = "damaged_member: "
INDEX_SCHEMA = (
    f"has_directory boolean, member string, superseded boolean, entry {ENTRY_SCHEMA}"
)

# ZIP format constants: the local file header (signature, flags, method, CRC, compressed and
# uncompressed sizes, name and extra field lengths); the flag for sizes stored after the content;
# and the ID of the ZIP64 extra field, which holds sizes that the header marks as too large.
LOCAL_HEADER_FORMAT = "<4s2xHH4xLLLHH"
DATA_DESCRIPTOR_FLAG = 0x8
ZIP64_FIELD, TOO_LARGE = 1, 0xFFFFFFFF


def index_archives(archives_df: DataFrame, folder: str) -> DataFrame:
    """Return one row per ``member`` of each archive in ``archives_df``, keeping the input columns.

    ``entry`` holds the member's offset, ``size`` and ``crc``. ``superseded`` is true if a later
    member has the same name. ``has_directory`` is false if members were recovered from local
    headers. An archive in which no members are found produces one row with a null member.
    """
    shared_folder = SharedFolder(archives_df.sparkSession, folder)

    def index_partition(rows: Rows) -> Rows:
        for archive, row in iter_rows_with_archive(rows, shared_folder):
            try:
                members, has_directory = (
                    list(iter_directory_members(archive.directory())),
                    True,
                )
            except ZIP_ERRORS:
                members, has_directory = (
                    _recover_members_from_headers(archive.whole),
                    False,
                )
            for member in members or [{}]:
                yield {**row, "has_directory": has_directory, **member}

    repartitioned_df = archives_df.repartition(
        get_task_count(archives_df.sparkSession), "archive_name"
    )
    return map_files(
        repartitioned_df, index_partition, archives_df.columns, INDEX_SCHEMA
    )


def check_members(
    index_df: DataFrame, folder: str, split_bytes: int = archives.SPLIT_BYTES
) -> DataFrame:
    """Validate members against their index entries and report mismatches in ``problem``.

    A mismatch means the archive is corrupt or was overwritten after indexing. Rows with a null
    member are dropped.
    """
    members_df = checkpoint(index_df.dropna(subset="member"))
    corrupt_df = checkpoint(_plan_splits(members_df, folder, split_bytes).faults())
    validated_df = null_safe_join(
        members_df, corrupt_df, MEMBER_KEY, "left", corrupt_df.count()
    )
    return validated_df.withColumn(
        "problem", F.concat(F.lit(DAMAGED_MEMBER_PREFIX), "fault")
    ).drop("fault")


def open_members(
    validated_df: DataFrame, folder: str, split_bytes: int = archives.SPLIT_BYTES
) -> archives.StoredArchives:
    """Wrap the output of :func:`check_members` for any reader in :mod:`~isotach.sources.archives`.

    A member with a ``problem`` is not read and produces a single row reporting that problem.
    """
    passthrough_df = validated_df.drop("problem", "member", "superseded").limit(0)
    splits = _plan_splits(validated_df, folder, split_bytes)
    return archives.StoredArchives(splits.folder, passthrough_df, splits)


def _plan_splits(members_df: DataFrame, folder: str, split_bytes: int) -> Splits:
    """Group members into splits by offset, dividing large uncompressed members into chunks."""
    entry = F.col("entry")
    chunk_bytes = archives.CHUNK_BYTES
    start = F.col("start")
    size = entry["size"]
    in_bounds = size.between(1, entry["limit"] - entry["offset"])
    is_splittable = (
        (entry["method"] == zipfile.ZIP_STORED) & (size == entry["packed"]) & in_bounds
    )
    chunk_starts = F.sequence(
        F.lit(0), F.when(is_splittable, size - 1).otherwise(0), F.lit(chunk_bytes)
    )
    chunks_df = members_df.withColumn("start", F.explode(chunk_starts)).withColumns(
        {
            "end": F.when(is_splittable, F.least(start + chunk_bytes, size)).otherwise(
                size
            ),
            "split": F.floor((entry["offset"] + start) / split_bytes),
        }
    )
    return Splits.of(
        SharedFolder(members_df.sparkSession, folder), chunks_df, split_bytes
    )


def _recover_members_from_headers(file: BinaryIO) -> list[dict]:
    entries = list(_scan_local_headers(file))
    last_by_name = {entry["name"]: entry for entry in entries}
    return [
        {
            "member": entry["name"],
            "superseded": last_by_name[entry["name"]] is not entry,
            "entry": entry,
        }
        for entry in entries
    ]


def _scan_local_headers(file: BinaryIO) -> Iterator[dict]:
    """Yield entries from the start of the file until the next local header cannot be located."""
    file_size, offset = file.seek(0, os.SEEK_END), 0
    while offset + HEADER_BYTES <= file_size:
        file.seek(offset)
        header = struct.unpack(LOCAL_HEADER_FORMAT, file.read(HEADER_BYTES))
        (
            signature,
            flags,
            method,
            crc,
            compressed_size,
            size,
            name_bytes,
            extra_bytes,
        ) = header
        data_offset = offset + HEADER_BYTES + name_bytes + extra_bytes
        if (
            signature != MEMBER_SIGNATURE
            or flags & DATA_DESCRIPTOR_FLAG
            or data_offset > file_size
        ):
            return
        name = file.read(name_bytes).decode(
            "utf-8" if flags & UTF8_FLAG else "cp437", "replace"
        )
        if TOO_LARGE in (size, compressed_size):
            size, compressed_size = _parse_zip64_sizes(file.read(extra_bytes)) or (
                size,
                compressed_size,
            )
        yield {
            "name": name,
            "offset": offset,
            "limit": min(data_offset + compressed_size, file_size),
            "method": method,
            "flags": flags,
            "packed": min(compressed_size, MAX_SIZE),
            "size": min(size, MAX_SIZE),
            "crc": crc,
        }
        offset = data_offset + compressed_size


def _parse_zip64_sizes(extra_fields: bytes) -> tuple[int, int] | None:
    while len(extra_fields) >= struct.calcsize("<HHQQ"):
        field_id, length, size, compressed_size = struct.unpack_from(
            "<HHQQ", extra_fields
        )
        if field_id == ZIP64_FIELD:
            return size, compressed_size
        extra_fields = extra_fields[struct.calcsize("<HH") + length :]
    return None
