"""Write sorted rows of ``bundle``, ``member`` and ``content`` as uncompressed ZIP archives.

Each member is flushed to storage before the next is read, so a task holds only one member and the
central directory in memory. Archives over 2 GB or 65,535 members are written as ZIP64. Members use
the format's default timestamp, so the output is deterministic.
"""

import io
import itertools
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

from isotach.sources.files import SharedFolder
from isotach.sources.tasks import Rows
from isotach.sources.zip_splits import HEADER_BYTES


def group_by_archive(rows: Rows, max_bytes: int | None) -> Iterator[tuple[str, Rows]]:
    """Group rows by output archive, returning ``(archive_name, rows)`` pairs."""
    return itertools.groupby(
        _assign_archive_names(rows, max_bytes), lambda row: row["archive_name"]
    )


def write_zip(members: Rows, stream: BinaryIO) -> dict:
    """Write one archive to a stream, which need not be seekable, and return its last row."""
    buffer = _SeekableWriteBuffer(stream)
    with zipfile.ZipFile(buffer, "w") as archive:
        for row in members:
            if (content := row.pop("content")) is not None:
                archive.writestr(zipfile.ZipInfo(row["member"]), content)
                buffer.flush()
    return row


def stream_archives(rows: Rows, folder: SharedFolder, max_bytes: int | None) -> Rows:
    """Write the rows as archives in ``folder`` and yield one row per archive with its ``path``."""
    for name, members in group_by_archive(rows, max_bytes):
        with folder.create(name) as file:
            archive_row = {
                **write_zip(members, file),
                "path": name,
                "size": file.tell(),
            }
        yield archive_row


def _assign_archive_names(rows: Rows, max_bytes: int | None) -> Rows:
    for bundle, members in itertools.groupby(rows, lambda row: row["bundle"]):
        part = size = 0
        for row in members:
            if (content := row["content"]) is not None:
                if max_bytes and size and size + len(content) > max_bytes:
                    part, size = part + 1, 0
                size += HEADER_BYTES + len(row["member"].encode()) + len(content)
            yield {
                **row,
                "archive_name": f"{bundle}-{part}.zip" if part else f"{bundle}.zip",
            }


class _SeekableWriteBuffer:
    """A write buffer that lets ``zipfile`` seek within the data written since the last flush.

    This makes ``zipfile`` write each member's size and checksum before its content, as streaming
    readers require.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._sent = 0
        self._held = io.BytesIO()

    def write(self, data: bytes) -> int:
        return self._held.write(data)

    def tell(self) -> int:
        return self._sent + self._held.tell()

    def seek(self, position: int) -> None:
        self._held.seek(position - self._sent)

    def flush(self) -> None:
        self._sent += self._stream.write(self._held.getvalue())
        self._held = io.BytesIO()
