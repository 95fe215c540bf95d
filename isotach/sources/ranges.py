"""Read a byte range of a stored file without fetching the whole file."""

import errno
import io
import os
from typing import BinaryIO

import pyarrow as pa

BUFFER_BYTES = 1 << 20


class StorageReadError(Exception):
    """A storage I/O error. It fails the task and does not imply that the content is corrupt."""


def open_byte_range(
    file: pa.NativeFile, start: int = 0, length: int | None = None
) -> BinaryIO:
    """Return a buffered reader over a byte range of ``file``. Closing it leaves ``file`` open."""
    available_bytes = max(file.size() - start, 0)
    size = available_bytes if length is None else min(length, available_bytes)
    return io.BufferedReader(_RangeReader(file, start, size), BUFFER_BYTES)


class _RangeReader(io.RawIOBase):
    def __init__(self, file: pa.NativeFile, start: int, size: int):
        self._file = file
        self._start = start
        self._size = size
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = os.SEEK_SET) -> int:
        origin = {os.SEEK_SET: 0, os.SEEK_CUR: self._position, os.SEEK_END: self._size}[
            whence
        ]
        if origin + offset < 0:
            raise OSError(errno.EINVAL, "a position before the start of the file")
        self._position = origin + offset
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self._size - self._position)
        if bytes_to_read <= 0:
            return 0
        try:
            data = self._file.read_at(bytes_to_read, self._start + self._position)
        except (OSError, pa.ArrowException) as error:
            raise StorageReadError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)
