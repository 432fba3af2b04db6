"""Open a payload inside a task, whether it lies in its row or in a file, and ride out passing read errors."""

import io
import time
from collections.abc import Callable
from typing import BinaryIO

import pyarrow as pa

from feedops.sources.folders import arrow_path

# After a failed read, the file is opened again after each of these pauses.
RETRY_PAUSES_S = (0.2, 1.0)


class FileReadError(Exception):
    """A file cannot be read. This is no `OSError`, which parsers such as `zipfile` take for damaged content."""


def open_payload(body: bytes | None, path: str | None) -> BinaryIO:
    """The payload as a seekable stream. Opening and reading a file raise nothing but `ReadFault`."""
    if body is not None or path is None:
        return io.BytesIO(body or b"")
    return io.BufferedReader(_ResumableFile(path))


def format_error(error: Exception) -> str:
    """The cause of a fault, as tables record it."""
    return (
        str(error)
        if isinstance(error, FileReadError)
        else f"{type(error).__name__}: {error}"
    )


class _ResumableFile(io.RawIOBase):
    """A file that is opened anew after an error and read on from the same byte, so no reader has to start over."""

    def __init__(self, location: str):
        self._file = None
        self._size = None
        self._position = 0
        try:
            self._filesystem, self._path = arrow_path(location)
        except (OSError, ValueError) as error:
            raise FileReadError(f"not the location of a file: {location}") from error
        self._patiently(lambda file: None)

    def _patiently[T](self, action: Callable[[pa.NativeFile], T]) -> T:
        pauses = iter(RETRY_PAUSES_S)
        while True:
            try:
                if self._file is None:
                    self._file = self._filesystem.open_input_file(self._path)
                    if self._size not in (None, self._file.size()):
                        raise FileReadError(f"changed while it was read: {self._path}")
                    self._size = self._file.size()
                return action(self._file)
            except (OSError, pa.ArrowException) as error:
                self._file, pause = None, next(pauses, None)
                if pause is None or self._will_last(error):
                    raise FileReadError(format_error(error)) from error
                time.sleep(pause)

    def _will_last(self, error: Exception) -> bool:
        try:
            return (
                isinstance(error, PermissionError)
                or not self._filesystem.get_file_info(self._path).is_file
            )
        except (OSError, pa.ArrowException):
            return False

    def _take(self, length: int) -> bytes:
        if self._position and self._position >= self._size:
            return b""
        data = self._patiently(lambda file: file.read_at(length, self._position))
        if length and not data and self._position < self._size:
            raise FileReadError(f"cut short while it was read: {self._path}")
        self._position += len(data)
        return data

    def readinto(self, buffer: memoryview) -> int:
        data = self._take(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def readall(self) -> bytes:
        return b"".join(
            iter(lambda: self._take(max(self._size - self._position, 1)), b"")
        )

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("cannot seek before the beginning of a file")
        self._position = position
        return position

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()
