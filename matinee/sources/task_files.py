"""Executor-side file access through PyArrow, for cases that Spark's readers do not support."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyarrow import NativeFile
from pyarrow.fs import FileSystem

_CHUNK_BYTES = 2**22


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def open_file(uri: str) -> NativeFile:
    fs, path = resolve_file_system(uri)
    return fs.open_input_file(path)


def read_range(file: NativeFile, start: int, stop: int) -> Iterator[bytes]:
    """Yield the bytes from `start` up to `stop` or the end of the file, in chunks."""
    stop = min(stop, file.size())
    for offset in range(start, stop, _CHUNK_BYTES):
        yield file.read_at(min(_CHUNK_BYTES, stop - offset), offset)
