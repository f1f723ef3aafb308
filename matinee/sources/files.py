"""Directory and small JSON file operations on any Hadoop file system available to Spark."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import cached_property
from itertools import count
from typing import Any

from pyspark.sql import SparkSession

# Object stores, where writes are atomic and a rename is implemented as a copy.
_OBJECT_STORE_SCHEMES = {"s3", "s3a", "gs"}


class Location:
    """A path on shared storage. Use the `/` operator to build child paths."""

    def __init__(
        self, spark: SparkSession, path: Any, parent: Location | None = None
    ) -> None:
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._parent = parent

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self._text}/{name}", self)

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        """Rename to a path that does not exist yet, in a folder that does."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_json(self, default: Any = None) -> Any:
        if not self.exists():
            return default
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, payload: Any) -> None:
        """Create or replace the file atomically, so readers never see a partial write."""
        if self._fs.getUri().getScheme() in _OBJECT_STORE_SCHEMES:
            self.create_json(payload)
            return
        temp_file = Location(self.spark, f"{self}.{uuid.uuid4().hex}.tmp", self)
        temp_file.create_json(payload)
        if not self._fs.rename(temp_file._path, self._path):
            self._replace_with(temp_file)

    def create_json(self, payload: Any) -> None:
        """Write the file in place. Intended for folders that are not yet visible to readers."""
        data = json.dumps(payload, indent=2, ensure_ascii=False, default=str).encode()
        stream = self._fs.create(self._path)
        try:
            stream.write(data)
        finally:
            stream.close()

    def new_child(self, name: str) -> ManagedFolder:
        """Return an unused child path: `name`, or `name.2`, `name.3`, etc. if it already exists."""
        candidates = (
            name if attempt == 1 else f"{name}.{attempt}" for attempt in count(1)
        )
        unused_name = next(
            candidate for candidate in candidates if not (self / candidate).exists()
        )
        return ManagedFolder(self.spark, self / unused_name, self)

    def _replace_with(self, temp_file: Location) -> None:
        """Rename `temp_file` over this file. HDFS only supports this through `FileContext`."""
        rename_enum = self._java("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._java("FileContext").getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(temp_file._path, self._path, options)

    def _java(self, name: str) -> Any:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    @cached_property
    def _path(self) -> Any:
        return self._java("Path")(self._text)

    @cached_property
    def _fs(self) -> Any:
        if self._parent is not None:
            return self._parent._fs
        fs = self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )
        # Use the raw file system: a local file and its checksum file cannot be replaced atomically.
        has_checksum_files = self._java(
            "ChecksumFileSystem"
        )._java_lang_class.isInstance(fs)
        return fs.getRawFileSystem() if has_checksum_files else fs


class ManagedFolder(Location):
    """A folder created by the current run. Only these folders are ever deleted."""

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self.make_folder()
        self._path.getFileSystem(self._fs.getConf()).deleteOnExit(self._path)

    @contextmanager
    def removed_on_failure(self) -> Iterator[ManagedFolder]:
        try:
            yield self
        except BaseException:
            self.remove()
            raise


def utc_now() -> datetime:
    return datetime.now(timezone.utc)
