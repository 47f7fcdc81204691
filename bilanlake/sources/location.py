"""Path operations on any file system that Spark can access, for metadata and small files only."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession

# Directories owned by this process. The library never deletes directories it did not create.
_OWN_FOLDERS: set[str] = set()


def escape_wildcards(name: str) -> str:
    """Escape glob metacharacters so that ``name`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", name)


class Entry(NamedTuple):
    """A directory listing entry. Directories have size 0."""

    name: str
    is_folder: bool
    size: int
    modified_millis: int


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str | os.PathLike[str]):
        self.spark = spark
        self.uri = os.fspath(uri)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.removesuffix('/')}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.uri!r})"

    @property
    def pattern(self) -> str:
        """The escaped path for Spark readers, which treat ``[`` and ``*`` as wildcards."""
        return escape_wildcards(self.uri)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, as it appears in listings."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._files.isDirectory(self._path)

    def is_empty(self) -> bool:
        """Return whether this directory is empty."""
        return len(self._files.listStatus(self._path)) == 0

    def entries(self) -> list[Entry]:
        """List the immediate children, or return an empty list if this is not a directory."""
        statuses = self._files.listStatus(self._path) if self.is_folder() else []
        return [
            Entry(
                status.getPath().getName(),
                is_folder := status.isDirectory(),
                0 if is_folder else status.getLen(),
                status.getModificationTime(),
            )
            for status in statuses
        ]

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern``, relative to this directory."""
        matches = (
            self._files.globStatus(self._hadoop_path(f"{self.pattern}/{pattern}")) or []
        )
        depth = pattern.count("/") + 1
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def claim(self) -> Location:
        """Mark this path as owned by this process before writing. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.uri)
        _OWN_FOLDERS.add(self.qualified())
        return self

    def remove_if_own(self) -> bool:
        """Delete this directory if this process owns it, and return whether it was deleted."""
        if self.qualified() not in _OWN_FOLDERS:
            return False
        _OWN_FOLDERS.remove(self.qualified())
        return self._files.delete(self._path, True)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_file._path, False)) as stream:
            stream.write(bytearray(text.encode()))
        temp_file.move_to(self)

    def temporary_child(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        child.make_folder()
        self._files.deleteOnExit(child._path)
        return child

    @contextmanager
    def scratch_child(self, prefix: str) -> Iterator[Location]:
        """Yield a uniquely named subdirectory that is deleted when the context exits."""
        child = self.temporary_child(prefix)
        try:
            yield child
        finally:
            self._files.delete(child._path, True)

    def _hadoop_path(self, uri: str):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(uri)

    @cached_property
    def _path(self):
        return self._hadoop_path(self.uri)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
