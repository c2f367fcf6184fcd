"""File utilities built on the Hadoop FileSystem API, so they support any path that Spark can read.

Intended for specs, marker files and small directory listings. Use Spark's readers and writers for data.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop FileSystem wrapper that uses a Spark session's configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self.own_folders: set[str] = set()
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def path_id(self, path: str) -> str:
        """Return a short hash of the fully qualified ``path``, so equivalent paths have the same id."""
        return hashlib.sha256(self.qualified(path).encode()).hexdigest()[:12]

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to ``folder``."""
        depth = pattern.count("/") + 1
        matches = (
            status.getPath().toString() for status in self._matches(folder, pattern)
        )
        return sorted("/".join(match.split("/")[-depth:]) for match in matches)

    def has_match(self, folder: str, pattern: str) -> bool:
        """Return whether any path under ``folder`` matches the glob ``pattern``."""
        return len(self._matches(folder, pattern)) > 0

    def _matches(self, folder: str, pattern: str):
        escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
        fs, hadoop_path = self._resolve(f"{escaped_folder}/{pattern}")
        return fs.globStatus(hadoop_path) or ()

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def new_folder(self, prefix: str) -> str:
        """Create a directory named ``prefix`` plus a random suffix and return its path."""
        path = f"{prefix}-{uuid.uuid4().hex}"
        self.make_folder(path)
        self.own_folders.add(path)
        return path

    def is_own(self, path: str) -> bool:
        """Return whether ``path`` or its direct parent was created by this instance's :meth:`new_folder`."""
        return not self.own_folders.isdisjoint((path, path.rpartition("/")[0]))

    def discard(self, path: str) -> None:
        """Recursively delete a path owned by this instance. Raises ``ValueError`` for any other path."""
        if not self.is_own(path):
            raise ValueError(f"{path} was not made in this run")
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)
        self.own_folders.discard(path)

    @contextmanager
    def working_folder(self, prefix: str) -> Iterator[str]:
        """Yield a temporary directory that is deleted on success and left in place on failure."""
        path = self.new_folder(prefix)
        yield path
        self.discard(path)

    def create_marker(self, path: str) -> bool:
        """Create an empty marker file and return whether it was newly created."""
        fs, hadoop_path = self._resolve(path)
        return fs.createNewFile(hadoop_path)

    def rename(self, path: str, new_path: str) -> None:
        """Move a file or directory to ``new_path``, which must not already exist."""
        fs, hadoop_path = self._resolve(path)
        if self.exists(new_path) or not fs.rename(hadoop_path, self._path(new_path)):
            raise OSError(f"cannot move {path} to {new_path}")

    def read_text(self, path: str) -> str:
        """Return the contents of a small UTF-8 file."""
        if not self.exists(path):
            raise FileNotFoundError(f"{path} does not exist")
        fs, hadoop_path = self._resolve(path)
        stream = _without_checksums(fs).open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file to ``path``, which must not already exist."""
        if self.exists(path):
            raise FileExistsError(f"{path} exists already")
        fs, hadoop_path = self._resolve(path)
        stream = _without_checksums(fs).create(hadoop_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()


def _without_checksums(fs):
    """Bypass checksums on the local filesystem, since manually editing a text file would invalidate its checksum."""
    return fs.getRawFileSystem() if fs.getScheme() == "file" else fs
