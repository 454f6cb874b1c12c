"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from contextlib import closing
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._jvm = spark._jvm
        self._path = self._hadoop("fs.Path")
        self._system = self._path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self) -> bool:
        return self._system.exists(self._path(self.location))

    def is_file(self) -> bool:
        return self._system.isFile(self._path(self.location))

    def holds_any(self, uris: Iterable[str]) -> bool:
        """Return whether any of the given file URIs is under this directory."""
        base_path = (
            self._system.makeQualified(self._path(self.location)).toUri().getPath()
        )
        return any(
            unquote(urlsplit(uri).path).startswith(f"{base_path}/") for uri in uris
        )

    def create(self) -> Folder:
        self._system.mkdirs(self._path(self.location))
        return self

    def children(self, pattern: str = "*", containing: str | None = None) -> list[str]:
        """Return sorted child names matching a glob, optionally only directories that contain the given entry."""
        escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.location)
        statuses = self._system.globStatus(
            self._path("/".join(filter(None, [escaped_path, pattern, containing])))
        )
        if not statuses:
            return []
        # Concatenate the paths in the JVM to avoid one Py4J call per entry.
        paths = self._hadoop("fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(
            path.split("/")[-2 if containing else -1] for path in listing.split("\n")
        )

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._path(self / name))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        with closing(self._system.create(self._path(self / name))) as stream:
            stream.write(text.encode())

    def move(self, name: str, target: str) -> None:
        """Move a child file or directory to `target` on the same file system."""
        if not self._system.rename(self._path(self / name), self._path(target)):
            raise OSError(f"could not move {self / name} to {target}")

    def claim_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        location = self / f"{prefix}-{uuid.uuid4().hex}"
        if not self._system.mkdirs(self._path(location)):
            raise OSError(f"could not create {location}")
        self._system.deleteOnExit(self._path(location))
        return location

    def _hadoop(self, name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.hadoop.{name}")
