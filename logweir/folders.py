"""Basic directory operations for any file system that Spark supports."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def validate_folder_name(name: str) -> str:
    """Return ``name`` if it is a safe, non-hidden path segment; otherwise raise ``ValueError``."""
    if not re.fullmatch("[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"Use letters and digits, with '-', '_' or '.' between them: {name!r}"
        )
    return name


class Folder:
    """A directory on the Hadoop file system identified by its path's URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, so that other libraries resolve the same location as Spark."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def size_bytes(self) -> int:
        return self._files.getContentSummary(self._location).getLength()

    def make(self) -> None:
        self._files.mkdirs(self._location)

    def make_temporary(self) -> None:
        """Create a directory that is deleted on application exit; fail if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make()
        self._files.deleteOnExit(self._location)

    def move_to(self, target: Folder) -> None:
        """Rename this directory to ``target``; fail if the target already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}")
