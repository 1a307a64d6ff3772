"""Small-file I/O and existence checks using Spark's Hadoop FileSystem API."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder on a local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def uri_path(self) -> str:
        """Return the URI-encoded absolute path."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().getRawPath().rstrip("/")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def has_name_ending(self, suffix: str) -> bool:
        """Return whether any entry's name ends with ``suffix``. Stops listing at the first match."""
        file_system, path = self._resolve()
        entries = self.exists() and file_system.listStatusIterator(path)
        while entries and entries.hasNext():
            if entries.next().getPath().getName().endswith(suffix):
                return True
        return False

    def file_names(self, pattern: str) -> list[str]:
        """List the files in this folder matching a glob ``pattern``, which should match only a few."""
        file_system, path = (
            Location(self.spark, self.as_pattern()) / pattern
        )._resolve()
        matches = file_system.globStatus(path) or ()
        return [entry.getPath().getName() for entry in matches if entry.isFile()]

    def as_pattern(self) -> str:
        """Return this path with glob metacharacters escaped."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)

    def stamp(self) -> int:
        """Fingerprint the paths, sizes and modification times of the files a scan would read."""
        files = self.spark.read.load(self.path, "binaryFile", recursiveFileLookup=True)
        return (
            files.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
            or 0
        )

    def copy_to(self, target: Location) -> None:
        copy = self.spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(
            *self._resolve(),
            *target._resolve(),
            False,
            self.spark._jsc.hadoopConfiguration(),
        )

    def read_text(self) -> str:
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically. Raises ``FileExistsError`` if it already exists."""
        file_system, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(self.path)

    def remove(self) -> None:
        """Delete this folder recursively. Intended for scratch folders created by the current run."""
        file_system, path = self._resolve()
        file_system.delete(path, True)
