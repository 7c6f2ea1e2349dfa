"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for use where no default file system applies."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def last_match(self, pattern: str) -> HadoopPath | None:
        """Return the lexicographically last directory entry matching a glob pattern, if any."""
        matches = self._files.globStatus((self / pattern)._path)
        return self / matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write this file, which must not exist yet."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create this file, which must not exist yet.

        Concurrent writers are reliably detected only where rename does not overwrite, as on
        HDFS. On an object store, two simultaneous writers can both succeed.
        """
        temp_path = HadoopPath(
            self._spark, f"{self._location}.{uuid.uuid4().hex}.draft"
        )
        temp_path.create(text.encode("utf-8"))
        if self.exists() or not self._files.rename(temp_path._path, self._path):
            raise FileExistsError(f"{self._location} was created by another writer")


class ManagedDirectory(HadoopPath):
    """A new, uniquely named directory. Only these can be deleted, and only by their creator."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> ManagedDirectory:
        """Create the directory if needed and mark it for deletion on application exit."""
        if not self.exists():
            self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        return self
