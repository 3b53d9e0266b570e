"""File operations missing from the DataFrame API, for any file system Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(str(path))
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def has_contents(self) -> bool:
        """Return whether the path is a file or a non-empty directory."""
        return self.exists() and self._system.listStatusIterator(self._path).hasNext()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current run."""
        self._system.delete(self._path, True)

    def read_text(self, name: str) -> str:
        """Read a small file in the directory as text."""
        stream = self._system.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, contents: bytes) -> bool:
        """Write a small file atomically via a temporary file. Return False if the target already exists."""
        target_path = self._to_path(self._path, name)
        if self._system.exists(target_path):
            return False
        temp_path = self._to_path(self._path, f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(contents))
        finally:
            stream.close()
        return self._system.rename(temp_path, target_path)

    def publish_as(self, path: str) -> bool:
        """Rename a directory created by the current run to its final path. Return False if that path exists."""
        target_path = self._to_path(path)
        self._system.mkdirs(self._path)
        return not self._system.exists(target_path) and self._system.rename(
            self._path, target_path
        )
