"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


class StorageFolder:
    """A directory on cluster storage. All paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._to_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._files.makeQualified(path).toString()

    def locate(self, relative_path: str) -> str:
        """Return the fully qualified path for a relative path."""
        return f"{self.location}/{relative_path}"

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        paths = [status.getPath().toString() for status in self._glob(pattern)]
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        return len(self._glob(pattern))

    def has_data(self, relative_path: str) -> bool:
        """Return whether a directory exists and contains a non-hidden file. Listing stops at the first match."""
        if not self._files.exists(self._path(relative_path)):
            return False
        statuses = self._files.listStatusIterator(self._path(relative_path))
        while statuses.hasNext():
            if statuses.next().getPath().getName()[0] not in "_.":
                return True
        return False

    def size(self, relative_path: str) -> int:
        """Return the total size in bytes of all files under a path."""
        return self._files.getContentSummary(self._path(relative_path)).getLength()

    def read_text(self, relative_path: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        """Write a new file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path(f"{relative_path}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path(relative_path)):
            raise OSError(f"could not publish {self.locate(relative_path)}")

    def remove(self, relative_path: str) -> None:
        """Recursively delete a directory. Use only on directories that the caller created during this run."""
        self._files.delete(self._path(relative_path), True)

    def _glob(self, pattern: str):
        return self._files.globStatus(self._path(pattern)) or []

    def _path(self, relative_path: str):
        return self._to_path(self.locate(relative_path))
