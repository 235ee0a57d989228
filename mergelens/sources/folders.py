"""A minimal wrapper around the Hadoop FileSystem API."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a shared file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._resolve("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory ``name`` exists."""
        return self._files.exists(self._resolve(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.has(""):
            return []
        entries = self._files.listStatus(self._resolve(""))
        return sorted(entry.getPath().getName() for entry in entries)

    def bytes_in(self, name: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._files.getContentSummary(self._resolve(name)).getLength()

    def write(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._resolve(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        if self.has(new_name) or not self._files.rename(
            self._resolve(name), self._resolve(new_name)
        ):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}")
