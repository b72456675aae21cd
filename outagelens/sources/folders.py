"""Folder operations on the Hadoop file system that Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder with helpers for reading and creating small, immutable text files."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._make_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._make_path(path).getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The fully qualified URI, for tools that don't know Spark's default file system."""
        return self._files.makeQualified(self._make_path(self._path)).toString()

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in this folder."""
        return self._files.exists(self._child(name))

    def subfolders(self) -> list[str]:
        """List the names of the immediate subfolders. Use only on folders known to be small."""
        statuses = self._files.listStatus(self._make_path(self._path))
        return [
            status.getPath().getName() for status in statuses if status.isDirectory()
        ]

    def count_numbered(self, template: str) -> int:
        """Count the files in a sequence numbered consecutively from 1.

        Uses exponential then binary search, which scales better than listing the folder.
        """
        low, high = 0, 1
        while self.has(template.format(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self.has(template.format(mid)):
                low = mid
            else:
                high = mid
        return low

    def read(self, name: str) -> str:
        """Return the contents of a text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Atomically create a text file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}.tmp")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"Another writer has created {self._path}/{name}.")

    def move(self, name: str, path: str) -> None:
        """Move an entry written by this process to ``path``, which must not already exist."""
        target = self._make_path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(f"Another writer has created {path}.")

    def remove(self) -> None:
        """Recursively delete the folder. Use only on folders created by this process."""
        self._files.delete(self._make_path(self._path), True)

    def _child(self, name: str):
        return self._make_path(f"{self._path}/{name}")
