"""Small-file operations on any file system that Spark can access."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API. Deletion is not supported."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path().getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, name: str = ""):
        return self._new_path(f"{self.location}/{name}")

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path()).toUri().toASCIIString()

    def has(self, name: str = "") -> bool:
        """Return whether the entry ``name`` exists, or the folder itself if no name is given."""
        return self._files.exists(self._path(name))

    def names(self) -> list[str]:
        """List the names of the folder's direct children. The list is empty if the folder does not exist."""
        if not self.has():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path())
        ]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{name}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path(name)):
            raise OSError(f"could not create {self.location}/{name}")
