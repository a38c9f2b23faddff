"""Directory listing and small metadata file I/O on any file system that Spark can access."""

import re

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, with a PyArrow-compatible scheme."""
        uri = self._fs.makeQualified(self._location).toUri().toASCIIString()
        return to_arrow_uri(uri)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        if not self._fs.exists(self._location):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._location)
        )

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in this directory."""
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str | None:
        """Read a small text file, or return ``None`` if it does not exist."""
        if not self.has(name):
            return None
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file using :meth:`create_file`."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file. The file must not already exist."""
        temp_path = self._child(f"{name}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert Hadoop's ``s3a`` URI scheme to the ``s3`` scheme that PyArrow expects."""
    return re.sub("^s3a:", "s3:", hadoop_uri)
