"""Read and write small control files on any file system that Spark is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def get_hadoop_conf(spark: SparkSession):
    """Return the session's Hadoop configuration, including any `spark.hadoop.*` settings."""
    return spark._jsc.hadoopConfiguration()


class HadoopFolder:
    """A directory accessed via Hadoop's FileSystem API with the session's endpoints and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(get_hadoop_conf(spark))

    @property
    def uri(self) -> str:
        """The directory's fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def has(self, name: str) -> bool:
        """Return whether `name` exists in the directory."""
        return self._files.exists(self._new_path(self._path, name))

    def names(self, glob: str) -> list[str]:
        """List the names of the entries that match `glob`."""
        statuses = self._files.globStatus(self._new_path(self._path, glob))
        return [status.getPath().getName() for status in statuses]

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Atomically create a small file, raising `FileExistsError` if it already exists."""
        temp_path = self._new_path(self._path, f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(f"{self.uri}/{name} was written by another job.")
