"""Read and write small metadata files on any file system accessible to Spark."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, in the format reported by Spark's file sources."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.isDirectory(self._path)

    def create(self) -> None:
        """Create the folder if it does not exist."""
        if not self.exists():
            self._fs.mkdirs(self._path)

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(temp_path, self._child(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.uri}/{name}")

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")
