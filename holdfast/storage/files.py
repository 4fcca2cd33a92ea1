"""Read and write small metadata files through the same Hadoop file systems that Spark uses."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


class SharedPath:
    """A path on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._system, self._path = _resolve_hadoop_path(spark, location)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def read_text(self) -> str:
        """Read the full contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, overwriting any existing content."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, overwriting any existing content."""
        self._write(self._path, content)

    def create_atomically(self, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Fails if the file exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        self._write(temp_path, text.encode())
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(
                f"Another writer has already created {self._path.toString()}"
            )

    def _write(self, path: JavaObject, content: bytes) -> None:
        stream = self._system.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()


class TemporaryFolder:
    """A uniquely named temporary folder, deleted by :meth:`remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.location = f"{parent.rstrip('/')}/holdfast-{uuid.uuid4().hex}"
        self._system, self._path = _resolve_hadoop_path(spark, self.location)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
