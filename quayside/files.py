"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved the same way Spark resolves it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_file(self) -> bool:
        return self._system.isFile(self._handle)

    def names(self) -> Iterator[str]:
        """Yield this directory's entry names in no particular order, or nothing if it does not exist."""
        if self.exists():
            entries = self._system.listStatusIterator(self._handle)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def size(self) -> int:
        """Return the total size of this file or directory tree in bytes."""
        return self._system.getContentSummary(self._handle).getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_atomically(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write. Fail if it already exists."""
        temp_path = self._handle.suffix(f".{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._handle):
            raise FileExistsError(self.path)
