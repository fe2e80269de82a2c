"""Folder operations for any file system that Spark supports."""

from pyarrow import BufferReader, parquet
from pyspark.sql import SparkSession

# A Parquet footer is followed by its 4-byte length and a 4-byte magic number.
_PARQUET_TRAILER_BYTES = 8


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._at(pattern)) or []

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._at()).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted full paths under this folder that match a glob pattern."""
        return sorted(status.getPath().toString() for status in self._matches(pattern))

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob pattern without fetching them from the JVM."""
        return len(self._matches(pattern))

    def is_file(self) -> bool:
        return self._fs.isFile(self._at())

    def parquet_footer(self) -> parquet.FileMetaData | None:
        """Read the footer of this file, or of the first data file under this folder, if any."""
        status = self._fs.getFileStatus(self._at())
        while status.isDirectory():
            children = self._fs.globStatus(
                self._hadoop_path(status.getPath(), "[!_.]*")
            )
            if not children:
                return None
            status = children[0]
        stream = self._fs.open(status.getPath())
        try:
            stream.seek(status.getLen() - _PARQUET_TRAILER_BYTES)
            tail_length = (
                int.from_bytes(stream.readNBytes(4), "little") + _PARQUET_TRAILER_BYTES
            )
            stream.seek(max(status.getLen() - tail_length, 0))
            return parquet.read_metadata(BufferReader(stream.readAllBytes()))
        finally:
            stream.close()

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it exists."""
        self._fs.create(self._at(name), False).close()

    def take(self, source: str, name: str) -> None:
        """Move ``source`` into this folder as ``name``, failing if the destination exists."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._fs.mkdirs(self._at())
        if not self._fs.rename(self._hadoop_path(source), self._at(name)):
            raise OSError(f"could not move {source} to {self.path}/{name}")

    def create(self) -> None:
        """Create this folder, failing if it exists."""
        if self.has(""):
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._at())

    def create_temporary(self) -> None:
        """Create this folder, failing if it exists, and delete it when the application exits."""
        self.create()
        self._fs.deleteOnExit(self._at())

    def discard_scratch(self) -> None:
        """Recursively delete this folder. Use only on scratch folders created by this run."""
        self._fs.delete(self._at(), True)
