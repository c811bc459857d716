"""Minimal file and directory operations for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A path on the cluster's file system or object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    @property
    def parts(self) -> list[str]:
        """The components of the absolute path, excluding scheme and host."""
        return [name for name in self._path.toUri().getPath().split("/") if name]

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def file_names(self) -> Iterator[str]:
        """Recursively yield the relative paths of all files, including hidden files that Spark's readers skip."""
        for status in self._fs.listStatus(self._path):
            name = status.getPath().getName()
            yield from (
                (f"{name}/{child}" for child in (self / name).file_names())
                if status.isDirectory()
                else [name]
            )

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def create(self, text: str = "") -> None:
        """Create a small text file. Fails if the file already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(text.encode())

    def make_temporary_folder(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(str(self))
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete this directory. Callers must only delete directories they created in this run."""
        self._fs.delete(self._path, True)
