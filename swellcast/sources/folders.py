"""Directory operations on the Hadoop file system that Spark resolves for a path."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class File(NamedTuple):
    """A file's URI, its path components relative to the listed directory, and its size in bytes."""

    uri: str
    names: list[str]
    size: int


class Folder:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._parse = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._parse(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._is_own = False

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def children_holding(self, file_name: str) -> list[str]:
        """Return the names of the subdirectories that contain ``file_name``."""
        return [
            match.getPath().getParent().getName()
            for match in self._find(f"*/{file_name}")
        ]

    def is_foreign(self) -> bool:
        """Return whether the path is a file, or a non-empty directory with no Spark output."""
        if not self.exists():
            return False
        if self._files.getFileStatus(self._location).isFile():
            return True
        return bool(self._find("*")) and not self._find("{_SUCCESS,_temporary,part-*}")

    def size(self) -> tuple[int, int]:
        """Return the file count and total bytes under the path, or zeros if it does not exist."""
        if not self.exists():
            return 0, 0
        summary = self._files.getContentSummary(self._location)
        return summary.getFileCount(), summary.getLength()

    def files(self) -> Iterator[File]:
        """Yield every file at or under the path, including those that Spark's readers skip."""
        for root in self._files.globStatus(self._location) or []:
            root_depth = root.getPath().depth() - root.isFile()
            listing = self._files.listFiles(root.getPath(), True)
            while listing.hasNext():
                status = listing.next()
                path = self._parse(status.getPath().toString())
                uri = path.toUri().toString()
                yield File(
                    uri, uri.split("/")[root_depth - path.depth() :], status.getLen()
                )

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self.exists():
            self._is_own = self._files.mkdirs(self._location)

    def create_until_exit(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._files.deleteOnExit(self._location)

    def remove_if_own(self) -> None:
        """Delete the directory only if this instance created it."""
        if self._is_own:
            self._files.delete(self._location, True)
            self._is_own = False

    def move_to(self, path: str) -> None:
        """Rename the directory so that all its files appear at ``path`` together."""
        if not self._files.rename(self._location, self._parse(path)):
            raise OSError(f"Could not move {self.path} to {path}")

    def _find(self, pattern: str) -> Sequence[JavaObject]:
        return self._files.globStatus(self._parse(f"{self.path}/{pattern}")) or []
