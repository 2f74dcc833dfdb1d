"""Small-file I/O and directory operations on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder identified by a path or URI. All file names are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_of(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, name: str):
        return self._path_of(f"{self.location}/{name}")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._files.globStatus(self._path(pattern)) or []
        depth = len(pattern.split("/"))
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file with the same guarantees as ``create_file``."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` rather than overwriting."""
        temp_path = self._path(f"_unfinished/{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        target_path = self._path(name)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.location}/{name}")

    def create_folder(self, name: str) -> str:
        """Create a subfolder if it does not exist, and return its location."""
        self._files.mkdirs(self._path(name))
        return f"{self.location}/{name}"

    def create_temporary_folder(self, prefix: str) -> str:
        """Create a subfolder that is deleted on application exit, and return its location."""
        name = f"{prefix}-{uuid4().hex}"
        location = self.create_folder(name)
        self._files.deleteOnExit(self._path(name))
        return location

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a subfolder, yield its location, and delete it when the context exits."""
        name = f"{prefix}-{uuid4().hex}"
        location = self.create_folder(name)
        try:
            yield location
        finally:
            self._files.delete(self._path(name), True)
