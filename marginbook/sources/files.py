"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. No method deletes files."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path(str(location))
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._system.makeQualified(root).toString()

    def _at(self, relative_path: str):
        return self._path(f"{self.uri}/{relative_path}")

    def names(self, relative_path: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        folder = self._at(relative_path)
        if not self._system.exists(folder):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(folder)
        )

    def has(self, relative_path: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._system.exists(self._at(relative_path))

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or subfolder; raise ``FileExistsError`` if the destination exists."""
        if self.has(dst) or not self._system.rename(self._at(src), self._at(dst)):
            raise FileExistsError(f"{self.uri}/{dst}")

    def read_text(self, relative_path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._system.open(self._at(relative_path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, relative_path: str, text: str) -> None:
        """Create a small UTF-8 file atomically; see ``create_bytes``."""
        self.create_bytes(relative_path, text.encode())

    def create_bytes(self, relative_path: str, content: bytes) -> None:
        """Create a small file atomically via rename; raise ``FileExistsError`` if it exists."""
        temp_path = f"{relative_path}.{uuid.uuid4().hex}.draft"
        with closing(self._system.create(self._at(temp_path), False)) as stream:
            stream.write(content)
        self.rename(temp_path, relative_path)
