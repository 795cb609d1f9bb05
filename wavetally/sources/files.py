"""Lightweight file operations on any Hadoop-compatible file system. Not used for table data."""

from collections.abc import Iterable
from contextlib import closing
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
)

_COPY_BUFFER_BYTES = 1 << 16


class SharedPath:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def __str__(self) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._storage.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._storage.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._storage.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._storage.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._storage.getContentSummary(self._path).getLength()

    def create_folder(self) -> None:
        """Create this directory. Raises FileExistsError if it exists and is not empty."""
        if self.names():
            raise FileExistsError(f"{self} is not empty")
        self._storage.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._storage.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file by writing a temporary file and renaming it."""
        temp_path = self._hadoop.fs.Path(
            self._path.getParent(), f"_draft-{uuid4().hex}"
        )
        with closing(self._storage.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._storage.rename(temp_path, self._path):
            raise FileExistsError(str(self))

    def fill_from(self, part_files: Iterable["SharedPath"]) -> None:
        """Overwrite this file with the concatenated contents of `part_files`."""
        with closing(self._storage.create(self._path, True)) as target:
            for part_file in part_files:
                with closing(part_file._storage.open(part_file._path)) as source:
                    self._hadoop.io.IOUtils.copyBytes(
                        source, target, _COPY_BUFFER_BYTES
                    )

    def discard_on_exit(self) -> None:
        """Register a temporary directory this application just wrote for deletion on exit."""
        self._storage.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete this path now if it was registered with `discard_on_exit`; otherwise a no-op."""
        if self._storage.cancelDeleteOnExit(self._path):
            self._storage.delete(self._path, True)


def relative_scan_path(root: SharedPath) -> Column:
    """Return each row's source file path relative to `root`, or its name if `root` is a file."""
    # Spark returns file paths as URIs with literal plus signs. Escape them so that url_decode
    # does not turn them into spaces.
    uri = replace(col("_metadata.file_path"), lit("+"), lit("%2B"))
    if not root.is_folder():
        return url_decode(substring_index(uri, "/", -1))
    depth = len([segment for segment in str(root).split("/") if segment])
    return url_decode(regexp_replace(uri, rf"\A(?:[^/]+/+){{{depth}}}", ""))
