"""Recursive directory listing and file I/O on executors.

Spark's built-in listing ignores empty files and names starting with "." or "_". This listing
includes them. It returns a DataFrame of paths, so a file is opened only by the task that needs it.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from io import BufferedReader
from itertools import batched
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, nullif, timestamp_micros

from wavetally.session import task_count
from wavetally.sources.files import SharedPath
from wavetally.sources.tables import MAX_FILE_AGE, literal_table
from wavetally.workspace import materialize, scratch_scope

ROOT_FOLDER = "."

_ENTRY_SCHEMA = "folder string, file_name string, modified bigint, file_size bigint, file_path string"
_LISTING_SCHEMA = _ENTRY_SCHEMA.replace("modified bigint", "modified_at timestamp_ntz")
_ENTRY_TYPES = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string())
_ENTRIES_PER_BATCH = 10_000
_READ_BUFFER_BYTES = 1 << 20


def list_tree(spark: SparkSession, root: str, skip: str | None = None) -> DataFrame:
    """List all files under `root`: `folder`, `file_name`, `modified_at`, `file_size`, `file_path`.

    Folder names are relative to the root, which is ".". Directories at the same depth are listed in
    parallel. Files and directories whose name matches the `skip` regex are excluded; use it for
    files that are still being copied.
    """
    root_path = SharedPath(spark, root)
    if not root_path.exists():
        raise FileNotFoundError(root)
    folders = literal_table(
        spark, [[ROOT_FOLDER, str(root_path)]], "folder string, file_path string"
    )
    name_filter = ~col("file_name").rlike(skip) if skip else lit(True)
    is_folder = col("file_size").isNull()
    levels = []
    while True:
        levels.append(
            materialize(
                folders.mapInArrow(_list_entry_batches, _ENTRY_SCHEMA).filter(
                    name_filter
                ),
                "listing",
            )
        )
        subdirs = (
            levels[-1]
            .filter(is_folder)
            .select(relative_path().alias("folder"), "file_path")
        )
        if subdirs.isEmpty():
            break
        folders = subdirs.repartition(task_count(spark), "folder")
    modified_at = (
        timestamp_micros("modified").cast("timestamp_ntz").alias("modified_at")
    )
    files = reduce(DataFrame.union, levels).filter(~is_folder)
    return files.select("folder", "file_name", modified_at, "file_size", "file_path")


class WatchedTree:
    """Streams a directory tree's listing from a Parquet log. Each `look` appends the new files."""

    def __init__(
        self, spark: SparkSession, root: str, log_path: str, skip: str | None = None
    ):
        self._spark = spark
        self._root = root
        self._log_path = log_path
        self._skip = skip

    @scratch_scope()
    def look(self) -> None:
        """Poll for new files and append them to the log. Each file is logged once."""
        files = list_tree(self._spark, self._root, self._skip)
        if SharedPath(self._spark, self._log_path).exists():
            logged = self._spark.read.schema(_LISTING_SCHEMA).parquet(self._log_path)
            files = materialize(
                files.join(logged, ["folder", "file_name"], "anti"), "arrivals"
            )
            if files.isEmpty():
                return
        files.write.mode("append").parquet(self._log_path)

    def stream(self) -> DataFrame:
        """Stream existing files and those found by later polls, with the `list_tree` schema."""
        self.look()
        reader = self._spark.readStream.schema(_LISTING_SCHEMA).option(
            "maxFileAge", MAX_FILE_AGE
        )
        return reader.parquet(self._log_path)


def relative_path() -> Column:
    """Return a listed file's path relative to the root."""
    return concat_ws("/", nullif("folder", lit(ROOT_FOLDER)), "file_name")


def open_file(path: str) -> BinaryIO:
    """Open a listed file as a seekable input stream from within a task."""
    filesystem, fs_path = _resolve_filesystem(path)
    return BufferedReader(filesystem.open_input_file(fs_path), _READ_BUFFER_BYTES)


@contextmanager
def new_file(path: str) -> Iterator[BinaryIO]:
    """Write to a temporary file from within a task and rename it to `path` on success."""
    filesystem, fs_path = _resolve_filesystem(path)
    folder = fs_path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/_draft-{uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), rest
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def _list_entry_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    folders = (folder for batch in batches for folder in batch.to_pylist())
    entries = (entry for folder in folders for entry in _list_folder_entries(**folder))
    column_names = [field.split()[0] for field in _ENTRY_SCHEMA.split(",")]
    for chunk in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk), _ENTRY_TYPES)), column_names
        )


def _list_folder_entries(folder: str, file_path: str) -> Iterator[tuple]:
    """Yield a directory's entries, or a single file's own entry. Subdirectories have null size."""
    filesystem, fs_path = _resolve_filesystem(file_path)
    file_info = filesystem.get_file_info(fs_path)
    if file_info.is_file:
        yield folder, file_info.base_name, file_info.mtime_ns // 1000, file_info.size, file_path
        return
    for entry in filesystem.get_file_info(fs.FileSelector(fs_path)):
        path = f"{file_path}/{entry.base_name}"
        if entry.is_file:
            yield folder, entry.base_name, entry.mtime_ns // 1000, entry.size, path
        elif entry.type == fs.FileType.Directory:
            yield folder, entry.base_name, None, None, path
