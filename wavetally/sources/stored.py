"""Versioned Parquet tables that persist between job runs and are updated by partition.

Spark's overwrite modes delete files before their replacements are in place, cannot rewrite a table
from itself and cannot empty a partition. Each update therefore writes a new directory and then
commits a small manifest listing the table's current directories. A job that stops before the commit
leaves the table unchanged, and a DataFrame read before an update still sees the old snapshot.

Files are never deleted. Each table assumes a single writer at a time.
"""

import json
from collections.abc import Iterable
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, lit
from pyspark.sql.types import StructType

from wavetally.sources.files import SharedPath

NULL_PARTITION = "none"
MAX_FOLDERS_PER_PART = 64

_PARTITION_COLUMN = "stored_part"


def partition_name(*values: Column) -> Column:
    """Build a partition name by casting the values to strings and joining them with dots."""
    return concat_ws(
        ".", *(coalesce(v.cast("string"), lit(NULL_PARTITION)) for v in values)
    )


class StoredTable:
    """A table of named partitions, such as days, that can be read or replaced independently.

    An update may record `progress` metadata, such as the last completed batch number. It is
    committed atomically with the data, so a restarted job knows exactly what has been applied.

    Rows are shuffled before writing, which coalesces small partitions into few files and spreads
    large ones over many tasks. Set `clustered` to skip the shuffle when the input is already
    clustered by partition, such as a source laid out by day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *partition_by: Column,
        clustered: bool = False,
    ):
        self._spark = spark
        self._path = path
        self._part = partition_name(*partition_by)
        self._clustered = clustered
        self._notes = SharedPath(spark, f"{path}/versions")
        manifests = [name for name in self._notes.names() if name.endswith(".json")]
        self._current = (
            json.loads((self._notes / manifests[-1]).read_text())
            if manifests
            else {"version": 0, "parts": {}, "written": [], "progress": {}}
        )

    @property
    def exists(self) -> bool:
        """Whether the table has a committed version, even an empty one."""
        return self.version > 0

    @property
    def version(self) -> int:
        """The number of committed updates."""
        return self._current["version"]

    @property
    def parts(self) -> list[str]:
        """The sorted names of the non-empty partitions."""
        return sorted(self._current["parts"])

    @property
    def last_written(self) -> list[str]:
        """The sorted names of the partitions that received rows in the latest update."""
        return self._current["written"]

    @property
    def progress(self) -> dict:
        """The progress metadata accumulated across all commits."""
        return self._current["progress"]

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the sorted names of the partitions that `df` would be written to."""
        return sorted(row[0] for row in df.select(self._part).distinct().collect())

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or scan only the files of the given partitions."""
        return self._read(parts)

    def replace(self, df: DataFrame, parts: Iterable[str] = (), **progress) -> None:
        """Overwrite the partitions present in `df` and clear any others listed in `parts`."""
        cleared = set(parts)
        retained = {
            name: dirs
            for name, dirs in self._current["parts"].items()
            if name not in cleared
        }
        written = self._write(df)
        self._publish(df.schema, {**retained, **written}, written, progress)

    def append(self, df: DataFrame, **progress) -> None:
        """Append `df`, compacting only the partitions fragmented by many appends."""
        parts, written = dict(self._current["parts"]), self._write(df)
        if fragmented := [
            name for name in parts if len(parts[name]) >= MAX_FOLDERS_PER_PART
        ]:
            parts |= self._write(self._read(fragmented))
        for name, folders in written.items():
            parts[name] = [*parts.get(name, []), *folders]
        self._publish(df.schema, parts, written, progress)

    def size_of(self, partition: str) -> int:
        """Return the storage size of a partition in bytes."""
        folders = self._current["parts"].get(partition, [])
        return sum(
            SharedPath(self._spark, self._folder(folder)).size() for folder in folders
        )

    def superseded_folders(self) -> list[str]:
        """List the unreferenced directories that a storage retention policy can remove."""
        referenced = {
            folder for folders in self._current["parts"].values() for folder in folders
        }
        return [
            self._folder(folder)
            for write_id in SharedPath(self._spark, f"{self._path}/data").names()
            for (folder,) in self._parts_in(write_id).values()
            if folder not in referenced
        ]

    def _folder(self, folder: str) -> str:
        return f"{self._path}/data/{folder}"

    def _read(self, parts: Iterable[str] | None) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"nothing has been stored in {self._path}")
        partition_dirs = self._current["parts"]
        selected = (
            partition_dirs
            if parts is None
            else sorted(partition_dirs.keys() & set(parts))
        )
        folders = [
            self._folder(folder) for name in selected for folder in partition_dirs[name]
        ]
        schema = StructType.fromJson(self._current["schema"])
        return self._spark.read.schema(schema).parquet(*folders)

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        write_id = uuid4().hex
        output = df.withColumn(_PARTITION_COLUMN, self._part)
        if not self._clustered:
            # Rebalancing requires adaptive execution, which Spark disables in stateful streams.
            aqe_enabled = (
                df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
            )
            output = (
                output.hint("rebalance", _PARTITION_COLUMN)
                if aqe_enabled
                else output.repartition(_PARTITION_COLUMN)
            )
        output.write.partitionBy(_PARTITION_COLUMN).parquet(self._folder(write_id))
        return self._parts_in(write_id)

    def _parts_in(self, write_id: str) -> dict[str, list[str]]:
        return {
            unquote(name.removeprefix(f"{_PARTITION_COLUMN}=")): [f"{write_id}/{name}"]
            for name in SharedPath(self._spark, self._folder(write_id)).names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _publish(
        self, schema: StructType, parts: dict, written: dict, progress: dict
    ) -> None:
        manifest = {
            "version": self.version + 1,
            "schema": schema.jsonValue(),
            "parts": parts,
            "written": sorted(written),
            "progress": {**self.progress, **progress},
        }
        (self._notes / f"{manifest['version']:012d}.json").create_text(
            json.dumps(manifest)
        )
        self._current = manifest
