"""Working directories on storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wavetally.sources.files import SharedPath

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list[SharedPath]] = ContextVar("made_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    return _create_local_temp_dir()


@cache
def _create_local_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='wavetally-')}"


def generate_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/wavetally/{label}-{uuid4().hex}"


def materialize(rows: DataFrame, label: str, *partition_cols: str) -> DataFrame:
    """Write `rows` to Parquet under the checkpoint directory and read the result back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so the result is broadcast exactly when it is small enough.
    The table is temporary and is deleted when its `scratch_scope` exits, or otherwise when the
    application exits. Filters on `partition_cols` benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = SharedPath(spark, generate_unique_path(spark, label))
    rows.write.partitionBy(*partition_cols).parquet(str(path))
    path.discard_on_exit()
    _scoped_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(str(path))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the tables that `materialize` writes in this context and delete them on exit."""
    created_paths: list[SharedPath] = []
    token = _scoped_paths.set(created_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in created_paths:
            path.discard()
