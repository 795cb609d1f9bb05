"""Read and write UTF-8 text files, preserving line order."""

from collections.abc import Iterable, Iterator, Sequence
from io import TextIOWrapper
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from wavetally.operators.joins import join_lookup
from wavetally.operators.sequences import number_saved_rows, sort_ascending
from wavetally.session import task_count
from wavetally.sources.files import SharedPath, relative_scan_path
from wavetally.sources.trees import list_tree, open_file, relative_path
from wavetally.workspace import materialize, generate_unique_path

_LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
_LINES_PER_BATCH = 10_000


def write_lines(
    df: DataFrame, line: Column, path: str, order_by: Sequence[str]
) -> None:
    """Write one line per row to a new directory. Part files sorted by name are in row order."""
    sort_ascending(df, *order_by).select(line).write.text(path)


def write_text_file(
    df: DataFrame, line: Column, path: str, order_by: Sequence[str]
) -> None:
    """Write one line per row to a single file, overwriting any existing content.

    Lines are formatted and sorted in parallel, and the target is opened only after all are staged.
    Intended for human-readable lists; use `write_lines` for large tables.
    """
    spark = df.sparkSession
    staging_dir = SharedPath(spark, generate_unique_path(spark, "lines"))
    write_lines(df, line, str(staging_dir), order_by)
    staging_dir.discard_on_exit()
    part_files = [
        staging_dir / name for name in staging_dir.names() if name.startswith("part-")
    ]
    SharedPath(spark, path).fill_from(part_files)


def read_lines(spark: SparkSession, path: str, skip: str | None = None) -> DataFrame:
    """Read a file or directory tree as `file_name`, `line_no` (1-based) and `line_text`.

    All files are read except names matching the `skip` regex. Spark splits large files across
    tasks. Hidden files, which Spark ignores by name, are each streamed by a single task.
    """
    files = list_tree(spark, path, skip).select(
        relative_path().alias("file_name"), "file_path"
    )
    file_name = relative_scan_path(SharedPath(spark, path)).alias("file_name")
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        file_name,
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    if skip:
        lines = join_lookup(lines, files, ["file_name"], "semi")
    visible = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        file_name
    )
    hidden = files.join(visible, "file_name", "anti").repartition(
        task_count(spark), "file_name"
    )
    ordered = sort_ascending(lines, "file_name", "block", "read_order").drop(
        "block", "read_order"
    )
    numbered = number_saved_rows(
        materialize(ordered, "lines"), ["file_name"], "line_no"
    )
    hidden_lines = hidden.mapInArrow(_stream_lines, _LINE_SCHEMA)
    return materialize(hidden_lines, "lines").unionByName(numbered)


def _stream_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        with TextIOWrapper(
            open_file(file["file_path"]), "utf-8-sig", "replace"
        ) as reader:
            lines = (
                {
                    "file_name": file["file_name"],
                    "line_no": line_no,
                    "line_text": line.removesuffix("\n"),
                }
                for line_no, line in enumerate(reader, 1)
            )
            yield from map(
                pa.RecordBatch.from_pylist, map(list, batched(lines, _LINES_PER_BATCH))
            )
