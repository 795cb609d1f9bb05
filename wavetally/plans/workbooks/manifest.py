"""Checksum manifest of an export archive, used to detect duplicate, modified and missing files."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, sha2, struct, when

from wavetally.functions.values import filled
from wavetally.operators.joins import join_lookup
from wavetally.session import task_count
from wavetally.sources.stored import StoredTable
from wavetally.sources.trees import open_file
from wavetally.sources.workbooks import FILE_KEY, file_size
from wavetally.workspace import materialize


class ArchiveManifest:
    """Stores the latest manifest in `files` and the change history of all scans in `changes`."""

    def __init__(self, spark: SparkSession, path: str):
        self.files = StoredTable(spark, f"{path}/files", lit("all"))
        self.changes = StoredTable(spark, f"{path}/changes", col("scan_no"))

    def scan(self, archive_df: DataFrame) -> DataFrame:
        """Write the manifest and return the files 'added', 'altered' or 'lost' since the last scan.

        Files are not parsed, and all are included regardless of name or size. Each manifest entry
        records the number of `copies` in the archive and the location of the earliest one.
        """
        manifest_df = _with_duplicate_info(
            materialize(_compute_checksums(archive_df), "checksums")
        )
        previous_df = self.files.read() if self.files.exists else manifest_df.limit(0)
        scan_no = self.files.version + 1
        changes_df = _diff_manifests(previous_df, manifest_df).withColumn(
            "scan_no", lit(scan_no)
        )
        self.changes.replace(changes_df, [str(scan_no)])
        self.files.replace(manifest_df, self.files.parts)
        return self.changes.read([str(scan_no)]).drop("scan_no")


def _compute_checksums(archive_df: DataFrame) -> DataFrame:
    metadata_cols = [
        *FILE_KEY,
        "modified_at",
        file_size(archive_df).alias("size_bytes"),
    ]
    if "file_bytes" in archive_df.columns:
        return archive_df.select(
            *metadata_cols, sha2("file_bytes", 256).alias("checksum")
        )
    repartitioned_df = archive_df.repartition(
        task_count(archive_df.sparkSession), *FILE_KEY
    )
    return repartitioned_df.select(
        *metadata_cols, _streamed_checksum().alias("checksum")
    )


def _streamed_checksum() -> Column:
    def hash_file(path: str) -> str:
        with open_file(path) as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest()

    @arrow_udf("string")
    def checksum(paths: pa.Array) -> pa.Array:
        return pa.array(map(hash_file, paths.to_pylist()), pa.string())

    return checksum("file_path")


def _with_duplicate_info(files_df: DataFrame) -> DataFrame:
    earliest_file = F.min(struct("modified_at", *FILE_KEY))
    duplicate_info_df = files_df.groupBy("checksum").agg(
        count("*").alias("copies"),
        earliest_file["folder"].alias("first_folder"),
        earliest_file["file_name"].alias("first_file"),
    )
    return join_lookup(files_df, duplicate_info_df, ["checksum"])


def _diff_manifests(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    old_df = previous_df.select(*FILE_KEY, col("checksum").alias("old_checksum"))
    new_df = current_df.select(*FILE_KEY, col("checksum").alias("new_checksum"))
    change_type = (
        when(~filled("old_checksum"), "added")
        .when(~filled("new_checksum"), "lost")
        .when(col("old_checksum") != col("new_checksum"), "altered")
    )
    joined_df = old_df.join(new_df, list(FILE_KEY), "full")
    return joined_df.withColumn("change", change_type).filter(filled("change"))
