"""Streaming comparison of payers between consecutive workbook exports in the same folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from wavetally.functions.values import filled
from wavetally.operators.joins import join_lookup
from wavetally.operators.sequences import find_hot_keys, with_neighbours
from wavetally.plans.workbooks import PAYER_HEADER
from wavetally.sources.keyed import KeyedTable
from wavetally.sources.stored import StoredTable
from wavetally.sources.workbooks import (
    FILE_KEY,
    get_cell_by_header,
    decode_sheets,
    header_pattern,
)
from wavetally.streaming.job import StreamingJob, append_once
from wavetally.workspace import materialize

FOLDER_BUCKETS = 16


class WorkbookInbox(StreamingJob):
    """Count each workbook's payers and how many are new or missing since the previous workbook.

    Workbooks are ordered by file name, not arrival time, so a late export also updates the next
    workbook's row. Each file is decoded once. Payers are partitioned by batch number, so a
    comparison reads only the partitions that contain its two files.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path, KeyedTable(spark, f"{path}/comparisons", FILE_KEY))
        folder_bucket = pmod(xxhash64("folder"), lit(FOLDER_BUCKETS))
        self._files = StoredTable(spark, f"{path}/files", folder_bucket)
        self._payers = StoredTable(
            spark, f"{path}/payers", col("batch_no"), clustered=True
        )

    def unreadable(self) -> DataFrame:
        """Return the workbooks that could not be processed, with the reason in `problem`."""
        return self._files.read().filter(filled("problem")).select(*FILE_KEY, "problem")

    def prepare(self, files_df: DataFrame) -> DataFrame:
        payer_cell = get_cell_by_header(col("cells"), PAYER_HEADER)
        missing_header_error = when(payer_cell.isNull(), f"no {PAYER_HEADER} header")
        return decode_sheets(files_df, headers=header_pattern(PAYER_HEADER)).select(
            *FILE_KEY,
            coalesce("problem", missing_header_error).alias("problem"),
            concat(payer_cell["kind"], lit(" "), payer_cell["value"]).alias("payer"),
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        df = materialize(batch_df.distinct(), "inbox-rows").withColumn(
            "batch_no", lit(batch_no)
        )
        files_df = df.groupBy(*FILE_KEY, "problem", "batch_no").agg(
            count("payer").alias("payers")
        )
        append_once(self._payers, df.filter(filled("payer")).drop("problem"), batch_no)
        append_once(self._files, files_df, batch_no)

        affected_pairs_df = materialize(self._links_changed_by(batch_no), "inbox-links")
        shared_counts_df = self._shared_payers(
            affected_pairs_df.filter(filled("before"))
        )
        shared_count = when(filled("before"), coalesce("shared", lit(0)))
        self.table.upsert(
            affected_pairs_df.join(shared_counts_df, list(FILE_KEY), "left").select(
                *FILE_KEY,
                "payers",
                col("before.file_name").alias("previous_file"),
                (col("payers") - shared_count).alias("new_payers"),
                (col("before.payers") - shared_count).alias("missing_payers"),
            )
        )

    def _links_changed_by(self, batch_no: int) -> DataFrame:
        """Pair the batch's workbooks and their successors with the previous workbook (`before`)."""
        valid_df = self._files.read(self._files.last_written).filter(~filled("problem"))
        file_summary = struct("file_name", "payers", "batch_no")
        hot_folders = find_hot_keys(valid_df, "folder")
        pairs_df = with_neighbours(
            valid_df, "folder", ["file_name"], file_summary, hot_folders
        )
        affected_pairs_df = pairs_df.filter(
            greatest("batch_no", "before.batch_no") == batch_no
        )
        return affected_pairs_df.select(
            *FILE_KEY, "payers", file_summary.alias("itself"), "before"
        )

    def _shared_payers(self, pairs_df: DataFrame) -> DataFrame:
        pair_files_df = pairs_df.select(
            "folder",
            col("file_name").alias("later_file"),
            inline(array("itself", "before")),
        )
        payers_df = self._payers.read(self._payers.parts_of(pair_files_df)).drop(
            "batch_no"
        )
        return (
            join_lookup(payers_df, pair_files_df, FILE_KEY)
            .groupBy("payer", "folder", "later_file")
            .count()
            .groupBy("folder", col("later_file").alias("file_name"))
            .agg(count_if(col("count") == 2).alias("shared"))
        )
