"""Incremental daily change log that handles partial and out-of-order snapshots."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from wavetally.functions.values import filled
from wavetally.plans.daily import daily_services
from wavetally.plans.snapshots.changes import (
    change_log,
    change_log_store,
    content_columns,
)
from wavetally.sources.stored import StoredTable
from wavetally.sources.tables import literal_table
from wavetally.streaming.job import StreamingJob, append_once


class SnapshotDiff(StreamingJob):
    """Store each daily snapshot and its diff against the previous snapshot.

    A micro-batch recomputes only the diffs that involve one of its report days. A late snapshot
    therefore also corrects the next snapshot's diff, which was computed against an older one.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path, change_log_store(spark, f"{path}/differences"))
        report_day = to_date("report_date")
        self.snapshots = StoredTable(
            spark, f"{path}/snapshots", report_day, clustered=True
        )

    def prepare(self, services_df: DataFrame) -> DataFrame:
        return services_df.filter(filled("service_id", "report_date"))

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        append_once(self.snapshots, batch_df, batch_no)
        batch_days = set(self.snapshots.last_written)
        pairs = [
            pair
            for pair in pairwise(self.snapshots.parts)
            if batch_days.intersection(pair)
        ]
        days_to_read = sorted({day for pair in pairs for day in pair})
        affected_days = [day for _, day in pairs]

        daily_df = daily_services(
            self.snapshots.read(days_to_read), content_columns(batch_df)
        )
        days_df = literal_table(
            daily_df.sparkSession, zip(days_to_read), "report_day date"
        )
        is_affected = col("report_day").cast("string").isin(affected_days)
        self.table.replace(
            change_log(daily_df, days_df).filter(is_affected), affected_days
        )
