"""Hourly ingestion metrics for service rows: volume, duplicates, late arrivals and missing keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, spark_partition_id, to_date

from wavetally.functions.dates import hour_start, seconds_between
from wavetally.functions.values import filled
from wavetally.session import task_count
from wavetally.sources.stored import StoredTable
from wavetally.streaming.job import StreamingJob, append_once

LATE_AFTER_HOURS = 24


class LoadMonitor(StreamingJob):
    """Count total, distinct, late and missing-key rows per wave and ingestion hour.

    Late and missing-key rows are counted after deduplication. An exact distinct count requires
    every report ID, so the IDs are stored in a narrow table partitioned by ingestion date rather
    than in streaming state. Each micro-batch then reads only the partitions it writes to.
    """

    def __init__(
        self, spark: SparkSession, path: str, late_after_hours: int = LATE_AFTER_HOURS
    ):
        ingestion_date = to_date("hour_start")
        metrics_table = StoredTable(spark, f"{path}/hours", ingestion_date)
        super().__init__(path, metrics_table, late_after_hours=late_after_hours)
        self._arrivals = StoredTable(
            spark, f"{path}/arrivals", ingestion_date, clustered=True
        )
        self._late_after_seconds = late_after_hours * 3600

    def prepare(self, services_df: DataFrame) -> DataFrame:
        delay_seconds = seconds_between(col("report_date"), col("loaded_at"))
        return services_df.select(
            "report_id",
            "wave_id",
            hour_start(col("loaded_at")).alias("hour_start"),
            (delay_seconds > self._late_after_seconds).alias("late"),
            (~filled("platce_id", "service_id")).alias("keyless"),
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        append_once(self._arrivals, batch_df, batch_no)
        delivery_counts_df = (
            _repartition_arrivals(self._arrivals.read(self._arrivals.last_written))
            .groupBy(*batch_df.columns)
            .agg(count("*").alias("deliveries"))
        )
        self.table.replace(
            delivery_counts_df.groupBy("wave_id", "hour_start").agg(
                F.sum("deliveries").alias("row_count"),
                count("*").alias("distinct_rows"),
                count_if("late").alias("late_rows"),
                count_if("keyless").alias("keyless_rows"),
            )
        )


def _repartition_arrivals(arrivals_df: DataFrame) -> DataFrame:
    """Repartition arrivals to limit the distinct rows each task holds in memory when aggregating.

    A stored row takes only a few bytes, so a single scan task can read tens of millions of them.
    Including the input partition ID in the partitioning key also spreads heavily duplicated rows
    across tasks, which reduces skew.
    """
    num_partitions = task_count(arrivals_df.sparkSession)
    return arrivals_df.repartition(num_partitions, "report_id", spark_partition_id())
