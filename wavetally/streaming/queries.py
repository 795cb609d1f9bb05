"""Entry points that run each streaming job over all available input in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wavetally.presets import REPORT_DAY, REPORT_WAVES
from wavetally.sources.tables import JOURNAL, SERVICES, WORKBOOK_FILES, stream_table
from wavetally.streaming.alerts import CancellationAlerts
from wavetally.streaming.journal import FirstCancellations, PayerStates
from wavetally.streaming.live_detail import LiveDetail
from wavetally.streaming.load_monitor import LoadMonitor
from wavetally.streaming.snapshot_diff import SnapshotDiff
from wavetally.streaming.workbook_inbox import WorkbookInbox
from wavetally.workspace import generate_unique_path


def stream_first_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each account's first cancellation from the journal stream."""
    job = FirstCancellations(
        spark, generate_unique_path(spark, "first-cancellations"), REPORT_WAVES
    )
    return job.catch_up(stream_table(spark, data_dir, JOURNAL))


def stream_payer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each payer's current migration state from the journal stream."""
    job = PayerStates(spark, generate_unique_path(spark, "payer-states"))
    return job.catch_up(stream_table(spark, data_dir, JOURNAL))


def stream_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each incoming snapshot against the previous snapshot."""
    job = SnapshotDiff(spark, generate_unique_path(spark, "snapshot-diff"))
    diff_df = job.catch_up(stream_table(spark, data_dir, SERVICES))
    return diff_df.select(
        "report_day", "service_id", "kind", "sloupec", "old_value", "new_value"
    )


def stream_service_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the per-payer Detail sheet from the service and journal streams."""
    job = LiveDetail(
        spark, generate_unique_path(spark, "live-detail"), REPORT_WAVES, REPORT_DAY
    )
    return job.catch_up(
        *(stream_table(spark, data_dir, table) for table in (SERVICES, JOURNAL))
    )


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, distinct, late and missing-key rows per wave and ingestion hour."""
    job = LoadMonitor(spark, generate_unique_path(spark, "load-monitor"))
    return job.catch_up(stream_table(spark, data_dir, SERVICES))


def stream_cancellation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service rows reported as active within two days after their payer's cancellation."""
    job = CancellationAlerts(spark, generate_unique_path(spark, "alerts"))
    return job.catch_up(
        *(stream_table(spark, data_dir, table) for table in (SERVICES, JOURNAL))
    )


def stream_workbook_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the payers in each incoming workbook with those in the previous export."""
    job = WorkbookInbox(spark, generate_unique_path(spark, "inbox"))
    return job.catch_up(stream_table(spark, data_dir, WORKBOOK_FILES))
