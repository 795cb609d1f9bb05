"""Load entry points. Each reads a data directory and writes a new table in a working directory."""

from pyspark.sql import DataFrame, SparkSession

from wavetally.operators.filters import filter_before, filter_since
from wavetally.plans.loads import current_services, journal_files
from wavetally.plans.loads.history import ServiceHistory
from wavetally.plans.loads.snapshot_store import SnapshotStore
from wavetally.presets import REPORT_DAY
from wavetally.sources.tables import (
    JOURNAL,
    JOURNAL_LINES,
    SERVICES,
    WAVES,
    read_table,
    read_tables,
)
from wavetally.workspace import generate_unique_path

CATCH_UP_BATCH_DAYS = 14


def journal_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new entries from the journal files to a stored journal and return each line's status."""
    journal, lines = read_tables(spark, data_dir, JOURNAL, JOURNAL_LINES)
    store = journal_files.JournalStore(spark, generate_unique_path(spark, "journal"))
    store.start_from(journal)
    return store.ingest(lines)


def first_cancellation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store first cancellations, upsert those from the journal files and return the changes."""
    journal, lines = read_tables(spark, data_dir, JOURNAL, JOURNAL_LINES)
    store = journal_files.cancellation_store(
        spark, generate_unique_path(spark, "cancellations")
    )
    journal_files.merge_cancellations(journal, store)
    before = store.read()
    journal_files.merge_cancellations(journal_files.parse_lines(lines), store)
    return journal_files.cancellation_updates(before, store.read())


def snapshot_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store all service rows, then return totals by day and outcome."""
    store = SnapshotStore(spark, generate_unique_path(spark, "snapshots"))
    store.load(*read_tables(spark, data_dir, SERVICES, WAVES))
    return store.totals()


def current_services_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert service rows in 14-day batches into a table of each service's latest record."""
    store = current_services.current_services_store(
        spark, generate_unique_path(spark, "current-services")
    )
    services = read_table(spark, data_dir, SERVICES)
    current_services.upsert_by_arrival(services, store, CATCH_UP_BATCH_DAYS)
    return store.read()


def service_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history from rows loaded before the report day, then merge the rest."""
    services = read_table(spark, data_dir, SERVICES)
    history = ServiceHistory(spark, generate_unique_path(spark, "history"))
    history.merge(filter_before(services, REPORT_DAY, "loaded_at"))
    history.merge(filter_since(services, REPORT_DAY, "loaded_at"))
    return history.versions.read()
