"""Entry points that run the snapshot jobs on the services table in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wavetally.plans.snapshots import changes, fingerprints, lineage, totals
from wavetally.sources.tables import SERVICES, read_table
from wavetally.workspace import generate_unique_path

COMPARED_DAYS = (date(2026, 3, 6), date(2026, 3, 13))


def compare_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell that changed between two snapshots a week apart."""
    return changes.compare_days(read_table(spark, data_dir, SERVICES), *COMPARED_DAYS)


def daily_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily log of new services, missing services and changed cells."""
    store = changes.change_log_store(spark, generate_unique_path(spark, "change-log"))
    return changes.store_change_log(read_table(spark, data_dir, SERVICES), store)


def top_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common changes per day for each of state, reason, tariff and fee."""
    return changes.top_value_changes(read_table(spark, data_dir, SERVICES))


def flapping_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service values that changed and then reverted in the next snapshot."""
    return changes.flapping_values(read_table(spark, data_dir, SERVICES))


def service_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services that disappeared from the snapshots and later reappeared."""
    return changes.service_gaps(read_table(spark, data_dir, SERVICES))


def payer_bag_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each payer's multiset of services between snapshots, ignoring service IDs."""
    return changes.payer_bag_diff(read_table(spark, data_dir, SERVICES))


def wave_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate services, payers and fees per day, with subtotals by wave, type and state."""
    return totals.wave_rollup(read_table(spark, data_dir, SERVICES))


def severity_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty payers with the most severe findings per wave and day."""
    return totals.severity_worklist(read_table(spark, data_dir, SERVICES))


def fee_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each wave's fee change between snapshots into added, removed and repriced."""
    return totals.fee_bridge(read_table(spark, data_dir, SERVICES))


def fingerprint_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fingerprint per payer bucket and day, and flag those that changed."""
    store = fingerprints.fingerprint_store(
        spark, generate_unique_path(spark, "fingerprints")
    )
    store.replace(fingerprints.fingerprints(read_table(spark, data_dir, SERVICES)))
    return fingerprints.mark_changed(store.read())


def service_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each service through its replacement chain to the original service."""
    return lineage.service_lineage(read_table(spark, data_dir, SERVICES))
