"""Entry points that run data quality checks on the service table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wavetally.plans.quality import estimates, profiles, volumes
from wavetally.sources.tables import SERVICES, read_table
from wavetally.workspace import generate_unique_path


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each wave's missing, partial and duplicated loads against the preceding week."""
    return volumes.load_audit(read_table(spark, data_dir, SERVICES))


def heavy_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payers that account for at least 1% of a wave's service rows."""
    return volumes.heavy_payers(read_table(spark, data_dir, SERVICES))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's daily null count, distinct count and max string length."""
    return profiles.column_profile(read_table(spark, data_dir, SERVICES))


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each wave's types, states, tariffs and fees between snapshots."""
    return profiles.distribution_drift(read_table(spark, data_dir, SERVICES))


def key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate which candidate keys uniquely identify a service row within a load."""
    return profiles.key_discovery(read_table(spark, data_dir, SERVICES))


def approx_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a payer sketch per wave and day, and estimate daily, weekly and total payers."""
    store = estimates.sketch_store(spark, generate_unique_path(spark, "payer-sketches"))
    store.replace(estimates.payer_sketches(read_table(spark, data_dir, SERVICES)))
    return estimates.distinct_payers(store.read())


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of services shared by each pair of snapshot days."""
    return estimates.snapshot_overlap(read_table(spark, data_dir, SERVICES))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion delay quantiles for each wave's service rows."""
    return estimates.delay_quantiles(read_table(spark, data_dir, SERVICES))
