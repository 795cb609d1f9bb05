"""Cross-check queries over the service and journal tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wavetally.operators.filters import filter_before, filter_since
from wavetally.plans.crosschecks import follow_up, payers, signoff, states
from wavetally.plans.crosschecks.cases import DiscrepancyRegister
from wavetally.presets import REPORT_DAY
from wavetally.sources.tables import JOURNAL, NEW_EXPORT, SERVICES, read_tables
from wavetally.workspace import generate_unique_path


def deactivated_without_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return services last reported as deactivated whose payer never cancelled."""
    return states.deactivated_without_cancellation(
        *read_tables(spark, data_dir, SERVICES, JOURNAL)
    )


def active_after_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return services active after their payer cancelled, with the number of active days."""
    return states.active_after_cancellation(
        *read_tables(spark, data_dir, SERVICES, JOURNAL)
    )


def payer_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every service row with its payer's state as of the report date."""
    return states.payer_state_as_of(*read_tables(spark, data_dir, SERVICES, JOURNAL))


def source_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per day, payers that appear in only one source or have no wave common to both."""
    return payers.source_mismatches(*read_tables(spark, data_dir, SERVICES, JOURNAL))


def reference_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payers with inconsistent customer references or shared accounts."""
    return payers.reference_conflicts(*read_tables(spark, data_dir, SERVICES, JOURNAL))


def overdue_deactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return services of cancelled payers that are overdue for deactivation on the report day."""
    services, journal = read_tables(spark, data_dir, SERVICES, JOURNAL)
    return follow_up.overdue_deactivations(services, journal, REPORT_DAY)


def unfinished_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payers marked done as of the report day that have a pending or suspended service."""
    services, journal = read_tables(spark, data_dir, SERVICES, JOURNAL)
    return follow_up.unfinished_migrations(services, journal, REPORT_DAY)


def discrepancy_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cases from rows loaded before the report day, then merge the rows loaded since."""
    tables = read_tables(spark, data_dir, SERVICES, JOURNAL)
    register = DiscrepancyRegister(spark, generate_unique_path(spark, "discrepancies"))
    for batch_filter in (filter_before, filter_since):
        register.merge(*(batch_filter(df, REPORT_DAY, "loaded_at") for df in tables))
    return register.read()
