"""Entry points that run the journal jobs against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wavetally.plans.journal import cancellations, identity, progress
from wavetally.presets import REPORT_DAY
from wavetally.sources.tables import JOURNAL, WAVES, read_table, read_tables


def wave_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count done, failed, cancelled and in-progress payers per wave and report day."""
    return progress.wave_progress(*read_tables(spark, data_dir, JOURNAL, WAVES))


def stalled_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unfinished payers with no state change for at least a week as of the report day."""
    return progress.stalled_payers(read_table(spark, data_dir, JOURNAL), REPORT_DAY)


def payer_state_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods each payer spent in each state."""
    return progress.payer_state_periods(read_table(spark, data_dir, JOURNAL))


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payer state transitions per wave."""
    return progress.state_transitions(read_table(spark, data_dir, JOURNAL))


def wave_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payers moved between each pair of waves."""
    return progress.wave_moves(read_table(spark, data_dir, JOURNAL))


def reversed_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancelled accounts that later appear in a non-cancelled state."""
    return cancellations.reversed_cancellations(read_table(spark, data_dir, JOURNAL))


def missed_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellations that the reports miss or date late due to case or whitespace."""
    return cancellations.missed_cancellations(read_table(spark, data_dir, JOURNAL))


def cancellation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and cumulative cancellations per wave and day."""
    return cancellations.cancellation_curve(read_table(spark, data_dir, JOURNAL))


def cancellation_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wave's share of uncancelled payers, by days since their first journal entry."""
    return cancellations.cancellation_survival(read_table(spark, data_dir, JOURNAL))


def payer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payer groups linked by shared references, with wave and cancellation counts."""
    return identity.payer_identity_groups(read_table(spark, data_dir, JOURNAL))
