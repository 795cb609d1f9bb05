"""Comparison queries over the two exports in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wavetally.operators import diff
from wavetally.plans.exports import PAYER_KEY, agreement, comparison, rekeying
from wavetally.plans.exports.sync import ExportReplica
from wavetally.sources.tables import NEW_EXPORT, OLD_EXPORT, read_tables, table_path
from wavetally.vocabulary import REFERENCE_COLUMNS, SOURCE_HEADER
from wavetally.workspace import generate_unique_path

EXPORTS = (OLD_EXPORT, NEW_EXPORT)
MANUAL_ENTRY_COLUMNS = (
    *REFERENCE_COLUMNS,
    "payer_name",
    "service_state",
    "tariff",
    "note",
    "fee",
    "speed_mbps",
)


def compare_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the comparison report for the two exports and read back its findings."""
    old_path, new_path = (table_path(data_dir, table) for table in EXPORTS)
    report = comparison.compare_exports(
        spark, old_path, new_path, generate_unique_path(spark, "comparisons")
    )
    return report.findings(spark)


def diff_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rows of payers present in only one export, with the columns of both."""
    unmatched = diff.diff_rows(
        *read_tables(spark, data_dir, *EXPORTS), PAYER_KEY, labels=EXPORTS
    )
    return unmatched.withColumnRenamed(SOURCE_HEADER, SOURCE_HEADER.lower())


def diff_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed cells for payers with exactly one row in each export."""
    return diff.diff_cells(*read_tables(spark, data_dir, *EXPORTS), PAYER_KEY)


def column_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-column agreement counts between the exports."""
    return agreement.column_agreement(*read_tables(spark, data_dir, *EXPORTS))


def sampled_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's change rate from a random 10% sample of payers."""
    return agreement.sampled_change_rate(*read_tables(spark, data_dir, *EXPORTS))


def change_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of columns that change together, with a payer count for each."""
    return agreement.change_patterns(*read_tables(spark, data_dir, *EXPORTS))


def tolerant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify changes to names, references and amounts as real or cosmetic."""
    return agreement.tolerant_diff(
        *read_tables(spark, data_dir, *EXPORTS), MANUAL_ENTRY_COLUMNS
    )


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate payer keys in either export, and whether their rows conflict."""
    return agreement.repeated_keys(*read_tables(spark, data_dir, *EXPORTS))


def rekeyed_payer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of missing and new payers that may be the same payer under different IDs."""
    return rekeying.rekeyed_payer_candidates(*read_tables(spark, data_dir, *EXPORTS))


def export_sync_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the old export, sync it to the new one and return the action applied to each payer."""
    replica = ExportReplica(spark, generate_unique_path(spark, "export-copy"))
    return replica.synchronise(*read_tables(spark, data_dir, *EXPORTS))
