"""Standalone queries that each apply one operator to full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wavetally.operators import columns, diff, filters, grouping, joins, sequences
from wavetally.presets import REPORT_DAY, REPORT_WAVES
from wavetally.sources.tables import (
    JOURNAL,
    NEW_EXPORT,
    OLD_EXPORT,
    SERVICES,
    read_table,
    read_tables,
)
from wavetally.vocabulary import ACCOUNT_KEY_COLUMNS

_PAYER_KEY = ["platce_id"]


def _read_exports(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, OLD_EXPORT, NEW_EXPORT)


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only four journal columns, renaming the payer ID to match the snapshots."""
    payer_id = col("id_platce").alias("platce_id")
    return read_table(spark, data_dir, JOURNAL).select(
        payer_id, "wave_id", "report_date", "stav"
    )


def drop_ignored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old export without its metadata columns."""
    return columns.drop_ignored(read_table(spark, data_dir, OLD_EXPORT))


def tag_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old export with its table name in a source column."""
    return columns.tag_source(read_table(spark, data_dir, OLD_EXPORT), OLD_EXPORT)


def select_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select columns from the new export, with nulls for one that exists only in the old export."""
    column_names = ["platce_id", "sales_channel", "legacy_code"]
    return columns.select_or_null(read_table(spark, data_dir, NEW_EXPORT), column_names)


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both exports by column name, reconciling their schema differences."""
    return columns.union_by_name(
        *map(columns.blank_nans, _read_exports(spark, data_dir))
    )


def filter_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journal rows dated on or after the report day."""
    return filters.filter_since(read_table(spark, data_dir, JOURNAL), REPORT_DAY)


def filter_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journal rows in the report waves."""
    return filters.filter_waves(read_table(spark, data_dir, JOURNAL), REPORT_WAVES)


def filter_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journal rows in the cancelled state."""
    return filters.filter_state(read_table(spark, data_dir, JOURNAL))


def count_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the service rows dated on or after the report day."""
    return grouping.count_since(read_table(spark, data_dir, SERVICES), REPORT_DAY)


def earliest_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest report date for each account in the journal."""
    journal = read_table(spark, data_dir, JOURNAL)
    return grouping.earliest_by(
        journal, ACCOUNT_KEY_COLUMNS, "report_date", "first_reported"
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct payer IDs in the journal."""
    return grouping.distinct_keys(read_table(spark, data_dir, JOURNAL), ["id_platce"])


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the journal by report date and report ID, nulls last."""
    journal = read_table(spark, data_dir, JOURNAL)
    return sequences.sort_ascending(journal, "report_date", "report_id")


def exclude_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service rows whose payer is NOT IN the payers ever cancelled in the same wave."""
    services, journal = read_tables(spark, data_dir, SERVICES, JOURNAL)
    cancelled = filters.filter_state(journal)
    return joins.exclude_not_in(
        services, cancelled, "platce_id", "id_platce", within=["wave_id"]
    )


def only_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the old export whose payer is missing from the new export."""
    return joins.only_in(*_read_exports(spark, data_dir), _PAYER_KEY)


def common_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payer IDs present in both exports."""
    return joins.common_keys(*_read_exports(spark, data_dir), _PAYER_KEY)


def align_on_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new tariff and fee for payers with exactly one row in each export."""
    aligned = diff.align_unique_keys(*_read_exports(spark, data_dir), _PAYER_KEY)
    value_cols = (
        col(f"{side}_row.{name}").alias(f"{side}_{name}")
        for name in ("tariff", "fee")
        for side in ("old", "new")
    )
    return aligned.select(*_PAYER_KEY, *value_cols)


def values_differ(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which compared columns differ for payers with exactly one row in each export."""
    aligned = diff.align_unique_keys(*_read_exports(spark, data_dir), _PAYER_KEY)
    return aligned.select(
        *_PAYER_KEY, *(p.differs.alias(p.name) for p in diff.cell_pairs(aligned))
    )


def unpivot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the compared old and new values for payers with exactly one row in each export."""
    return diff.unpivot_pairs(
        diff.align_unique_keys(*_read_exports(spark, data_dir), _PAYER_KEY), _PAYER_KEY
    )
