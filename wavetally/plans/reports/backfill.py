"""Backfill the Detail sheet for all waves and past days in one pass instead of one report each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_distinct

from wavetally.functions.aggregates import sum_money
from wavetally.operators.filters import filter_state
from wavetally.plans.daily import filter_dated_rows
from wavetally.plans.reports.services import exclude_cancelled_payers
from wavetally.sources.stored import StoredTable
from wavetally.workspace import materialize

_SHEET_KEY = ["wave_id", "report_day"]


def detail_store(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of historical Detail rows, with partitions named `<day>.<wave>`."""
    return StoredTable(spark, path, col("report_day"), col("wave_id"))


def backfill_detail(
    services: DataFrame, journal: DataFrame, store: StoredTable
) -> DataFrame:
    """Write the Detail rows for the days in `services` and return totals for each sheet.

    Each sheet uses only its own wave and day from both tables. Existing partitions for these days
    are overwritten across all waves; other days are left unchanged.
    """
    services = filter_dated_rows(services, "wave_id")
    journal = filter_dated_rows(journal, "wave_id")
    summary_counts = services.groupBy(*_SHEET_KEY).agg(count("*").alias("summary_rows"))
    summary_counts = materialize(summary_counts, "sheets")
    days = tuple(
        str(day) for (day,) in summary_counts.select("report_day").distinct().collect()
    )

    def list_affected_partitions() -> list[str]:
        return [partition for partition in store.parts if partition.startswith(days)]

    store.replace(
        exclude_cancelled_payers(services, journal, _SHEET_KEY),
        list_affected_partitions(),
    )
    detail_totals = (
        store.read(list_affected_partitions())
        .groupBy(*_SHEET_KEY)
        .agg(
            count("*").alias("detail_rows"),
            count_distinct("platce_id").alias("detail_payers"),
            sum_money("fee").alias("detail_fee"),
        )
    )
    blocked_flags = (
        filter_state(journal)
        .groupBy(*_SHEET_KEY)
        .agg(bool_or(col("id_platce").isNull()).alias("blocked"))
    )
    totals = summary_counts.join(detail_totals, _SHEET_KEY, "left").join(
        blocked_flags, _SHEET_KEY, "left"
    )
    return totals.fillna(
        {"detail_rows": 0, "detail_payers": 0, "detail_fee": 0, "blocked": False}
    )
