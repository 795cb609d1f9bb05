"""Diagnostics for rows missing from a service report: excluded payers and stale waves."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from wavetally.functions.dates import start_of_day
from wavetally.functions.values import filled
from wavetally.operators.filters import filter_since, filter_state
from wavetally.operators.joins import join_lookup
from wavetally.plans.reports.services import effective_cutoff


def excluded_services(
    services: DataFrame, journal: DataFrame, as_of: date
) -> DataFrame:
    """Return payers in Souhrn but not in Detail of each per-wave report, with the reason.

    The reason is 'cancelled' for a cancelled payer, 'null_payer' for a null payer in a wave with
    cancellations, or 'blocked' when a cancellation with a null payer excludes the whole wave.
    """
    cutoff = effective_cutoff(services, as_of)
    payer_counts = (
        filter_since(services, cutoff)
        .groupBy("wave_id", "platce_id")
        .agg(count("*").alias("service_rows"))
    )
    cancelled_payers = (
        filter_state(filter_since(journal, cutoff))
        .groupBy("wave_id", col("id_platce").alias("platce_id"))
        .agg(F.min("report_date").alias("cancelled_at"))
    )
    is_null_payer = col("platce_id").isNull()
    blocked_flags = cancelled_payers.groupBy("wave_id").agg(
        bool_or(is_null_payer).alias("blocked")
    )
    reason = (
        when(filled("cancelled_at"), "cancelled")
        .when(is_null_payer, "null_payer")
        .when(col("blocked"), "blocked")
    )
    flagged_payers = join_lookup(payer_counts, blocked_flags, ["wave_id"])
    return (
        join_lookup(flagged_payers, cancelled_payers, ["platce_id", "wave_id"], "left")
        .select(
            "wave_id",
            "platce_id",
            reason.alias("reason"),
            "service_rows",
            "cancelled_at",
        )
        .filter(filled("reason"))
    )


def wave_freshness(services: DataFrame, waves: DataFrame, as_of: date) -> DataFrame:
    """Classify the data freshness of each wave's report.

    The cutoff is computed across all waves, so one fresh wave can leave a delayed one with an empty
    report. Such a wave is 'stale'; one that uses the previous day's load is 'fallback'.
    """
    cutoff = effective_cutoff(services, as_of)
    wave_stats = (
        services.filter(filled("wave_id"))
        .groupBy("wave_id")
        .agg(
            F.max("report_date").alias("last_report"),
            count_if(col("report_date") >= start_of_day(cutoff)).alias("current_rows"),
        )
    )
    catalog = waves.select(
        col("id").alias("wave_id"), "description", lit(True).alias("listed")
    )
    last_report = col("last_report")
    status = (
        when(last_report.isNull(), "empty")
        .when(last_report >= start_of_day(as_of), "fresh")
        .when(last_report >= start_of_day(cutoff), "fallback")
        .otherwise("stale")
    )
    return wave_stats.join(catalog, "wave_id", "full").select(
        "wave_id",
        filled("listed").alias("in_catalog"),
        "description",
        lit(cutoff).alias("cutoff"),
        "last_report",
        coalesce("current_rows", lit(0)).alias("current_rows"),
        status.alias("status"),
    )
