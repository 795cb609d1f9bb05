"""Row volume checks per load and per payer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lead,
    percentile,
    sequence,
    when,
)

from wavetally.functions.dates import previous_day
from wavetally.functions.values import filled
from wavetally.operators.joins import join_lookup
from wavetally.plans.daily import filter_dated_rows, daily_window


def load_audit(
    services: DataFrame, baseline_days: int = 7, tolerance: float = 0.25
) -> DataFrame:
    """Compare each wave's daily row count with the rolling median of the preceding days.

    The status is 'missing', 'first' (no baseline yet), 'low' (e.g. a partial load), 'high' (e.g. a
    duplicated load) or 'normal'. The median keeps one outlier from distorting later baselines.
    """
    metrics = {
        "row_count": count("*"),
        "distinct_rows": count_distinct("report_id"),
        "services": count_distinct("service_id"),
    }
    loads = (
        filter_dated_rows(services, "wave_id")
        .groupBy("wave_id", "report_day")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    wave_window = daily_window("wave_id")
    gap_end = coalesce(previous_day(lead("report_day").over(wave_window)), "report_day")
    is_load_day = col("day") == col("report_day")
    daily_counts = (
        loads.withColumn("quiet_until", gap_end)
        .withColumn("day", explode(sequence("report_day", "quiet_until")))
        .select(
            "wave_id",
            col("day").alias("report_day"),
            *(
                when(is_load_day, col(name)).otherwise(0).alias(name)
                for name in metrics
            ),
        )
    )
    median = percentile("row_count", 0.5).over(
        wave_window.rowsBetween(-baseline_days, -1)
    )
    row_count = col("row_count")
    baseline = col("baseline")
    status = (
        when(row_count == 0, "missing")
        .when(baseline.isNull(), "first")
        .when(row_count < (1 - tolerance) * baseline, "low")
        .when(row_count > (1 + tolerance) * baseline, "high")
        .otherwise("normal")
    )
    return daily_counts.withColumn("baseline", median).withColumn("status", status)


def heavy_payers(services: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return payers with at least `min_percent` of a wave's service rows, using exact counts."""
    payer_counts = (
        services.filter(filled("wave_id", "platce_id"))
        .groupBy("wave_id", "platce_id")
        .agg(count("*").alias("payer_rows"))
    )
    wave_totals = payer_counts.groupBy("wave_id").agg(
        F.sum("payer_rows").alias("wave_rows")
    )
    is_heavy_hitter = col("payer_rows") * 100 >= col("wave_rows") * min_percent
    return join_lookup(
        payer_counts, wave_totals, ["wave_id"], also=is_heavy_hitter
    ).select("wave_id", "platce_id", "wave_rows", "payer_rows")
