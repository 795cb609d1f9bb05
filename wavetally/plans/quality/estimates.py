"""Approximate metrics from single-pass sketches, which shuffle only fixed-size summaries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    unix_date,
)

from wavetally.functions.dates import seconds_between
from wavetally.plans.daily import filter_dated_rows
from wavetally.session import task_count
from wavetally.sources.stored import StoredTable
from wavetally.workspace import materialize

# Sketches with 2**14 entries have a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000
DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def payer_sketches(services: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of payer IDs per wave and day, at most 8 kB each."""
    dated_df = filter_dated_rows(services, "wave_id", "platce_id")
    sketch = hll_sketch_agg("platce_id", SKETCH_BITS)
    return dated_df.groupBy("wave_id", "report_day").agg(sketch.alias("sketch"))


def sketch_store(spark: SparkSession, path: str) -> StoredTable:
    """Return the payer sketch table, partitioned by report day."""
    return StoredTable(spark, path, col("report_day"))


def distinct_payers(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct payer counts per wave."""
    wave_window = Window.partitionBy("wave_id").orderBy(unix_date("report_day"))

    def estimate_payers(frame_start: int) -> Column:
        merged = hll_union_agg("sketch").over(
            wave_window.rangeBetween(frame_start, Window.currentRow)
        )
        # Until a sketch has been merged with another, its estimate depends on the row order.
        return hll_sketch_estimate(hll_union(merged, col("sketch")))

    return sketches.select(
        "wave_id",
        "report_day",
        estimate_payers(Window.currentRow).alias("day_payers"),
        estimate_payers(-6).alias("week_payers"),
        estimate_payers(Window.unboundedPreceding).alias("total_payers"),
    )


def snapshot_overlap(services: DataFrame) -> DataFrame:
    """Estimate the number of common, missing and new services for every pair of days.

    Theta sketches support intersection and difference, so no row-level comparison is needed.
    """
    sketches = materialize(
        filter_dated_rows(services, "service_id")
        .groupBy("report_day")
        .agg(theta_sketch_agg("service_id", SKETCH_BITS).alias("sketch")),
        "day-sketches",
    )
    days = sketches.agg(collect_set("report_day").alias("days"))
    later_days = F.filter("days", lambda day: day > col("old_day"))
    day_pairs = (
        days.withColumn("old_day", explode("days"))
        .repartition(task_count(services.sparkSession), "old_day")
        .withColumn("new_day", explode(later_days))
        .join(sketches.toDF("old_day", "old"), "old_day")
        .join(sketches.toDF("new_day", "new"), "new_day")
    )
    return day_pairs.select(
        "old_day",
        "new_day",
        theta_sketch_estimate(theta_intersection("old", "new")).alias(
            "common_services"
        ),
        theta_sketch_estimate(theta_difference("old", "new")).alias("missing_services"),
        theta_sketch_estimate(theta_difference("new", "old")).alias("new_services"),
    )


def delay_quantiles(services: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 ingestion delay per wave, in seconds."""
    delay = seconds_between(col("report_date"), col("loaded_at")).cast("double")
    quantiles = percentile_approx(delay, list(DELAY_QUANTILES.values()), RANK_ACCURACY)
    return (
        filter_dated_rows(services)
        .groupBy("wave_id")
        .agg(
            count("*").alias("row_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )
