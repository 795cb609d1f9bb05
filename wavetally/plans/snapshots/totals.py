"""Daily metrics for the teams that run the waves: volumes, fees and priority worklists."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from wavetally.functions.aggregates import MONEY_TOTAL_TYPE, sum_money
from wavetally.functions.values import filled
from wavetally.operators.columns import explode_records
from wavetally.operators.grouping import top_n_per_group
from wavetally.plans.daily import daily_services, align_consecutive_days, snapshot_days

# Maps each rollup level to the grouping column it adds to its parent level.
_LEVELS = {
    "day": "report_day",
    "wave": "wave_id",
    "type": "service_type",
    "state": "service_state",
}


def wave_rollup(services: DataFrame) -> DataFrame:
    """Roll up service counts, payer counts and monthly fees by day, wave, service type and state.

    Distinct payer counts are not additive, so a plain rollup would shuffle every payer once per
    level. Instead, only a payer's first row in each group is flagged at every level. The flags are
    additive, so only the small finest-grain aggregate has to be rolled up.
    """
    columns = list(_LEVELS.values())
    grouping_sets = {level: columns[:depth] for depth, level in enumerate(_LEVELS, 1)}
    payer_totals_df = (
        daily_services(services, [*columns[1:], "platce_id", "fee"])
        .groupBy("platce_id", *columns)
        .agg(count("*").alias("services"), F.sum("fee").alias("fee"))
    )
    payer_day_window = Window.partitionBy("platce_id", "report_day").orderBy(
        *columns[1:]
    )
    payer_flags = {}
    is_first = row_number().over(payer_day_window) == 1
    for level, column in _LEVELS.items():
        is_first |= ~col(column).eqNullSafe(lag(column).over(payer_day_window))
        payer_flags[level] = is_first & filled("platce_id")
    finest_grain_df = (
        payer_totals_df.withColumns(payer_flags)
        .groupBy(*columns)
        .agg(
            F.sum("services").alias("services"),
            F.sum("fee").alias("fee"),
            *(count_if(level).alias(level) for level in _LEVELS),
        )
    )
    subtotals = [
        struct(
            lit(level).alias("level"),
            *(when(lit(name in group_cols), col(name)).alias(name) for name in columns),
            col(level).alias("payers"),
        )
        for level, group_cols in grouping_sets.items()
    ]
    return (
        explode_records(finest_grain_df, ["services", "fee"], subtotals)
        .groupBy("level", *columns)
        .agg(
            F.sum("services").alias("services"),
            F.sum("payers").alias("payers"),
            sum_money("fee").alias("fee_total"),
        )
    )


def severity_worklist(services: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top payers per wave and day by severity, count and fees of flagged services."""
    daily_df = daily_services(services, ["wave_id", "platce_id", "zavaznost", "fee"])
    payers_df = (
        daily_df.filter((col("zavaznost") > 0) & filled("wave_id", "platce_id"))
        .groupBy("wave_id", "report_day", "platce_id")
        .agg(
            F.max("zavaznost").alias("top_severity"),
            count("*").alias("flagged_services"),
            sum_money("fee").alias("fee_total"),
        )
    )
    ranking_cols = ["top_severity", "flagged_services", "fee_total"]
    order_by = [*map(desc, ranking_cols), asc("platce_id")]
    return top_n_per_group(
        payers_df, ["wave_id", "report_day"], order_by, top_n
    ).select("wave_id", "report_day", "place", "platce_id", *ranking_cols)


def fee_bridge(services: DataFrame) -> DataFrame:
    """Reconcile each wave's monthly fee total between consecutive snapshots.

    opening + added - removed + repriced = closing. A service that changes wave counts as removed
    from the old wave and added to the new one.
    """
    aligned_df = align_consecutive_days(
        daily_services(services, ["wave_id", "fee"]), snapshot_days(services)
    )
    is_same_wave = col("old_row.wave_id").eqNullSafe(col("new_row.wave_id"))
    is_retained = filled("old_row", "new_row") & is_same_wave
    unpivoted_df = explode_records(
        aligned_df,
        ["report_day", is_retained.alias("stays")],
        [
            col(row).withField("is_old", lit(row == "old_row"))
            for row in ("old_row", "new_row")
        ],
    )
    is_old = col("is_old")
    is_retained = col("stays")

    def sum_fees(condition: Column) -> Column:
        return sum_money(when(condition, col("fee")))

    return unpivoted_df.groupBy("wave_id", "report_day").agg(
        sum_fees(is_old).alias("opening"),
        sum_fees(~is_old & ~is_retained).alias("added"),
        sum_fees(is_old & ~is_retained).alias("removed"),
        (sum_fees(~is_old & is_retained) - sum_fees(is_old & is_retained))
        .cast(MONEY_TOTAL_TYPE)
        .alias("repriced"),
        sum_fees(~is_old).alias("closing"),
    )
