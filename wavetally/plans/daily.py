"""Daily views of both sources, used by the trend and change jobs.

A day may be reloaded or corrected, so its latest reported row is kept. Deduplication runs first,
with partial aggregation before the shuffle. That leaves at most one row per day for each service or
payer, so window partitions stay small even for a skewed key with a third of the raw rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    get,
    lag,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from wavetally.functions.dates import report_day
from wavetally.functions.values import filled
from wavetally.operators.columns import columns_except, explode_records
from wavetally.operators.grouping import latest_by


def daily_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by `report_day`."""
    return Window.partitionBy(*keys).orderBy("report_day")


def filter_dated_rows(df: DataFrame, *required: str) -> DataFrame:
    """Keep rows with a report date and values in all `required` columns, and add `report_day`."""
    return df.filter(filled("report_date", *required)).withColumn(
        "report_day", report_day()
    )


def daily_services(services: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `service_id`, `report_day` and `columns` from each service's latest row per day."""
    return latest_by(
        filter_dated_rows(services, "service_id"), ["service_id", "report_day"], columns
    )


def daily_entries(journal: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `id_platce`, `report_day` and `columns` from each payer's latest entry per day."""
    return latest_by(
        filter_dated_rows(journal, "id_platce"), ["id_platce", "report_day"], columns
    )


def snapshot_days(services: DataFrame) -> DataFrame:
    """Return each distinct `report_day` on which any service was reported."""
    return filter_dated_rows(services, "service_id").select("report_day").distinct()


def with_calendar(df: DataFrame, days: DataFrame) -> DataFrame:
    """Add each row's day index (`day_no`), `previous_day` and `next_day` within `days`."""
    sorted_days = days.agg(sort_array(collect_set("report_day")).alias("days"))
    calendar = sorted_days.select(
        "days", posexplode("days").alias("day_no", "report_day")
    ).select(
        "report_day",
        "day_no",
        get("days", col("day_no") - 1).alias("previous_day"),
        get("days", col("day_no") + 1).alias("next_day"),
    )
    # Safe to broadcast: at most one row per calendar day, regardless of table size.
    return df.join(broadcast(calendar), "report_day")


def align_consecutive_days(daily: DataFrame, days: DataFrame) -> DataFrame:
    """Align each day of `daily_services` with the preceding day in `days`, in a single pass.

    Returns `service_id`, `report_day`, `previous_day` and the structs `old_row` and `new_row`. One
    struct is null if the service appears on only one of the two days.
    """
    row = struct(*columns_except(daily, ["service_id", "report_day"]))
    window = daily_window("service_id")
    with_adjacent = daily.select(
        "service_id", "report_day", row.alias("row")
    ).withColumns(
        {
            "row_before": lag("row").over(window),
            "seen_before": lag("report_day").over(window),
            "seen_next": lead("report_day").over(window),
        }
    )
    current_record = struct(
        "report_day",
        "previous_day",
        when(col("seen_before") == col("previous_day"), col("row_before")).alias(
            "old_row"
        ),
        col("row").alias("new_row"),
    )
    removal_record = struct(
        col("next_day").alias("report_day"),
        col("report_day").alias("previous_day"),
        col("row").alias("old_row"),
        lit(None).alias("new_row"),
    )
    missing_next_day = filled("next_day") & ~col("next_day").eqNullSafe(
        col("seen_next")
    )
    return explode_records(
        with_calendar(with_adjacent, days),
        ["service_id"],
        [
            when(filled("previous_day"), current_record),
            when(missing_next_day, removal_record),
        ],
    )
