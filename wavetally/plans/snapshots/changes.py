"""Cell-level diffs between snapshots and analyses of change patterns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    struct,
    when,
)

from wavetally.functions.values import filled, named
from wavetally.operators.columns import drop_ignored, columns_except, explode_records
from wavetally.operators.diff import cell_pairs, changed_cells, diff_cells
from wavetally.operators.filters import filter_days
from wavetally.operators.grouping import top_n_per_group
from wavetally.operators.sequences import ascending
from wavetally.plans.daily import (
    daily_services,
    align_consecutive_days,
    daily_window,
    snapshot_days,
    with_calendar,
)
from wavetally.session import task_count
from wavetally.sources.stored import StoredTable
from wavetally.sources.tables import literal_table
from wavetally.vocabulary import REFERENCE_COLUMNS

SERVICE_KEY = ("platce_id", "service_id")
BULK_UPDATE_COLUMNS = ("service_state", "status_reason", "tariff", "fee")
EXPECTED_STABLE_COLUMNS = ("service_state", "tariff", "fee", *REFERENCE_COLUMNS)
PAYER_ITEM_COLUMNS = ("platce_id", "service_type", "service_state", "tariff", "fee")


def compare_days(
    services: DataFrame, old_day: date, new_day: date, keys: Sequence[str] = SERVICE_KEY
) -> DataFrame:
    """Return every cell that changed between two days.

    Exact duplicate rows are removed first. Keys with multiple distinct rows on either day are
    excluded, because it is ambiguous which rows to compare.
    """
    old_df, new_df = (
        filter_days(services, day, day).distinct() for day in (old_day, new_day)
    )
    return diff_cells(old_df, new_df, keys)


def content_columns(services: DataFrame) -> list[str]:
    """Return all column names except the service ID and the metadata columns."""
    return columns_except(drop_ignored(services), ["service_id"])


def change_log(daily_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return one row per 'new' or 'missing' service and per 'changed' cell for each day."""
    aligned_df = align_consecutive_days(daily_df, calendar_df)
    pairs = cell_pairs(aligned_df)
    in_both = filled("old_row", "new_row")
    change_type = (
        when(in_both, "changed").when(filled("new_row"), "new").otherwise("missing")
    )
    null_record = struct(
        *(
            lit(None).cast("string").alias(name)
            for name in ("sloupec", "old_value", "new_value")
        )
    )
    reference_row = coalesce("old_row", "new_row")
    return explode_records(
        aligned_df.filter("old_row IS DISTINCT FROM new_row"),
        [
            "report_day",
            "previous_day",
            "service_id",
            change_type.alias("kind"),
            *(
                reference_row[name].alias(name)
                for name in ("platce_id", *REFERENCE_COLUMNS)
            ),
        ],
        [
            when(~in_both, null_record),
            *(when(in_both & p.differs, p.record) for p in pairs),
        ],
    )


def change_log_store(spark: SparkSession, path: str) -> StoredTable:
    """Return the change log table, partitioned by report day."""
    return StoredTable(spark, path, col("report_day"))


def store_change_log(services: DataFrame, store: StoredTable) -> DataFrame:
    """Write and return the change log for every day in `services` except the first.

    The partitions for these days are overwritten, even if they no longer contain any changes.
    """
    days = store.parts_of(snapshot_days(services))
    calendar_df = literal_table(services.sparkSession, zip(days), "report_day date")
    daily_df = daily_services(services, content_columns(services))
    store.replace(change_log(daily_df, calendar_df), days[1:])
    return store.read(days[1:])


def top_value_changes(
    services: DataFrame, columns: Sequence[str] = BULK_UPDATE_COLUMNS, top_n: int = 10
) -> DataFrame:
    """Return the most frequent (old value, new value) changes per day and column.

    A bulk update, such as a new price list, appears as one change shared by many services.
    """
    daily_df = daily_services(services, columns).withColumn("new_row", struct(*columns))
    lagged_df = daily_df.withColumn(
        "old_row", lag("new_row").over(daily_window("service_id"))
    )
    changes_df = changed_cells(lagged_df.filter("old_row != new_row"), ["report_day"])
    counts_df = changes_df.groupBy(*changes_df.columns).agg(
        count("*").alias("services")
    )
    order_by = [desc("services"), *ascending("old_value", "new_value")]
    return top_n_per_group(
        counts_df, ["report_day", "sloupec"], order_by, top_n
    ).select("report_day", "sloupec", "place", "old_value", "new_value", "services")


def flapping_values(
    services: DataFrame, columns: Sequence[str] = EXPECTED_STABLE_COLUMNS
) -> DataFrame:
    """Count the changes that were reverted in the next snapshot, per service and column."""
    window = daily_window("service_id")
    daily_df = daily_services(services, columns).select(
        "service_id", "report_day", struct(*columns).alias("now")
    )
    windowed_df = daily_df.withColumns(
        {"before": lag("now").over(window), "after": lead("now").over(window)}
    )
    flap_records = []
    for name in columns:
        before, current, after = (col(row)[name] for row in ("before", "now", "after"))
        is_flap = before.eqNullSafe(after) & ~before.eqNullSafe(current)
        flap_records.append(when(is_flap, struct(lit(name).alias("sloupec"))))
    candidates_df = windowed_df.filter((col("before") != col("now")) & filled("after"))
    return (
        explode_records(candidates_df, ["service_id", "report_day"], flap_records)
        .groupBy("service_id", "sloupec")
        .agg(
            count("*").alias("flaps"),
            F.min("report_day").alias("first_day"),
            F.max("report_day").alias("last_day"),
        )
    )


def service_gaps(services: DataFrame) -> DataFrame:
    """Find gaps where a service disappeared and reappeared, ignoring days with no snapshot."""
    daily_df = daily_services(services, ["wave_id", "platce_id"])
    window = daily_window("service_id")
    missed_days = lead("day_no").over(window) - col("day_no") - 1
    return (
        with_calendar(daily_df, snapshot_days(services))
        .select(
            "service_id",
            col("report_day").alias("last_seen"),
            lead("report_day").over(window).alias("back_on"),
            missed_days.cast("bigint").alias("missed_days"),
            "wave_id",
            "platce_id",
        )
        .filter("missed_days > 0")
    )


def payer_bag_diff(
    services: DataFrame, item_cols: Sequence[str] = PAYER_ITEM_COLUMNS
) -> DataFrame:
    """Return each payer's items whose service count changed since the previous snapshot.

    An item is a combination of `item_cols` values, so a new service ID alone is not a change.
    Counts are running totals of the services added to and removed from each item, which keeps
    days on which a service is unchanged out of the aggregation.
    """
    daily_df = daily_services(services, item_cols).filter(filled("platce_id"))
    items_df = daily_df.select(
        "service_id", "report_day", struct(*map(named, item_cols)).alias("item")
    )
    deltas_df = (
        _item_membership_deltas(items_df, snapshot_days(services))
        .groupBy("item", "report_day", "is_first_day")
        .agg(F.sum("gain").alias("gain"))
        .filter("gain != 0")
    )
    counts_df = deltas_df.withColumn(
        "new_count", F.sum("gain").over(daily_window("item"))
    )
    return counts_df.filter(~col("is_first_day")).select(
        "report_day",
        "item.*",
        (col("new_count") - col("gain")).alias("old_count"),
        "new_count",
    )


def _item_membership_deltas(items_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Emit a `gain` of 1 on the day a service is added to an `item`, and -1 when it is removed."""
    window = daily_window("service_id")

    def get_day_if_same_item(offset_fn):
        is_same_item = offset_fn("item").over(window) == col("item")
        return when(is_same_item, offset_fn("report_day").over(window))

    def build_delta(day_col: str, delta: int, is_first_day: Column):
        return struct(
            col(day_col).alias("report_day"),
            lit(delta).alias("gain"),
            is_first_day.alias("is_first_day"),
        )

    # Set the partition count explicitly: this data compresses so well that partitions sized by
    # shuffle bytes would each hold millions of rows.
    windowed_df = items_df.repartition(
        task_count(items_df.sparkSession), "service_id"
    ).withColumns(
        {
            "same_before": get_day_if_same_item(lag),
            "same_after": get_day_if_same_item(lead),
        }
    )
    on_first_day = ~filled("previous_day")
    is_added = on_first_day | ~col("previous_day").eqNullSafe(col("same_before"))
    is_removed = filled("next_day") & ~col("next_day").eqNullSafe(col("same_after"))
    return explode_records(
        with_calendar(windowed_df, calendar_df),
        ["item"],
        [
            when(is_added, build_delta("report_day", 1, on_first_day)),
            when(is_removed, build_delta("next_day", -1, lit(False))),
        ],
    )
