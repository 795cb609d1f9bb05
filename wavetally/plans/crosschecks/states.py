"""Consistency checks between service states and payer states."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, to_date, when

from wavetally.functions.aggregates import latest_record
from wavetally.functions.values import filled
from wavetally.operators.filters import filter_state
from wavetally.operators.grouping import earliest_by
from wavetally.operators.joins import join_lookup
from wavetally.operators.sequences import HOT_KEY_ROWS, find_hot_keys, join_as_of
from wavetally.plans.daily import filter_dated_rows
from wavetally.plans.journal.cancellations import is_cancellation
from wavetally.vocabulary import ACTIVE, DEACTIVATED
from wavetally.workspace import materialize


def rename_payer_key(journal: DataFrame) -> DataFrame:
    """Rename the journal's payer key column to match the snapshots."""
    return journal.withColumnRenamed("id_platce", "platce_id")


def deactivated_without_cancellation(
    services: DataFrame, journal: DataFrame
) -> DataFrame:
    """Return services last reported as deactivated whose payer never cancelled."""
    deactivated_at = when(col("service_state") == DEACTIVATED, col("report_date"))
    service_columns = ("wave_id", "platce_id", "service_type", "status_reason")
    latest_services = (
        services.filter(filled("service_id", "report_date"))
        .groupBy("service_id")
        .agg(
            latest_record("service_state", *service_columns).alias("last"),
            F.min(deactivated_at).alias("first_deactivated"),
        )
        .select("service_id", "first_deactivated", "last.*")
    )
    deactivated = filter_state(latest_services, DEACTIVATED, "service_state").filter(
        filled("platce_id")
    )
    payers = (
        rename_payer_key(journal)
        .groupBy("platce_id")
        .agg(bool_or(is_cancellation()).alias("cancelled"))
    )
    return (
        join_lookup(deactivated, payers, ["platce_id"], "left")
        .filter("cancelled IS NOT TRUE")
        .select(
            "service_id",
            *service_columns,
            "first_deactivated",
            col("report_date").alias("last_seen"),
            filled("cancelled").alias("in_journal"),
        )
    )


def active_after_cancellation(services: DataFrame, journal: DataFrame) -> DataFrame:
    """Return services reported as active on days after their payer's first cancellation."""
    cancellations = filter_state(rename_payer_key(journal))
    cancelled = earliest_by(cancellations, ["platce_id"], "report_date", "cancelled_at")
    active = filter_dated_rows(
        filter_state(services, ACTIVE, "service_state"), "service_id", "platce_id"
    )
    after_cancellation = col("report_day") > to_date("cancelled_at")
    return (
        join_lookup(
            active,
            materialize(cancelled, "cancelled"),
            ["platce_id"],
            also=after_cancellation,
        )
        .groupBy("service_id", "platce_id", "cancelled_at")
        .agg(
            count_distinct("report_day").alias("active_days"),
            latest_record("service_type", "fee").alias("last"),
        )
        .select(
            "platce_id",
            "service_id",
            "cancelled_at",
            "active_days",
            col("last.report_date").alias("last_active"),
            "last.service_type",
            "last.fee",
        )
    )


def payer_state_as_of(
    services: DataFrame, journal: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """As-of join each service row to its payer's journal entry in effect at the report date."""
    service_rows = services.select(
        "report_id", "report_date", "platce_id", "service_id"
    )
    events = rename_payer_key(journal).select(
        "report_id", "report_date", "platce_id", "stav"
    )
    payer_ids = service_rows.select("platce_id").union(events.select("platce_id"))
    joined = join_as_of(
        service_rows,
        events,
        key="platce_id",
        time="report_date",
        tie_breaker="report_id",
        name="entry",
        hot_keys=find_hot_keys(payer_ids, "platce_id", hot_key_rows),
    )
    return joined.select(
        *service_rows.columns,
        col("entry.report_id").alias("journal_id"),
        col("entry.report_date").alias("stav_date"),
        "entry.stav",
    )
