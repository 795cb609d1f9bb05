"""Reports of outstanding actions after a payer's cancellation or migration."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    last_day,
    lit,
    to_date,
    trim,
    upper,
    when,
)

from wavetally.functions.aggregates import latest_record, sum_money, report_order_struct
from wavetally.functions.values import filled
from wavetally.operators.filters import filter_before, filter_since
from wavetally.operators.grouping import latest_by
from wavetally.operators.joins import join_lookup
from wavetally.plans.crosschecks.states import rename_payer_key
from wavetally.plans.journal.cancellations import is_cancellation
from wavetally.plans.reports.services import effective_cutoff
from wavetally.vocabulary import (
    CANCELLED,
    DEACTIVATED,
    DONE,
    PAYER_STATES,
    PENDING,
    SUSPENDED,
)

# Internet runs until the end of the month in which it is cancelled; other services end immediately.
MONTH_END_TYPES = ("INET",)


def overdue_deactivations(
    services: DataFrame,
    journal: DataFrame,
    as_of: date,
    month_end_types: Sequence[str] = MONTH_END_TYPES,
) -> DataFrame:
    """Return current services overdue for deactivation because their payer is still cancelled.

    Each row includes the due date, derived from the effective cancellation: the earliest one after
    which the payer was never again reported in a known, non-cancelled state.
    """
    cancelled = _active_cancellations(_journal_as_of(journal, as_of))
    running = _services_as_of(services, as_of).filter(
        ~col("state").eqNullSafe(DEACTIVATED)
    )
    due_on = when(
        col("service_type").isin(*month_end_types), last_day("cancelled_on")
    ).otherwise(col("cancelled_on"))
    return (
        join_lookup(running, cancelled, ["platce_id"])
        .select(
            "service_id",
            "wave_id",
            "platce_id",
            "service_type",
            "fee",
            "cancelled_on",
            due_on.alias("due_on"),
            datediff(lit(as_of), due_on).cast("bigint").alias("days_overdue"),
        )
        .filter("days_overdue > 0")
    )


def unfinished_migrations(
    services: DataFrame, journal: DataFrame, as_of: date
) -> DataFrame:
    """Return payers marked done in the journal that still have a pending or suspended service."""
    state = col("state")
    payers = (
        _services_as_of(services, as_of)
        .groupBy("platce_id")
        .agg(
            count("*").alias("services"),
            count_if(state == PENDING).alias("pending"),
            count_if(state == SUSPENDED).alias("suspended"),
            sum_money(when(state.isin(PENDING, SUSPENDED), col("fee"))).alias(
                "fee_at_stake"
            ),
        )
    )
    done_payers = _latest_payer_states(_journal_as_of(journal, as_of)).filter(
        col("stav") == DONE
    )
    return payers.filter("pending + suspended > 0").join(
        done_payers, "platce_id", "semi"
    )


def _services_as_of(services: DataFrame, as_of: date) -> DataFrame:
    """Return each service's latest row in the load current on `as_of`, with uppercase `state`."""
    reported = filter_before(services, as_of + timedelta(days=1))
    current = filter_since(reported, effective_cutoff(reported, as_of))
    valid = current.filter(filled("service_id")).withColumn(
        "state", upper(trim("service_state"))
    )
    return latest_by(
        valid, ["service_id"], ["wave_id", "platce_id", "service_type", "state", "fee"]
    )


def _journal_as_of(journal: DataFrame, as_of: date) -> DataFrame:
    return filter_before(rename_payer_key(journal), as_of + timedelta(days=1))


def _latest_payer_states(entries: DataFrame) -> DataFrame:
    """Return each payer's latest state and the sort key of its last valid, non-cancelled state."""
    is_live = col("stav").isin(*PAYER_STATES) & ~is_cancellation()
    return entries.groupBy("platce_id").agg(
        latest_record("stav")["stav"].alias("stav"),
        F.max(when(is_live, report_order_struct())).alias("last_live"),
    )


def _active_cancellations(entries: DataFrame) -> DataFrame:
    still_cancelled = (
        _latest_payer_states(entries).filter(col("stav") == CANCELLED).drop("stav")
    )
    in_effect = col("last_live").isNull() | (report_order_struct() > col("last_live"))
    cancellations = join_lookup(
        entries.filter(is_cancellation()),
        still_cancelled,
        ["platce_id"],
        "semi",
        also=in_effect,
    )
    return cancellations.groupBy("platce_id").agg(
        F.min(to_date("report_date")).alias("cancelled_on")
    )
