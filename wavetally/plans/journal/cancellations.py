"""Cancellation trends and checks for misreported cancellations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    lower,
    product,
    to_date,
    trim,
    when,
)

from wavetally.functions.aggregates import earliest_record
from wavetally.functions.values import filled
from wavetally.operators.filters import filter_state
from wavetally.operators.joins import join_lookup
from wavetally.plans.daily import filter_dated_rows, daily_window
from wavetally.vocabulary import ACCOUNT_KEY_COLUMNS, CANCELLED
from wavetally.workspace import materialize


def is_cancellation() -> Column:
    """Return whether a row's state exactly matches the cancelled value used by the reports."""
    return col("stav").eqNullSafe(CANCELLED)


def _is_normalised_cancellation() -> Column:
    return lower(trim("stav")) == CANCELLED


def reversed_cancellations(journal: DataFrame) -> DataFrame:
    """Return accounts reported as cancelled that later appear in a non-cancelled state."""
    valid_df = journal.filter(filled("id_platce", "report_date"))
    cancelled_df = materialize(
        filter_state(valid_df)
        .groupBy(*ACCOUNT_KEY_COLUMNS)
        .agg(
            F.min("report_date").alias("start_storno_date"),
            F.max("report_date").alias("last_cancelled"),
        ),
        "cancelled",
    )
    active_df = valid_df.filter(~_is_normalised_cancellation())
    is_after_cancellation = col("report_date") > col("start_storno_date")
    return (
        join_lookup(
            active_df,
            cancelled_df,
            ACCOUNT_KEY_COLUMNS,
            nulls_match=True,
            also=is_after_cancellation,
        )
        .groupBy(*cancelled_df.columns)
        .agg(earliest_record("stav").alias("resumed"))
        .select(
            *ACCOUNT_KEY_COLUMNS,
            "start_storno_date",
            col("resumed.report_date").alias("resumed_at"),
            col("resumed.stav").alias("resumed_stav"),
            (col("last_cancelled") > col("resumed.report_date")).alias(
                "cancelled_again"
            ),
        )
    )


def missed_cancellations(journal: DataFrame) -> DataFrame:
    """Return payers with a cancellation that only matches after trimming and lowercasing.

    `effect` is the impact on the reports: 'missed' (payer omitted), 'late' (dated late) or 'none'.
    """
    is_exact = col("exact")
    payers = (
        journal.filter(filled("id_platce") & _is_normalised_cancellation())
        .select(
            "report_id", "id_platce", "report_date", is_cancellation().alias("exact")
        )
        .distinct()
        .groupBy("id_platce")
        .agg(
            count_if(is_exact).alias("exact_rows"),
            count_if(~is_exact).alias("variant_rows"),
            F.min(when(is_exact, col("report_date"))).alias("first_exact"),
            F.min(when(~is_exact, col("report_date"))).alias("first_variant"),
        )
    )
    is_variant_first = ~filled("first_exact") | (
        col("first_variant") < col("first_exact")
    )
    effect = (
        when(col("exact_rows") == 0, "missed")
        .when(filled("first_variant") & is_variant_first, "late")
        .otherwise("none")
    )
    return payers.filter("variant_rows > 0").withColumn("effect", effect)


def cancellation_curve(journal: DataFrame) -> DataFrame:
    """Return new and cumulative cancellations and the cancelled share per wave and report day."""
    dated_df = filter_dated_rows(journal, "wave_id", "id_platce")
    cancelled_on = F.min(when(is_cancellation(), col("report_day")))
    payers = dated_df.groupBy("wave_id", "id_platce").agg(
        cancelled_on.alias("report_day")
    )
    # Payers who never cancel are grouped under a null day, which only counts towards the wave size.
    daily_counts = (
        payers.select("wave_id", "report_day", lit(1).alias("payers"))
        .union(dated_df.select("wave_id", "report_day", lit(0)))
        .groupBy("wave_id", "report_day")
        .agg(F.sum("payers").alias("new_cancelled"))
        .withColumn(
            "wave_payers", F.sum("new_cancelled").over(Window.partitionBy("wave_id"))
        )
    )
    return (
        daily_counts.filter(filled("report_day"))
        .withColumn(
            "total_cancelled", F.sum("new_cancelled").over(daily_window("wave_id"))
        )
        .withColumn("cancelled_share", col("total_cancelled") / col("wave_payers"))
        .drop("wave_payers")
    )


def cancellation_survival(journal: DataFrame) -> DataFrame:
    """Return each wave's Kaplan-Meier share of uncancelled payers, by days since their first entry.

    Payers who are no longer reported are treated as censored rather than retained, so waves of
    different ages are comparable.
    """
    payers = (
        filter_dated_rows(journal, "id_platce")
        .groupBy("id_platce")
        .agg(
            earliest_record("wave_id").alias("entry"),
            F.min(when(is_cancellation(), col("report_day"))).alias("cancelled_on"),
            F.max("report_day").alias("last_day"),
        )
    )
    duration = datediff(
        coalesce("cancelled_on", "last_day"), to_date("entry.report_date")
    )
    event_counts = payers.groupBy(
        "entry.wave_id", duration.cast("bigint").alias("days_in")
    ).agg(
        count("cancelled_on").alias("cancelled"),
        count_if(~filled("cancelled_on")).alias("censored"),
    )
    wave_window = Window.partitionBy("wave_id")
    at_risk = F.sum(col("cancelled") + col("censored")).over(
        wave_window.orderBy(desc("days_in"))
    )
    survival = product(1 - col("cancelled") / col("at_risk")).over(
        wave_window.orderBy("days_in")
    )
    return event_counts.withColumn("at_risk", at_risk).select(
        "wave_id",
        "days_in",
        "at_risk",
        "cancelled",
        "censored",
        survival.alias("survival"),
    )
