"""Migration progress metrics: payer state transitions and moves between waves."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from wavetally.functions.values import filled
from wavetally.operators.filters import filter_before
from wavetally.plans.daily import daily_entries, daily_window
from wavetally.vocabulary import CANCELLED, DONE, FAILED


def wave_progress(journal: DataFrame, waves: DataFrame) -> DataFrame:
    """Count done, failed, cancelled and in-progress payers per wave and report day.

    Cancelled payers are excluded from the `done_share` denominator because they never complete.
    """
    state = col("stav")
    counts = (
        daily_entries(journal, ["wave_id", "stav"])
        .groupBy("wave_id", "report_day")
        .agg(
            count("*").alias("payers"),
            count_if(state == DONE).alias("done"),
            count_if(state == FAILED).alias("failed"),
            count_if(state == CANCELLED).alias("cancelled"),
        )
    )
    return counts.join(
        waves.withColumnRenamed("id", "wave_id"), "wave_id", "left"
    ).select(
        "wave_id",
        "report_day",
        "description",
        "payers",
        "done",
        "failed",
        "cancelled",
        expr("payers - done - failed - cancelled").alias("under_way"),
        try_divide("done", expr("payers - cancelled")).alias("done_share"),
    )


def stalled_payers(journal: DataFrame, as_of: date, min_days: int = 7) -> DataFrame:
    """Return unfinished payers reported on `as_of` with no state change for at least `min_days`."""
    history_window = daily_window("id_platce")
    entries = daily_entries(
        filter_before(journal, as_of + timedelta(days=1)), ["wave_id", "stav"]
    )
    state = struct("stav")
    changed_on = when(
        ~state.eqNullSafe(lag(state).over(history_window)), col("report_day")
    )
    is_finished = coalesce(col("stav").isin(DONE, CANCELLED), lit(False))
    return (
        entries.withColumn("in_state_since", changed_on)
        .withColumn("in_state_since", F.max("in_state_since").over(history_window))
        .withColumn(
            "days_in_state", datediff("report_day", "in_state_since").cast("bigint")
        )
        .filter(
            (col("report_day") == as_of)
            & ~is_finished
            & (col("days_in_state") >= min_days)
        )
        .drop("report_day")
    )


def payer_state_periods(journal: DataFrame) -> DataFrame:
    """Collapse each payer's consecutive daily entries with the same state into one period.

    Only the first entry of each period is kept. It carries the day and row number of the preceding
    entry, which is enough to derive the end of the previous period.
    """
    history_window = daily_window("id_platce")
    payer_window = Window.partitionBy("id_platce")
    entry_no = row_number().over(history_window).cast("bigint")
    entries = daily_entries(journal, ["stav"]).withColumns(
        {
            "opens": (entry_no == 1)
            | ~col("stav").eqNullSafe(lag("stav").over(history_window)),
            "entries_before": entry_no - 1,
            "day_before": lag("report_day").over(history_window),
            "all_entries": count("*").over(payer_window),
            "final_day": F.max("report_day").over(payer_window),
        }
    )
    last_entry_no = coalesce(lead("entries_before").over(history_window), "all_entries")
    return entries.filter("opens").select(
        "id_platce",
        row_number().over(history_window).cast("bigint").alias("period_no"),
        "stav",
        col("report_day").alias("first_day"),
        coalesce(lead("day_before").over(history_window), "final_day").alias(
            "last_day"
        ),
        (last_entry_no - col("entries_before")).alias("entries"),
        lead("report_day").over(history_window).isNull().alias("is_current"),
    )


def state_transitions(journal: DataFrame) -> DataFrame:
    """Count payer state transitions per wave, including self-transitions."""
    previous_state = lag(struct("stav")).over(daily_window("id_platce"))
    transitions = daily_entries(journal, ["wave_id", "stav"]).withColumn(
        "before", previous_state
    )
    counts = (
        transitions.filter(filled("before"))
        .groupBy(
            "wave_id",
            col("before.stav").alias("from_stav"),
            col("stav").alias("to_stav"),
        )
        .agg(count("*").alias("transitions"))
    )
    outgoing_total = F.sum("transitions").over(
        Window.partitionBy("wave_id", "from_stav")
    )
    return counts.withColumn("share", col("transitions") / outgoing_total)


def wave_moves(journal: DataFrame) -> DataFrame:
    """Return payer move counts and their date range for each source and destination wave."""
    entries = daily_entries(journal, ["wave_id", "stav"]).filter(filled("wave_id"))
    transitions = entries.withColumn(
        "from_wave", lag("wave_id").over(daily_window("id_platce"))
    )
    return (
        transitions.filter("from_wave != wave_id")
        .groupBy("from_wave", col("wave_id").alias("to_wave"))
        .agg(
            count("*").alias("moves"),
            count_distinct("id_platce").alias("payers"),
            count_if(col("stav") == CANCELLED).alias("cancelled_moves"),
            F.min("report_day").alias("first_day"),
            F.max("report_day").alias("last_day"),
        )
    )
