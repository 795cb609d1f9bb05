"""Forecast how many of each wave's open payers will be done by each upcoming day.

Payers are modelled as a Markov chain over the journal states, with completion as an absorbing
state. Daily transition rates are pooled across waves, so newly started waves get a forecast too.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, date_add, lead, when

from wavetally.functions.aggregates import latest_record
from wavetally.functions.values import filled
from wavetally.models.cancellation_risk import normalize_state
from wavetally.operators.filters import filter_before
from wavetally.plans.daily import filter_dated_rows, daily_window
from wavetally.sources.tables import literal_table
from wavetally.vocabulary import DONE, PAYER_STATES
from wavetally.workspace import materialize

_FINISHED = "finished"
_STATES = (*PAYER_STATES, "other", _FINISHED)


def completion_forecast(
    journal: DataFrame, split_day: date, days: int = 7
) -> DataFrame:
    """Return `open_payers` and cumulative expected completions per wave and day from `split_day`."""
    as_of_day = split_day - timedelta(days=1)
    current_wave = when(col("report_day") == as_of_day, col("wave_id")).alias("wave_id")
    transitions = _open_payer_transitions(filter_before(journal, split_day))
    counts = materialize(
        transitions.groupBy("state", "next_state", current_wave).count(), "steps"
    )

    matrix = _build_transition_matrix(counts)
    completion_probs = [
        (state, as_of_day + timedelta(days=horizon), float(prob))
        for horizon in range(1, days + 1)
        for state, prob in zip(
            _STATES, np.linalg.matrix_power(matrix, horizon)[:, -1], strict=True
        )
    ]
    schema = "state string, forecast_day date, chance decimal(10,9)"
    # Safe to broadcast: one row per state and forecast day, regardless of journal size.
    prob_by_state = broadcast(
        literal_table(journal.sparkSession, completion_probs, schema)
    )
    return (
        counts.filter(filled("wave_id"))
        .join(prob_by_state, "state")
        .groupBy("wave_id", "forecast_day")
        .agg(
            F.sum("count").alias("open_payers"),
            F.sum(col("count") * col("chance")).cast("double").alias("expected_done"),
        )
    )


def _open_payer_transitions(journal: DataFrame) -> DataFrame:
    """Return daily payer states before first completion, with `next_state` if reported next day."""
    window = daily_window("id_platce")
    daily_states = (
        filter_dated_rows(journal, "id_platce")
        .groupBy("id_platce", "report_day")
        .agg(
            latest_record("wave_id", "stav").alias("last"),
            bool_or(col("stav") == DONE).alias("done"),
        )
    )
    state = when(bool_or("done").over(window), _FINISHED).otherwise(
        normalize_state(col("last.stav"))
    )
    reported_next_day = lead("report_day").over(window) == date_add("report_day", 1)
    return (
        daily_states.select(
            "id_platce", "report_day", "last.wave_id", state.alias("state")
        )
        .withColumn("next_state", when(reported_next_day, lead("state").over(window)))
        .filter(col("state") != _FINISHED)
    )


def _build_transition_matrix(counts: DataFrame) -> np.ndarray:
    """Build the transition matrix. A self-transition pseudocount makes unseen states absorbing."""
    count_matrix = np.identity(len(_STATES))
    observed = (
        counts.filter(filled("next_state")).groupBy("state", "next_state").sum("count")
    )
    for state, next_state, count in observed.collect():
        count_matrix[_STATES.index(state), _STATES.index(next_state)] += count
    return count_matrix / count_matrix.sum(axis=1, keepdims=True)
