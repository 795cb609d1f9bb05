"""Predict which payers are likely to cancel within a week, so they can be contacted in advance."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    floor,
    last,
    least,
    lit,
    log2,
    struct,
    unix_date,
    when,
)

from wavetally.functions.aggregates import latest_record
from wavetally.functions.text import clean_text
from wavetally.models.training import LogisticModel, train_logistic, with_probability
from wavetally.operators.filters import filter_before
from wavetally.plans.daily import filter_dated_rows
from wavetally.plans.journal.cancellations import is_cancellation
from wavetally.vocabulary import DEACTIVATED, FAILED, PAUSED, PAYER_STATES, SUSPENDED

HORIZON_DAYS = 7

_STATE_FLAGS = {f"is_{state}": state for state in PAYER_STATES}
FEATURES = (
    *_STATE_FLAGS,
    "failed_days",
    "paused_days",
    "size",
    "suspended",
    "deactivated",
    "grave",
)

_MAX_COUNTED_DAYS = 3
_HIGH_SEVERITY = 2
_REGULARISATION = 0.002


def normalize_state(state: Column) -> Column:
    """Normalize a journal state, mapping unknown values to 'other' to limit cardinality."""
    cleaned = clean_text(state)
    return when(cleaned.isin(*PAYER_STATES), cleaned).otherwise("other")


def payer_days(journal: DataFrame, services: DataFrame, split_day: date) -> DataFrame:
    """Build one row per payer and reported day before `split_day`, until the first cancellation.

    Features are point-in-time as of the end of that day. `label` indicates a cancellation within
    the horizon, based only on data from before the split.
    """
    daily_states = (
        filter_dated_rows(filter_before(journal, split_day), "id_platce")
        .groupBy("id_platce", "report_day")
        .agg(
            normalize_state(latest_record("stav")["stav"]).alias("state"),
            floor(log2(count("*"))).alias("size"),
            bool_or(is_cancellation()).alias("cancelled"),
        )
    )
    service_flags = struct(
        bool_or(col("service_state") == SUSPENDED).alias("suspended"),
        bool_or(col("service_state") == DEACTIVATED).alias("deactivated"),
        bool_or(col("zavaznost") >= _HIGH_SEVERITY).alias("grave"),
    )
    daily_flags = (
        filter_dated_rows(filter_before(services, split_day), "platce_id")
        .groupBy(col("platce_id").alias("id_platce"), "report_day")
        .agg(service_flags.alias("findings"))
    )
    window = Window.partitionBy("id_platce").orderBy(unix_date("report_day"))

    def count_days_in_state(state: str) -> Column:
        return least(
            count_if(col("state") == state).over(window), lit(_MAX_COUNTED_DAYS)
        )

    daily_features = daily_states.join(
        daily_flags, ["id_platce", "report_day"], "full"
    ).withColumns(
        {
            "failed_days": count_days_in_state(FAILED),
            "paused_days": count_days_in_state(PAUSED),
            "findings": last("findings", ignorenulls=True).over(window),
            "ever_cancelled": bool_or("cancelled").over(window),
            "label": count_if("cancelled").over(window.rangeBetween(1, HORIZON_DAYS))
            > 0,
        }
    )
    at_risk = daily_features.filter("state IS NOT NULL AND NOT ever_cancelled").select(
        "*", "findings.*"
    )
    state_flags = {name: col("state") == state for name, state in _STATE_FLAGS.items()}
    return at_risk.withColumns(state_flags).select(
        "id_platce", "report_day", *FEATURES, "label"
    )


def train(daily_features: DataFrame, split_day: date, model_path: str) -> LogisticModel:
    """Train and save a model on the `payer_days` rows whose label horizon ends before the split."""
    fully_observed = daily_features.filter(
        col("report_day") < split_day - timedelta(days=HORIZON_DAYS)
    )
    return train_logistic(fully_observed, FEATURES, _REGULARISATION, model_path)


def score(
    model: LogisticModel, daily_features: DataFrame, split_day: date
) -> DataFrame:
    """Predict the `risk` of each payer with a `payer_days` row on the day before the split."""
    current = daily_features.filter(
        col("report_day") == split_day - timedelta(days=1)
    ).drop("label")
    return with_probability(model, current, FEATURES, "risk").select(
        "id_platce", "risk"
    )
