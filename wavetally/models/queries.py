"""Model queries over a data directory: train before the split day and predict from that day on."""

from pyspark.sql import DataFrame, SparkSession

from wavetally.models import cancellation_risk as risk
from wavetally.models import rekey_match, severity
from wavetally.models.change_segments import change_segments
from wavetally.models.completion_forecast import completion_forecast
from wavetally.operators.filters import filter_before, filter_since
from wavetally.presets import SPLIT_DAY
from wavetally.sources.tables import (
    JOURNAL,
    NEW_EXPORT,
    OLD_EXPORT,
    REVIEWS,
    SERVICES,
    read_table,
    read_tables,
)
from wavetally.workspace import materialize, generate_unique_path


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each current payer's probability of cancelling within the next week."""
    journal, services = read_tables(spark, data_dir, JOURNAL, SERVICES)
    daily_features = materialize(
        risk.payer_days(journal, services, SPLIT_DAY), "payer-days"
    )
    model = risk.train(
        daily_features, SPLIT_DAY, generate_unique_path(spark, "risk-model")
    )
    return risk.score(model, daily_features, SPLIT_DAY)


def severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the severity grade of each service row on or after the split day."""
    services = read_table(spark, data_dir, SERVICES)
    model = severity.train(
        filter_before(services, SPLIT_DAY),
        generate_unique_path(spark, "severity-model"),
    )
    return severity.predict(model, filter_since(services, SPLIT_DAY))


def rekey_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the match probability of each payer pair reviewed on or after the split day."""
    tables = read_tables(spark, data_dir, REVIEWS, OLD_EXPORT, NEW_EXPORT)
    reviews = materialize(rekey_match.add_pair_features(*tables), "reviews")
    training_reviews = filter_before(reviews, SPLIT_DAY, "reviewed_at")
    model = rekey_match.train(
        training_reviews, generate_unique_path(spark, "rekey-model")
    )
    scored = rekey_match.score(model, filter_since(reviews, SPLIT_DAY, "reviewed_at"))
    return scored.select("review_id", "old_platce_id", "new_platce_id", "score")


def wave_completion_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how many of each wave's open payers will be done by each of the next seven days."""
    return completion_forecast(read_table(spark, data_dir, JOURNAL), SPLIT_DAY)


def change_cause_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a few rules on day, wave, type, tariff and state that explain most snapshot changes."""
    return change_segments(read_table(spark, data_dir, SERVICES))
