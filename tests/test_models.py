"""Evaluate models on a time-based holdout set and check for data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit

from tests.support import (
    to_multiset,
    entry,
    create_journal_df,
    service,
    create_services_df,
    values,
)
from wavetally.models import cancellation_risk, queries, rekey_match, severity
from wavetally.models.change_segments import change_segments
from wavetally.models.completion_forecast import completion_forecast
from wavetally.operators.filters import filter_before
from wavetally.presets import SPLIT_DAY
from wavetally.sources.tables import (
    JOURNAL,
    NEW_EXPORT,
    OLD_EXPORT,
    REVIEWS,
    SERVICES,
    read_tables,
)


def area_under_roc(scores: dict, labels: dict) -> float:
    is_positive = np.array(list(labels.values()))
    ranks = pd.Series([scores[key] for key in labels]).rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_risk_scores_rank_payers_and_estimate_next_week_cancellations(
    spark, large_dir, large_duck
):
    current_payers = large_duck.sql("""
        SELECT id_platce, count(*) FILTER (stav = 'storno' AND report_date < '2026-03-16') > 0
        FROM payer_journal WHERE id_platce IS NOT NULL GROUP BY id_platce
        HAVING bool_or(report_date::DATE = '2026-03-08')
            AND count(*) FILTER (stav = 'storno' AND report_date < '2026-03-09') = 0
    """)
    labels = dict(current_payers.fetchall())
    risk_scores = dict(queries.cancellation_risk(spark, large_dir).collect())

    assert risk_scores.keys() == labels.keys()
    assert area_under_roc(risk_scores, labels) > 0.7
    assert sum(risk_scores.values()) == pytest.approx(sum(labels.values()), rel=0.3)


def test_risk_features_and_labels_do_not_leak_holdout_data(spark, data_dir):
    source_dfs = read_tables(spark, data_dir, JOURNAL, SERVICES)
    pre_split_dfs = (filter_before(df, SPLIT_DAY) for df in source_dfs)
    assert to_multiset(
        cancellation_risk.payer_days(*source_dfs, SPLIT_DAY)
    ) == to_multiset(cancellation_risk.payer_days(*pre_split_dfs, SPLIT_DAY))


def test_severity_model_outperforms_per_state_mode_baseline(
    spark, large_dir, large_duck
):
    [(row_count, baseline_accuracy)] = large_duck.sql("""
        SELECT count(*), avg((zavaznost = usual)::INTEGER)
        FROM (SELECT DISTINCT * FROM service_snapshots WHERE report_date >= '2026-03-09')
        LEFT JOIN (
            SELECT service_state, mode(zavaznost) AS usual
            FROM service_snapshots WHERE report_date < '2026-03-09' GROUP BY ALL
        ) USING (service_state)
    """).fetchall()
    predictions_pdf = queries.severity_model(spark, large_dir).toPandas()

    assert len(predictions_pdf) == row_count
    assert set(predictions_pdf.predicted) <= {0, 1, 2, 3}
    assert (
        predictions_pdf.dropna().eval("zavaznost == predicted").mean()
        > baseline_accuracy + 0.2
    )


def test_saved_severity_model_handles_null_and_unseen_feature_values(spark, tmp_path):
    severity.train(
        create_services_df(spark, service(1, 7, "03-01", zavaznost=-40)),
        str(tmp_path / "m"),
    )
    unseen_df = create_services_df(
        spark,
        service(None, None, None),
        service(1, 7, "03-09", service_state="?", zavaznost=3),
    )
    predictions_df = severity.predict(
        PipelineModel.load(str(tmp_path / "m")), unseen_df
    )
    assert values(predictions_df, "predicted") == [-40, -40]


def test_severity_model_predicts_null_without_training_labels(spark, tmp_path):
    unlabelled_df = create_services_df(spark, service(1, 7, "03-01"))
    model = severity.train(unlabelled_df, str(tmp_path / "m"))
    assert values(severity.predict(model, unlabelled_df), "predicted") == [None]


def test_match_scores_agree_with_holdout_labels(spark, large_dir, large_duck):
    holdout_query = "SELECT review_id, same_payer FROM reviewed_pairs WHERE reviewed_at >= '2026-03-09'"
    labels = dict(large_duck.sql(holdout_query).fetchall())
    scores = dict(
        queries.rekey_match_model(spark, large_dir)
        .select("review_id", "score")
        .collect()
    )

    assert scores.keys() == labels.keys()
    non_null_labels = {
        review_id: label for review_id, label in labels.items() if label is not None
    }
    assert area_under_roc(scores, non_null_labels) > 0.9


def test_match_scores_default_to_one_half_without_training_labels(
    spark, data_dir, tmp_path
):
    reviews_df, old_df, new_df = read_tables(
        spark, data_dir, REVIEWS, OLD_EXPORT, NEW_EXPORT
    )
    null_columns = {
        "same_payer": lit(None).cast("boolean"),
        "old_platce_id": lit(None).cast("bigint"),
    }
    features_df = rekey_match.add_pair_features(
        reviews_df.withColumns(null_columns), old_df, new_df
    )
    scored_df = rekey_match.score(
        rekey_match.train(features_df, str(tmp_path / "m")), features_df
    )
    assert values(scored_df, "score") == [0.5] * reviews_df.count()


def test_forecast_is_within_tolerance_of_actual_completions(
    spark, large_dir, large_duck
):
    open_payers = large_duck.sql("""
        SELECT
            last(wave_id ORDER BY report_date, report_id)
                FILTER (report_date::DATE = '2026-03-08') AS wave,
            coalesce(min(report_date::DATE) FILTER (stav = 'hotovo'), '2999-01-01') AS done_on
        FROM payer_journal WHERE id_platce IS NOT NULL GROUP BY id_platce
        HAVING wave IS NOT NULL AND done_on > '2026-03-08'
    """).fetchall()
    forecast = queries.wave_completion_forecast(spark, large_dir).collect()

    assert len(forecast) == 7 * len(dict(open_payers))
    abs_error = actual_total = 0
    for wave, day, payer_count, predicted in forecast:
        is_complete = [
            done_on <= day for payer_wave, done_on in open_payers if payer_wave == wave
        ]
        assert 0 <= predicted <= payer_count == len(is_complete)
        abs_error = abs_error + abs(predicted - sum(is_complete))
        actual_total = actual_total + sum(is_complete)
    assert abs_error < 0.2 * actual_total


def test_forecast_compounds_daily_rates_and_ignores_holdout_data(spark):
    journal_df = create_journal_df(
        spark,
        entry(1, 7, "03-07", "probíhá"),
        entry(1, 7, "03-08", "hotovo"),
        entry(2, 7, "03-08", "probíhá"),
        entry(2, 7, "03-09", "hotovo"),
        entry(3, 7, "03-08", None),
    )
    assert to_multiset(
        completion_forecast(journal_df, SPLIT_DAY, days=2)
    ) == to_multiset([(7, date(2026, 3, 9), 2, 0.5), (7, date(2026, 3, 10), 2, 0.75)])


def test_change_segments_recovers_injected_patterns_as_rules(spark):
    rows = []
    for service_id in range(240):
        wave = service_id % 3
        service_type = ("TV", "INET")[service_id % 2]
        for day in range(1, 5 if wave == 0 else 6):
            note = "new price list" if service_type == "TV" and day >= 3 else None
            rows.append(
                service(
                    1,
                    wave,
                    f"03-0{day}",
                    service_id=service_id,
                    service_type=service_type,
                    note=note,
                )
            )

    rules_df = change_segments(create_services_df(spark, *rows))
    assert to_multiset(
        rules_df.select("rule_no", "rule", "missing_services", "changed_services")
    ) == to_multiset(
        [
            (1, "report_day = '2026-03-03' and service_type = 'TV'", 0, 120),
            (2, "report_day = '2026-03-05' and wave_id = '0'", 80, 0),
            (3, "all others", 0, 0),
        ]
    )
