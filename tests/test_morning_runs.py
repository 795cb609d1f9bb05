from datetime import date

import pytest

from tests.support import (
    Interrupted,
    at,
    to_multiset,
    entry,
    interrupt,
    create_journal_df,
    service,
    create_services_df,
)
from wavetally.plans.reports.morning_runs import MorningRuns

FIRST, SECOND, THIRD, FOURTH = (date(2026, 3, day) for day in range(1, 5))


def test_catch_up_resumes_interrupted_runs_and_skips_completed_runs(spark, tmp_path):
    services_df = create_services_df(
        spark,
        service(1, 7, "03-01 04:00"),
        service(2, 7, "03-01 04:00"),
        service(2, 7, "03-02 04:00", loaded_at=at("03-02 08:00")),
        service(3, 7, "03-02 04:00", loaded_at=at("03-02 08:00")),
        service(3, 7, "03-03 04:00", loaded_at=at("03-03 09:00")),
        service(9, 8, "03-04 04:00"),
    )
    journal_df = create_journal_df(spark, entry(2, 7, "03-02 03:00"))

    def open_runs() -> MorningRuns:
        return MorningRuns(spark, str(tmp_path), "7")

    open_runs().catch_up(services_df, journal_df, FIRST, SECOND)
    completed_files = set(open_runs().detail.read().inputFiles())
    failing_runs = open_runs()
    failing_runs.ledger.upsert = interrupt
    with pytest.raises(Interrupted):
        failing_runs.catch_up(services_df, journal_df, FIRST, FOURTH)
    open_runs().catch_up(services_df, journal_df, FIRST, FOURTH)
    runs = open_runs()

    assert to_multiset(
        runs.catch_up(services_df, journal_df, FIRST, FOURTH)
    ) == to_multiset(
        [
            (FIRST, FIRST, 2, 2, None, None),
            (SECOND, FIRST, 2, 1, 0, 1),
            (THIRD, SECOND, 2, 1, 1, 1),
            (FOURTH, FOURTH, 0, 0, 0, 1),
        ]
    )
    assert to_multiset(
        runs.changes.read().select("run_day", "kind", "platce_id")
    ) == to_multiset(
        [
            (SECOND, "missing", 2),
            (THIRD, "missing", 1),
            (THIRD, "new", 3),
            (FOURTH, "missing", 3),
        ]
    )
    assert runs.ledger.version == 2
    assert runs.detail.parts == [
        "20260301_080000",
        "20260302_080000",
        "20260303_080000",
    ]
    assert completed_files < set(runs.detail.read().inputFiles())
    with pytest.raises(ValueError, match="holds the runs for"):
        MorningRuns(spark, str(tmp_path), "8")


def test_backfilling_a_run_updates_the_following_run(spark, tmp_path):
    services_df = create_services_df(
        spark, service(1, 7, "03-01"), service(2, 7, "03-02"), service(1, 7, "03-03")
    )
    runs = MorningRuns(spark, str(tmp_path), "7")
    for start_day, end_day in [(THIRD, THIRD), (FIRST, FIRST), (FIRST, THIRD)]:
        ledger_df = runs.catch_up(
            services_df, create_journal_df(spark), start_day, end_day
        )

    assert to_multiset(
        ledger_df.select("run_day", "new_rows", "missing_rows")
    ) == to_multiset([(FIRST, None, None), (SECOND, 1, 1), (THIRD, 1, 1)])
    assert runs.changes.read().count() == 4
