"""Verify that stored tables remain correct after repeated, out-of-order or interrupted loads."""

from datetime import date

import pytest

from tests.support import (
    Interrupted,
    at,
    to_multiset,
    entry,
    interrupt,
    create_journal_df,
    force_small_partitions,
    service,
    create_services_df,
    table,
    values,
)
from wavetally.catalog import get_sql_definition
from wavetally.plans.loads import current_services, journal_files, queries
from wavetally.plans.loads.history import ServiceHistory
from wavetally.plans.loads.snapshot_store import SnapshotStore
from wavetally.plans.snapshots.changes import change_log_store, store_change_log
from wavetally.sources.tables import SERVICES, read_table

# Synthetic input lines and their expected statuses. Some are deliberately malformed.
LINES = [
    ("1;;;7;05-03-2026;storno", "known"),
    ("1;;;7;02-03-2026 00:00:00;storno", "added"),
    ("01;;;7;02-03-2026;storno", "repeat"),
    (";;;;;storno", "added"),
    ("1;;;7;01-03-2026;storno;", "field_count"),
    ("1 ;;;7;31-04-2026;storno", "bad_id"),
    ("1;;;7;1-3-2026;storno", "bad_date"),
]


@pytest.fixture
def lines(spark):
    rows = [
        ("a.csv", line_no, text)
        for line_no, (text, _) in enumerate([("header", ""), *LINES], 1)
    ]
    return table(spark, "file_name string, line_no bigint, line_text string", rows)


def test_journal_ingestion_is_idempotent(spark, lines, tmp_path):
    def ingest_and_get_statuses() -> list[str]:
        store = journal_files.JournalStore(spark, str(tmp_path))
        store.start_from(create_journal_df(spark, entry(1, 7, "03-05", report_id=40)))
        return [
            row.status
            for row in store.ingest(lines, at("03-20")).orderBy("line_no").collect()
        ]

    assert ingest_and_get_statuses() == [status for _, status in LINES]
    assert ingest_and_get_statuses()[:4] == ["known"] * 4

    store = journal_files.JournalStore(spark, str(tmp_path))
    assert to_multiset(
        store.journal.read().select("report_id", "report_date", "loaded_at")
    ) == to_multiset(
        [
            (40, at("03-05"), at("03-05")),
            (41, at("03-02"), at("03-20")),
            (42, None, at("03-20")),
        ]
    )
    invalid_rows = [("a.csv", line_no, *line) for line_no, line in enumerate(LINES, 2)][
        4:
    ]
    assert to_multiset(store.quarantine.read()) == to_multiset(invalid_rows)


def test_merge_cancellations_is_idempotent(spark, lines, tmp_path):
    store = journal_files.cancellation_store(spark, str(tmp_path))
    journal_files.merge_cancellations(
        create_journal_df(spark, entry(1, 7, "03-05")), store
    )
    for expected_actions in (["inserted", "lowered"], ["unchanged", "unchanged"]):
        before_df = store.read()
        journal_files.merge_cancellations(journal_files.parse_lines(lines), store)
        assert (
            values(
                journal_files.cancellation_updates(before_df, store.read()), "action"
            )
            == expected_actions
        )
        assert values(store.read(), "start_storno_date") == [at("03-02"), None]


def test_reloading_a_day_overwrites_its_snapshot_and_quarantine_rows(spark, tmp_path):
    waves_df = table(spark, "id bigint", [(7,)])
    duplicate_row = service(1, 7, "03-01")
    store = SnapshotStore(spark, str(tmp_path))
    second_day_rows = [service(2, 7, "03-02"), service(3, 8, "03-02")]
    store.load(
        create_services_df(
            spark, duplicate_row, duplicate_row, duplicate_row, *second_day_rows
        ),
        waves_df,
    )
    store.load(create_services_df(spark, service(4, 7, "03-02")), waves_df)

    assert to_multiset(store.day(date(2026, 3, 1))) == to_multiset(
        create_services_df(spark, duplicate_row)
    )
    assert values(store.day(date(2026, 3, 2)), "platce_id") == [4]
    quarantine_df = store.quarantine().select("platce_id", "outcome", "copies")
    assert quarantine_df.collect() == [(1, "repeat", 2)]


def test_change_log_drops_partition_when_reprocessed_day_has_no_changes(
    spark, tmp_path
):
    def create_snapshots_df(**tariffs: str):
        rows = (
            service(1, 7, f"03-0{d[-1]}", service_id=1, tariff=t)
            for d, t in tariffs.items()
        )
        return create_services_df(spark, *rows)

    store = change_log_store(spark, str(tmp_path))
    store_change_log(create_snapshots_df(day1="a", day2="b", day3="c"), store)
    store_change_log(create_snapshots_df(day2="b", day3="b"), store)
    assert store.parts == ["2026-03-02"]


def test_upsert_resumes_interrupted_batch_and_late_rows_do_not_overwrite_newer(
    spark, tmp_path
):
    services_df = create_services_df(
        spark,
        service(1, 7, "03-02", service_id=1, tariff="first"),
        service(2, 7, "03-03", service_id=1, tariff=None),
        service(3, 7, "03-01", service_id=1, tariff="late", loaded_at=at("03-04")),
    )

    def open_store():
        return current_services.current_services_store(spark, str(tmp_path / "store"))

    failing_store = open_store()
    failing_store.append = interrupt
    with pytest.raises(Interrupted):
        current_services.upsert_by_arrival(services_df, failing_store)
    assert open_store().version == 1
    current_services.upsert_by_arrival(services_df, open_store())
    assert open_store().version == 3
    current_services.upsert_services(services_df, open_store())

    stored_df = open_store().read().select("platce_id", "tariff", "first_seen")
    assert stored_df.collect() == [(2, None, at("03-01"))]


def test_upsert_applies_distinct_batches_with_same_day_and_row_count(spark, tmp_path):
    store = current_services.current_services_store(spark, str(tmp_path))
    for service_id in (1, 2):
        incoming_row = service(1, 7, "03-14", service_id=service_id)
        current_services.upsert_by_arrival(
            create_services_df(spark, incoming_row), store
        )
    assert values(store.read(), "service_id") == [1, 2]


def test_multi_batch_upsert_scans_source_only_twice(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    services_df = create_services_df(
        spark, *(service(1, 7, f"03-0{day}", service_id=day) for day in range(1, 6))
    )
    store = current_services.current_services_store(spark, str(tmp_path))
    current_services.upsert_by_arrival(
        services_df.mapInArrow(count_rows, services_df.schema), store
    )
    assert (store.version, store.read().count(), rows_read.value) == (5, 5, 10)


def test_upsert_of_empty_input_produces_empty_table(spark, tmp_path):
    store = current_services.current_services_store(spark, str(tmp_path))
    current_services.upsert_by_arrival(create_services_df(spark), store)
    assert store.read().isEmpty()


def test_late_row_splits_history_version_when_interrupted_merge_is_retried(
    spark, tmp_path
):
    def create_snapshots_df(tariff: str, *days: int):
        rows = (
            service(1, 7, f"03-0{day}", service_id=1, tariff=tariff) for day in days
        )
        return create_services_df(spark, *rows)

    history = ServiceHistory(spark, str(tmp_path))
    history.merge(create_snapshots_df("a", 1, 2))
    history.merge(create_snapshots_df("a", 4, 5))
    assert history.versions.last_written == []

    history.versions.upsert = interrupt
    with pytest.raises(Interrupted):
        history.merge(create_snapshots_df("b", 3))
    history = ServiceHistory(spark, str(tmp_path))
    history.merge(create_snapshots_df("b", 3))

    assert to_multiset(
        history.versions.read().select("version_no", "tariff", "valid_to")
    ) == to_multiset([(1, "a", at("03-03")), (2, "b", at("03-04")), (3, "a", None)])


def test_history_is_independent_of_load_order_and_hot_key_splitting(
    spark, duck, data_dir, tmp_path
):
    services_df = read_table(spark, data_dir, SERVICES)
    history = ServiceHistory(spark, str(tmp_path), hot_key_rows=25)
    history.merge(services_df.filter("report_id % 2 = 0"))
    with force_small_partitions(spark):
        history.merge(services_df.filter("report_id % 2 = 1"))
    expected = duck.sql(get_sql_definition(queries.service_history)).fetchall()
    assert to_multiset(history.versions.read()) == to_multiset(expected)
