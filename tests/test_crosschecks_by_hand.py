"""Tests for the snapshot-to-journal reconciliation jobs, with manually computed expected results."""

from datetime import date
from decimal import Decimal

from tests.by_hand import format_rows
from tests.support import (
    to_multiset,
    entry,
    create_journal_df,
    service,
    create_services_df,
)
from wavetally.catalog import get_sql_definition
from wavetally.plans.crosschecks import follow_up, queries
from wavetally.plans.crosschecks.cases import DiscrepancyRegister
from wavetally.sources.tables import JOURNAL, SERVICES, read_tables


def state(payer, reported_at, service_state, service_id=None, **values) -> dict:
    service_id = payer if service_id is None else service_id
    return service(
        payer,
        7,
        reported_at,
        service_id=service_id,
        service_state=service_state,
        **values,
    )


def test_deactivation_is_not_flagged_if_any_cancellation_matches_exactly(by_hand):
    services = [state(payer, "03-02", "DEACTIVATED") for payer in (1, 2, 3, 4)]
    services += [state(1, "03-01", "DEACTIVATED"), state(4, "03-03", "ACTIVE")]
    journal = [
        entry(1, 7, "03-01", "Storno"),
        entry(2, 8, None),
        entry(None, 7, "03-01"),
    ]
    assert by_hand(
        "deactivated_without_cancellation", services=services, journal=journal
    ) == [
        "1 7 1 - - 03-01 03-02 True",
        "3 7 3 - - 03-02 03-02 False",
    ]


def test_service_active_on_cancellation_date_is_not_flagged(by_hand):
    services = [
        state(1, reported_at, "ACTIVE")
        for reported_at in ("03-01 23:00", "03-02", "03-02 09:00", "03-04")
    ]
    services += [state(2, "03-01 23:00", "ACTIVE"), state(2, "03-02", "active")]
    journal = [
        entry(1, 8, "03-01 06:00"),
        entry(1, 8, "03-02", "nový"),
        entry(2, 7, "03-01"),
    ]
    actual = by_hand("active_after_cancellation", services=services, journal=journal)
    assert actual == ["1 1 03-01T06:00 2 03-04 - -"]


def test_sources_are_reconciled_only_on_common_dates(by_hand):
    services = [
        service(1, 7, "03-01"),
        service(1, 8, "03-01"),
        *[service(2, 7, "03-01")] * 2,
    ]
    services += [service(3, None, "03-01"), service(5, 7, "03-02")]
    journal = [entry(1, 8, "03-01"), entry(3, None, "03-01"), entry(4, 9, "03-01")]
    assert by_hand("source_mismatches", services=services, journal=journal) == [
        "03-01 2 no_journal 2 0 7 -",
        "03-01 3 other_wave 1 1 - -",
        "03-01 4 no_services 0 1 - 9",
    ]


def test_reference_conflicts_include_spelling_variants_and_shared_normalized_accounts(
    by_hand,
):
    services = [service(1, 7, None, cu_ref_no=ref_no) for ref_no in ("c1", " C1", " ")]
    services += [service(2, 7, None, ca_ref_no=ref_no) for ref_no in ("a", "b")]
    journal = [entry(3, 7, None, ca_ref_no="A "), entry(None, 7, None, ca_ref_no="b")]
    actual = by_hand("reference_conflicts", services=services, journal=journal)
    assert actual == ["1 2 1 0 0", "2 0 0 2 1", "3 0 0 1 1"]


def test_withdrawn_cancellation_sets_no_due_date(by_hand):
    services = [
        state(payer, "03-15", "ACTIVE", 10 * payer + i, service_type=service_type)
        for payer in (1, 2, 3)
        for i, service_type in enumerate(["INET", "TV"])
    ]
    journal = [entry(payer, 7, "02-17") for payer in (1, 2, 3)]
    journal += [
        entry(1, 7, "02-18", "nový"),
        entry(1, 7, "03-14"),
        entry(3, 7, "03-15", "nový"),
    ]
    assert by_hand("overdue_deactivations", services=services, journal=journal) == [
        "11 7 1 TV - 03-14 03-14 1",
        "20 7 2 INET - 02-17 02-28 15",
        "21 7 2 TV - 02-17 02-17 26",
    ]


def test_payer_marked_done_with_pending_or_suspended_service_is_unfinished(by_hand):
    states = [" pending", "SUSPENDED", "ACTIVE"]
    services = [
        state(1, "03-15", service_state, service_id, fee=Decimal(5))
        for service_id, service_state in enumerate(states, 10)
    ]
    services += [state(2, "03-15", "PENDING"), state(3, "03-14", "PENDING")]
    journal = [entry(payer, 7, "03-10", "hotovo") for payer in (1, 2, 3)] + [
        entry(2, 7, "03-11", "chyba")
    ]
    assert by_hand("unfinished_migrations", services=services, journal=journal) == [
        "1 3 1 1 10"
    ]


def test_follow_up_reports_fall_back_to_previous_snapshot_when_date_has_no_load(spark):
    rows = (
        state(payer, reported_at, "PENDING")
        for payer in (1, 2)
        for reported_at in ("03-06", "03-09")
    )
    journal_df = create_journal_df(
        spark, entry(1, 7, "03-01"), entry(2, 7, "03-01", "hotovo")
    )
    report_args = create_services_df(spark, *rows), journal_df, date(2026, 3, 7)
    assert format_rows(follow_up.overdue_deactivations(*report_args)) == [
        "1 7 1 - - 03-01 03-01 6"
    ]
    assert format_rows(follow_up.unfinished_migrations(*report_args)) == ["2 1 1 0 0"]


def test_late_arriving_rows_open_split_and_retract_cases(spark, tmp_path):
    def merge_and_read_cases(services=(), journal=()) -> list[str]:
        register = DiscrepancyRegister(spark, str(tmp_path))
        register.merge(
            create_services_df(spark, *services), create_journal_df(spark, *journal)
        )
        return format_rows(register.read())

    active_rows = [
        state(1, reported_at, "ACTIVE") for reported_at in ("03-01", "03-02", "03-05")
    ]
    cut_off_case = "2 03-02 cut_off 7 2 03-02 - unreported"
    assert merge_and_read_cases([*active_rows, state(2, "03-02", "DEACTIVATED")]) == [
        cut_off_case
    ]
    assert merge_and_read_cases(journal=[entry(1, 8, "03-02 23:00")]) == [
        "1 03-02 still_active 7 1 03-05 - open",
        cut_off_case,
    ]
    assert merge_and_read_cases(
        [state(1, "03-03", "PENDING")], [entry(2, 7, "03-01")]
    ) == [
        "1 03-02 still_active 7 1 03-02 03-03 closed",
        "1 03-05 still_active 7 1 03-05 - open",
    ]


def test_superseded_null_key_and_duplicate_rows_create_no_cases(spark, tmp_path):
    def merge_and_read_cases(services=(), journal=()) -> list[str]:
        register = DiscrepancyRegister(spark, str(tmp_path))
        register.merge(
            create_services_df(spark, *services), create_journal_df(spark, *journal)
        )
        return format_rows(register.read())

    services = [
        state(1, "03-02 09:00", "DEACTIVATED"),
        state(2, "03-02 09:00", "ACTIVE"),
    ]
    services += [
        state(3, "03-02", "ACTIVE"),
        state(4, "03-02", "ACTIVE"),
        state(5, "03-02", None),
    ]
    services += [state(None, "03-02", "DEACTIVATED", 6), state(7, None, "DEACTIVATED")]
    services += [service(8, 7, "03-09", service_state="DEACTIVATED")]
    journal = [entry(payer, 7, "03-01") for payer in (3, 4, None)] + [entry(2, 7, None)]
    assert merge_and_read_cases(services * 2, journal * 2) == [
        "1 03-02 cut_off 7 1 03-02 - open",
        "3 03-02 still_active 7 3 03-02 - open",
        "4 03-02 still_active 7 4 03-02 - open",
    ]

    corrected_row = state(1, "03-02 10:00", "ACTIVE")
    stale_row = state(2, "03-02 08:00", "DEACTIVATED")
    reassigned_row = state(4, "03-02 10:00", "ACTIVE", 5)
    withdrawal_entry = entry(3, 7, "03-01", None)
    expected = [
        "4 03-02 still_active 7 4 03-02 - open",
        "5 03-02 still_active 7 4 03-02 - open",
    ]
    assert (
        merge_and_read_cases(
            [corrected_row, stale_row, reassigned_row], [withdrawal_entry]
        )
        == expected
    )
    assert merge_and_read_cases() == expected


def test_register_handles_empty_initial_load(by_hand):
    actual = by_hand("discrepancy_cases", services=[state(1, "03-15", "DEACTIVATED")])
    assert actual == ["1 03-15 cut_off 7 1 03-15 - open"]


def test_register_merge_is_order_independent_and_idempotent(
    spark, duck, data_dir, tmp_path
):
    register = DiscrepancyRegister(spark, str(tmp_path))
    source_dfs = read_tables(spark, data_dir, SERVICES, JOURNAL)
    for batch_id in (1, 0, 1):
        register.merge(*(df.filter(f"report_id % 2 = {batch_id}") for df in source_dfs))
    assert to_multiset(register.read()) == to_multiset(
        duck.sql(get_sql_definition(queries.discrepancy_cases)).fetchall()
    )
