"""Tests for the daily snapshot jobs against hand-computed results."""

from decimal import Decimal

from tests.support import service


def seen(service_id, ts, payer=1, wave=7, fee=None, **values) -> dict:
    fee = None if fee is None else Decimal(fee)
    return service(payer, wave, ts, service_id=service_id, fee=fee, **values)


def test_compare_snapshot_days_matches_exact_duplicates_and_skips_conflicts(by_hand):
    duplicate_row = seen(1, "03-06", fee=10, tariff="a", cu_ref_no="C")
    services = [
        *[duplicate_row] * 2,
        seen(1, "03-13 23:59", fee="10.5", tariff="A", cu_ref_no="C", zavaznost=3),
        *(seen(2, ts, tariff=ts) for ts in ("03-06", "03-06 12:00", "03-13")),
        *(seen(3, ts, payer=None, tariff=ts) for ts in ("03-06", "03-13")),
        *(seen(4, ts, tariff=ts) for ts in ("03-06", "03-14")),
    ]
    assert by_hand("compare_snapshot_days", services=services) == [
        "1 1 C - fee 10.00 10.50",
        "1 1 C - tariff a A",
    ]


def test_top_ten_value_changes_break_ties_by_value_with_nulls_last(by_hand):
    services = []
    for service_id, old in enumerate(["z", "z", None, *"abcdefghi"]):
        services += [
            seen(service_id, "03-01", tariff=old),
            seen(service_id, "03-05", tariff="new"),
        ]
    expected = [
        f"03-05 tariff {rank} {old} new 1" for rank, old in enumerate("abcdefghi", 2)
    ]
    result = by_hand("top_value_changes", services=services)
    assert result == sorted(["03-05 tariff 1 z new 2", *expected])


def test_flapping_values_counts_overlaps_and_ignores_missing_days_and_superseded_rows(
    by_hand,
):
    flapping = {"03-01": "a", "03-02": None, "03-05": "a", "03-06": None}
    corrected = {"03-01": "a", "03-02 01:00": "b", "03-02 02:00": "a", "03-03": "a"}
    services = [
        seen(service_id, ts, tariff=tariff)
        for service_id, history in enumerate([flapping, corrected])
        for ts, tariff in history.items()
    ]
    assert by_hand("flapping_values", services=services) == ["0 tariff 2 03-02 03-05"]


def test_service_gaps_count_only_days_with_a_snapshot(by_hand):
    services = [seen(1, ts) for ts in ("03-01", "03-02", "03-05", "03-06")]
    services += [seen(2, "03-01", payer=5), seen(2, "03-06", payer=6), seen(3, "03-01")]
    services += [seen(None, "03-03")]
    assert by_hand("service_gaps", services=services) == ["2 03-01 03-06 2 7 5"]


def test_payer_bag_diff_ignores_reissued_service_id(by_hand):
    services = [seen(1, "03-01"), seen(2, "03-03"), seen(9, "03-01", payer=None)]
    services += [
        seen(service_id, ts, payer=2, fee=5)
        for service_id, ts in [(3, "03-01"), (4, "03-01"), (3, "03-03")]
    ]
    assert by_hand("payer_bag_diff", services=services) == ["03-03 2 - - - 5 2 1"]


def test_payer_bag_diff_handles_gaps_swaps_and_null_payers(by_hand):
    days = ("03-01", "03-02", "03-04", "03-05")
    services = [seen(1, ts) for ts in days] + [seen(2, ts) for ts in ("03-01", "03-04")]
    services += [seen(3, ts, payer=payer) for ts, payer in zip(days, [2, 2, None, 2])]
    for service_id, tariffs in [(4, "abab"), (5, "baba")]:
        services += [
            seen(service_id, ts, payer=3, tariff=name)
            for ts, name in zip(days, tariffs)
        ]
    assert by_hand("payer_bag_diff", services=services) == [
        "03-02 1 - - - - 2 1",
        "03-04 1 - - - - 1 2",
        "03-04 2 - - - - 1 0",
        "03-05 1 - - - - 2 1",
        "03-05 2 - - - - 0 1",
    ]


def test_wave_rollup_distinguishes_null_values_from_subtotals(by_hand):
    services = [
        seen(1, "03-01", fee=99),
        seen(1, "03-01 01:00", fee=5, service_type="TV"),
        seen(2, "03-01", payer=None),
        seen(3, "03-01", fee=2, service_type="TV"),
    ]
    assert by_hand("wave_rollup", services=services) == [
        "day 03-01 - - - 3 1 7",
        "state 03-01 7 - - 1 0 0",
        "state 03-01 7 TV - 2 1 7",
        "type 03-01 7 - - 1 0 0",
        "type 03-01 7 TV - 2 1 7",
        "wave 03-01 7 - - 3 1 7",
    ]


def test_worklist_ranks_by_severity_service_count_fee_and_payer(by_hand):
    flagged = [
        (30, 3, None),
        (31, 1, None),
        (31, 1, None),
        (32, 1, 9),
        (33, 0, 99),
        (None, 3, 9),
    ]
    flagged += [(payer, 1, None) for payer in range(20)]
    services = [
        seen(service_id, "03-01", payer, fee=fee, zavaznost=severity)
        for service_id, (payer, severity, fee) in enumerate(flagged)
    ]
    ranked = [
        "30 3 1 0",
        "31 1 2 0",
        "32 1 1 9",
        *(f"{payer} 1 1 0" for payer in range(17)),
    ]
    expected = [f"7 03-01 {rank} {payer}" for rank, payer in enumerate(ranked, 1)]
    assert by_hand("severity_worklist", services=services) == sorted(expected)


def test_fee_bridge_treats_wave_change_as_removal_and_addition(by_hand):
    services = [
        *(seen(1, "03-01", fee=10), seen(1, "03-03", fee=None)),
        *(seen(2, "03-01", fee=20), seen(2, "03-03", wave=None, fee=25)),
        seen(3, "03-03", fee=4),
    ]
    assert by_hand("fee_bridge", services=services) == [
        "- 03-03 0 25 0 0 25",
        "7 03-03 30 4 20 -10 4",
    ]


def test_load_audit_normal_range_is_inclusive_and_missing_days_lower_baseline(by_hand):
    row_counts = {"03-01": 4, "03-02": 5, "03-03": 3, "03-04": 3, "03-06": 2}
    services = [
        seen(i or None, ts) for ts, count in row_counts.items() for i in range(count)
    ]
    assert by_hand("load_audit", services=services + services[-2:]) == [
        "7 03-01 4 4 3 - first",
        "7 03-02 5 5 4 4 normal",
        "7 03-03 3 3 2 4.5 low",
        "7 03-04 3 3 2 4 normal",
        "7 03-05 0 0 0 3.5 missing",
        "7 03-06 4 2 1 3 high",
    ]


def test_heavy_payers_includes_payer_with_exactly_one_percent_of_rows(by_hand):
    row_counts = {1: 296, 2: 3, 3: 1, None: 50}
    services = [
        row
        for payer, count in row_counts.items()
        for row in [seen(1, None, payer)] * count
    ]
    assert by_hand("heavy_payers", services=services) == ["7 1 300 296", "7 2 300 3"]


def test_column_profile_counts_empty_strings_and_measures_length_in_code_points(
    by_hand,
):
    services = [seen(1, None, note=note) for note in ("", "a", "A", "a", "😀😀", None)]
    result = by_hand("column_profile", services=services)
    assert len(result) == 17
    assert {"- note 6 1 4 2", "- tariff 6 6 0 -", "- service_id 6 0 1 -"} <= set(result)


def test_drift_is_total_variation_distance_over_distinct_rows(by_hand):
    services = [seen(1, "03-01", tariff=tariff) for tariff in "ab"]
    services += [seen(1, "03-04", tariff=tariff) for tariff in ("a", "c", None, None)]
    result = by_hand("distribution_drift", services=services + services[:1])
    assert len(result) == 5
    assert {"7 03-04 tariff 03-01 0.75 2", "7 03-04 fee 03-01 0 0"} <= set(result)


def test_key_discovery_counts_duplicate_keys_only_within_a_load(by_hand):
    services = [
        seen(1, "03-01"),
        seen(2, "03-01"),
        seen(None, "03-01"),
        seen(1, "03-01 12:00"),
    ]
    result = by_hand("key_discovery", services=[*services, services[0], seen(1, None)])
    assert len(result) == 15
    assert {
        "platce_id 0 2 3 3",
        "platce_id,service_id 1 3 0 1",
        "ca_ref_no 4 0 0 0",
    } <= set(result)
