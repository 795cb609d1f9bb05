"""Tests for the report, export and archive jobs against hand-computed results."""

from decimal import Decimal

from tests.support import at, entry, service


def payer(platce_id, **values) -> dict:
    return {"platce_id": platce_id, **values}


def make_requests(*raw_inputs: tuple) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "requested_at": at("03-15 09:00"),
            "wave_list": waves,
            "as_of_text": day,
        }
        for request_id, (waves, day) in enumerate(raw_inputs, 1)
    ]


def test_excluded_services_reports_reasons_per_wave(by_hand):
    services = [
        service(payer_id, wave, "03-15")
        for payer_id in (1, 2, None)
        for wave in (7, 8, 9)
    ]
    journal = [entry(1, 7, "03-16"), entry(1, 7, "03-15"), entry(2, 7, "03-14 23:59")]
    journal += [entry(None, 8, "03-15"), entry(1, 9, "03-15", "Storno")]
    assert by_hand(
        "excluded_services", services=services + services[:1], journal=journal
    ) == [
        "7 - null_payer 1 -",
        "7 1 cancelled 2 03-15",
        "8 - null_payer 1 -",
        "8 1 blocked 1 -",
        "8 2 blocked 1 -",
    ]


def test_wave_freshness_marks_other_waves_stale_when_one_is_fresh(by_hand):
    services = [
        service(1, 7, "03-14"),
        service(1, 8, "03-13 23:59"),
        service(1, 9, None),
    ]
    waves = [{"id": 6, "description": "planned"}, {"id": 7}]
    assert by_hand("wave_freshness", services=services, waves=waves) == [
        "6 True planned 03-14 - 0 empty",
        "7 True - 03-14 03-14 1 fallback",
        "8 False - 03-14 03-13T23:59 0 stale",
        "9 False - 03-14 - 0 empty",
    ]
    assert by_hand(
        "wave_freshness", services=[services[0], service(1, 8, "03-15")]
    ) == [
        "7 False - 03-15 03-14 0 stale",
        "8 False - 03-15 03-15 1 fresh",
    ]


def test_request_check_returns_first_matching_status(by_hand):
    requests = make_requests(
        ("\t07,,7\n", None),
        (None, "x"),
        ("7,x", "1-3-2026"),
        ("8", "29-02-2026"),
        ("8", "01-03-2026"),
    )
    assert by_hand("report_request_check", requests=requests, waves=[{"id": 7}]) == [
        "1 ['07', '7'] 03-15 14-03-2026 ok",
        "2 [] - - no_waves",
        "3 ['7', 'x'] - - bad_wave",
        "4 ['8'] - - bad_date",
        "5 ['8'] 03-01 28-02-2026 unknown_wave",
    ]


def test_request_counts_use_per_request_waves_and_cutoff(by_hand):
    services = [service(payer_id, 7, "03-15") for payer_id in (1, 2, None)]
    journal = [entry(1, 8, "03-15"), entry(None, 9, "03-15")]
    requests = make_requests(
        ("7,7", None),
        ("7,8", "16-03-2026"),
        ("7,9", None),
        ("7", "17-03-2026"),
        ("x", None),
    )
    result = by_hand(
        "report_request_counts", requests=requests, services=services, journal=journal
    )
    assert result == ["1 03-15 3 3", "2 03-15 3 1", "3 03-15 3 0", "4 03-16 0 0"]


def test_change_patterns_list_changed_columns_using_exact_comparison(by_hand):
    old = [
        payer(1, speed_mbps=1),
        payer(2),
        payer(3, discount_code=1, legacy_code="x"),
        payer(4),
    ]
    new = [
        payer(1, speed_mbps=1.0, zavaznost=3),
        payer(2, speed_mbps=float("nan"), sales_channel="x"),
    ]
    new += [payer(3, discount_code="1"), payer(4), payer(4)]
    assert by_hand("change_patterns", old=old, new=new) == [
        " 0 2 1",
        "discount_code,legacy_code 2 1 3",
    ]


def test_tolerant_diff_tolerates_one_cent_and_unicode_form_but_not_dropped_accent(
    by_hand,
):
    old = [
        payer(payer_id, fee=Decimal("1.00"), payer_name="Žofie A")
        for payer_id in (1, 2)
    ]
    new = [
        payer(
            1, fee=Decimal("1.01"), payer_name=" z\N{COMBINING CARON}ofie\t a", note=" "
        ),
        payer(2, fee=Decimal("1.02"), payer_name="Zofie A", speed_mbps=0.0),
    ]
    assert by_hand("tolerant_diff", old=old, new=new) == [
        "1 fee cosmetic",
        "1 note cosmetic",
        "1 payer_name cosmetic",
        "2 fee real",
        "2 payer_name real",
        "2 speed_mbps real",
    ]


def test_duplicate_key_blocks_comparison_only_when_key_is_in_both_exports(by_hand):
    old = [payer(1, report_id=1), payer(1, report_id=2), payer(None), payer(3)]
    new = [
        payer(1),
        payer(None),
        payer(3),
        payer(2),
        payer(2, speed_mbps=float("nan")),
        payer(2, note=""),
    ]
    assert by_hand("repeated_key_report", old=old, new=new) == [
        "- 1 1 1 1 False",
        "1 2 1 1 1 True",
        "2 0 3 0 2 False",
    ]


def test_rekeyed_payers_match_by_account_or_name_within_one_edit(by_hand):
    old = [
        payer(1, payer_name="Anna "),
        payer(2, ca_ref_no="a", payer_name=" "),
        payer(9, payer_name="ann"),
    ]
    new = [
        payer(3, payer_name="an😀a"),
        payer(4, payer_name="nana"),
        payer(5, ca_ref_no=" A"),
    ]
    new += [payer(9), *[payer(6, payer_name="anna")] * 2]
    assert by_hand("rekeyed_payer_candidates", old=old, new=new) == [
        "1 3 False 1",
        "2 5 True -",
    ]
