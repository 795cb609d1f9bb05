"""Validate payer journal jobs against manually calculated results."""

from tests.support import entry


def history(payer_id, *states, wave=7, **overrides) -> list[dict]:
    """Build one journal entry per day starting on 03-01; a state of `...` skips that day."""
    daily_states = enumerate(states, 1)
    return [
        entry(payer_id, wave, f"03-{day:02}", state, **overrides)
        for day, state in daily_states
        if state is not ...
    ]


def test_wave_progress_uses_latest_daily_entry_without_forward_fill(by_hand):
    journal = (
        history(1, "chyba") + history(2, "Storno") + history(3, "storno", "storno")
    )
    journal += history(1, "hotovo") + history(4, None, wave=None)
    assert by_hand(
        "wave_progress", journal=journal, waves=[{"id": 7, "description": "w"}]
    ) == [
        "- 03-01 - 1 0 0 0 1 0",
        "7 03-01 w 3 1 0 1 1 0.5",
        "7 03-02 w 1 0 0 1 0 -",
    ]


def test_payer_is_stalled_after_seven_days_in_same_state(by_hand):
    state_starts = {
        1: ("03-08", "chyba"),
        2: ("03-09", "chyba"),
        3: ("03-01", "hotovo"),
    }
    journal = [
        entry(payer_id, 7, day, state)
        for payer_id, (start_day, state) in state_starts.items()
        for day in (start_day, "03-15")
    ]
    journal += [
        entry(1, 7, "03-07", "nový"),
        entry(1, 7, "03-16", "hotovo"),
        *history(4, "chyba"),
    ]
    assert by_hand("stalled_payers", journal=journal) == ["1 7 chyba 03-08 7"]


def test_state_periods_span_missing_days_and_treat_null_as_a_state(by_hand):
    journal = history(1, "a", ..., "a", None, None, "a")
    assert by_hand("payer_state_periods", journal=journal * 2) == [
        "1 1 a 03-01 03-03 2 False",
        "1 2 - 03-04 03-05 2 False",
        "1 3 a 03-06 03-06 1 True",
    ]


def test_state_transitions_use_later_wave_and_include_self_transitions(by_hand):
    journal = (
        history(1, "a", "a", "a", ..., None)
        + history(2, "a")
        + history(2, ..., "b", wave=8)
    )
    assert by_hand("state_transitions", journal=journal) == [
        "7 a - 1 0.3333",
        "7 a a 2 0.6667",
        "8 a b 1 1",
    ]


def test_wave_moves_skip_days_with_null_wave(by_hand):
    waves = [7, None, 8, 7, 8]
    journal = [
        entry(1, wave, f"03-0{day}", "storno" if day == 5 else "a")
        for day, wave in enumerate(waves, 1)
    ]
    assert by_hand("wave_moves", journal=journal * 2) == [
        "7 8 2 1 1 03-03 03-05",
        "8 7 1 1 0 03-04 03-04",
    ]


def test_reversal_requires_strictly_later_active_entry_for_same_account(by_hand):
    journal = history(1, "storno", " Storno", None, "nový", "chyba", "storno")
    journal += (
        history(2, "storno")
        + history(2, "nový")
        + history(2, ..., "nový", ca_ref_no="other")
    )
    assert by_hand("reversed_cancellations", journal=journal) == [
        "1 - - 03-01 03-04 nový True"
    ]


def test_misspelt_cancellations_are_classified_by_impact(by_hand):
    journal = (
        history(1, "Storno") * 2
        + history(2, "storno ", "storno")
        + history(3, "storno")
    )
    journal += (
        history(3, "STORNO")
        + history(4, "storno")
        + [entry(5, 7, None), *history(5, "Storno")]
    )
    assert by_hand("missed_cancellations", journal=journal) == [
        "1 0 1 - 03-01 missed",
        "2 1 1 03-02 03-01 late",
        "3 1 1 03-01 03-01 none",
        "5 1 1 - 03-01 late",
    ]


def test_cancellation_curve_counts_each_payer_once_as_share_of_wave(by_hand):
    journal = history(1, "a", "storno", "a", "storno") + history(
        2, ..., ..., ..., "storno"
    )
    assert by_hand("cancellation_curve", journal=journal + history(None, "storno")) == [
        "7 03-01 0 0 0",
        "7 03-02 1 1 0.5",
        "7 03-03 0 1 0.5",
        "7 03-04 1 2 1",
    ]


def test_survival_keeps_payers_in_risk_set_until_censored(by_hand):
    journal = (
        history(1, "a", "storno")
        + history(2, "a", "a")
        + history(3, "a", "a", "a", "a")
    )
    journal += history(4, ..., "a") + history(4, ..., ..., ..., "storno", wave=8)
    assert by_hand("cancellation_survival", journal=journal) == [
        "7 1 4 1 1 0.75",
        "7 2 2 1 0 0.375",
        "7 3 1 0 1 0.375",
    ]
