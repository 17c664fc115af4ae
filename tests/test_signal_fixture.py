"""Hand-checkable signals: scoring, labels, pips and statistics, value by value.

The nine signals are made up for the test; ``u`` is a supplied draw so that
each label is known in advance.  They cover long and short trades, a yen
pair, zero risk, equal levels, a missing stop and NULL keys.
"""

from __future__ import annotations

import math

import pytest

from tradelens.functions.metrics import performance_stats
from tradelens.operators import prepare, scoring

ROWS = [
    (0, "2024.01.01 09:00", "EURUSD", "BullishEngulfing", "European", "MONDAY", "1.1000", "1.0980", "1.1040", 0.3745),
    (1, "2024.01.01 09:30", "EURUSD", "BullishEngulfing", "European", "MONDAY", "1.1000", "1.0990", "1.1010", 0.9507),
    (2, "2024.01.02 14:00", "EURUSD", "BearishBreakout", "American", "TUESDAY", "1.1000", "1.1020", "1.0980", 0.7319),
    (3, "2024.01.02 15:00", "EURUSD", "BearishBreakout", "American", "TUESDAY", "1.1000", "1.1030", "1.0970", 0.5986),
    (4, "2024.01.03 02:00", "USDJPY", "LowVolume", "Asian", "WEDNESDAY", "150.00", "149.90", "150.80", 0.1560),
    (5, "2024.01.04 03:00", "EURUSD", "Consolidation", "Asian", "THURSDAY", "1.1000", "1.1000", "1.1010", 0.1559),
    (6, "2024.01.04 04:00", "EURUSD", "Consolidation", "Asian", "THURSDAY", "1.1000", "1.1000", "1.1000", 0.0580),
    (7, "2024.01.05 10:00", "EURUSD", "LowVolumeNearSupport", "European", "FRIDAY", "1.1000", None, "1.1020", 0.8661),
    (8, "2024.01.05 11:00", None, None, "European", "FRIDAY", "1.1000", "1.0990", "1.1010", 0.6011),
]
SCHEMA = ("signal_id bigint, DateTime string, Symbol string, EventType string, Session string, "
          "DayOfWeek string, EntryPrice string, StopLoss string, TakeProfit string, u_given double")

# signal_id: (RRR, SuccessProbability, Outcome, ResultPips)
EXPECTED = {
    0: (2.0, 0.58, "Win", 40.0), 1: (1.0, 0.63, "Loss", -10.0), 2: (1.0, 0.64, "Loss", 20.0),
    3: (1.0, 0.64, "Win", -30.0), 4: (8.0, 0.25, "Win", 80.0), 5: (math.inf, 0.28, "Win", 10.0),
    6: (None, None, "Loss", 0.0), 7: (None, None, "Loss", None), 8: (1.0, 0.58, "Loss", -10.0),
}


@pytest.fixture(scope="module")
def labelled(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    enriched = prepare.enrich_signals(prepare.type_signals(raw))
    return scoring.label_signals(enriched, draw="u_given")


def _close(a, b):
    if a is None or b is None:
        return a is b
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) < 1e-6


def test_each_signal(labelled):
    rows = {r.signal_id: r for r in labelled.collect()}
    for sid, (rrr, p, outcome, pips) in EXPECTED.items():
        r = rows[sid]
        assert _close(r.RRR, rrr), (sid, r.RRR)
        assert _close(r.SuccessProbability, p), (sid, r.SuccessProbability)
        assert r.Outcome == outcome, sid
        assert _close(r.ResultPips, pips), (sid, r.ResultPips)


def test_calendar_parts_and_weekday(labelled):
    r = {x.signal_id: x for x in labelled.collect()}[2]
    assert (r.Hour, r.Minute, r.Day, r.Month, r.Year) == (14, 0, 2, 1, 2024)
    assert r.DayOfWeek == "TUESDAY"  # supplied weekday is kept


def test_pattern_stats(labelled):
    got = {r.EventType: r for r in performance_stats(labelled, ["EventType"]).collect()}
    expected = {
        "BearishBreakout": (2, 1, 1, 0.5, -30, 20, -5), "BullishEngulfing": (2, 1, 1, 0.5, 40, -10, 15),
        "Consolidation": (2, 1, 1, 0.5, 10, 0, 5), "LowVolume": (1, 1, 0, 1, 80, 0, 80),
        "LowVolumeNearSupport": (1, 0, 1, 0, 0, None, None),
    }
    assert set(got) == set(expected)  # the NULL pattern of row 8 has no row
    for k, vals in expected.items():
        r = got[k]
        assert (r.total_trades, r.wins, r.losses) == vals[:3]
        for a, b in zip((r.win_rate, r.avg_win_pips, r.avg_loss_pips, r.expectancy), vals[3:]):
            assert _close(a, None if b is None else float(b)), (k, a, b)


def test_session_stats(labelled):
    got = {r.Session: r for r in performance_stats(labelled, ["Session"]).collect()}
    assert (got["European"].total_trades, got["European"].wins) == (4, 1)
    assert _close(got["European"].expectancy, 2.5)  # not the mean result, 6.67
    assert _close(got["Asian"].win_rate, 2 / 3) and _close(got["Asian"].expectancy, 30.0)
    assert _close(got["American"].expectancy, -5.0)


def test_direction_aware_pips(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    lab = scoring.label_signals(prepare.enrich_signals(prepare.type_signals(raw)), draw="u_given",
                                direction_aware=True)
    rows = {r.signal_id: r for r in lab.collect()}
    assert _close(rows[2].ResultPips, -20.0) and _close(rows[3].ResultPips, 30.0)
    for r in rows.values():
        if r.ResultPips is not None:
            assert (r.ResultPips >= 0) == (r.Outcome == "Win") or r.ResultPips == 0


def test_fallback_without_stop_levels(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA).drop("StopLoss")
    lab = scoring.label_signals(prepare.type_signals(raw), draw="u_given")
    rows = {r.signal_id: r for r in lab.collect()}
    assert _close(rows[0].SuccessProbability, 0.58)   # prior of BullishEngulfing
    assert _close(rows[8].SuccessProbability, 0.5)    # no pattern
    assert rows[0].Outcome == "Win" and rows[1].Outcome == "Loss"
    assert all(r.ResultPips is not None for r in rows.values())


def test_fallback_without_patterns(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA).drop("EventType")
    lab = scoring.label_signals(prepare.type_signals(raw), draw="u_given")
    assert {r.SuccessProbability for r in lab.collect()} == {0.5}
