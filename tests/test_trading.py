"""Replays, screens and drawdowns against plain Python on the test tables, and small made-up cases."""

from __future__ import annotations

import datetime
import itertools
import math
import statistics
from collections import defaultdict

import pytest

from tests.compare import duckdb_rows
from tradelens.operators import drawdown, exposure
from tradelens.operators.backtest import price_blocks
from tradelens.plans import trading
from tradelens.plans.expected_sql import expected_sql

REPORTED = expected_sql("labelled_signals") + """
SELECT signal_id, Symbol, DateTime, EventType, Session, DayOfWeek, Hour, closed_at, ResultPips FROM enriched JOIN (
  SELECT signal_id, closed_at, ResultPips FROM (SELECT DISTINCT * FROM signal_outcomes)
  QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY reported_at DESC, outcome_id DESC) = 1) USING (signal_id)
"""


def reported(tables: str) -> list[dict]:
    columns, rows = duckdb_rows(tables, REPORTED)
    return [dict(zip(columns, r)) for r in rows]


def replay(rows: list[dict]) -> dict[int, tuple]:
    """Signal to (taken, blocked_by, pips), by going through all signals in order."""
    held, found = {}, {}
    for r in sorted((r for r in rows if r["Symbol"] is not None and r["DateTime"] is not None),
                    key=lambda r: (r["DateTime"], r["signal_id"])):
        holder, until = held.get(r["Symbol"], (None, r["DateTime"]))
        if until > r["DateTime"]:
            found[r["signal_id"]] = (False, holder, None)
        else:
            held[r["Symbol"]] = (r["signal_id"], r["closed_at"])
            found[r["signal_id"]] = (True, None, r["ResultPips"])
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_equals_going_through_all_signals(spark, data_root, folder):
    got = trading.one_position_replay(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len({r.signal_id for r in got})
    assert {r.signal_id: (r.taken, r.blocked_by, r.ResultPips) for r in got} == replay(reported(f"{data_root}/{folder}"))


def test_replay_of_one_symbol_over_many_ranges(spark):
    # Made up: one busy symbol, whose positions last from no time to longer than a whole range of signals.
    start = datetime.datetime(2024, 1, 1)
    minutes = [0, 1, 2, 900, 3, 1, 0, 5, 130, 2]
    rows = [{"signal_id": i, "Symbol": "EURUSD", "DateTime": start + datetime.timedelta(minutes=i // 2),
             "closed_at": start + datetime.timedelta(minutes=i // 2 + minutes[i * i % 97 % 10]), "ResultPips": float(i % 5)}
            for i in range(3000)]
    table = spark.createDataFrame([tuple(r.values()) for r in rows],
                                  "signal_id long, Symbol string, DateTime timestamp_ntz, closed_at timestamp_ntz, ResultPips double")
    got = {r.signal_id: (r.taken, r.blocked_by, r.ResultPips) for r in exposure.one_position_replay(table).collect()}
    assert got == replay(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_screen_equals_testing_each_combination(spark, data_root, folder):
    matches = defaultdict(list)
    for r in reported(f"{data_root}/{folder}"):
        values = [r[c] for c in ("EventType", "Session", "DayOfWeek", "Hour")]
        for used in itertools.product([False, True], repeat=4):
            if any(used) and r["ResultPips"] is not None and all(v is not None for v, u in zip(values, used) if u):
                matches[tuple(v if u else None for v, u in zip(values, used))].append(r["ResultPips"])
    expected = {}
    for key, pips in matches.items():
        if len(pips) >= 30 and min(pips) < max(pips):
            t = statistics.fmean(pips) * math.sqrt(len(pips)) / statistics.stdev(pips)
            p = 0.5 * math.erfc(t / math.sqrt(2))
            expected[key] = (len(pips), statistics.fmean(pips), t, p if p >= 1e-9 else 0.0)
    p_values = sorted(e[3] for e in expected.values())
    rates, lowest = {}, 1.0
    for rank in range(len(p_values), 0, -1):
        lowest = min(lowest, p_values[rank - 1] * len(p_values) / rank)
        rates[p_values[rank - 1]] = lowest

    got = trading.edge_screen(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len(expected)
    for r in got:
        n, *values = expected[(r.EventType, r.Session, r.DayOfWeek, r.Hour)]
        assert r.n_trades == n and r.p_value <= r.q_value <= 1
        assert [r.mean_pips, r.t_score, r.p_value, r.q_value] == pytest.approx([*values, rates[values[-1]]], rel=1e-6, abs=1e-9)


def fall(pips) -> float:
    total = high = deepest = 0.0
    for p in pips:
        total += p
        high = max(high, total)
        deepest = max(deepest, high - total)
    return deepest


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_actual_drawdown_equals_adding_up_in_order(spark, data_root, folder):
    trades = defaultdict(list)
    for r in reported(f"{data_root}/{folder}"):
        if r["EventType"] is not None and r["ResultPips"] is not None:
            trades[r["EventType"]].append((r["closed_at"], r["signal_id"], r["ResultPips"]))
    got = {r.EventType: r for r in trading.drawdown_risk(spark, f"{data_root}/{folder}").collect()}
    assert set(got) == set(trades)
    for pattern, rows in trades.items():
        assert got[pattern].n_trades == len(rows)
        assert got[pattern].actual_drawdown == pytest.approx(fall(p for *_, p in sorted(rows)), abs=1e-6)


def trades_table(spark, results: dict[str, list[float]]):
    at = datetime.datetime(2024, 1, 1)
    rows = [(i, name, at, p) for name, pips in results.items() for i, p in enumerate(pips)]
    return spark.createDataFrame(rows, "signal_id long, EventType string, closed_at timestamp_ntz, ResultPips double")


def test_drawdown_over_all_orders(spark):
    # Made up: few enough trades to go through every order.
    pips = [5.0, -3.0, 8.0, -6.0, -2.0, 1.0, -4.0]
    falls = sorted(fall(order) for order in itertools.permutations(pips))
    table = trades_table(spark, {"mixed": pips, "winning": [1.1, 0.0, 2.3]})
    got = {r.EventType: r for r in drawdown.drawdown_risk(table).collect()}
    assert got["mixed"].mean_drawdown == pytest.approx(statistics.fmean(falls), rel=0.05)
    assert got["mixed"].p95_drawdown == pytest.approx(falls[int(0.95 * len(falls))], rel=0.1)
    assert tuple(got["winning"])[1:] == (3, 0.0, 0.0, 0.0)
    assert {r.EventType: r for r in drawdown.drawdown_risk(table.repartition(3)).collect()} == got


def test_drawdown_of_trades_in_groups(spark, monkeypatch):
    # Made up: the same trades as one group and as many give the same risk, for a pattern that earns and one that doesn't.
    pips = [float((i * 7919) % 101 - 50) for i in range(20000)]
    table = trades_table(spark, {"even": pips, "earning": [p + 8 for p in pips]})
    whole = {r.EventType: r for r in drawdown.drawdown_risk(table, orders=80).collect()}
    monkeypatch.setattr(drawdown, "GROUP_TRADES", 1000)
    for r in drawdown.drawdown_risk(table, orders=80).collect():
        assert r.mean_drawdown == pytest.approx(whole[r.EventType].mean_drawdown, rel=0.1)
        assert r.p95_drawdown == pytest.approx(whole[r.EventType].p95_drawdown, rel=0.15)


def test_positions_without_a_closing_time_block_nothing(spark):
    traded = spark.range(100).selectExpr("id AS signal_id", "'EURUSD' AS Symbol", "CAST(NULL AS TIMESTAMP_NTZ) AS closed_at",
                                         "timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, id) AS DateTime",
                                         "1.0D AS ResultPips")
    assert exposure.one_position_replay(traded).where("taken AND blocked_by IS NULL").count() == 100


def test_a_signal_looks_at_few_bars_at_once(spark):
    bars = spark.range(3000).selectExpr("'EURUSD' AS symbol", "2.0D AS high", "1.0D AS low",
                                        "timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, 0, id) AS bar_time")
    assert max(table.selectExpr("max(size(parts))").first()[0] for table in price_blocks(bars)) <= 128
