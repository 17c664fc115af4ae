"""Jobs without an exact SQL statement, checked against brute force on the test tables."""

from __future__ import annotations

import bisect

import numpy as np
import pytest

from tests.compare import duckdb_rows
from tradelens.plans import outcomes, signals
from tradelens.plans.expected_sql import expected_sql


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def _sorted_values(tables, key):
    sql = expected_sql("label_signals").replace(
        "SELECT signal_id, SuccessProbability, u, Outcome, ResultPips FROM labelled",
        f"SELECT {key}, ResultPips FROM labelled WHERE {key} IS NOT NULL AND ResultPips IS NOT NULL")
    _, rows = duckdb_rows(tables, sql)
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    return {k: sorted(v) for k, v in groups.items()}


def _rank_ok(vs, x, p):
    lo, hi = bisect.bisect_left(vs, x), bisect.bisect_right(vs, x)
    if lo == hi:
        return False  # not a value of the group
    n = len(vs)
    # 1-based ranks of x are lo+1 .. hi; the closest one must be within 0.01 n + 1 of p n.
    target = p * n
    closest = min(max(target, lo + 1), hi)
    return abs(closest - target) <= 0.01 * n + 1


@pytest.mark.parametrize("job, key, probs", [
    ("session_quartiles_approx", "Session", {"q1": 0.25, "median": 0.5, "q3": 0.75}),
    ("pips_deciles_by_pattern_approx", "EventType", {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}),
])
def test_approximate_quantiles_are_near_rank_values(spark, tables, job, key, probs):
    values = _sorted_values(tables, key)
    rows = getattr(signals, job)(spark, tables).collect()
    assert {getattr(r, key) for r in rows} == set(values)
    for r in rows:
        vs = values[getattr(r, key)]
        assert r.n == len(vs)
        picked = [getattr(r, name) for name in probs]
        assert picked == sorted(picked)
        for name, p in probs.items():
            assert _rank_ok(vs, getattr(r, name), p), (getattr(r, key), name)


def test_bootstrap_interval_against_row_level_bootstrap(spark, tables):
    got = {r.EventType: r for r in outcomes.bootstrap_expectancy_interval(spark, tables).collect()}
    report = {r.EventType: r for r in outcomes.real_outcome_report(spark, tables).collect()}
    assert set(got) == set(report)
    sql = expected_sql("real_outcome_report").split(", g AS (")[0] + " SELECT EventType, Outcome, ResultPips FROM j"
    _, rows = duckdb_rows(tables, sql)
    rng = np.random.default_rng(0)
    checked = 0
    for pattern, r in got.items():
        assert abs(r.expectancy - report[pattern].expectancy) < 1e-9
        data = [(o, p) for e, o, p in rows if e == pattern]
        if len(data) < 300:
            continue
        win = np.array([o == "Win" for o, _ in data])
        loss = np.array([o == "Loss" for o, _ in data])
        pips = np.array([np.nan if p is None else p for _, p in data])
        reps = []
        for _ in range(300):
            w = rng.poisson(1.0, len(data)).astype(float)
            n, wins = w.sum(), (w * win).sum()
            ok_w, ok_l = win & ~np.isnan(pips), loss & ~np.isnan(pips)
            aw = (w * np.where(ok_w, pips, 0)).sum() / (w * ok_w).sum()
            al = (w * np.where(ok_l, pips, 0)).sum() / (w * ok_l).sum()
            reps.append(wins / n * aw + (1 - wins / n) * al)
        lo, hi = np.percentile(reps, [2.5, 97.5])
        width, brute = r.ci_high - r.ci_low, hi - lo
        assert 0.6 * brute < width < 1.6 * brute, (pattern, width, brute)
        assert r.ci_low < r.expectancy < r.ci_high
        checked += 1
    assert checked >= 5
