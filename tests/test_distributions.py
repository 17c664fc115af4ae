"""Quantiles and densities per group, checked against brute force on a skewed input.

One group holds a third of the rows and values repeat, so the distributed
ranking must cross partition boundaries.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from tradelens.operators.quantiles import approx_quantiles, exact_quantiles, gaussian_density


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(6000):
        g = "hot" if i % 3 == 0 else f"g{i % 7}"
        v = float(np.round(rng.normal(0, 30), 1)) if i % 11 else None
        rows.append((g, v))
    rows += [("single", 5.0), ("pair", 1.0), ("pair", 1.0), (None, 3.0)]
    return spark.createDataFrame(rows, "g string, v double").repartition(5), rows


def _brute(rows):
    groups = {}
    for g, v in rows:
        if g is not None and v is not None:
            groups.setdefault(g, []).append(v)
    out = {}
    for g, vs in groups.items():
        vs.sort()
        n = len(vs)

        def q(p):
            pos = (n - 1) * p
            k = math.floor(pos)
            return vs[k] + (vs[min(k + 1, n - 1)] - vs[k]) * (pos - k)
        q1, med, q3 = q(0.25), q(0.5), q(0.75)
        iqr = q3 - q1
        lo = min(v for v in vs if v >= q1 - 1.5 * iqr)
        hi = max(v for v in vs if v <= q3 + 1.5 * iqr)
        out[g] = (n, q1, med, q3, lo, hi, vs)
    return out


def test_exact_quantiles_match_brute_force(values):
    df, rows = values
    expected = _brute(rows)
    got = {r.g: r for r in exact_quantiles(df, "g", "v", {"q1": 0.25, "median": 0.5, "q3": 0.75},
                                           whisker=1.5).collect()}
    assert set(got) == set(expected)
    for g, (n, q1, med, q3, lo, hi, _) in expected.items():
        r = got[g]
        assert r.n == n
        for a, b in ((r.q1, q1), (r.median, med), (r.q3, q3), (r.lo, lo), (r.hi, hi)):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (g, a, b)


def test_approx_quantiles_are_values_of_near_rank(values):
    df, rows = values
    expected = _brute(rows)
    probs = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    for r in approx_quantiles(df, "g", "v", probs).collect():
        n, *_, vs = expected[r.g]
        assert r.n == n
        for name, p in probs.items():
            x = getattr(r, name)
            ranks = [i + 1 for i, v in enumerate(vs) if v == x]
            assert ranks, (r.g, name, x)
            assert min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_density_integrates_to_one(values):
    df, rows = values
    expected = _brute(rows)
    curves = {}
    for r in gaussian_density(df, "g", "v").collect():
        curves.setdefault(r.g, []).append((r.point, r.x, r.density))
    assert "single" not in curves and "pair" not in curves  # under two values or no spread
    for g, pts in curves.items():
        pts.sort()
        assert len(pts) == 100
        xs = np.array([p[1] for p in pts])
        ys = np.array([p[2] for p in pts])
        assert abs(np.trapezoid(ys, xs) - 1.0) < 0.02, g
        # Every point against the direct sum over all values.
        vs = np.array(expected[g][6])
        n, s = len(vs), vs.std(ddof=1)
        h = s * n ** -0.2
        direct = np.exp(-0.5 * ((xs[:, None] - vs) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
        assert math.isclose(ys[37], direct[37], rel_tol=1e-9)
        assert np.abs(ys - direct).max() <= 1e-11 * direct.max()
