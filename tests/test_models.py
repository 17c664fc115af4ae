"""Learned probabilities and re-tuned score weights, evaluated on held-out signals."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tradelens.config import DEFAULT_CONFIG
from tradelens.operators import model, outcomes
from tradelens.plans import outcomes as outcome_jobs
from tradelens.plans import signals


def _auc(pairs):
    """Area under the ROC curve from (score, label) pairs, ties counted half."""
    pairs = sorted(pairs)
    pos = sum(1 for _, y in pairs if y == 1)
    neg = len(pairs) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2.0
        rank_sum += avg_rank * sum(1 for k in range(i, j) if pairs[k][1] == 1)
        i = j
    return (rank_sum - pos * (pos + 1) / 2.0) / (pos * neg)


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def labels(spark, tables):
    cur = outcome_jobs.current(spark, tables)
    return cur.select("signal_id", model.real_label("Outcome").alias("y"))


def test_win_probability_model_beats_the_base_rate(spark, tables, labels):
    scored = outcome_jobs.win_probability_model(spark, tables)
    n_signals = signals.per_signal(signals.raw_signals(spark, tables)).count()
    assert scored.count() == n_signals and scored.where(F.col("p_win").isNull()).count() == 0
    joined = scored.join(labels, "signal_id").where(F.col("y").isNotNull())
    train_rate = joined.where(~F.col("held_out")).agg(F.avg("y")).first()[0]
    test = [(r.p_win, int(r.y)) for r in joined.where(F.col("held_out")).collect()]
    assert len(test) >= 5000
    ll = -sum(y * math.log(p) + (1 - y) * math.log(1 - p) for p, y in test) / len(test)
    base = -sum(y * math.log(train_rate) + (1 - y) * math.log(1 - train_rate) for _, y in test) / len(test)
    assert _auc(test) >= 0.60
    assert ll < base


def test_fitted_weights_do_not_lose_to_the_defaults(spark, tables):
    sig = signals.per_signal(signals.enriched_rows(spark, tables), "EventType", "Session", "RRR")
    joined = outcomes.signals_with_outcomes(sig, outcome_jobs.current(spark, tables))
    defaults = spark.createDataFrame(
        [(kind, label, weight) for kind, by_label in (("pattern", DEFAULT_CONFIG.pattern_weights),
                                                      ("session", DEFAULT_CONFIG.session_weights))
         for label, weight in by_label.items()], "kind string, label string, weight double")
    fitted = outcome_jobs.fit_score_weights(spark, tables)
    slope = fitted.where("kind = 'slope' AND label = 'rrr'").first().weight
    held = (joined.where(F.col("RRR").isNotNull() & F.col("RealOutcome").isin("Win", "Loss") & model.held_out())
            .groupBy("EventType", "Session", "RRR")
            .agg(F.count(F.lit(1)).cast("double").alias("n"),
                 F.count_if(F.col("RealOutcome") == "Win").cast("double").alias("wins")))
    assert held.agg(F.sum("n")).first()[0] >= 5000
    assert model.log_loss(held, fitted, slope) <= model.log_loss(held, defaults, DEFAULT_CONFIG.rrr_slope)
    known = {(r.kind, r.label) for r in fitted.collect()}
    assert len(known) == fitted.count()
    assert {("session", r.Session) for r in sig.where("Session IS NOT NULL").select("Session").distinct().collect()} <= known


def test_fit_starts_from_the_weight_table_and_decides_ties(spark):
    # Made up: pattern A wins more than it loses, B has no trades, and C has neither wins nor losses, so no weight or slope is better than another.
    rows = spark.createDataFrame([("A", "Asian", 2.0, 100.0, 65.0), ("C", None, 2.0, 0.0, 0.0)],
                                 "EventType string, Session string, RRR double, n double, wins double")
    start = spark.createDataFrame([("pattern", "A", 0.0), ("pattern", "B", 0.07)], "kind string, label string, weight double")
    weights, slope = model.fit_score_weights(rows, start)
    found = {(r.kind, r.label): r.weight for r in weights.collect()}
    assert found["pattern", "A"] == pytest.approx(0.15, abs=0.003) and found["pattern", "B"] == 0.07
    assert found["pattern", "C"] == pytest.approx(0.0, abs=0.0026) and slope == DEFAULT_CONFIG.rrr_slope
    assert model.fit_score_weights(rows.limit(0), start)[0].count() == 2
