"""Jobs over real trade outcomes and robustness analyses of the statistics.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  Signals
and current outcomes meet in one join on ``signal_id``; both sides are first
reduced to one row per signal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.metrics import performance_stats
from tradelens.operators import analysis, model, outcomes, quantiles
from tradelens.operators.outcome_store import merge_reports
from tradelens.plans import signals
from tradelens.sources.paths import fresh_run_dir
from tradelens.sources.sinks import write_parquet
from tradelens.sources.tables import read_table


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current outcome per signal from all reports."""
    return outcomes.current_outcomes(read_table(spark, tables_dir, "signal_outcomes"))


def upsert_real_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every report into a new outcome table and return its rows, one per signal."""
    return merge_reports(spark, fresh_run_dir(spark, "outcomes"), read_table(spark, tables_dir, "signal_outcomes"))


def _joined(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    lab = signals.labelled(spark, tables_dir, *columns)
    return outcomes.signals_with_outcomes(lab, current(spark, tables_dir))


def real_outcome_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven metrics per pattern from real outcomes."""
    typed = signals.per_signal(signals.raw_signals(spark, tables_dir), "EventType")
    return outcomes.real_outcome_report(outcomes.signals_with_outcomes(typed, current(spark, tables_dir)))


def real_outcome_session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven metrics per market session from real outcomes."""
    typed = signals.per_signal(signals.raw_signals(spark, tables_dir), "Session")
    joined = outcomes.signals_with_outcomes(typed, current(spark, tables_dir))
    return performance_stats(joined, ["Session"], outcome="RealOutcome", pips="RealPips")


def real_equity_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net result, running total and drawdown in pips per closing date of the current outcomes."""
    return outcomes.equity_curve(current(spark, tables_dir))


def outcome_report_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pattern: median and 90th percentile of report delay and of outcome settling time, in hours."""
    typed = signals.per_signal(signals.raw_signals(spark, tables_dir), "EventType")
    timing = outcomes.report_timing(read_table(spark, tables_dir, "signal_outcomes"))
    joined = typed.join(timing, "signal_id", "inner")
    delay = quantiles.exact_quantiles(joined, "EventType", "delay_hours",
                                      {"delay_median": 0.5, "delay_p90": 0.9})
    settle = quantiles.exact_quantiles(joined, "EventType", "settle_hours",
                                       {"settle_median": 0.5, "settle_p90": 0.9}).drop("n")
    return delay.join(settle, "EventType", "inner").select(
        "EventType", "n", "delay_median", "delay_p90", "settle_median", "settle_p90")


def real_vs_synthetic_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Synthetic against real win rate per pattern."""
    return outcomes.real_vs_synthetic_gap(_joined(spark, tables_dir, "EventType", "Outcome"))


def score_vs_real_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success probability against the real win rate per band."""
    return outcomes.score_vs_real_calibration(_joined(spark, tables_dir, "SuccessProbability"))


def write_pattern_priors(priors: DataFrame, out_dir: str, mode: str = "errorifexists") -> str:
    """Store fitted priors as a pattern weight table (pattern, adjustment, prior)."""
    write_parquet(priors.select("pattern", "adjustment", "prior"), out_dir, mode)
    return out_dir


def fit_pattern_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-pattern prior and adjustment from real outcomes, also stored as a weight table."""
    typed = signals.per_signal(signals.raw_signals(spark, tables_dir), "EventType")
    priors = outcomes.fit_pattern_priors(outcomes.signals_with_outcomes(typed, current(spark, tables_dir)))
    path = write_pattern_priors(priors, fresh_run_dir(spark, "pattern_priors"))
    stored = spark.read.parquet(path)
    return priors.join(stored.select("pattern"), "pattern", "inner").select("pattern", "n", "adjustment", "prior")


def seed_sweep_pattern_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pattern win rate and expectancy over twenty seeds of the synthetic draw."""
    scored = signals.labelled(spark, tables_dir, "EventType", "SuccessProbability", "Symbol",
                              "EntryPrice", "StopLoss", "TakeProfit")
    return analysis.seed_sweep(scored, seeds=20)


def bootstrap_expectancy_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95% bootstrap interval of each pattern's real expectancy."""
    typed = signals.per_signal(signals.raw_signals(spark, tables_dir), "EventType")
    joined = outcomes.signals_with_outcomes(typed, current(spark, tables_dir))
    return analysis.bootstrap_expectancy(joined)


def _model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.per_signal(signals.enriched_rows(spark, tables_dir), "EventType", "Session", "Symbol",
                              "Timeframe", "DayOfWeek", "Hour", "RRR", "EntryPrice", "TakeProfit")


def win_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned probability of a real win for every signal, with its hold-out flag."""
    feats = _model_inputs(spark, tables_dir)
    joined = outcomes.signals_with_outcomes(feats.select("signal_id"), current(spark, tables_dir))
    return model.win_probability_model(feats, joined)


def fit_score_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weight tables and the slope of the score, tuned to real outcomes and stored as new weight tables."""
    sig = signals.per_signal(signals.enriched_rows(spark, tables_dir), "EventType", "Session", "RRR")
    joined = outcomes.signals_with_outcomes(sig, current(spark, tables_dir))
    start = model.weight_rows(read_table(spark, tables_dir, "pattern_weights"), read_table(spark, tables_dir, "session_weights"))
    table = model.weights_table(sig, *model.fit_score_weights(model.score_training_rows(joined), start))
    out = fresh_run_dir(spark, "score_weights")
    write_parquet(table, f"{out}/weights")
    stored = spark.read.parquet(f"{out}/weights")
    write_parquet(stored.where(F.col("kind") == "pattern").select(
        F.col("label").alias("pattern"), F.col("weight").alias("adjustment"),
        F.lit(None).cast("double").alias("prior")), f"{out}/pattern_weights")
    write_parquet(stored.where(F.col("kind") == "session").select(
        F.col("label").alias("session"), F.col("weight").alias("adjustment")), f"{out}/session_weights")
    return stored
