"""Whole jobs over the test tables: writes, merges, laws and plans."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tradelens.operators import outcomes, prepare, scoring
from tradelens.operators.outcome_store import merge_reports, read_outcomes
from tradelens.plans import messages, report, signals
from tradelens.sources.sinks import read_csv
from tradelens.sources.tables import read_table


def test_report_writes_every_table(spark, data_root, scratch):
    raw = signals.raw_signals(spark, f"{data_root}/sf0.001")
    out = f"{scratch}/report"
    rows = report.run_signal_report(raw, out)
    for name in ("processed_data", "pattern_stats", "session_stats", "day_stats", "hour_stats", "report"):
        assert os.path.isdir(f"{out}/{name}"), name
    pattern = read_csv(spark, f"{out}/pattern_stats", "Pattern string, total_trades bigint, wins bigint, "
                       "losses bigint, win_rate double, avg_win_pips double, avg_loss_pips double, expectancy double")
    expected = signals.pattern_stats(spark, f"{data_root}/sf0.001")
    assert sorted(r.Pattern for r in pattern.collect()) == sorted(r.EventType for r in expected.collect())
    # Laws: wins + losses = total, and each dimension covers the signals with a key.
    assert rows.where(F.col("wins") + F.col("losses") != F.col("total_trades")).count() == 0
    n_hour = rows.where(F.col("dimension") == "Hour").agg(F.sum("total_trades")).first()[0]
    assert n_hour == signals.enrich_signals(spark, f"{data_root}/sf0.001").where(F.col("Hour").isNotNull()).count()


def test_empty_log_writes_nothing(spark, scratch):
    empty = spark.createDataFrame([], "signal_id bigint, DateTime string, EventType string")
    out = f"{scratch}/nothing"
    assert report.run_signal_report(empty, out) is None
    assert not os.path.exists(out)


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up comments with separators, quotes, line breaks and padding.
    raw = spark.createDataFrame(
        [(1, "2024.01.01 10:00", "EURUSD", "LowVolume", "Asian", None, "1.1", "1.09", "1.12", 'a, "b"\nc'),
         (2, "2024.01.01 11:00", "EURUSD", "LowVolume", "Asian", "MONDAY", "1.1", "1.1", "1.12", "  padded  "),
         (3, None, None, None, None, None, "x", None, None, "")],
        "signal_id bigint, DateTime string, Symbol string, EventType string, Session string, DayOfWeek string, "
        "EntryPrice string, StopLoss string, TakeProfit string, Comment string")
    raw = raw.select(F.col("signal_id"), F.lit(None).cast("timestamp_ntz").alias("logged_at"), *raw.columns[1:8],
                     F.lit(None).cast("string").alias("Price"), "EntryPrice", "StopLoss", "TakeProfit",
                     F.lit(None).cast("string").alias("ATR"), F.lit(None).cast("string").alias("Volume"),
                     F.lit("H1").alias("Timeframe"), "Comment")
    raw = raw.select("signal_id", "logged_at", "DateTime", "Symbol", "EventType", "Session", "DayOfWeek", "Price",
                     "EntryPrice", "StopLoss", "TakeProfit", "ATR", "Volume", "Timeframe", "Comment")
    back = report.export_processed(raw, f"{scratch}/processed")
    written = {r.signal_id: r for r in back.collect()}
    direct = {r.signal_id: r for r in report.processed_signals(raw).collect()}
    assert written == direct
    assert written[2].RRR == float("inf") and written[3].Comment == ""


def test_labels_do_not_depend_on_partitioning(spark, data_root):
    tables = f"{data_root}/sf0.01"
    a = signals.label_signals(spark, tables)
    raw = signals.raw_signals(spark, tables).repartition(13).orderBy(F.rand(3))
    lab = scoring.label_signals(prepare.enrich_signals(prepare.type_signals(raw)))
    b = prepare.distinct_signals(lab, ["signal_id", *scoring.LABEL_COLUMNS])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_win_share_follows_probability(spark, data_root):
    lab = signals.label_signals(spark, f"{data_root}/sf0.01").where(F.col("SuccessProbability").isNotNull())
    r = lab.agg(F.avg((F.col("Outcome") == "Win").cast("double")).alias("w"),
                F.avg("SuccessProbability").alias("p")).first()
    assert abs(r.w - r.p) < 0.02


def test_imputed_pips_have_the_right_moments(spark, data_root):
    pips = signals.impute_pips(spark, f"{data_root}/sf0.1")
    stats = {r.Outcome: r for r in pips.groupBy("Outcome").agg(F.avg("ResultPips").alias("m"),
                                                               F.stddev("ResultPips").alias("s")).collect()}
    assert abs(stats["Win"].m - 20) < 0.5 and abs(stats["Win"].s - 10) < 0.5
    assert abs(stats["Loss"].m + 15) < 0.5 and abs(stats["Loss"].s - 5) < 0.3


def test_outcome_table_is_current_after_every_merge(spark, data_root, scratch):
    reports = read_table(spark, f"{data_root}/odd", "signal_outcomes")
    store = f"{scratch}/store"
    later, earlier = reports.randomSplit([0.5, 0.5], seed=1)
    for batch, so_far in ((later, later), (earlier, reports), (reports, reports)):
        merge_reports(spark, store, batch, buckets=4)
        stored, once = read_outcomes(spark, store), outcomes.current_outcomes(so_far)
        assert stored.exceptAll(once).count() == 0 and once.exceptAll(stored).count() == 0


def test_merge_rewrites_only_the_buckets_it_touches(spark, data_root, scratch):
    reports = read_table(spark, f"{data_root}/odd", "signal_outcomes")
    store = f"{scratch}/store"
    merge_reports(spark, store, reports, buckets=4)
    correction = reports.limit(1).withColumns({"outcome_id": F.lit(10**9), "Outcome": F.lit("BreakEven"),
                                               "reported_at": F.expr("TIMESTAMP_NTZ'2030-01-01 00:00:00'")})
    merge_reports(spark, store, correction)
    merges = [os.listdir(f"{store}/current/{merge}") for merge in os.listdir(f"{store}/current")]
    assert sorted(sum(name.startswith("bucket=") for name in names) for names in merges) == [1, 4]
    changed = read_outcomes(spark, store).where("Outcome = 'BreakEven' AND outcome_id = 1000000000")
    assert changed.count() == 1 and changed.first().n_reports > 1


def test_plans_stay_on_the_jvm_and_prune_columns(spark, data_root):
    tables = f"{data_root}/sf0.01"
    for df in (signals.pattern_stats(spark, tables), signals.session_quartiles(spark, tables),
               messages.feed_status(spark, tables), signals.report_summary(spark, tables)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    plan = signals.pattern_stats(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "Comment" not in plan and "Timeframe" not in plan  # the scan reads only what is used
    assert "SortAggregate" not in plan


def test_fitted_priors_feed_the_weight_lookup(spark, data_root, scratch):
    from tradelens.plans import outcomes as outcome_jobs

    tables = f"{data_root}/sf0.01"
    priors = outcome_jobs.fit_pattern_priors(spark, tables)
    path = outcome_jobs.write_pattern_priors(priors, f"{scratch}/priors")
    n = priors.agg(F.sum("n"), F.sum(F.col("n") * F.col("adjustment"))).first()
    assert abs(n[1] / n[0]) < 1e-9  # the n-weighted mean adjustment is 0
    typed = signals.per_signal(signals.raw_signals(spark, tables), "EventType", "Session")
    looked = scoring.lookup_weights(typed, spark.read.parquet(path), read_table(spark, tables, "session_weights"))
    assert looked.count() == typed.count()
    row = looked.where(F.col("EventType") == "Consolidation").first()
    fitted = priors.where(F.col("pattern") == "Consolidation").first()
    assert abs(row.prior - fitted.prior) < 1e-12


def test_report_skips_a_statistics_table_without_rows(spark, data_root, scratch):
    raw = signals.raw_signals(spark, f"{data_root}/sf0.001").withColumn("DayOfWeek", F.lit(None).cast("string"))
    out = f"{scratch}/no_weekday"
    rows = report.run_signal_report(raw, out)
    assert not os.path.exists(f"{out}/day_stats") and os.path.isdir(f"{out}/hour_stats")
    assert rows.where(F.col("dimension") == "DayOfWeek").count() == 0
