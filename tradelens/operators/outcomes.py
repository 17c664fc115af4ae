"""Real trade outcomes reported by the terminal.

Reports arrive per signal and a later report corrects an earlier one; some
are delivered twice.  The current outcome of a signal is the report with the
latest ``reported_at`` (ties to the larger ``outcome_id``).  It is found with
``max_by`` in one aggregation by signal, which Spark combines map-side, so a
signal with very many reports costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradelens.functions.clock import wall_clock_seconds
from tradelens.functions.metrics import drop_absent, key_present, performance_stats
from tradelens.operators.ordered import in_ranges, last_seen, running_totals
from tradelens.operators.series import probability_band

OUTCOME_COLUMNS = ("signal_id", "outcome_id", "Outcome", "ResultPips", "closed_at", "reported_at", "n_reports")
REPORT_COLUMNS = ("outcome_id", "signal_id", "Outcome", "ResultPips", "closed_at", "reported_at")


def distinct_reports(reports: DataFrame) -> DataFrame:
    """One row per report; copies of a report are identical."""
    return reports.select(*REPORT_COLUMNS).distinct()


def latest_report() -> Column:
    """Aggregate: the values of the report that came last, ties going to the larger id."""
    return F.max_by(F.struct("outcome_id", "Outcome", "ResultPips", "closed_at", "reported_at"),
                    F.struct("reported_at", "outcome_id"))


def current_outcomes(reports: DataFrame) -> DataFrame:
    """One current outcome per signal and the number of distinct reports behind it."""
    d = distinct_reports(reports)
    agg = d.groupBy("signal_id").agg(latest_report().alias("_l"), F.count(F.lit(1)).alias("n_reports"))
    return agg.select("signal_id", "_l.outcome_id", "_l.Outcome", "_l.ResultPips", "_l.closed_at",
                      "_l.reported_at", "n_reports")


def report_timing(reports: DataFrame) -> DataFrame:
    """Per signal: hours from close to its first report, and from first to current report.

    ``delay_hours`` measures how late the terminal reports a closed trade;
    ``settle_hours`` how long the signal's outcome kept being corrected.
    """
    d = distinct_reports(reports)
    first = F.min_by(F.struct("reported_at", "closed_at"), F.struct("reported_at", "outcome_id"))
    agg = d.groupBy("signal_id").agg(first.alias("_f"), F.max("reported_at").alias("_last"))

    seconds = wall_clock_seconds
    return agg.select(
        "signal_id",
        ((seconds(F.col("_f.reported_at")) - seconds(F.col("_f.closed_at"))) / 3600.0).alias("delay_hours"),
        ((seconds(F.col("_last")) - seconds(F.col("_f.reported_at"))) / 3600.0).alias("settle_hours"))


def signals_with_outcomes(signals: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Signals joined with their current real outcome; unmatched rows on either side are left out.

    The real ``Outcome`` and ``ResultPips`` are renamed ``RealOutcome`` and
    ``RealPips`` so that synthetic labels on ``signals`` stay available.
    """
    o = outcomes.select("signal_id", F.col("Outcome").alias("RealOutcome"),
                        F.col("ResultPips").alias("RealPips"))
    return signals.join(o, "signal_id", "inner")


def real_outcome_report(joined: DataFrame) -> DataFrame:
    """Seven metrics per pattern from the real outcomes; only ``Win`` wins."""
    return performance_stats(joined, ["EventType"], outcome="RealOutcome", pips="RealPips")


def decided(joined: DataFrame) -> DataFrame:
    """Rows whose real outcome is exactly Win or Loss."""
    return joined.where(F.col("RealOutcome").isin("Win", "Loss"))


def fit_pattern_priors(joined: DataFrame) -> DataFrame:
    """Per-pattern prior win probability and adjustment from real outcomes.

    ``prior`` is the pattern's share of wins among its decided signals and
    ``adjustment`` is that share minus the share over all decided signals
    with a pattern, so the n-weighted mean adjustment is 0.  The overall
    share is a window over the aggregated table, one row per pattern.
    """
    d = decided(joined).where(F.col("EventType").isNotNull())
    agg = d.groupBy(F.col("EventType").alias("pattern")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("RealOutcome") == "Win").alias("_wins"))
    everyone = Window.partitionBy()
    overall = F.sum("_wins").over(everyone) / F.sum("n").over(everyone)
    prior = F.col("_wins") / F.col("n")
    return agg.select("pattern", "n", (prior - overall).alias("adjustment"), prior.alias("prior"))


def real_vs_synthetic_gap(joined: DataFrame) -> DataFrame:
    """Synthetic against real win rate per pattern on the same decided signals."""
    d = decided(joined).where(F.col("EventType").isNotNull())
    agg = d.groupBy("EventType").agg(
        F.count(F.lit(1)).alias("n"),
        (F.count_if(F.col("Outcome") == "Win") / F.count(F.lit(1))).alias("synthetic_win_rate"),
        (F.count_if(F.col("RealOutcome") == "Win") / F.count(F.lit(1))).alias("real_win_rate"))
    return agg.withColumn("gap", F.col("real_win_rate") - F.col("synthetic_win_rate"))


def score_vs_real_calibration(joined: DataFrame) -> DataFrame:
    """Hand-made success probability against the real win rate per probability band."""
    d = decided(joined).withColumn("band_lo", probability_band())
    agg = d.groupBy("band_lo").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("SuccessProbability").alias("mean_probability"),
        (F.count_if(F.col("RealOutcome") == "Win") / F.count(F.lit(1))).alias("real_win_rate"),
        key_present(["band_lo"]))
    return drop_absent(agg)


def equity_curve(current: DataFrame) -> DataFrame:
    """Trades, net pips, running total and fall from the highest total so far, per closing date.

    The running columns are taken over the dates, one row each.
    """
    days = current.groupBy(F.col("closed_at").cast("date").alias("close_date")).agg(
        F.count(F.lit(1)).alias("trades"), F.coalesce(F.sum("ResultPips"), F.lit(0.0)).alias("net_pips"))
    so_far = Window.orderBy("close_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("total_pips", F.sum("net_pips").over(so_far))
            .withColumn("drawdown_pips", F.greatest(F.max("total_pips").over(so_far), F.lit(0.0)) - F.col("total_pips")))


def report_changes(reports: DataFrame) -> DataFrame:
    """What each report changed in its pattern's record when it arrived.

    ``reports`` has distinct reports with their ``EventType``.  The first report of a signal adds a trade; a later one takes
    back what the report before it said and adds its own values.
    """
    told = F.struct(F.when(F.col("Outcome") == "Win", 1).otherwise(0).alias("wins"),
                    F.coalesce("ResultPips", F.lit(0.0)).alias("pips"),
                    F.when(F.col("ResultPips").isNotNull(), 1).otherwise(0).alias("results"))
    order = ["reported_at", "outcome_id"]
    ranged = in_ranges(reports.select("signal_id", "EventType", *order, told.alias("told")), "signal_id", *order)
    rows = last_seen(ranged, "signal_id", order, "told", "corrected", own_row=False)
    changes = {c: F.col(f"told.{c}") - F.coalesce(F.col(f"corrected.{c}"), F.lit(0)) for c in ("wins", "pips", "results")}
    return rows.withColumns({"trades": F.when(F.col("corrected").isNull(), 1).otherwise(0), **changes}).select(
        "EventType", "reported_at", "trades", "wins", "pips", "results")


def record_at_signal(signals: DataFrame, reports: DataFrame) -> DataFrame:
    """The real track record of each signal's pattern as it was known at the signal's time.

    ``signals`` has one typed row per signal.  Only reports made before the signal count, each signal of the pattern with
    its latest report by then; corrections that came later are not known yet.  Reports are turned into changes of
    the pattern's totals, which are then summed up in time order, spread over all tasks.

    Returns ``signal_id``, ``known_trades``, ``known_wins``, ``known_win_rate`` and ``known_avg_pips``.  A signal without a time
    or pattern knows nothing.
    """
    totals = ["trades", "wins", "pips", "results"]
    own = signals.select("signal_id", "EventType", "DateTime")
    known = distinct_reports(reports).join(own.where("EventType IS NOT NULL").drop("DateTime"), "signal_id")
    changes = report_changes(known).groupBy("EventType", F.col("reported_at").alias("at")).agg(
        *[F.sum(c).alias(c) for c in totals])
    # A moment comes before the reports made at it, which do not count yet.
    moments = own.where("EventType IS NOT NULL AND DateTime IS NOT NULL").select(
        "EventType", F.col("DateTime").alias("at")).distinct()
    events = changes.withColumn("change", F.lit(1)).unionByName(
        moments.withColumn("change", F.lit(0)), allowMissingColumns=True).fillna(0, totals)
    order = ["at", "change"]
    summed = running_totals(in_ranges(events, "EventType", *order), "EventType", order, totals).where("change = 0")
    record = own.join(summed.withColumnRenamed("at", "DateTime"), ["EventType", "DateTime"], "left")
    trades, results = F.coalesce("trades", F.lit(0)).cast("long"), F.col("results")
    return record.select("signal_id", trades.alias("known_trades"), F.coalesce("wins", F.lit(0)).cast("long").alias("known_wins"),
                         F.when(trades > 0, F.col("wins") / trades).alias("known_win_rate"),
                         F.when(results > 0, F.col("pips") / results).alias("known_avg_pips"))
