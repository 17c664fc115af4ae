"""Do patterns earn money?  Tests of real results that allow for foresight and for the number of things tried."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from pyspark.sql.window import Window

from tradelens.operators.analysis import expectancy_from_sums
from tradelens.operators.lineage import cut_lineage
from tradelens.operators.ordered import in_ranges, running_lows, running_totals
from tradelens.operators.outcomes import distinct_reports, latest_report

SCREENED = ("EventType", "Session", "DayOfWeek", "Hour")
#: Smaller probabilities are given as 0.
LEAST_P = 1e-9


def walk_forward_patterns(signals: DataFrame, reports: DataFrame) -> DataFrame:
    """Per month and pattern: what was known of the pattern when the month began, and what its trades then earned.

    ``signals`` has one typed row for each signal.  A report counts as known from the first month that begins after it; it then
    replaces what the signal's earlier reports said.  Signals without a report or pattern take no part; one without a time
    adds to what is known, but is a trade of no month.

    A signal needs one row for each month in which its record changed.  Everything after that works on one row for each
    pattern and month.
    """
    known_from = F.add_months(F.trunc(F.col("reported_at").cast("date"), "month"), 1)
    records = distinct_reports(reports).join(signals.where("EventType IS NOT NULL").select("signal_id", "EventType", "DateTime"),
                                             "signal_id")
    changed = records.groupBy("signal_id", "EventType", "DateTime", known_from.alias("month_start")).agg(
        latest_report().alias("said"))

    win, loss, pips = F.col("said.Outcome") == "Win", F.col("said.Outcome") == "Loss", F.col("said.ResultPips")
    told = {"n": F.lit(1), "w": F.when(win, 1).otherwise(0),
            "sw": F.when(win & pips.isNotNull(), pips).otherwise(0.0), "cw": F.when(win & pips.isNotNull(), 1).otherwise(0),
            "sl": F.when(loss & pips.isNotNull(), pips).otherwise(0.0), "cl": F.when(loss & pips.isNotNull(), 1).otherwise(0)}
    own = Window.partitionBy("signal_id").orderBy("month_start")
    changed = changed.withColumns(told).withColumn("current", F.lead("month_start").over(own).isNull())
    learnt = F.struct("month_start", *[(F.col(c) - F.coalesce(F.lag(c).over(own), F.lit(0))).alias(c) for c in told],
                      F.lit(0).alias("trades"), F.lit(0.0).alias("net_pips"))
    month = F.when(F.col("current"), F.trunc(F.col("DateTime").cast("date"), "month"))
    traded = F.struct(month.alias("month_start"), *[F.lit(0.0 if c in ("sw", "sl") else 0).alias(c) for c in told],
                      F.lit(1).alias("trades"), F.coalesce(pips, F.lit(0.0)).alias("net_pips"))
    events = changed.select("EventType", F.array(learnt, traded).alias("events")).select("EventType", F.inline("events"))
    months = events.where("month_start IS NOT NULL").groupBy("month_start", "EventType").agg(
        *[F.sum(c).alias(c) for c in (*told, "trades", "net_pips")])

    so_far = Window.partitionBy("EventType").orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = months.withColumns({c: F.sum(c).over(so_far) for c in told}).where("trades > 0")
    expected = known.withColumn("known_expectancy", expectancy_from_sums())
    return expected.select("month_start", "EventType", F.col("n").alias("known_trades"), "known_expectancy",
                           F.coalesce(F.col("known_expectancy") > 0, F.lit(False)).alias("selected"), "trades", "net_pips")


@F.pandas_udf(DoubleType())
def upper_tail(score: pd.Series) -> pd.Series:
    """Probability that a standard normal value exceeds each score."""
    return score.map(lambda x: 0.5 * math.erfc(x / math.sqrt(2)))


def false_discovery_rates(tests: DataFrame) -> DataFrame:
    """Add ``q_value`` to rows with a ``p_value``: the Benjamini-Hochberg rate over all rows.

    ``tests`` must give the same rows each time it is read.  Ranks and the lowest rate from each row on are worked out over
    ranges of the distinct p-values, so no task needs to see them all.
    """
    steps = tests.groupBy("p_value").agg(F.count(F.lit(1)).alias("rank")).withColumn("all", F.lit(0))
    ranked = running_totals(in_ranges(steps, "all", "p_value"), "all", ["p_value"], ["rank"])
    rate = F.col("p_value") * (F.lit(float(tests.count())) / F.col("rank"))
    rates = ranked.select("all", "p_value", (-F.col("p_value")).alias("down"), rate.alias("q_value"))
    lowest = running_lows(in_ranges(rates, "all", "down"), "all", ["down"], ["q_value"])
    return tests.join(lowest.select("p_value", "q_value"), "p_value")


def edge_screen(results: DataFrame, least_trades: int = 30) -> DataFrame:
    """Mean result of every combination of pattern, session, weekday and hour, with the odds that it is luck.

    ``results`` has one row for each signal with its real ``ResultPips``; rows without it are left out.  A combination sets one
    to four of the columns, and the others are NULL.  It needs ``least_trades`` signals whose results differ.

    Signals are first summed up for each set of four values; only those sums are repeated for each combination.
    """
    pips, n = F.col("ResultPips"), F.col("n_trades")
    cells = results.where(pips.isNotNull()).groupBy(*SCREENED).agg(
        F.count(F.lit(1)).alias("n"), F.avg(pips).alias("mean"), F.var_pop(pips).alias("variance"),
        F.min(pips).alias("low"), F.max(pips).alias("high"))
    sums = cells.cube(*SCREENED).agg(
        F.sum("n").alias("n_trades"), F.sum(F.expr("n * mean")).alias("total"),
        F.sum(F.expr("n * (variance + mean * mean)")).alias("squares"), F.min("low").alias("low"), F.max("high").alias("high"),
        *[F.grouping(c).alias(f"any_{c}") for c in SCREENED])
    valued = reduce(and_, [(F.col(f"any_{c}") == 1) | F.col(c).isNotNull() for c in SCREENED])
    kept = sums.where(valued & F.coalesce(*[F.col(c).cast("string") for c in SCREENED]).isNotNull()
                      & (n >= least_trades) & (F.col("low") < F.col("high")))
    mean = F.col("total") / n
    # Two different results alone give half their squared distance; rounding must not take the sum below that.
    spread = F.greatest(F.col("squares") - F.col("total") * mean, F.pow(F.col("high") - F.col("low"), F.lit(2)) / 2)
    scored = kept.select(*SCREENED, "n_trades", mean.alias("mean_pips"), (mean * F.sqrt(n) / F.sqrt(spread / (n - 1))).alias("t_score"))
    p = scored.withColumn("p", upper_tail("t_score"))
    tests = cut_lineage(p.select(*scored.columns, F.when(F.col("p") >= LEAST_P, F.col("p")).otherwise(0.0).alias("p_value")))
    return false_discovery_rates(tests).select(*scored.columns, "p_value", "q_value")
