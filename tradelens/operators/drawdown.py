"""How deep a losing stretch was, and how deep it could have been had the same trades come in another order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.draws import keyed_uniform
from tradelens.operators.ordered import in_ranges, running_highs, running_totals

#: Trades that one task puts in order at a time.
GROUP_TRADES = 1_000_000
#: Groups of a pattern that needs more than one; so many that their sums vary like those of freely mixed trades.
LEAST_GROUPS = 1024
STRETCH = "total double, high double, low double, fall double"


def actual_drawdowns(trades: DataFrame) -> DataFrame:
    """Per pattern: the largest fall of the running total from its highest value so far, in order of closing time."""
    order = ["closed_at", "signal_id"]
    ranged = in_ranges(trades.select("EventType", *order, "ResultPips", F.col("ResultPips").alias("total")), "EventType", *order)
    totals = running_totals(ranged, "EventType", order, ["total"]).withColumn("high", F.greatest("total", F.lit(0.0)))
    fall = F.max(F.col("high") - F.col("total"))
    # Without a loss there is no fall, whatever rounding makes of the sums.
    return running_highs(totals, "EventType", order, ["high"]).groupBy("EventType").agg(
        F.count(F.lit(1)).alias("n_trades"), F.when(F.min("ResultPips") < 0, fall).otherwise(0.0).alias("actual_drawdown"))


def stretches(pips: np.ndarray, orders: int, seed: list[int]) -> Iterator[tuple[float, float, float, float]]:
    """The total, highest and lowest running total (with the start at 0) and largest fall of ``pips``, in random orders."""
    draw = np.random.default_rng(seed)
    for _ in range(orders):
        running = np.concatenate(([0.0], np.cumsum(draw.permutation(pips))))
        yield running[-1], running.max(), running.min(), (np.maximum.accumulate(running) - running).max()


def joined_fall(parts: Column) -> Column:
    """The largest fall over stretches that follow each other."""
    def follow(before: Column, part: Column) -> Column:
        return F.struct((before["total"] + part["total"]).alias("total"),
                        F.greatest(before["high"], before["total"] + part["high"]).alias("high"),
                        F.greatest(before["fall"], part["fall"], before["high"] - before["total"] - part["low"]).alias("fall"))

    start = F.struct(*[F.lit(0.0).alias(c) for c in ("total", "high", "fall")])
    return F.aggregate(parts, start, follow, lambda end: end["fall"])


def drawdown_risk(trades: DataFrame, orders: int = 1000, seed: int = 42) -> DataFrame:
    """Per pattern: the drawdown that happened, and its mean and 95th percentile over random orders of the same trades.

    ``trades`` has one row for each signal with ``EventType``, ``closed_at`` and its real ``ResultPips``; rows without a pattern
    or result are left out.  Every order uses each trade once.  The same trades always give the same figures.

    A pattern with more than ``GROUP_TRADES`` trades is dealt into random groups.  Each group is put into random order by a task
    of its own, and then the groups are, so that no task holds all trades of a pattern.
    """
    trades = trades.where("EventType IS NOT NULL AND ResultPips IS NOT NULL")
    actual = actual_drawdowns(trades)
    size = F.col("n_trades") / GROUP_TRADES
    groups = F.when(size <= 1, 1).otherwise(F.greatest(F.lit(LEAST_GROUPS), F.ceil(2 * size))).cast("long")
    dealt = trades.join(actual.select("EventType", groups.alias("groups")), "EventType").select(
        "EventType", "signal_id", "ResultPips", F.pmod(F.xxhash64("signal_id", F.lit(seed)), "groups").alias("group"))

    def reordered(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pips = rows.sort_values("signal_id")["ResultPips"].to_numpy()
        found = pd.DataFrame(stretches(pips, orders, [seed, int(key[1])]), columns=["total", "high", "low", "fall"])
        return found.assign(EventType=key[0], group=key[1], draw=range(orders))

    parts = dealt.groupBy("EventType", "group").applyInPandas(
        reordered, f"EventType string, group long, draw int, {STRETCH}")
    turn = keyed_uniform(F.concat_ws(":", "draw", "group"), "order", seed)
    falls = parts.groupBy("EventType", "draw").agg(
        joined_fall(F.array_sort(F.collect_list(F.struct(turn.alias("turn"), "total", "high", "low", "fall")))).alias("fall"))
    risk = falls.groupBy("EventType").agg(F.avg("fall").alias("mean_drawdown"), F.percentile("fall", F.lit(0.95)).alias("p95_drawdown"))
    return actual.join(risk, "EventType").select("EventType", "n_trades", "actual_drawdown", "mean_drawdown", "p95_drawdown")
