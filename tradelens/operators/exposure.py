"""What an account holds at any time: open lots, and which signals it could trade with one position per symbol."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradelens.functions.clock import wall_clock_micros
from tradelens.operators.lineage import cut_lineage
from tradelens.operators.ordered import in_ranges, running_totals


def open_lots_by_day(tickets: DataFrame) -> DataFrame:
    """Lots and positions open per symbol and day, on days when a ticket of the symbol opened or closed.

    ``tickets`` comes from `tradelens.operators.orders.tickets`.  Changes at the same moment count together.  A ticket that
    closed no later than it opened was never open, and one without a symbol belongs to no row; one without readable
    lots counts as a position of 0 lots.
    """
    held = tickets.where("symbol IS NOT NULL AND (closed_at IS NULL OR closed_at > opened_at)")
    lots = F.coalesce("lots", F.lit(0.0))

    def change(at: str, sign: int):
        return F.struct(F.col(at).alias("at"), (lots * sign).alias("lots"), F.lit(sign).cast("long").alias("positions"))

    changes = held.select("symbol", F.inline(F.array(change("opened_at", 1), change("closed_at", -1)))).where("at IS NOT NULL")
    moments = changes.groupBy("symbol", "at").agg(
        F.sum("lots").alias("lots"), F.sum("positions").alias("positions"), F.sum("lots").alias("changed"),
        F.count_if(F.col("positions") > 0).alias("opened"), F.count_if(F.col("positions") < 0).alias("closed"))
    total = running_totals(in_ranges(moments, "symbol", "at"), "symbol", ["at"], ["lots", "positions"])
    day = F.col("at").cast("date")
    # What was open just before a change was still open on the same day, unless the day begins with the change.
    before = F.when(F.col("at") > day.cast("timestamp_ntz"), F.col("lots") - F.col("changed"))
    days = total.groupBy("symbol", day.alias("trade_date")).agg(
        F.sum("opened").alias("n_opened"), F.sum("closed").alias("n_closed"),
        F.max(F.greatest("lots", before)).alias("peak"), F.max_by(F.struct("lots", "positions"), "at").alias("end"))
    return days.select("symbol", "trade_date", "n_opened", "n_closed", (F.round("peak", 8) + 0.0).alias("peak_lots"),
                       (F.round("end.lots", 8) + 0.0).alias("end_lots"), F.col("end.positions").alias("end_positions"))


def _replay(rows: pd.DataFrame, arriving: pd.DataFrame) -> tuple[pd.DataFrame, int | None, int | None]:
    """Go through signals in order, with the position that is open when they begin.

    Only signals that are taken are visited: the next one is the first that comes once the position has closed.
    Returns the rows with ``blocked_by``, and the signal and closing time of the last position taken.
    """
    rows = rows.sort_values(["at", "signal_id"], ignore_index=True)
    signals, at = rows["signal_id"].to_numpy(), rows["at"].to_numpy()
    holder, until = (int(arriving["holder"][0]), arriving["until"][0]) if len(arriving) else (None, None)
    # A position without a closing time blocks nothing.
    free = 0 if pd.isna(until) else int(np.searchsorted(at, int(until)))
    closed = np.searchsorted(at, rows["closes"].fillna(-1).to_numpy())
    following = np.maximum(closed, np.arange(1, len(rows) + 1)).tolist()
    taken, row = [], free
    while row < len(rows):
        taken.append(row)
        row = following[row]
    blocked_by = pd.Series(holder, index=rows.index, dtype="Int64")
    if taken:
        blocked_by[free:] = np.repeat(signals[taken], np.diff([*taken, len(rows)]))
        blocked_by.iloc[taken] = pd.NA
        holder, until = int(signals[taken[-1]]), rows["closes"][taken[-1]]
    return rows.assign(blocked_by=blocked_by), holder, None if pd.isna(until) else int(until)


def _decisions(rows: pd.DataFrame, arriving: pd.DataFrame) -> pd.DataFrame:
    return _replay(rows, arriving)[0][["signal_id", "blocked_by", "ResultPips"]]


def _last_position(key: tuple, rows: pd.DataFrame, arriving: pd.DataFrame) -> pd.DataFrame:
    _, holder, until = _replay(rows, arriving)
    return pd.DataFrame({"_range": [key[0]], "Symbol": [key[1]], "holder": [holder], "until": [until]})


def one_position_replay(traded: DataFrame) -> DataFrame:
    """Which signals an account could have traded that holds one position per symbol at a time.

    ``traded`` has one row for each signal: ``signal_id``, ``Symbol``, ``DateTime``, ``closed_at`` and ``ResultPips``.  Rows
    without a symbol or time are left out.  Returns ``signal_id``, ``taken``, ``blocked_by`` (the signal whose position was
    still open) and ``ResultPips`` of the signals taken.

    Each decision depends on the one before, so a symbol can't simply be split.  Its signals are cut into ranges of time all
    the same, and every range is replayed as if it began without a position.  Then each range learns which position the
    range before it left open, and those for which that is news are replayed, until nothing changes.  Replays that
    begin differently soon take the same signals, so few ranges need more than two.
    """
    place = ["_range", "Symbol"]
    rows = traded.where("Symbol IS NOT NULL AND DateTime IS NOT NULL").select(
        "signal_id", "Symbol", wall_clock_micros("DateTime").alias("at"), wall_clock_micros("closed_at").alias("closes"),
        "ResultPips")
    ranged = in_ranges(rows, "Symbol", "at", "signal_id")
    state = "_range int, Symbol string, holder long, until long"

    def last_positions(some: DataFrame, arriving: DataFrame) -> DataFrame:
        return some.groupBy(*place).cogroup(arriving.groupBy(*place)).applyInPandas(_last_position, state)

    arriving = traded.sparkSession.createDataFrame([], state)
    left = cut_lineage(last_positions(ranged, arriving))
    while True:
        previous = Window.partitionBy("Symbol").orderBy("_range")
        now = cut_lineage(left.select(*place, F.lag("holder").over(previous).alias("holder"),
                                      F.lag("until").over(previous).alias("until")).where("holder IS NOT NULL"))
        news = now.join(arriving, [*place, "holder"], "left_anti").select(*now.columns)
        arriving = now
        if news.isEmpty():
            break
        again = last_positions(ranged.join(news, place, "left_semi"), news)
        left = cut_lineage(left.join(news, place, "left_anti").unionByName(again))
    decided = ranged.groupBy(*place).cogroup(arriving.groupBy(*place)).applyInPandas(
        _decisions, "signal_id long, blocked_by long, ResultPips double")
    taken = F.col("blocked_by").isNull()
    return decided.select("signal_id", taken.alias("taken"), "blocked_by", F.when(taken, F.col("ResultPips")).alias("ResultPips"))
