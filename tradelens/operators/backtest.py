"""Backtest of signals on the price history: which level did prices reach first after the signal?

Scanning all later bars of a signal would cost signals times bars.  Instead the highs and lows of each symbol are
summarised in blocks of time, and blocks in larger spans.  A signal looks at the rest of its own block,
then at the summaries of later blocks and spans, and opens only the first block that reaches one of its levels.  That
takes five lookups by key, however long the history is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.config import DEFAULT_CONFIG, ScoringConfig
from tradelens.functions.clock import wall_clock_seconds
from tradelens.operators.scoring import direction_aware_raw_pips, jpy_scaled

#: A block covers 2**BLOCK_BITS minutes, a span as many blocks.
BLOCK_BITS = 7


def signal_side() -> Column:
    """``long`` if the target lies above the entry and the stop below it, ``short`` the other way round, else NULL."""
    stop, entry, target = F.col("StopLoss"), F.col("EntryPrice"), F.col("TakeProfit")
    return F.when((stop < entry) & (entry < target), "long").when((stop > entry) & (entry > target), "short")


def minute_of(time: str) -> Column:
    return F.floor(wall_clock_seconds(time) / 60).cast("long")


def price_blocks(bars: DataFrame) -> list[DataFrame]:
    """Summaries of the bars: minutes in each block, blocks in each span, and the spans of each symbol.

    Each table has ``symbol``, ``node`` and ``parts``, the highs and lows of the node's parts in order of time.  A node has at
    most 2**BLOCK_BITS parts, as there is one bar for each symbol and minute.
    """
    parts = bars.select("symbol", minute_of("bar_time").alias("at"), "high", "low", "bar_time")
    tables = []
    for level in range(3):
        node = F.shiftright("at", BLOCK_BITS) if level < 2 else F.lit(0).cast("long")
        tables.append(parts.groupBy("symbol", node.alias("node")).agg(
            F.array_sort(F.collect_list(F.struct("at", "high", "low", "bar_time"))).alias("parts")))
        parts = parts.groupBy("symbol", node.alias("at")).agg(
            F.max("high").alias("high"), F.min("low").alias("low"), F.min("bar_time").alias("bar_time"))
    return tables


def first_reaching(signals: DataFrame, table: DataFrame, node: Column, after: Column, wanted: Column,
                   name: str) -> DataFrame:
    """Add ``name``: the first part of ``node`` later than ``after`` that reaches the signal's upper or lower level.

    Signals that are not ``wanted`` get NULL.  They look for nodes that do not exist, each for another one, so that they
    stay spread over the tasks.
    """
    nowhere = -F.lit(2 ** 40) - F.pmod(F.xxhash64("signal_id"), F.lit(2 ** 20))
    asked = signals.withColumn("_node", F.when(wanted, node).otherwise(nowhere))
    there = table.select(F.col("symbol").alias("_symbol"), F.col("node").alias("_there"), "parts")
    joined = asked.join(there, (F.col("Symbol") == F.col("_symbol")) & (F.col("_node") == F.col("_there")), "left")
    reached = F.filter("parts", lambda p: (p["at"] > after) & ((p["high"] >= F.col("_upper")) | (p["low"] <= F.col("_lower"))))
    return joined.withColumn(name, F.get(reached, F.lit(0))).drop("_node", "_symbol", "_there", "parts")


def backtest(signals: DataFrame, bars: DataFrame, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Label each typed signal by the first bar after it that reaches its target or its stop.

    ``bars`` has one bar for each ``symbol`` and minute (see `tradelens.operators.feed.price_history`).  Returns ``signal_id``,
    ``side``, ``exit_time``, ``Outcome`` and ``ResultPips``.  A bar that reaches both levels counts as a loss, as the order
    within a bar is unknown.  Signals without a side, symbol or time, or whose levels are never reached, have no outcome.
    """
    minute_blocks, block_spans, spans = price_blocks(bars)
    spans = F.broadcast(spans)  # One row for each symbol, with a part for every eleven days.
    sided = signals.select("signal_id", "DateTime", "Symbol", "EntryPrice", "StopLoss", "TakeProfit",
                           signal_side().alias("side"))
    rows = sided.withColumns({"_upper": F.greatest("StopLoss", "TakeProfit"), "_lower": F.least("StopLoss", "TakeProfit"),
                              "_minute": minute_of("DateTime")})
    block, span = F.shiftright("_minute", BLOCK_BITS), F.shiftright("_minute", 2 * BLOCK_BITS)
    possible = F.col("side").isNotNull() & F.col("_minute").isNotNull() & F.col("Symbol").isNotNull()
    always = F.lit(-2 ** 62)

    rows = first_reaching(rows, minute_blocks, block, F.col("_minute"), possible, "_bar")
    rows = first_reaching(rows, block_spans, span, block, possible & F.col("_bar").isNull(), "_block")
    open_ = possible & F.col("_bar").isNull() & F.col("_block").isNull()
    rows = first_reaching(rows, spans, F.lit(0).cast("long"), span, open_, "_span")
    rows = first_reaching(rows, block_spans, F.col("_span.at"), always, F.col("_span").isNotNull(), "_later_block")
    rows = rows.withColumn("_block", F.coalesce("_block", "_later_block"))
    rows = first_reaching(rows, minute_blocks, F.col("_block.at"), always, F.col("_block").isNotNull(), "_later_bar")
    exit_bar = F.coalesce("_bar", "_later_bar")

    stopped = F.when(F.col("side") == "long", exit_bar["low"] <= F.col("StopLoss")).otherwise(
        exit_bar["high"] >= F.col("StopLoss"))
    outcome = F.when(exit_bar.isNotNull(), F.when(stopped, "Loss").otherwise("Win"))
    pips = jpy_scaled(direction_aware_raw_pips(F.col("Outcome"), cfg), "Symbol", cfg)
    return rows.withColumn("Outcome", outcome).select(
        "signal_id", "side", exit_bar["bar_time"].alias("exit_time"), "Outcome",
        F.when(F.col("Outcome").isNotNull(), pips).alias("ResultPips"))
