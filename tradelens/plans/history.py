"""Jobs that set signals and orders against what was known or happened at their time.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import feed, orders, outcomes
from tradelens.operators.backtest import backtest
from tradelens.plans import messages, signals
from tradelens.sources.paths import fresh_run_dir
from tradelens.sources.sinks import write_parquet
from tradelens.sources.tables import read_table

LEVELS = ("DateTime", "Symbol", "EntryPrice", "StopLoss", "TakeProfit")


def write_price_history(captures: dict[str, DataFrame], out_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write the price history of all captured replies, and the bars that cannot enter it.

    ``captures`` maps the name of each source to its replies.  The replies are decoded once, into ``captured``; the tables
    ``bars`` and ``quarantine`` are made from that one, so they always agree.  Returns the paths of the three.
    """
    paths = {name: f"{out_dir}/{name}" for name in ("captured", "bars", "quarantine")}
    found = [feed.captured_bars(feed.decoded(feed.distinct_replies(replies)), source)
             for source, replies in captures.items()]
    write_parquet(reduce(DataFrame.unionByName, found), paths["captured"], mode)
    captured = found[0].sparkSession.read.parquet(paths["captured"])
    write_parquet(feed.price_history(captured.where("fault IS NULL")), paths["bars"], mode)
    write_parquet(captured.where("fault IS NOT NULL"), paths["quarantine"], mode)
    return paths


def bar_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean price history per symbol; unusable bars go to a quarantine table beside it."""
    captures = {source: read_table(spark, tables_dir, source) for source in ("feed_replies", "feed_backfill")}
    return spark.read.parquet(write_price_history(captures, fresh_run_dir(spark, "price_history"))["bars"])


def timeframe_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price history in bars of five minutes, a quarter of an hour, one hour and four hours."""
    return feed.timeframe_bars(bar_history(spark, tables_dir))


def signal_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether prices reached each signal's target or its stop first, when, and with what result."""
    typed = signals.per_signal(signals.typed_rows(spark, tables_dir), *LEVELS)
    return backtest(typed, bar_history(spark, tables_dir))


def quote_at_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quote known when each trade intent was created, its age and the price to expect."""
    return orders.quoted_intents(read_table(spark, tables_dir, "trade_intents"), messages.feed_quotes(spark, tables_dir))


def pattern_record_at_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The real track record of each signal's pattern as known at the signal's time."""
    typed = signals.per_signal(signals.typed_rows(spark, tables_dir), "EventType", "DateTime")
    return outcomes.record_at_signal(typed, read_table(spark, tables_dir, "signal_outcomes"))
