"""Jobs that ask what trading the signals would have earned, and at what risk.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import drawdown, edges, exposure, orders
from tradelens.plans import outcomes, signals
from tradelens.sources.tables import read_table


def _reported(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Signals that have a real outcome, with their typed columns and the current outcome."""
    typed = signals.per_signal(signals.enriched_rows(spark, tables_dir), *columns)
    return typed.join(outcomes.current(spark, tables_dir).select("signal_id", "closed_at", "ResultPips"), "signal_id")


def open_lots_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots and positions open per symbol and day."""
    return exposure.open_lots_by_day(orders.tickets(read_table(spark, tables_dir, "exchange_log")))


def one_position_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The signals that an account with one position per symbol could have traded, and what they earned."""
    return exposure.one_position_replay(_reported(spark, tables_dir, "Symbol", "DateTime"))


def walk_forward_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and pattern: what was known when the month began, and what its trades then earned."""
    typed = signals.per_signal(signals.typed_rows(spark, tables_dir), "EventType", "DateTime")
    return edges.walk_forward_patterns(typed, read_table(spark, tables_dir, "signal_outcomes"))


def edge_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of pattern, session, weekday and hour, with the odds that their mean result is luck."""
    return edges.edge_screen(_reported(spark, tables_dir, *edges.SCREENED))


def drawdown_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pattern's actual drawdown, and how deep it could have been in another order."""
    return drawdown.drawdown_risk(_reported(spark, tables_dir, "EventType"))
