"""Declared schemas and readers of the input tables.

Every reader states its schema instead of inferring one, so a scan costs no
extra pass and a file with a drifting layout fails loudly.  A missing path
raises Spark's own ``PATH_NOT_FOUND`` error when the reader is called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SIGNAL_LOG_SCHEMA = (
    "signal_id BIGINT, logged_at TIMESTAMP_NTZ, DateTime STRING, Symbol STRING, "
    "EventType STRING, Session STRING, DayOfWeek STRING, Price STRING, EntryPrice STRING, "
    "StopLoss STRING, TakeProfit STRING, ATR STRING, Volume STRING, Timeframe STRING, "
    "Comment STRING")
SIGNAL_OUTCOMES_SCHEMA = (
    "outcome_id BIGINT, signal_id BIGINT, Outcome STRING, ResultPips DOUBLE, "
    "closed_at TIMESTAMP_NTZ, reported_at TIMESTAMP_NTZ")
FEED_REPLIES_SCHEMA = "msg_id BIGINT, received_at TIMESTAMP_NTZ, reply STRING"
EXCHANGE_LOG_SCHEMA = (
    "msg_id BIGINT, sent_at TIMESTAMP_NTZ, command STRING, wait_response BOOLEAN, reply STRING")
EXCHANGE_TIMES_SCHEMA = "msg_id BIGINT, replied_at TIMESTAMP_NTZ"
TRADE_INTENTS_SCHEMA = (
    "order_id BIGINT, signal_id BIGINT, trade_type STRING, symbol STRING, volume DOUBLE, "
    "price DOUBLE, wait_response BOOLEAN, created_at TIMESTAMP_NTZ")
CLOSE_INTENTS_SCHEMA = (
    "order_id BIGINT, ticket BIGINT, wait_response BOOLEAN, created_at TIMESTAMP_NTZ")
PATTERN_WEIGHTS_SCHEMA = "pattern STRING, adjustment DOUBLE, prior DOUBLE"
SESSION_WEIGHTS_SCHEMA = "session STRING, adjustment DOUBLE"

SCHEMAS = {
    "signal_log": SIGNAL_LOG_SCHEMA,
    "signal_outcomes": SIGNAL_OUTCOMES_SCHEMA,
    "feed_replies": FEED_REPLIES_SCHEMA,
    "feed_backfill": FEED_REPLIES_SCHEMA,
    "exchange_log": EXCHANGE_LOG_SCHEMA,
    "exchange_times": EXCHANGE_TIMES_SCHEMA,
    "trade_intents": TRADE_INTENTS_SCHEMA,
    "close_intents": CLOSE_INTENTS_SCHEMA,
    "pattern_weights": PATTERN_WEIGHTS_SCHEMA,
    "session_weights": SESSION_WEIGHTS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_signal_text_log(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read a tab-separated signal log with a header, every column as text.

    ``path`` is one file or a folder of files that each have the header.  Unknown columns
    pass through unchanged, and so do tabs, line breaks and outer white space inside quotes; doubled quotes there
    are read as one.  ``signal_id`` and ``logged_at`` are typed when the log carries them.

    A file whose values may contain line breaks has to be read from its start, so parallel reading takes many files.  With
    ``line_breaks=False`` Spark splits large files as well.
    """
    df = (spark.read
          .option("sep", "\t").option("header", True).option("escape", '"').option("lineSep", "\n")
          .option("multiLine", line_breaks).option("inferSchema", False)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    casts = {}
    if "signal_id" in df.columns:
        casts["signal_id"] = F.col("signal_id").try_cast("bigint")
    if "logged_at" in df.columns:
        casts["logged_at"] = F.col("logged_at").try_cast("timestamp_ntz")
    return df.withColumns(casts) if casts else df
