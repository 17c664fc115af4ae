"""Market-feed and order-message jobs.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  The
decoding work is a narrow projection over the captured messages; only the
de-duplication of re-captured messages and the per-symbol, per-ticket and
per-hour summaries shuffle, each after a map-side partial aggregation.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.clock import wall_clock_seconds
from tradelens.operators import feed, orders, quantiles
from tradelens.sources.paths import fresh_run_dir
from tradelens.sources.sinks import write_parquet
from tradelens.sources.tables import read_table


def replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct captured feed replies."""
    return feed.distinct_replies(read_table(spark, tables_dir, "feed_replies"))


def feed_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ok, error, malformed or timeout per message, with quote and bar line counts."""
    return feed.status_table(feed.decoded(replies(spark, tables_dir)))


def feed_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current quote of each ok reply."""
    return feed.quote_table(feed.decoded(replies(spark, tables_dir)))


def feed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bars of the ok replies, in order."""
    return feed.bar_table(feed.decoded(replies(spark, tables_dir)))


def feed_bar_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars of captured and re-requested ok replies whose high or low contradicts their open or close."""
    found = None
    for source in ("feed_replies", "feed_backfill"):
        bars = feed.bar_table(feed.decoded(feed.distinct_replies(read_table(spark, tables_dir, source))))
        bars = feed.contradictory_bars(bars).select(F.lit(source).alias("source"), "*")
        found = bars if found is None else found.unionByName(bars)
    return found


def feed_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested snapshot (quote and bars) of each ok reply."""
    return feed.snapshot_table(feed.decoded(replies(spark, tables_dir)))


def latest_quote_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest quote per symbol by receipt time."""
    return feed.latest_quote_by_symbol(feed.quote_table(feed.decoded(replies(spark, tables_dir))))


def feed_gap_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest silence between successive quotes of each symbol, with quote count and span."""
    return feed.quote_gaps(feed.quote_table(feed.decoded(replies(spark, tables_dir))))


def feed_health_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages by status and bars per hour of receipt."""
    return feed.health_counts(feed.decoded(replies(spark, tables_dir)))


def capture_feed(captured: DataFrame, out_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write the per-message status, quote and bar tables of captured replies.

    The decoded messages are persisted once (memory, spilling to disk) and
    the three tables are written from them, so the replies are read and
    parsed a single time.  Returns the paths of the written tables.
    """
    dec = feed.decoded(feed.distinct_replies(captured)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        paths = {"status": f"{out_dir}/status", "quotes": f"{out_dir}/quotes", "bars": f"{out_dir}/bars"}
        write_parquet(feed.summary_table(dec), paths["status"], mode)
        write_parquet(feed.quote_table(dec), paths["quotes"], mode)
        write_parquet(feed.bar_table(dec), paths["bars"], mode)
    finally:
        dec.unpersist()
    return paths


def feed_capture_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write status, quote and bar tables of the captured feed; return the status table."""
    out = fresh_run_dir(spark, "feed_capture")
    paths = capture_feed(read_table(spark, tables_dir, "feed_replies"), out)
    return spark.read.parquet(paths["status"])


# --- orders ----------------------------------------------------------------

def encode_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade command text per trade intent."""
    return orders.encode_trades(read_table(spark, tables_dir, "trade_intents"))


def encode_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close command text per close intent."""
    return orders.encode_closes(read_table(spark, tables_dir, "close_intents"))


def write_outbox(commands: DataFrame, out_dir: str, mode: str = "errorifexists") -> str:
    """Store outbox commands as Parquet partitioned by channel; nothing is sent."""
    write_parquet(commands, out_dir, mode, partition_by=["channel"])
    return out_dir


def order_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commands of all intents, stored in an outbox partitioned by channel."""
    commands = orders.outbox(read_table(spark, tables_dir, "trade_intents"),
                             read_table(spark, tables_dir, "close_intents"))
    path = write_outbox(commands, fresh_run_dir(spark, "order_outbox"))
    return spark.read.parquet(path).select("order_id", "kind", "command", "channel")


def exchange_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind, status and ticket per logged exchange."""
    return orders.reconcile(read_table(spark, tables_dir, "exchange_log"))


def exchange_reply_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kind of command and day: how many exchanges were answered, how many late, and how fast."""
    waited = orders.reply_latency(read_table(spark, tables_dir, "exchange_log"),
                                  read_table(spark, tables_dir, "exchange_times"))
    counts = waited.groupBy("kind", "sent_date", "kind_day").agg(
        F.count(F.lit(1)).alias("n_waited"), F.count("seconds").alias("n_answered"),
        F.count_if(F.col("seconds") > orders.REPLY_TIMEOUT_SECONDS).alias("n_late"),
        F.max("seconds").alias("max_seconds"))
    middle = quantiles.exact_quantiles(waited, "kind_day", "seconds", {"median_seconds": 0.5, "p95_seconds": 0.95})
    return counts.join(middle, "kind_day", "left").select(
        "kind", "sent_date", "n_waited", "n_answered", "n_late", "median_seconds", "p95_seconds", "max_seconds")


def trade_acks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded replies to trade commands."""
    return orders.trade_acks(read_table(spark, tables_dir, "exchange_log"))


def close_acks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded replies to close commands."""
    return orders.close_acks(read_table(spark, tables_dir, "exchange_log"))


def heartbeat_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded connection checks."""
    return orders.heartbeat_status(read_table(spark, tables_dir, "exchange_log"))


def ticket_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening, close attempts and close of each accepted ticket."""
    return orders.ticket_lifecycle(read_table(spark, tables_dir, "exchange_log"))


def ticket_holding_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (symbol, trade type): closed positions and the exact median and 90th percentile of hours held."""
    life = orders.ticket_lifecycle(read_table(spark, tables_dir, "exchange_log"))
    held = life.where(F.col("is_closed")).select(
        F.struct("symbol", "trade_type").alias("_key"),
        ((wall_clock_seconds("closed_at") - wall_clock_seconds("opened_at")) / 3600.0).alias("hours"))
    q = quantiles.exact_quantiles(held, "_key", "hours", {"median_hours": 0.5, "p90_hours": 0.9})
    return q.select("_key.symbol", "_key.trade_type", F.col("n").alias("n_closed"), "median_hours", "p90_hours")


def order_ack_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade acknowledgement counts and acceptance rate per symbol."""
    return orders.order_ack_rates(read_table(spark, tables_dir, "exchange_log"))


def unanswered_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each command that waited and had no reply within the client's ten seconds."""
    return orders.unanswered(read_table(spark, tables_dir, "exchange_log"), read_table(spark, tables_dir, "exchange_times"))
