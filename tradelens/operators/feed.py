"""Decoding of captured market-feed replies.

A reply is ``DATA|`` followed by lines separated by LF (or CRLF); each line is
``PRICE|symbol|bid|ask`` or ``BAR|time|open|high|low|close|volume``, and other
lines are ignored.  Every message is decoded on its own with Spark's array
functions (``split``, ``filter``, ``exists``, ``transform``), so decoding is
a narrow projection that never shuffles.  Instead of raising on a short or
non-numeric field, a reply gets an explicit status: ``ok``, ``error``,
``malformed`` or ``timeout``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradelens.functions.clock import wall_clock_seconds
from tradelens.functions.parsing import parse_signal_time, strict_double, strict_long
from tradelens.operators.lineage import cut_lineage

# Characters stripped around the body of a reply.
BODY_SPACE = " \t\r\n"

BAR_STRUCT = "struct<time:string,open:double,high:double,low:double,close:double,volume:bigint>"


def _lines(reply: Column) -> Column:
    """The body lines of a reply, each split into its ``|`` fields."""
    body = F.btrim(reply.substr(F.lit(6), F.greatest(F.length(reply), F.lit(1))), F.lit(BODY_SPACE))
    return F.transform(F.split(body, "\n"), lambda line: F.split(line, r"\|"))


def _bad_quote(f: Column) -> Column:
    return (F.size(f) < 4) | strict_double(F.get(f, 2)).isNull() | strict_double(F.get(f, 3)).isNull()


def _bad_bar(f: Column) -> Column:
    bad = F.size(f) < 7
    for i in (2, 3, 4, 5):
        bad = bad | strict_double(F.get(f, i)).isNull()
    return bad | strict_long(F.get(f, 6)).isNull()


def decode_replies(df: DataFrame, reply: str = "reply") -> DataFrame:
    """Add ``status``, ``_quotes`` and ``_bars`` (field arrays of the quote and bar lines).

    ``timeout``: NULL reply.  ``error``: first ``|`` field is not exactly
    ``DATA``.  ``malformed``: a quote line with under four fields or a
    non-numeric bid or ask, or a bar line with under seven fields, a
    non-numeric price or a non-integer volume.  Otherwise ``ok``; bare
    ``DATA`` and ``DATA|`` are ok and empty.
    """
    r = F.col(reply)
    is_data = F.substring_index(r, "|", 1) == "DATA"
    lines = _lines(r)
    quotes = F.filter(lines, lambda f: F.get(f, 0) == "PRICE")
    bars = F.filter(lines, lambda f: F.get(f, 0) == "BAR")
    out = df.withColumn("_quotes", F.when(is_data, quotes)).withColumn("_bars", F.when(is_data, bars))
    malformed = F.exists("_quotes", _bad_quote) | F.exists("_bars", _bad_bar)
    status = (F.when(r.isNull(), F.lit("timeout"))
              .when(~is_data, F.lit("error"))
              .when(malformed, F.lit("malformed"))
              .otherwise(F.lit("ok")))
    return out.withColumn("status", status)


def line_counts(df: DataFrame) -> DataFrame:
    """``n_quote_lines`` and ``n_bar_lines`` of ok replies, 0 otherwise."""
    ok = F.col("status") == "ok"
    return df.withColumns({
        "n_quote_lines": F.when(ok, F.size("_quotes")).otherwise(0).cast("bigint"),
        "n_bar_lines": F.when(ok, F.size("_bars")).otherwise(0).cast("bigint"),
    })


def quote_struct() -> Column:
    """The last quote line of an ok reply as struct(symbol, bid, ask); NULL when none."""
    q = F.try_element_at(F.col("_quotes"), F.lit(-1))
    s = F.struct(F.get(q, 1).alias("symbol"), strict_double(F.get(q, 2)).alias("bid"),
                 strict_double(F.get(q, 3)).alias("ask"))
    return F.when((F.col("status") == "ok") & q.isNotNull(), s)


def bar_array() -> Column:
    """The bar lines of an ok reply as typed structs, in body order; empty otherwise."""
    bars = F.transform("_bars", lambda f: F.struct(
        F.get(f, 1).alias("time"), strict_double(F.get(f, 2)).alias("open"),
        strict_double(F.get(f, 3)).alias("high"), strict_double(F.get(f, 4)).alias("low"),
        strict_double(F.get(f, 5)).alias("close"), strict_long(F.get(f, 6)).alias("volume")))
    return F.when(F.col("status") == "ok", bars).otherwise(F.array().cast(f"array<{BAR_STRUCT}>"))


def distinct_replies(df: DataFrame) -> DataFrame:
    """One row per captured message; copies are identical, so ``distinct`` suffices."""
    return df.select("msg_id", "received_at", "reply").distinct()


def decoded(replies: DataFrame) -> DataFrame:
    """Replies with status, line counts and the field arrays of quote and bar lines."""
    return line_counts(decode_replies(replies))


def status_table(dec: DataFrame) -> DataFrame:
    """Status and line counts per message, from `decoded` replies."""
    return dec.select("msg_id", "received_at", "status", "n_quote_lines", "n_bar_lines")


def quote_table(dec: DataFrame) -> DataFrame:
    """Current quote of every ok reply that has one; the last quote line wins."""
    d = dec.withColumn("_q", quote_struct()).where(F.col("_q").isNotNull())
    return d.select("msg_id", "received_at", "_q.symbol", "_q.bid", "_q.ask")


def bar_table(dec: DataFrame) -> DataFrame:
    """One typed row per bar line of the ok replies, numbered from 0 within a reply."""
    d = dec.where(F.col("status") == "ok")
    exploded = d.select("msg_id", F.posexplode(bar_array()).alias("bar_index", "_b"))
    return exploded.select("msg_id", F.col("bar_index").cast("int").alias("bar_index"),
                           F.col("_b.time").alias("bar_time"), "_b.open", "_b.high", "_b.low",
                           "_b.close", "_b.volume")


def contradicts() -> Column:
    """Whether a bar's high lies below its open or close, or its low above one of them."""
    return (F.col("high") < F.greatest("open", "close")) | (F.col("low") > F.least("open", "close"))


def contradictory_bars(bars: DataFrame) -> DataFrame:
    """The bars whose high lies below their open or close, or whose low lies above one of them."""
    return (bars.drop("volume")
            .withColumn("high_too_low", F.col("high") < F.greatest("open", "close"))
            .withColumn("low_too_high", F.col("low") > F.least("open", "close"))
            .where("high_too_low OR low_too_high"))


def snapshot_table(dec: DataFrame) -> DataFrame:
    """Each ok reply as one nested snapshot: its quote (or NULL) and its bars."""
    d = dec.where(F.col("status") == "ok")
    return d.select("msg_id", "received_at", quote_struct().alias("price"), bar_array().alias("bars"))


def summary_table(dec: DataFrame) -> DataFrame:
    """Per message: status, its quote (NULL when none or not ok) and its number of bars."""
    d = dec.withColumn("_q", quote_struct())
    return d.select("msg_id", "received_at", "status", F.col("_q.symbol").alias("symbol"),
                    F.col("_q.bid").alias("bid"), F.col("_q.ask").alias("ask"),
                    F.col("n_bar_lines").alias("bars"))


def latest_quote_by_symbol(quotes: DataFrame) -> DataFrame:
    """Latest bid and ask per symbol, by receipt time, ties to the larger message id.

    ``max_by`` is combined map-side, so a symbol that dominates the feed is
    reduced in every task before the shuffle.
    """
    latest = (quotes.where(F.col("symbol").isNotNull())
              .groupBy("symbol")
              .agg(F.max_by(F.struct("msg_id", "received_at", "bid", "ask"),
                            F.struct("received_at", "msg_id")).alias("_l")))
    return latest.select("symbol", "_l.msg_id", "_l.received_at", "_l.bid", "_l.ask",
                         (F.col("_l.ask") - F.col("_l.bid")).alias("spread"))


STATUSES = ("ok", "error", "malformed", "timeout")


def health_counts(status: DataFrame, time_col: str = "received_at") -> DataFrame:
    """Messages by status and bars received per hour of receipt."""
    aggs = [F.count(F.lit(1)).alias("n_messages")]
    aggs += [F.count_if(F.col("status") == s).alias(f"n_{s}") for s in STATUSES]
    aggs.append(F.sum("n_bar_lines").alias("n_bars"))
    t = F.col(time_col)
    # Truncate on the wall clock, with no time zone involved.
    hour_start = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    return status.groupBy(hour_start.alias("hour_start")).agg(*aggs)


def quote_gaps(quotes: DataFrame, parts: int | None = None) -> DataFrame:
    """Per symbol: quote count, first and last receipt, and the longest gap between successive quotes.

    Quotes are ordered by receipt time, then message id.  The ordering is
    distributed: quotes are range-partitioned on (symbol, time) and the range
    index is fixed by a checkpoint, gaps are taken inside each (range,
    symbol) slice, and the gaps across slice boundaries come from a small
    table of slice ends.  A symbol that carries a third of the feed is thus
    spread over many tasks.  ``max_gap_seconds`` is NULL for a single quote.
    """
    spark = quotes.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    secs = wall_clock_seconds("received_at")
    q = quotes.where(F.col("symbol").isNotNull()).select("symbol", "msg_id", "received_at", secs.alias("_t"))
    ranged = cut_lineage(q.repartitionByRange(parts, "symbol", "_t", "msg_id").withColumn("_pid", F.spark_partition_id()))
    inside = Window.partitionBy("_pid", "symbol").orderBy("_t", "msg_id")
    local = ranged.withColumn("_gap", F.col("_t") - F.lag("_t").over(inside))
    slices = local.groupBy("_pid", "symbol").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_gap").alias("_inner_gap"),
        F.min_by("received_at", F.struct("_t", "msg_id")).alias("_first"),
        F.max_by("received_at", F.struct("_t", "msg_id")).alias("_last"),
        F.min("_t").alias("_t_first"), F.max("_t").alias("_t_last"))
    across = Window.partitionBy("symbol").orderBy("_pid")
    slices = slices.withColumn("_edge_gap", F.col("_t_first") - F.lag("_t_last").over(across))
    return slices.groupBy("symbol").agg(
        F.sum("_n").alias("n_quotes"),
        F.min("_first").alias("first_received_at"), F.max("_last").alias("last_received_at"),
        F.greatest(F.max("_inner_gap"), F.max("_edge_gap")).alias("max_gap_seconds"))


#: Why a captured bar cannot enter the price history.
BAR_FAULTS = ("no quote", "unreadable time", "contradictory prices")


def captured_bars(dec: DataFrame, source: str) -> DataFrame:
    """Every bar of the ok replies with its symbol, parsed time and ``fault``, NULL for a usable bar.

    The symbol is that of the reply's quote.  ``dec`` comes from `decoded`; ``source`` names where the replies come from.
    """
    bars = dec.where(F.col("status") == "ok").select(
        "msg_id", "received_at", quote_struct()["symbol"].alias("symbol"),
        F.posexplode(bar_array()).alias("bar_index", "_b"))
    rows = bars.select(F.lit(source).alias("source"), "msg_id", "bar_index", "received_at", "symbol",
                       F.col("_b.time").alias("bar_time_text"), parse_signal_time(F.col("_b.time")).alias("bar_time"),
                       "_b.open", "_b.high", "_b.low", "_b.close", "_b.volume")
    return rows.withColumn("fault", F.when(F.col("symbol").isNull(), BAR_FAULTS[0])
                           .when(F.col("bar_time").isNull(), BAR_FAULTS[1]).when(contradicts(), BAR_FAULTS[2]))


def price_history(bars: DataFrame) -> DataFrame:
    """One bar for each symbol and time from overlapping captures: the one received last.

    Ties go to ``feed_backfill``, then to the larger message id, then to the later bar of a reply.
    ``bars`` holds usable `captured_bars`; ``n_captures`` counts them.  Captures are combined before the shuffle,
    so a bar that was captured very often costs no more than any other.
    """
    values = ("open", "high", "low", "close", "volume", "received_at")
    latest = F.max_by(F.struct(*values), F.struct("received_at", "_rank", "msg_id", "bar_index"))
    ranked = bars.withColumn("_rank", F.col("source") == "feed_backfill")
    return ranked.groupBy("symbol", "bar_time").agg(latest.alias("_l"), F.count(F.lit(1)).alias("n_captures")).select(
        "symbol", "bar_time", *[F.col(f"_l.{v}").alias(v) for v in values], "n_captures")


#: Minutes in each timeframe that signals refer to.
TIMEFRAMES = {"M5": 5, "M15": 15, "H1": 60, "H4": 240}


def timeframe_bars(history: DataFrame, timeframes: dict[str, int] | None = None) -> DataFrame:
    """Combine a price history into longer bars, counted from midnight; times without a bar are not filled in."""
    lengths = F.array(*[F.struct(F.lit(name).alias("timeframe"), F.lit(minutes).alias("minutes"))
                        for name, minutes in (timeframes or TIMEFRAMES).items()])
    minute = F.hour("bar_time") * 60 + F.minute("bar_time")
    start = minute - minute % F.col("_f.minutes")
    time = F.make_timestamp_ntz(F.year("bar_time"), F.month("bar_time"), F.dayofmonth("bar_time"),
                                F.floor(start / 60).cast("int"), start % 60, F.lit(0))
    rows = history.withColumn("_f", F.explode(lengths)).withColumn("start_time", time)
    return rows.groupBy("symbol", F.col("_f.timeframe").alias("timeframe"), "start_time").agg(
        F.min_by("open", "bar_time").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "bar_time").alias("close"), F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_bars"))
