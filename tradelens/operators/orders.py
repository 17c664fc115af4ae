"""Order commands and their acknowledgements.

Commands are pipe-delimited text: ``TRADE|type|symbol|volume|price``,
``CLOSE|ticket`` and ``PING``.  Intents are encoded into command text without
being sent; logged exchanges (a command and its reply in one row) are decoded
into an explicit status and ticket.  Everything is a narrow projection except
the per-ticket and per-symbol summaries, which are single partial
aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.clock import wall_clock_seconds
from tradelens.functions.parsing import pipe_fields, plain_decimal_text, strict_double, strict_long
from tradelens.operators.ordered import as_of_join

#: How long the trading client waits for a reply.
REPLY_TIMEOUT_SECONDS = 10.0


def trade_command(trade_type: str = "trade_type", symbol: str = "symbol", volume: str = "volume",
                  price: str = "price") -> Column:
    """``TRADE|type|symbol|volume|price`` with price 0 when NULL; NULL when a part is NULL."""
    return F.concat(F.lit("TRADE|"), F.col(trade_type), F.lit("|"), F.col(symbol), F.lit("|"),
                    plain_decimal_text(volume), F.lit("|"),
                    plain_decimal_text(F.coalesce(F.col(price), F.lit(0.0))))


def close_command(ticket: str = "ticket") -> Column:
    """``CLOSE|ticket`` with the ticket in plain decimal."""
    return F.concat(F.lit("CLOSE|"), F.col(ticket).cast("string"))


def channel(wait_response: str = "wait_response") -> Column:
    """``confirmed`` when a reply is awaited, else ``push`` (fire-and-forget)."""
    return F.when(F.col(wait_response), F.lit("confirmed")).otherwise(F.lit("push"))


def encode_trades(trades: DataFrame) -> DataFrame:
    """Command text of every trade intent."""
    return trades.select("order_id", trade_command().alias("command"), "wait_response")


def encode_closes(closes: DataFrame) -> DataFrame:
    """Command text of every close intent."""
    return closes.select("order_id", close_command().alias("command"), "wait_response")


def outbox(trades: DataFrame, closes: DataFrame) -> DataFrame:
    """Trade and close intents as commands routed to their channel; nothing is sent."""
    t = trades.select("order_id", F.lit("trade").alias("kind"), trade_command().alias("command"),
                      channel().alias("channel"))
    c = closes.select("order_id", F.lit("close").alias("kind"), close_command().alias("command"),
                      channel().alias("channel"))
    return t.unionByName(c)


def command_kind() -> Column:
    """The first field of a command if it is TRADE, CLOSE or PING, else ``other``."""
    head = F.get(pipe_fields(F.col("command")), 0)
    return F.when(head.isin("TRADE", "CLOSE", "PING"), head).otherwise(F.lit("other"))


def decode_exchanges(log: DataFrame) -> DataFrame:
    """Kind, status and ticket of every logged exchange.

    kind: the command's first field when TRADE, CLOSE or PING, else other.
    status: unconfirmed for a TRADE or CLOSE not awaiting a reply; timeout for
    a NULL reply; TRADE accepted on ``SUCCESS|<integer>``, malformed on any
    other SUCCESS, rejected otherwise; CLOSE accepted on a SUCCESS first field,
    rejected otherwise; PING alive only on exactly ``PONG``, else unexpected;
    other kinds unknown.  ticket: the integer of an accepted TRADE reply, or
    the CLOSE command's integer second field.  Fields compare case-sensitively.
    """
    cmd = pipe_fields(F.col("command"))
    rep = pipe_fields(F.col("reply"))
    reply_head = F.get(rep, 0)
    reply_ticket = strict_long(F.get(rep, 1), strip=False)
    out = log.withColumns({"kind": command_kind(), "_cmd": cmd, "_reply_head": reply_head,
                           "_reply_ticket": reply_ticket})
    k, rh = F.col("kind"), F.col("_reply_head")
    success = rh == "SUCCESS"
    status = (F.when(k.isin("TRADE", "CLOSE") & ~F.col("wait_response"), F.lit("unconfirmed"))
              .when(F.col("reply").isNull(), F.lit("timeout"))
              .when((k == "TRADE") & success & F.col("_reply_ticket").isNotNull(), F.lit("accepted"))
              .when((k == "TRADE") & success, F.lit("malformed"))
              .when(k == "TRADE", F.lit("rejected"))
              .when((k == "CLOSE") & success, F.lit("accepted"))
              .when(k == "CLOSE", F.lit("rejected"))
              .when((k == "PING") & (F.col("reply") == "PONG"), F.lit("alive"))
              .when(k == "PING", F.lit("unexpected"))
              .otherwise(F.lit("unknown")))
    out = out.withColumn("status", status)
    ticket = (F.when((k == "TRADE") & (F.col("status") == "accepted"), F.col("_reply_ticket"))
              .when(k == "CLOSE", strict_long(F.get(F.col("_cmd"), 1), strip=False)))
    return out.withColumn("ticket", ticket)


def reply_latency(log: DataFrame, times: DataFrame) -> DataFrame:
    """Each exchange that waited for a reply: its kind, its day and the seconds until the reply, NULL without one."""
    waited = decode_exchanges(log.where("wait_response")).join(times, "msg_id", "left")
    seconds = wall_clock_seconds("replied_at") - wall_clock_seconds("sent_at")
    day = F.col("sent_at").cast("date")
    return waited.select("kind", day.alias("sent_date"), F.concat_ws(" ", "kind", day).alias("kind_day"),
                         F.round(seconds, 6).alias("seconds"))


def reconcile(log: DataFrame) -> DataFrame:
    """Kind, status and ticket per exchange."""
    return decode_exchanges(log).select("msg_id", "sent_at", "kind", "status", "ticket")


def trade_acks(log: DataFrame) -> DataFrame:
    """Status and ticket of every TRADE exchange."""
    d = decode_exchanges(log).where(F.col("kind") == "TRADE")
    return d.select("msg_id", "status", "ticket")


def close_acks(log: DataFrame) -> DataFrame:
    """Ticket and status of every CLOSE exchange."""
    d = decode_exchanges(log).where(F.col("kind") == "CLOSE")
    return d.select("msg_id", "ticket", "status")


def heartbeat_status(log: DataFrame) -> DataFrame:
    """Connection checks: alive only on exactly ``PONG``; timeout on no reply."""
    d = log.where(F.col("command") == "PING")
    status = (F.when(F.col("reply").isNull(), F.lit("timeout"))
              .when(F.col("reply") == "PONG", F.lit("alive"))
              .otherwise(F.lit("unexpected")))
    return d.select("msg_id", "sent_at", status.alias("status"))


def tickets(log: DataFrame) -> DataFrame:
    """From each accepted trade's ticket to its close attempts and confirmed close, with the lots of the trade.

    One aggregation by ticket over the accepted trades and all close commands
    together: the opening exchange is the earliest accepted trade (ties to the
    smaller message id), close attempts count every CLOSE for the ticket, and
    the close time is the earliest accepted CLOSE.  Tickets never opened are
    dropped after the aggregation.
    """
    d = decode_exchanges(log)
    accepted_trade = (F.col("kind") == "TRADE") & (F.col("status") == "accepted")
    is_close = F.col("kind") == "CLOSE"
    rows = d.where((accepted_trade | is_close) & F.col("ticket").isNotNull()).select(
        "ticket", "msg_id", "sent_at", "status",
        accepted_trade.alias("_open"), is_close.alias("_close"),
        F.get(F.col("_cmd"), 1).alias("_type"), F.get(F.col("_cmd"), 2).alias("_symbol"),
        strict_double(F.get(F.col("_cmd"), 3)).alias("_lots"))
    opening = F.struct(F.col("msg_id").alias("msg_id"), F.col("sent_at").alias("sent_at"),
                       F.col("_type").alias("trade_type"), F.col("_symbol").alias("symbol"), F.col("_lots").alias("lots"))
    agg = rows.groupBy("ticket").agg(
        F.min_by(F.when(F.col("_open"), opening),
                 F.when(F.col("_open"), F.struct("sent_at", "msg_id"))).alias("_o"),
        F.count_if(F.col("_close")).alias("close_attempts"),
        F.min(F.when(F.col("_close") & (F.col("status") == "accepted"), F.col("sent_at"))).alias("closed_at"))
    return (agg.where(F.col("_o").isNotNull())
            .select("ticket", F.col("_o.msg_id").alias("opened_msg_id"),
                    F.col("_o.sent_at").alias("opened_at"), F.col("_o.trade_type").alias("trade_type"),
                    F.col("_o.symbol").alias("symbol"), "close_attempts", "closed_at",
                    F.col("closed_at").isNotNull().alias("is_closed"), F.col("_o.lots").alias("lots")))


def ticket_lifecycle(log: DataFrame) -> DataFrame:
    """Each opened ticket with its close attempts and confirmed close."""
    return tickets(log).drop("lots")


ACK_STATUSES = ("accepted", "rejected", "timeout", "malformed", "unconfirmed")


def order_ack_rates(log: DataFrame) -> DataFrame:
    """Trade outcomes per symbol (third command field) and the acceptance rate."""
    d = decode_exchanges(log).where((F.col("kind") == "TRADE") & (F.size("_cmd") >= 3))
    aggs = [F.count(F.lit(1)).alias("n_sent")]
    aggs += [F.count_if(F.col("status") == s).alias(f"n_{s}") for s in ACK_STATUSES]
    agg = d.groupBy(F.get(F.col("_cmd"), 2).alias("symbol")).agg(*aggs)
    answered = F.col("n_sent") - F.col("n_unconfirmed")
    return agg.withColumn("accept_rate", F.when(answered > 0, F.col("n_accepted") / answered))


def quoted_intents(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each trade intent with the latest quote of its symbol at its creation, and the price that it could expect.

    A market order expects the ask when it buys and the bid when it sells; a limit order expects its own price.
    """
    intents = trades.select("order_id", "symbol", "trade_type", "price", "created_at")
    rows = as_of_join(intents, quotes, "symbol", "created_at", "order_id", "received_at", "msg_id", "quote")
    kind = F.col("trade_type")
    expected = (F.when(kind == "BUY", F.col("quote.ask")).when(kind == "SELL", F.col("quote.bid"))
                .when(kind.isin("BUYLIMIT", "SELLLIMIT"), F.col("price")))
    return rows.select("order_id", F.col("quote.msg_id").alias("quote_msg_id"), "quote.bid", "quote.ask",
                       (wall_clock_seconds("created_at") - wall_clock_seconds("quote.received_at")).alias("quote_age_seconds"),
                       expected.alias("expected_price"))


def unanswered(log: DataFrame, times: DataFrame) -> DataFrame:
    """The commands that waited for a reply and got none within the time that the client waits."""
    waited = log.where("wait_response").join(times, "msg_id", "left")
    seconds = F.round(wall_clock_seconds("replied_at") - wall_clock_seconds("sent_at"), 6)
    answered = F.coalesce((seconds >= 0) & (seconds <= REPLY_TIMEOUT_SECONDS), F.lit(False))
    return waited.where(~answered).select("msg_id", "sent_at", command_kind().alias("kind"), "command")
