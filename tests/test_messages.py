"""Feed replies and order exchanges: every status, quote, bar and ticket.

All messages below are made up for the test.
"""

from __future__ import annotations

from tradelens.operators import feed, orders

FEED = [
    (1, "DATA|PRICE|EURUSD|1.1|1.1002\nBAR|2024.01.02 10:00|1.1|1.101|1.099|1.1005|120\n"
        "BAR|2024.01.02 10:01|1.1005|1.102|1.1|1.1015|80\n", "ok", 1.1, 2),
    (2, "DATA|PRICE|EURUSD|1.1|1.1002\r\nNOTE|x\r\nPRICE|EURUSD|1.2|1.2002|extra", "ok", 1.2, 0),
    (3, "DATA|", "ok", None, 0),
    (4, "DATA", "ok", None, 0),
    (5, "ERROR|no data", "error", None, 0),
    (6, "DATA|BAR|2024.01.02 10:00|1.1|1.101|1.099|1.1005|1.5", "malformed", None, 0),
    (7, "DATA|PRICE|EURUSD|1.1", "malformed", None, 0),
    (8, None, "timeout", None, 0),
    (9, "DATA|PRICE|USDJPY|150.1|150.2\nBAR|t|1|2|0.5|1.5| 7 \r\n\n", "ok", 150.1, 1),
]


def _replies(spark):
    return spark.createDataFrame([(m, None, r) for m, r, *_ in FEED],
                                 "msg_id bigint, received_at timestamp_ntz, reply string")


def test_feed_status_quotes_and_bars(spark):
    dec = feed.decoded(_replies(spark))
    summary = {r.msg_id: r for r in feed.summary_table(dec).collect()}
    for msg_id, _, status, bid, bars in FEED:
        r = summary[msg_id]
        assert (r.status, r.bid, r.bars) == (status, bid, bars), msg_id
    quotes = {r.msg_id: r for r in feed.quote_table(dec).collect()}
    assert set(quotes) == {1, 2, 9}
    assert (quotes[2].symbol, quotes[2].ask) == ("EURUSD", 1.2002)  # the last quote line wins
    bars = sorted((r.msg_id, r.bar_index, r.bar_time, r.close, r.volume) for r in feed.bar_table(dec).collect())
    assert bars == [(1, 0, "2024.01.02 10:00", 1.1005, 120), (1, 1, "2024.01.02 10:01", 1.1015, 80),
                    (9, 0, "t", 1.5, 7)]


def test_feed_snapshots(spark):
    snaps = {r.msg_id: r for r in feed.snapshot_table(feed.decoded(_replies(spark))).collect()}
    assert set(snaps) == {1, 2, 3, 4, 9}
    assert snaps[3].price is None and snaps[3].bars == []
    assert [b.time for b in snaps[1].bars] == ["2024.01.02 10:00", "2024.01.02 10:01"]


def test_latest_quote_prefers_receipt_time_then_id(spark):
    quotes = spark.createDataFrame(
        [(1, "2024-01-01 10:00:00", "EURUSD", 1.0, 1.1), (2, "2024-01-01 09:00:00", "EURUSD", 2.0, 2.1),
         (3, "2024-01-01 10:00:00", "EURUSD", 3.0, 3.2), (4, "2024-01-01 08:00:00", "USDJPY", 150.0, 150.5)],
        "msg_id bigint, received_at string, symbol string, bid double, ask double"
    ).selectExpr("msg_id", "cast(received_at as timestamp_ntz) received_at", "symbol", "bid", "ask")
    got = {r.symbol: r for r in feed.latest_quote_by_symbol(quotes).collect()}
    assert got["EURUSD"].msg_id == 3 and abs(got["EURUSD"].spread - 0.2) < 1e-12
    assert got["USDJPY"].msg_id == 4


EXCHANGES = [
    (1, "TRADE|BUY|EURUSD|0.1|0", True, "SUCCESS|42", "accepted", 42),
    (2, "TRADE|SELLLIMIT|USDJPY|0.5|150.25", True, "ERROR|margin", "rejected", None),
    (3, "TRADE|BUY|EURUSD|0.1|0", True, "SUCCESS", "malformed", None),
    (4, "TRADE|BUY|EURUSD|0.1|0", True, None, "timeout", None),
    (5, "TRADE|SELL|EURUSD|0.1|0", False, None, "unconfirmed", None),
    (6, "CLOSE|42", True, "SUCCESS", "accepted", 42),
    (7, "CLOSE|42", True, "ERROR|unknown", "rejected", 42),
    (8, "CLOSE|42", True, None, "timeout", 42),
    (9, "CLOSE|42", False, None, "unconfirmed", 42),
    (10, "PING", True, "PONG", "alive", None),
    (11, "PING", True, "PONG|x", "unexpected", None),
    (12, "PING", True, None, "timeout", None),
    (13, "TRADE|BUY|EURUSD|0.1|0", True, "SUCCESS|ticket", "malformed", None),
    (14, "HELLO", True, "x", "unknown", None),
    (15, "CLOSE|abc", True, "SUCCESS", "accepted", None),
]


def _log(spark):
    return spark.createDataFrame(
        [(m, f"2024-01-01 00:00:{m:02d}", c, w, r) for m, c, w, r, *_ in EXCHANGES],
        "msg_id bigint, sent_at string, command string, wait_response boolean, reply string"
    ).selectExpr("msg_id", "cast(sent_at as timestamp_ntz) sent_at", "command", "wait_response", "reply")


def test_exchange_statuses_and_tickets(spark):
    got = {r.msg_id: r for r in orders.reconcile(_log(spark)).collect()}
    for m, _, _, _, status, ticket in EXCHANGES:
        assert (got[m].status, got[m].ticket) == (status, ticket), m


def test_heartbeat_and_lifecycle(spark):
    beats = {r.msg_id: r.status for r in orders.heartbeat_status(_log(spark)).collect()}
    assert beats == {10: "alive", 11: "unexpected", 12: "timeout"}
    life = orders.ticket_lifecycle(_log(spark)).collect()
    assert len(life) == 1
    t = life[0]
    assert (t.ticket, t.opened_msg_id, t.trade_type, t.symbol, t.close_attempts, t.is_closed) == \
        (42, 1, "BUY", "EURUSD", 4, True)


def test_ack_rates(spark):
    rates = {r.symbol: r for r in orders.order_ack_rates(_log(spark)).collect()}
    e = rates["EURUSD"]
    assert (e.n_sent, e.n_accepted, e.n_malformed, e.n_timeout, e.n_unconfirmed) == (5, 1, 2, 1, 1)
    assert abs(e.accept_rate - 0.25) < 1e-12


def test_encode_commands(spark):
    trades = spark.createDataFrame(
        [(1, "BUY", "EURUSD", 0.1, None, True), (2, "SELLLIMIT", "USDJPY", 1.0, 150.25, False),
         (3, "buy", "EURUSD", 0.10, 0.0, True), (4, None, "EURUSD", 1.0, 0.0, True),
         (5, "BUY", "XAUUSD", 100.0, 0.00000001, True)],
        "order_id bigint, trade_type string, symbol string, volume double, price double, wait_response boolean")
    got = {r.order_id: r.command for r in orders.encode_trades(trades).collect()}
    assert got == {1: "TRADE|BUY|EURUSD|0.1|0", 2: "TRADE|SELLLIMIT|USDJPY|1|150.25",
                   3: "TRADE|buy|EURUSD|0.1|0", 4: None, 5: "TRADE|BUY|XAUUSD|100|0.00000001"}
    closes = spark.createDataFrame([(9, 50000001, False)], "order_id bigint, ticket bigint, wait_response boolean")
    box = {r.order_id: (r.kind, r.command, r.channel) for r in orders.outbox(trades, closes).collect()}
    assert box[9] == ("close", "CLOSE|50000001", "push") and box[2][2] == "push" and box[1][2] == "confirmed"


def test_quote_gaps_across_range_partitions(spark):
    import datetime

    import numpy as np

    rng = np.random.default_rng(3)
    base = datetime.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        sym = "EURUSD" if i % 3 else f"S{i % 5}"  # one symbol holds two thirds of the quotes
        t = base + datetime.timedelta(seconds=float(np.round(rng.uniform(0, 86400 * 30), 3)))
        rows.append((i, t, sym, 1.0, 1.1))
    rows.append((9999, base, "ONCE", 1.0, 1.1))
    quotes = spark.createDataFrame(rows, "msg_id bigint, received_at timestamp_ntz, symbol string, bid double, ask double")
    got = {r.symbol: r for r in feed.quote_gaps(quotes, parts=7).collect()}
    by_sym = {}
    for m, t, s, *_ in rows:
        by_sym.setdefault(s, []).append((t, m))
    for s, items in by_sym.items():
        items.sort()
        gaps = [(b[0] - a[0]).total_seconds() for a, b in zip(items, items[1:])]
        r = got[s]
        assert r.n_quotes == len(items) and r.first_received_at == items[0][0] and r.last_received_at == items[-1][0]
        if gaps:
            assert abs(r.max_gap_seconds - max(gaps)) < 1e-6, s
        else:
            assert r.max_gap_seconds is None
