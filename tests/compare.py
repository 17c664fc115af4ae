"""Comparison of a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("signal_log", "signal_outcomes", "feed_replies", "exchange_log", "exchange_times", "feed_backfill",
          "trade_intents", "close_intents", "pattern_weights", "session_weights")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, "inf" if math.isinf(v) else f"{v:.6g}")
        if isinstance(v, tuple):
            return (2, repr([k(x) for x in v]))
        if isinstance(v, (datetime.datetime, datetime.date)):
            return (3, v.isoformat())
        return (4, repr(v))
    return [k(v) for v in row]


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, expected_cols: list[str], expected: list[tuple], rel: float = 1e-7,
                     abs_: float = 1e-6) -> None:
    assert spark_df.columns == expected_cols, (spark_df.columns, expected_cols)
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(exp), f"{len(got)} rows against {len(exp)}"
    for g, e in zip(got, exp):
        assert _close(g, e, rel, abs_), f"\n got {g}\n exp {e}"
