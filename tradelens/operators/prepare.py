"""Typing, de-duplication and enrichment of the raw signal log.

The collector writes every value as text and may log a signal twice as an
exact copy.  These operators turn the log into one typed row per signal and
add calendar parts and the risk-reward ratio.  Apart from `distinct_signals`
every step is a narrow projection, so Catalyst fuses them into one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradelens.functions.parsing import parse_signal_time, strict_double

LEVEL_COLUMNS = ("Price", "EntryPrice", "StopLoss", "TakeProfit", "ATR", "Volume")
CALENDAR_COLUMNS = ("Hour", "Minute", "Day", "Month", "Year")
TYPED_COLUMNS = ("signal_id", "logged_at", "DateTime", "Symbol", "EventType", "Session",
                 "DayOfWeek", *LEVEL_COLUMNS, "Timeframe", "Comment")


def find_time_column(columns: list[str]) -> str:
    """The first column whose lower-cased name contains ``date`` or ``time``.

    Falls back to the first column, as a log without such a name still has its
    time first.  Pass ``time_col`` explicitly where a name like ``Timeframe``
    would be picked by mistake.
    """
    for c in columns:
        low = c.lower()
        if "date" in low or "time" in low:
            return c
    return columns[0]


def distinct_signals(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per signal; re-sent copies are identical and count once.

    Copies of a signal are equal in every column, so every value derived from
    a row is equal too.  De-duplicating the projected columns therefore gives
    one row per signal, and it is a hash aggregate whose map-side step
    collapses copies before the shuffle: a signal logged a million times
    costs no more than any other.  Project first (``columns``) so the shuffle
    carries only what the caller needs.
    """
    return (df.select(*columns) if columns else df).distinct()


def _typed(df: DataFrame, name: str, expr: Column, strict: bool) -> Column:
    if not strict:
        return expr
    bad = F.col(name).isNotNull() & expr.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"invalid {name}: "), F.col(name)))) \
        .otherwise(expr)


def type_signals(df: DataFrame, time_col: str | None = "DateTime", strict: bool = False) -> DataFrame:
    """Parse the time text and coerce the six numeric text columns to doubles.

    A value that does not parse becomes NULL alone.  Columns that are already
    typed pass through, absent columns are skipped, and every other column is
    kept exactly as given.  With ``strict=True`` a bad value fails the job.
    """
    types = dict(df.dtypes)
    if time_col is None:
        time_col = find_time_column(df.columns)
    exprs = {}
    if time_col in types and types[time_col] == "string":
        exprs[time_col] = _typed(df, time_col, parse_signal_time(time_col), strict)
    for c in LEVEL_COLUMNS:
        if c in types and types[c] == "string":
            exprs[c] = _typed(df, c, strict_double(c), strict)
    return df.withColumns(exprs) if exprs else df


def calendar_parts(df: DataFrame, time_col: str = "DateTime") -> DataFrame:
    """Add integer Hour, Minute, Day, Month and Year of the wall-clock time."""
    t = F.col(time_col)
    return df.withColumns({
        "Hour": F.hour(t), "Minute": F.minute(t), "Day": F.dayofmonth(t),
        "Month": F.month(t), "Year": F.year(t),
    })


def weekday_name(time_col: str = "DateTime") -> Column:
    """Full English weekday name with an initial capital (``Monday``)."""
    return F.date_format(F.col(time_col), "EEEE")


def derive_weekday(df: DataFrame, time_col: str = "DateTime") -> DataFrame:
    """Keep a supplied ``DayOfWeek`` column, else derive it from the time."""
    if "DayOfWeek" in df.columns:
        return df
    return df.withColumn("DayOfWeek", weekday_name(time_col))


def risk_reward_ratio(entry: str = "EntryPrice", stop: str = "StopLoss",
                      target: str = "TakeProfit") -> Column:
    """``|(target - entry) / (entry - stop)|``.

    Zero risk gives +Infinity when the target differs from the entry and NULL
    when all three levels are equal; any NULL level gives NULL.  The ratio is
    never negative, for long and short trades alike.
    """
    e, s, t = F.col(entry), F.col(stop), F.col(target)
    risk, reward = e - s, t - e
    return (F.when(risk == 0, F.when(reward != 0, F.lit(float("inf"))))
            .otherwise(F.abs(reward / F.when(risk != 0, risk))))


def add_risk_reward(df: DataFrame) -> DataFrame:
    """Add ``RRR`` when the three levels exist as columns."""
    if not {"EntryPrice", "StopLoss", "TakeProfit"} <= set(df.columns):
        return df
    return df.withColumn("RRR", risk_reward_ratio())


def enrich_signals(df: DataFrame, time_col: str = "DateTime") -> DataFrame:
    """Calendar parts, a weekday when none is supplied, and the risk-reward ratio."""
    out = df
    if time_col in df.columns:
        out = calendar_parts(out, time_col)
        out = derive_weekday(out, time_col)
    return add_risk_reward(out)


def typed_signals(raw: DataFrame, time_col: str | None = "DateTime", strict: bool = False) -> DataFrame:
    """Raw log to one typed row per signal."""
    return distinct_signals(type_signals(raw, time_col=time_col, strict=strict))


def preview(df: DataFrame, n: int = 5, key: str = "signal_id") -> DataFrame:
    """The ``n`` rows with the smallest key, numbered from 1 in key order.

    ``orderBy(...).limit(n)`` becomes a top-k: each task keeps its n smallest
    rows and only those reach the final merge.
    """
    top = df.orderBy(F.col(key).asc()).limit(n)
    # The window runs over the n surviving rows only.
    return top.withColumn("position", F.row_number().over(Window.orderBy(F.col(key))))
