"""Strict parsing of text fields into typed values.

All helpers return Column expressions that run inside whole-stage code
generation; no Python UDF is involved.  Invalid text becomes NULL on its own,
it never nulls a row or a whole column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction, optional exponent.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# Optional sign and digits only.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
# Four-digit year, then one- or two-digit month, day, hour and minute.
SIGNAL_TIME = r"^([0-9]{4})\.([0-9]{1,2})\.([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})\z"

# Text that a spreadsheet-style reader treats as a missing value.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters removed around a value: space, tab, LF, vertical tab, form feed, CR.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_space(c: Column | str) -> Column:
    """Remove surrounding white space (space, tab, LF, VT, FF, CR)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def strict_double(c: Column | str) -> Column:
    """Text to double when, once stripped, it is a plain decimal number; else NULL.

    Null tokens, comma decimals, words, hex and Java suffixes such as ``1d``
    are rejected.  An exponent that overflows to infinity also gives NULL, so
    no NaN or infinity ever leaves this function.
    """
    t = strip_space(c)
    v = t.try_cast("double")
    return F.when(t.rlike(PLAIN_DECIMAL) & (F.abs(v) < F.lit(float("inf"))), v)


def strict_long(c: Column | str, strip: bool = True) -> Column:
    """Text to bigint when it is a plain integer (optionally stripped); else NULL."""
    t = strip_space(c) if strip else _col(c)
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("bigint"))


def parse_signal_time(c: Column | str) -> Column:
    """Parse ``yyyy.M.d H:m`` text into a zone-less timestamp.

    Zero padding is optional.  Seconds, dashes, impossible dates and any other
    text give NULL.  The wall-clock value is kept as is, whatever the session
    time zone, because ``make_timestamp_ntz`` never applies a zone.
    """
    t = _col(c)
    parts = F.split(t, r"[.: ]")

    def part(i: int) -> Column:
        return F.get(parts, i).cast("int")

    return F.when(
        t.rlike(SIGNAL_TIME),
        F.try_make_timestamp_ntz(part(0), part(1), part(2), part(3), part(4), F.lit(0)),
    )


def is_null_token(c: Column | str) -> Column:
    """True when the text is NULL or exactly one of the usual missing-value tokens."""
    t = _col(c)
    return t.isNull() | t.isin(*NULL_TOKENS)


def missing_as_null(df: DataFrame) -> DataFrame:
    """Turn the usual missing-value tokens in text columns into NULL; all other text stays as it is."""
    return df.withColumns({c: F.when(~is_null_token(c), F.col(c)) for c, kind in df.dtypes if kind == "string"})


def pipe_fields(c: Column | str) -> Column:
    """Split text at ``|`` into an array of fields (``split`` takes a regex)."""
    return F.split(_col(c), r"\|")


def field(arr: Column, i: int) -> Column:
    """The i-th element (0-based) of an array, NULL when out of range."""
    return F.get(arr, i)


def plain_decimal_text(c: Column | str) -> Column:
    """Print a number as a plain decimal with at most 8 fraction digits.

    Trailing zeros and a trailing point are removed and no exponent is used:
    1.0 gives ``1``, 0.10 gives ``0.1``, 0 gives ``0``.
    """
    # The explicit pattern prints the same text whatever the session's cast rules are.
    return F.call_function("format_number", _col(c).try_cast("decimal(38,8)"), F.lit("0.########"))
