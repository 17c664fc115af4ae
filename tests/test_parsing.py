"""Strict parsing of time and number text, and command number formatting."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tradelens.functions.parsing import parse_signal_time, plain_decimal_text, strict_double, strict_long


def test_signal_time(spark):
    cases = [("2024.01.02 14:00", datetime.datetime(2024, 1, 2, 14, 0)),
             ("2024.1.2 9:05", datetime.datetime(2024, 1, 2, 9, 5)),
             ("2024.3.5 9:5", datetime.datetime(2024, 3, 5, 9, 5)),
             ("2024.01.02 14:00:01", None), ("2024-01-02 14:00", None), ("2024.13.02 14:00", None),
             ("2024.02.30 10:00", None), ("2024.01.02 24:00", None), (" 2024.01.02 14:00", None),
             ("24.01.02 14:00", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r.ts for r in df.select(parse_signal_time("t").alias("ts")).collect()]
    assert got == [e for _, e in cases]


def test_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 on 2024-03-10 does not exist in New York; a zone-less parse keeps it.
        df = spark.createDataFrame([("2024.03.10 02:30",)], "t string")
        assert df.select(parse_signal_time("t").alias("x")).first().x == datetime.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_strict_double(spark):
    cases = [("1.0845", 1.0845), (" 1.1 ", 1.1), ("\t2\r\n", 2.0), ("-3.5e2", -350.0), ("+4", 4.0),
             ("NA", None), ("N/A", None), ("", None), ("NULL", None), ("NaN", None), ("nan", None),
             ("None", None), ("1,0845", None), ("abc", None), ("1.0845.1", None), ("--", None),
             ("#N/A", None), ("1e999", None), ("Infinity", None), ("1d", None), ("0x10", None), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r.v for r in df.select(strict_double("t").alias("v")).collect()]
    assert got == [e for _, e in cases]


def test_strict_long(spark):
    df = spark.createDataFrame([("42",), (" 7 ",), ("1.5",), ("x",), ("99999999999999999999",)], "t string")
    assert [r.v for r in df.select(strict_long("t").alias("v")).collect()] == [42, 7, None, None, None]


def test_plain_decimal_text(spark):
    vals = [1.0, 0.1, 0.0, 150.25, 1e-8, 100.0, 0.123456789, 2.5e10, -0.5]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r.s for r in df.select(plain_decimal_text(F.col("v")).alias("s")).collect()]
    assert got == ["1", "0.1", "0", "150.25", "0.00000001", "100", "0.12345679", "25000000000", "-0.5"]
