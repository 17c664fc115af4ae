"""Values worked out by hand for printed numbers, strict times, elapsed times and summary lines."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tradelens.functions.clock import wall_clock_seconds
from tradelens.functions.parsing import parse_signal_time, plain_decimal_text, strict_long
from tradelens.operators import feed, reports, series
from tradelens.operators.outcome_store import merge_reports


@pytest.fixture()
def setting(spark):
    """Changes a session setting for one test."""
    before = {}

    def change(key, value):
        before.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield change
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_never_print_an_exponent(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    values = [0.0, 1.0, 0.1, 1e-8, -1e-9, 123456.5, 1.08455, None]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(plain_decimal_text("v")).collect()
    assert [r[0] for r in rows] == ["0", "1", "0.1", "0.00000001", "0", "123456.5", "1.08455", None]


def test_a_trailing_line_break_is_no_time_and_no_ticket(spark):
    df = spark.createDataFrame([(f"2024.01.02 14:00{end}", f"12{end}") for end in ("", "\n", "\r", "\r\n")], "t string, n string")
    rows = df.select(parse_signal_time("t"), strict_long("n", strip=False)).collect()
    assert [tuple(r) for r in rows] == [(dt.datetime(2024, 1, 2, 14), 12)] + [(None, None)] * 3


def test_elapsed_time_ignores_daylight_saving(spark, setting):
    setting("spark.sql.session.timeZone", "America/New_York")
    df = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00.25' AS a, timestamp_ntz'2024-03-10 03:30:00.5' AS b")
    assert df.select(wall_clock_seconds("b") - wall_clock_seconds("a")).first()[0] == 3600.25


def test_summary_line_without_expectancy(spark):
    report = spark.createDataFrame([("Pattern", "A", 2, 0.5, None), ("Pattern", "B", 1, 1.0, -0.001)],
                                   "dimension string, group_key string, total_trades long, win_rate double, expectancy double")
    lines = [r.line for r in reports.report_summary(report).collect()]
    assert lines == ["Pattern: A, 2 trades, 50.00% won, expectancy n/a pips", "Pattern: B, 1 trades, 100.00% won, expectancy 0.00 pips"]


def test_a_damaged_outcome_store_is_not_written_to(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/store")
    batch = spark.createDataFrame([], "outcome_id long, signal_id long, Outcome string, ResultPips double, "
                                      "closed_at timestamp_ntz, reported_at timestamp_ntz")
    with pytest.raises(AnalysisException):
        merge_reports(spark, f"{scratch}/store", batch)
    assert spark.read.parquet(f"{scratch}/store").count() == 3
    spark.range(3).write.parquet(f"{scratch}/other/commits")
    with pytest.raises(AnalysisException):
        merge_reports(spark, f"{scratch}/other", batch)
    assert os.listdir(f"{scratch}/other") == ["commits"]


def test_loss_streaks_by_hand(spark):
    labels = "LLWLLLWL"
    rows = [(i, "A", dt.datetime(2024, 1, 1, 20 + i // 3, i), {"L": "Loss", "W": "Win"}[x]) for i, x in enumerate(labels)]
    rows += [(90, "B", dt.datetime(2024, 1, 1), "Win"), (91, None, dt.datetime(2024, 1, 1), "Loss"), (92, "B", None, "Loss")]
    found = series.loss_streaks(spark.createDataFrame(rows, "signal_id long, EventType string, DateTime timestamp_ntz, Outcome string"))
    assert {tuple(r) for r in found.collect()} == {("A", 8, 6, 3, 3, dt.datetime(2024, 1, 1, 21, 3)), ("B", 1, 0, 0, 0, None)}


def test_bars_that_contradict_themselves(spark):
    bars = spark.createDataFrame([(1, 0, 1.0, 2.0, 0.5, 1.5, 9), (1, 1, 1.0, 0.9, 0.5, 0.8, 9), (1, 2, 1.0, 2.0, 1.1, 1.2, 9),
                                  (1, 3, 1.0, 1.0, 1.0, 1.0, 9)],
                                 "msg_id long, bar_index int, open double, high double, low double, close double, volume long")
    found = feed.contradictory_bars(bars).withColumn("none", F.lit(None)).collect()
    assert [(r.bar_index, r.high_too_low, r.low_too_high) for r in found] == [(1, True, False), (2, False, True)]
