"""Reports on text logs that lack columns, repeat lines or carry their own outcomes."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.errors import AnalysisException

from tradelens.operators.reports import multi_dimension_stats
from tradelens.plans.report import processed_lines, text_log_report

# A made-up log: a missing-value token, an unknown column, two equal lines.
COLUMNS = ("SignalTime", "EventType", "Session", "DayOfWeek", "EntryPrice", "StopLoss", "TakeProfit", "Extra")
LINES = [("2024.01.02 14:00", "LowVolume", "Asian", "TUESDAY", "1.1", "1.09", "1.12", "a"),
         ("2024.01.02 14:00", "LowVolume", "Asian", "TUESDAY", "1.1", "1.09", "1.12", "a"),
         ("2024.1.3 9:05", "NA", None, "None", "1.2", "1.3", "1.1", ' "b"\t\n ')]


def test_every_set_of_columns_has_the_reports_it_allows(spark):
    log = spark.createDataFrame(LINES, ", ".join(f"{c} string" for c in COLUMNS))
    optional = {"EventType": "Pattern", "Session": "Session", "DayOfWeek": None, "StopLoss": None}
    for n in range(len(optional) + 1):
        for absent in combinations(optional, n):
            processed = processed_lines(log.drop(*absent))
            report = {(r.dimension, r.group_key): r.total_trades for r in multi_dimension_stats(processed).collect()}
            assert {d for d, _ in report} == {"DayOfWeek", "Hour"} | {optional[c] for c in optional if c not in absent} - {None}
            assert report["Hour", "14"] == 2 and report["Hour", "9"] == 1
            assert report["DayOfWeek", "Tuesday" if "DayOfWeek" in absent else "TUESDAY"] == 2
            assert {r.Extra for r in processed.collect()} == {"a", ' "b"\t\n '}


def test_supplied_outcomes_are_kept(spark):
    log = spark.createDataFrame([("2024.01.02 14:00", "LowVolume", "Win", "12.5"), ("2024.01.02 15:00", "LowVolume", "Loss", "x")],
                                "DateTime string, EventType string, Outcome string, ResultPips string")
    assert [(r.Outcome, r.ResultPips) for r in processed_lines(log).orderBy("DateTime").collect()] == [("Win", 12.5), ("Loss", None)]


def test_missing_log_fails_and_empty_log_writes_nothing(spark, scratch):
    with pytest.raises(AnalysisException):
        text_log_report(spark, f"{scratch}/nowhere", f"{scratch}/out")
    with open(f"{scratch}/empty.tsv", "w") as file:
        file.write("DateTime\tEventType\n")
    assert text_log_report(spark, f"{scratch}/empty.tsv", f"{scratch}/out").count() == 0
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{scratch}/out/report")
