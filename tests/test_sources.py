"""Reading logs: declared schemas, tab-separated text and missing paths."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from tradelens.operators import prepare
from tradelens.plans import signals
from tradelens.sources.tables import read_signal_text_log, read_table


def test_missing_path_fails(spark, scratch):
    with pytest.raises(AnalysisException):
        read_table(spark, f"{scratch}/nowhere", "signal_log").count()


def test_scan_keeps_every_stored_row(spark, data_root):
    tables = f"{data_root}/odd"
    scanned = signals.scan_signals(spark, tables)
    stored = spark.read.parquet(f"{tables}/signal_log.parquet")
    assert scanned.columns == stored.columns
    assert scanned.exceptAll(stored).count() == 0 and stored.exceptAll(scanned).count() == 0


def test_tab_separated_log(spark, scratch):
    # A made-up collector log: text values, a null token, an unknown column, a doubled quote.
    path = f"{scratch}/log.tsv"
    with open(path, "w") as f:
        f.write("DateTime\tSymbol\tEventType\tEntryPrice\tStopLoss\tTakeProfit\tExtra\n")
        f.write("2024.01.02 14:00\tEURUSD\tLowVolume\t1.1\t1.09\t1.12\t\"say \"\"hi\"\"\"\n")
        f.write("2024.1.3 9:05\tUSDJPY\tNA\tNA\t149.9\t150.8\tx\n")
    raw = read_signal_text_log(spark, path)
    assert raw.columns[-1] == "Extra"
    typed = prepare.type_signals(raw, time_col=None)
    rows = typed.orderBy("Symbol").collect()
    assert rows[0].EntryPrice == 1.1 and rows[0].Extra == 'say "hi"'
    assert rows[1].EntryPrice is None and rows[1].DateTime.hour == 9
    assert rows[1].EventType == "NA"  # only numeric columns treat NA as missing


def test_time_column_is_found_by_name():
    assert prepare.find_time_column(["Symbol", "DateTime", "Price"]) == "DateTime"
    assert prepare.find_time_column(["Timeframe", "DateTime"]) == "Timeframe"
    assert prepare.find_time_column(["a", "b"]) == "a"


def test_ingest_writes_typed_table_once(spark, data_root, scratch):
    raw = signals.raw_signals(spark, f"{data_root}/odd")
    out = signals.ingest(raw, f"{scratch}/typed")
    assert out.count() == raw.select("signal_id").distinct().count()
    empty = raw.limit(0)
    assert signals.ingest(empty, f"{scratch}/empty") is None and not os.path.exists(f"{scratch}/empty")


def test_strict_typing_fails_on_a_bad_value(spark):
    # A made-up log row with a comma decimal.
    raw = spark.createDataFrame([(1, "2024.01.02 14:00", "1,0845")], "signal_id bigint, DateTime string, EntryPrice string")
    assert prepare.type_signals(raw).first().EntryPrice is None
    with pytest.raises(Exception, match="invalid EntryPrice"):
        prepare.type_signals(raw, strict=True).collect()
