"""The whole batch report of a signal log, and the export of processed signals.

A report writes every processed signal as comma-separated files and the pattern, session, weekday and
hour statistics beside them.  The statistics come from a single grouping-sets aggregation over the columns that they
need, read back from the written signals.

Three kinds of log have a report: the table of logged signals, with drawn labels or with the outcomes that the
terminal reported, and tab-separated text logs, whose lines have no id and whose columns are only known when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.parsing import missing_as_null, strict_double
from tradelens.operators import outcomes, prepare, reports, scoring
from tradelens.plans import signals
from tradelens.sources.paths import fresh_run_dir
from tradelens.sources.sinks import read_csv, write_csv, write_parquet
from tradelens.sources.tables import read_signal_text_log, read_table

# Statistics tables written by the report: (dimension, file name, key column, key type).
STATS_TABLES = (("Pattern", "pattern_stats", "Pattern", "string"),
                ("Session", "session_stats", "Session", "string"),
                ("DayOfWeek", "day_stats", "DayOfWeek", "string"),
                ("Hour", "hour_stats", "Hour", "int"))


def write_report(processed: DataFrame, out_dir: str, mode: str = "errorifexists") -> DataFrame | None:
    """Write processed signals and their statistics tables under ``out_dir``.

    Returns the multi-dimension report (dimension, group_key and the seven metrics), read back from what was written.  A
    statistics table without rows is skipped, and without any signal nothing is written and None returned.  Write
    errors propagate.
    """
    if processed.isEmpty():
        return None
    spark = processed.sparkSession
    write_csv(processed, f"{out_dir}/processed_data", mode)
    written = read_csv(spark, f"{out_dir}/processed_data", processed.schema)
    write_parquet(reports.multi_dimension_stats(written), f"{out_dir}/report", mode)
    report = spark.read.schema(reports.REPORT_SCHEMA).parquet(f"{out_dir}/report")
    # At most four names reach the driver: the dimensions that have rows.
    present = {r.dimension for r in report.select("dimension").distinct().collect()}
    for dim, name, key, key_type in STATS_TABLES:
        if dim in present:
            write_csv(reports.dimension_table(report, dim, key, key_type).orderBy(key), f"{out_dir}/{name}", mode)
    return report


def reported(spark: SparkSession, report: DataFrame | None) -> DataFrame:
    """The report, or one without rows when the log had none."""
    return report if report is not None else spark.createDataFrame([], reports.REPORT_SCHEMA)


# --- the signal table ------------------------------------------------------

def processed_signals(raw: DataFrame) -> DataFrame:
    """Typed, enriched and labelled signals, one per signal, with every column of the log."""
    labelled = scoring.label_signals(prepare.enrich_signals(prepare.type_signals(raw)))
    return prepare.distinct_signals(labelled.drop("SuccessProbability", "u"))


def run_signal_report(raw: DataFrame, out_dir: str, mode: str = "errorifexists") -> DataFrame | None:
    """The report of a signal table; None, and nothing written, when it has no rows."""
    return None if raw.isEmpty() else write_report(processed_signals(raw), out_dir, mode)


def signal_report_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch report of the signal log, written to a fresh folder."""
    out = fresh_run_dir(spark, "signal_report")
    return reported(spark, run_signal_report(signals.raw_signals(spark, tables_dir), out))


def export_processed(raw: DataFrame, out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Write every processed signal as comma-separated files with a header; return them read back."""
    processed = processed_signals(raw)
    write_csv(processed, out_dir, mode)
    return read_csv(raw.sparkSession, out_dir, processed.schema)


def export_processed_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed signals written to a fresh comma-separated folder and read back."""
    return export_processed(signals.raw_signals(spark, tables_dir), fresh_run_dir(spark, "processed_signals"))


# --- real outcomes ---------------------------------------------------------

def supplied_outcome_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch report over the outcomes that the terminal reported; no label is drawn."""
    enriched = prepare.distinct_signals(signals.enriched_rows(spark, tables_dir))
    current = outcomes.current_outcomes(read_table(spark, tables_dir, "signal_outcomes"))
    processed = enriched.join(current.select("signal_id", "Outcome", "ResultPips"), "signal_id")
    return reported(spark, write_report(processed, fresh_run_dir(spark, "outcome_report")))


# --- text logs -------------------------------------------------------------

def processed_lines(log: DataFrame, time_col: str | None = None) -> DataFrame:
    """Typed, enriched and labelled lines of a text log, with every column that it has.

    ``time_col`` holds the signal time; by default it is found by its name.  Missing-value tokens are NULL in every
    column.  Each line counts, equal ones too.  The line itself is the key of its draw: its values joined by tabs, NULL as
    empty text, so that a label depends neither on the order of lines nor on the file they are in.

    Whatever columns the log lacks, the rest is still worked out: the weekday comes from the time, a log without sessions is
    scored without them, and one without price levels or patterns gets fallback labels.  Supplied ``Outcome`` and
    ``ResultPips`` are kept.
    """
    time_col = time_col or prepare.find_time_column(log.columns)
    texts = missing_as_null(log)
    line = F.concat_ws("\t", *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in log.columns])
    typed = prepare.type_signals(texts.withColumn("_line", line), time_col)
    enriched = prepare.enrich_signals(typed, time_col)
    if {"Outcome", "ResultPips"} <= set(log.columns):
        return enriched.withColumn("ResultPips", strict_double(F.col("ResultPips").cast("string"))).drop("_line")
    return scoring.label_signals(enriched, key="_line").drop("_line", "SuccessProbability", "u")


def text_log_report(spark: SparkSession, log_path: str, out_dir: str, time_col: str | None = None,
                    line_breaks: bool = True) -> DataFrame:
    """The batch report of a tab-separated signal log, written to ``out_dir``.

    Fails when there is no such log; a log without lines writes nothing and gives a report without rows.
    """
    log = read_signal_text_log(spark, log_path, line_breaks)
    return reported(spark, write_report(processed_lines(log, time_col), out_dir))
