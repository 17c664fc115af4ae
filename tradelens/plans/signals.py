"""Signal-log jobs: typing, enrichment, scoring, labelling and statistics.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
Parquet tables, and returns a lazy DataFrame.  Typing, enrichment, scoring
and labelling are per-row projections of the stored log, which Catalyst
fuses into one stage.  Each job then de-duplicates only the columns it needs
(re-sent copies are identical, so their derived values are too) and, for
reports, aggregates: one shuffle for the de-duplication and one for the
aggregation, each after a map-side partial aggregation.  Column pruning
keeps every other column out of the scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.metrics import performance_stats
from tradelens.functions.parsing import is_null_token, parse_signal_time, strict_double
from tradelens.operators import prepare, reports, scoring, series
from tradelens.sources.paths import fresh_run_dir
from tradelens.sources.sinks import write_parquet
from tradelens.sources.tables import read_table

TYPED_COLUMNS = list(prepare.TYPED_COLUMNS)
log = logging.getLogger("tradelens")


# --- building blocks -------------------------------------------------------
#
# The *_rows helpers work per stored row.  Copies of a signal are identical,
# so everything derived from them is identical too; each job projects the
# columns it needs and de-duplicates only that projection (`per_signal`).

def raw_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored signal log with its declared schema."""
    return read_table(spark, tables_dir, "signal_log")


def typed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row with its time parsed and levels coerced."""
    return prepare.type_signals(raw_signals(spark, tables_dir))


def enriched_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows with calendar parts, weekday and risk-reward ratio."""
    return prepare.enrich_signals(typed_rows(spark, tables_dir))


def labelled_rows(spark: SparkSession, tables_dir: str, direction_aware: bool = False) -> DataFrame:
    """Enriched rows scored and labelled with the default weights."""
    return scoring.label_signals(enriched_rows(spark, tables_dir), direction_aware=direction_aware)


def per_signal(df: DataFrame, *columns: str) -> DataFrame:
    """One row per signal over the given columns (``signal_id`` first)."""
    return prepare.distinct_signals(df, ["signal_id", *columns])


def typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per distinct signal, every column."""
    return per_signal(typed_rows(spark, tables_dir), *TYPED_COLUMNS[1:])


def labelled(spark: SparkSession, tables_dir: str, *columns: str, direction_aware: bool = False) -> DataFrame:
    """One labelled row per distinct signal over ``columns``."""
    return per_signal(labelled_rows(spark, tables_dir, direction_aware), *columns)


# --- scan and typing -------------------------------------------------------

def scan_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row and column exactly as stored, copies included."""
    return read_table(spark, tables_dir, "signal_log")


def ingest(raw: DataFrame, table_dir: str, mode: str = "errorifexists") -> DataFrame | None:
    """Write the typed signal table of a raw log; return it read back.

    Writes nothing and returns None when the log has no rows.  Pass
    ``mode="overwrite"`` to replace an earlier typed table.
    """
    if raw.isEmpty():
        return None
    typed_table = prepare.distinct_signals(prepare.type_signals(raw), list(prepare.TYPED_COLUMNS))
    write_parquet(typed_table, table_dir, mode)
    return raw.sparkSession.read.parquet(table_dir)


def ingest_signal_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed signal table of the log, written to a fresh folder and read back."""
    out = ingest(raw_signals(spark, tables_dir), fresh_run_dir(spark, "typed_signals"))
    return out if out is not None else typed(spark, tables_dir)


def parse_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored DateTime text beside its parsed zone-less timestamp."""
    raw = raw_signals(spark, tables_dir)
    rows = raw.select("signal_id", F.col("DateTime").alias("DateTime_text"),
                      parse_signal_time("DateTime").alias("DateTime"))
    return per_signal(rows, "DateTime_text", "DateTime")


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six numeric text columns as doubles; bad values become NULL alone."""
    rows = typed_rows(spark, tables_dir)
    return per_signal(rows, *prepare.LEVEL_COLUMNS)


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, Minute, Day, Month and Year of each signal's parsed time."""
    return per_signal(enriched_rows(spark, tables_dir), *prepare.CALENDAR_COLUMNS)


def derive_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplied weekday text beside the weekday derived from the time."""
    rows = typed_rows(spark, tables_dir).select(
        "signal_id", F.col("DayOfWeek").alias("DayOfWeek_supplied"),
        prepare.weekday_name("DateTime").alias("DayOfWeek_derived"))
    return per_signal(rows, "DayOfWeek_supplied", "DayOfWeek_derived")


def risk_reward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk-reward ratio per signal."""
    return per_signal(enriched_rows(spark, tables_dir), "RRR")


def enrich_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts, supplied weekday and risk-reward ratio per signal."""
    return per_signal(enriched_rows(spark, tables_dir), *prepare.CALENDAR_COLUMNS, "DayOfWeek", "RRR")


def preview_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five typed signals with the smallest ids, numbered 1-5.

    The column list of the typed table is logged alongside (and returned by
    `typed_columns`); reading it needs no job.
    """
    log.info("typed signal columns: %s", ", ".join(typed_columns(spark, tables_dir)))
    cols = ["DateTime", "Symbol", "EventType", "Session", "EntryPrice", "StopLoss", "TakeProfit"]
    top = prepare.preview(per_signal(typed_rows(spark, tables_dir), *cols), 5)
    return top.select("position", "signal_id", *cols)


def typed_columns(spark: SparkSession, tables_dir: str) -> list[str]:
    """Column names of the typed signal table, read from the plan alone."""
    return typed(spark, tables_dir).columns


def signal_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and unparseable values per checked column, plus re-sent copies.

    One aggregation over the distinct signals computes all per-column counts;
    one more over the stored rows gives the copies.
    """
    raw = raw_signals(spark, tables_dir)
    checked = {"DateTime": parse_signal_time("DateTime")}
    checked.update({c: strict_double(c) for c in prepare.LEVEL_COLUMNS})
    flags = [raw.signal_id]
    for c, parsed in checked.items():
        missing = is_null_token(c)
        flags.append(missing.alias(f"m_{c}"))
        flags.append((~missing & parsed.isNull()).alias(f"i_{c}"))
    d = prepare.distinct_signals(raw.select(*flags))
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in checked:
        aggs += [F.count_if(F.col(f"m_{c}")).alias(f"m_{c}"), F.count_if(F.col(f"i_{c}")).alias(f"i_{c}")]
    stack_args = ", ".join(f"'{c}', m_{c}, i_{c}" for c in checked)
    per_col = d.agg(*aggs).selectExpr(
        "n_rows", f"stack({len(checked)}, {stack_args}) as (column_name, n_missing, n_invalid)")
    copies = raw.agg(F.count(F.lit(1)).alias("n_stored"),
                     F.count_distinct("signal_id").alias("n_distinct"))
    rows = copies.select(
        F.lit("_rows").alias("column_name"), F.col("n_stored").alias("n_rows"),
        F.lit(0).cast("bigint").alias("n_missing"),
        (F.col("n_stored") - F.col("n_distinct")).alias("n_invalid"))
    return per_col.select("column_name", "n_rows", "n_missing", "n_invalid").unionByName(rows)


# --- scoring steps ---------------------------------------------------------

def _steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.add_probability_steps(enriched_rows(spark, tables_dir))


def base_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base win probability from the risk-reward ratio."""
    return per_signal(_steps(spark, tables_dir), "RRR", "p_base")


def pattern_adjustment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base probability plus the pattern weight."""
    return per_signal(_steps(spark, tables_dir), "EventType", "p_pattern")


def session_adjustment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pattern-adjusted probability plus the session weight."""
    return per_signal(_steps(spark, tables_dir), "Session", "p_session")


def success_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clamped final success probability."""
    return per_signal(_steps(spark, tables_dir), "SuccessProbability")


def prior_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fallback probability from the pattern prior."""
    rows = raw_signals(spark, tables_dir).withColumn("SuccessProbability", scoring.prior_probability())
    return per_signal(rows, "EventType", "SuccessProbability")


def label_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed draw and Win/Loss label per signal."""
    return labelled(spark, tables_dir, "u", "Outcome")


def result_pips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw result in pips before the yen scaling."""
    rows = labelled_rows(spark, tables_dir).withColumn("ResultPips_raw", scoring.raw_pips(F.col("Outcome")))
    return per_signal(rows, "Outcome", "ResultPips_raw")


def jpy_pip_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result in pips, yen pairs divided by 100."""
    return labelled(spark, tables_dir, "Symbol", "ResultPips")


def direction_aware_pips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result in pips signed by outcome, so shorts count correctly."""
    return labelled(spark, tables_dir, "Outcome", "ResultPips", direction_aware=True)


def impute_pips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fallback labels with normally drawn pips, as for logs without levels."""
    return per_signal(scoring.label_by_prior(raw_signals(spark, tables_dir)), "Outcome", "ResultPips")


def label_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Success probability, draw, label and result pips per signal."""
    return labelled(spark, tables_dir, *scoring.LABEL_COLUMNS)


def weight_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pattern and session weights attached from the weight tables."""
    t = per_signal(raw_signals(spark, tables_dir), "EventType", "Session")
    out = scoring.lookup_weights(t, read_table(spark, tables_dir, "pattern_weights"),
                                 read_table(spark, tables_dir, "session_weights"))
    return out.select("signal_id", "EventType", "Session", "pattern_adjustment", "prior",
                      "session_adjustment")


def _weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    sig = per_signal(enriched_rows(spark, tables_dir), "EventType", "Session", "Symbol", "EntryPrice",
                     "StopLoss", "TakeProfit", "RRR")
    weighted = scoring.lookup_weights(sig, read_table(spark, tables_dir, "pattern_weights"),
                                      read_table(spark, tables_dir, "session_weights"))
    return scoring.label_with_weight_columns(weighted)


def weighted_label_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels scored with the pattern and session weights of the weight tables."""
    return _weighted(spark, tables_dir).select("signal_id", *scoring.LABEL_COLUMNS)


# --- statistics ------------------------------------------------------------

def _stats(spark: SparkSession, tables_dir: str, keys: list[str], direction_aware: bool = False) -> DataFrame:
    lab = labelled(spark, tables_dir, *keys, "Outcome", "ResultPips", direction_aware=direction_aware)
    return performance_stats(lab, keys)


def pattern_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven metrics per pattern."""
    return _stats(spark, tables_dir, ["EventType"])


def session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven metrics per market session."""
    return _stats(spark, tables_dir, ["Session"])


def day_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven metrics per supplied weekday label."""
    return _stats(spark, tables_dir, ["DayOfWeek"])


def hour_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven metrics per hour of the day."""
    return _stats(spark, tables_dir, ["Hour"])


def pattern_loss_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive losses per pattern in signal time order."""
    return series.loss_streaks(labelled(spark, tables_dir, "EventType", "DateTime", "Outcome"))


def symbol_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven metrics per traded symbol as stored."""
    return _stats(spark, tables_dir, ["Symbol"])


def pattern_session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven metrics per (pattern, session) pair."""
    return _stats(spark, tables_dir, ["EventType", "Session"])


def monthly_pattern_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven metrics per pattern in each calendar month."""
    return _stats(spark, tables_dir, ["Year", "Month", "EventType"])


def symbol_session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven metrics per (symbol, session) pair, to see whether a pair behaves differently by session."""
    return _stats(spark, tables_dir, ["Symbol", "Session"])


def weekday_hour_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven metrics per (weekday derived from the signal time, hour), a weekday-by-hour grid."""
    rows = labelled_rows(spark, tables_dir).withColumn("Weekday", prepare.weekday_name("DateTime"))
    lab = per_signal(rows, "Weekday", "Hour", "Outcome", "ResultPips")
    return performance_stats(lab, ["Weekday", "Hour"])


def weighted_pattern_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven metrics per pattern over labels scored with the weight tables."""
    return performance_stats(_weighted(spark, tables_dir), ["EventType"])


def direction_aware_pattern_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pattern statistics with results signed by outcome."""
    return _stats(spark, tables_dir, ["EventType"], direction_aware=True)


def report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-signal columns that the multi-dimension report needs."""
    return labelled(spark, tables_dir, "EventType", "Session", "DayOfWeek", "Hour", "Outcome", "ResultPips")


def report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable summary line per row of the multi-dimension report."""
    return reports.report_summary(reports.multi_dimension_stats(report_rows(spark, tables_dir)))


# --- chart series ----------------------------------------------------------

def win_rate_by_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win rate per pattern, ranked."""
    return series.win_rate_by_pattern(labelled(spark, tables_dir, "EventType", "Outcome"))


def mean_pips_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean result per weekday on a calendar axis."""
    return series.mean_pips_by_day(labelled(spark, tables_dir, "DayOfWeek", "ResultPips"))


def mean_pips_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean result per observed hour."""
    return series.mean_pips_by_hour(labelled(spark, tables_dir, "Hour", "ResultPips"))


def session_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles and whiskers of results per session."""
    return series.session_quartiles(labelled(spark, tables_dir, "Session", "ResultPips"))


def session_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of results per session."""
    return series.session_quartiles_approx(labelled(spark, tables_dir, "Session", "ResultPips"))


def session_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel density of results per session on a 100-point grid."""
    return series.session_density(labelled(spark, tables_dir, "Session", "ResultPips"))


def calibration_by_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted probability against observed win rate per band."""
    return series.calibration_by_probability(labelled(spark, tables_dir, "SuccessProbability", "Outcome"))


def pips_deciles_by_pattern_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate result percentiles per pattern."""
    return series.pips_deciles_by_pattern_approx(labelled(spark, tables_dir, "EventType", "ResultPips"))
