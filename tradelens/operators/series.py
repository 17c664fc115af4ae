"""Chart series over labelled signals, returned as tables instead of images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradelens.functions.clock import wall_clock_seconds
from tradelens.functions.metrics import drop_absent, key_present
from tradelens.operators.quantiles import approx_quantiles, exact_quantiles, gaussian_density

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def win_rate_by_pattern(labelled: DataFrame) -> DataFrame:
    """Share of Win rows per pattern, ranked from best (position 1) to worst.

    Ties are ordered by pattern label.  The ranking window runs over the
    aggregated table, one row per pattern.
    """
    agg = drop_absent(labelled.groupBy("EventType").agg(
        (F.count_if(F.col("Outcome") == "Win") / F.count(F.lit(1))).alias("WinRate"), key_present(["EventType"])))
    w = Window.orderBy(F.col("WinRate").desc(), F.col("EventType").asc())
    return agg.withColumn("position", F.row_number().over(w))


def mean_pips_by_day(labelled: DataFrame) -> DataFrame:
    """Mean result per weekday on a Monday-first axis.

    Labels match weekday names ignoring case.  Monday to Friday always have a
    row; Saturday and Sunday only when some signal carries them.
    """
    spark = labelled.sparkSession
    agg = (labelled.where(F.col("DayOfWeek").isNotNull())
           .groupBy(F.lower("DayOfWeek").alias("_day"))
           .agg(F.count(F.lit(1)).alias("_n"), F.avg("ResultPips").alias("ResultPips")))
    axis = spark.createDataFrame([(d, d.lower(), i + 1) for i, d in enumerate(WEEKDAYS)],
                                 "DayOfWeek string, _day string, position int")
    joined = F.broadcast(axis).join(agg, "_day", "left")
    return (joined.where((F.col("position") <= 5) | F.col("_n").isNotNull())
            .select("DayOfWeek", "position", "ResultPips"))


def mean_pips_by_hour(labelled: DataFrame) -> DataFrame:
    """Mean result per observed hour; hours without signals get no row."""
    return drop_absent(labelled.groupBy("Hour").agg(F.avg("ResultPips").alias("ResultPips"), key_present(["Hour"])))


def session_quartiles(labelled: DataFrame) -> DataFrame:
    """Exact box summary per session: n, quartiles and 1.5 IQR whiskers."""
    return exact_quantiles(labelled, "Session", "ResultPips",
                           {"q1": 0.25, "median": 0.5, "q3": 0.75}, whisker=1.5)


def session_quartiles_approx(labelled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based quartiles per session for very large inputs; n is exact."""
    return approx_quantiles(labelled, "Session", "ResultPips",
                            {"q1": 0.25, "median": 0.5, "q3": 0.75}, accuracy)


def pips_deciles_by_pattern_approx(labelled: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based 10th, 25th, 50th, 75th and 90th percentiles of results per pattern."""
    return approx_quantiles(labelled, "EventType", "ResultPips",
                            {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}, accuracy)


def session_density(labelled: DataFrame, points: int = 100) -> DataFrame:
    """Gaussian density of results per session on a 100-point grid."""
    return gaussian_density(labelled, "Session", "ResultPips", points)


def probability_band(p: str = "SuccessProbability", width: float = 0.05):
    """Lower edge of the probability band; a tiny nudge keeps 0.25 in band 0.25."""
    return F.lit(width) * F.floor((F.col(p) + F.lit(1e-9)) / F.lit(width))


def calibration_by_probability(labelled: DataFrame) -> DataFrame:
    """Mean predicted probability against observed win rate per 0.05 band."""
    agg = (labelled.withColumn("band_lo", probability_band()).groupBy("band_lo")
           .agg(F.count(F.lit(1)).alias("n"),
                F.avg("SuccessProbability").alias("mean_probability"),
                (F.count_if(F.col("Outcome") == "Win") / F.count(F.lit(1))).alias("win_rate"),
                key_present(["band_lo"])))
    return drop_absent(agg)


def loss_streaks(signals: DataFrame) -> DataFrame:
    """Per pattern: signals, losses, runs of consecutive losses, and the longest run with its first loss.

    A run is named by the number of wins before it.  Wins are counted within each hour of a pattern and
    the sums of earlier hours added, so that no task has to order a whole pattern.
    """
    timed = (signals.where("EventType IS NOT NULL AND DateTime IS NOT NULL")
             .withColumn("hour_number", F.floor(wall_clock_seconds("DateTime") / 3600))
             .withColumn("win", (F.col("Outcome") == "Win").cast("long")))
    hours = timed.groupBy("EventType", "hour_number").agg(F.sum("win").alias("hour_wins"))
    earlier = Window.partitionBy("EventType").orderBy("hour_number").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("EventType", "hour_number", F.coalesce(F.sum("hour_wins").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("EventType", "hour_number").orderBy("DateTime", "signal_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (timed.withColumn("wins", F.sum("win").over(so_far)).join(hours, ["EventType", "hour_number"])
            .groupBy("EventType", (F.col("before") + F.col("wins")).alias("run"))
            .agg(F.count(F.lit(1)).alias("signals"), F.sum(1 - F.col("win")).alias("losses"),
                 F.min(F.when(F.col("win") == 0, F.col("DateTime"))).alias("start")))
    return runs.groupBy("EventType").agg(
        F.sum("signals").alias("n_signals"), F.sum("losses").alias("n_losses"),
        F.count_if(F.col("losses") > 0).alias("n_streaks"), F.max("losses").alias("longest_streak"),
        F.min_by("start", F.struct(-F.col("losses"), F.col("start"))).alias("longest_start"))
