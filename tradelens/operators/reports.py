"""Performance reports over labelled signals.

All statistics tables share the seven metrics of
`tradelens.functions.metrics`.  The batch report computes its four
dimensions in one scan with grouping sets: every row is expanded once per
dimension and partially aggregated before the aggregation shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions.metrics import METRIC_COLUMNS, finish_metrics, metric_partials, performance_stats

# Report dimensions: (name in the report, grouping column).
REPORT_DIMENSIONS = (("Pattern", "EventType"), ("Session", "Session"),
                     ("DayOfWeek", "DayOfWeek"), ("Hour", "Hour"))

REPORT_SCHEMA = ("dimension string, group_key string, total_trades bigint, wins bigint, losses bigint, "
                 "win_rate double, avg_win_pips double, avg_loss_pips double, expectancy double")


def pattern_stats(labelled: DataFrame) -> DataFrame:
    """Seven metrics per non-NULL pattern label."""
    return performance_stats(labelled, ["EventType"])


def with_hour(labelled: DataFrame) -> DataFrame:
    """Keep a supplied ``Hour``, else derive it from a typed ``DateTime``."""
    types = dict(labelled.dtypes)
    if "Hour" in types or not types.get("DateTime", "").startswith("timestamp"):
        return labelled
    return labelled.withColumn("Hour", F.hour("DateTime"))


def multi_dimension_stats(labelled: DataFrame, dimensions=REPORT_DIMENSIONS,
                          outcome: str = "Outcome", pips: str = "ResultPips") -> DataFrame:
    """Seven metrics for several dimensions at once, as (dimension, group_key) rows.

    One aggregation with grouping sets; a row whose key is NULL is left out of
    that dimension only, and a dimension whose column is absent has no rows.
    Keys are compared exactly and printed as text.
    """
    labelled = with_hour(labelled)
    dimensions = [(name, c) for name, c in dimensions if c in labelled.columns]
    if not dimensions:
        return labelled.sparkSession.createDataFrame([], REPORT_SCHEMA)
    cols = [c for _, c in dimensions]
    agg = (labelled
           .groupingSets([[c] for c in cols], *cols)
           .agg(*metric_partials(outcome, pips), F.grouping_id().alias("_gid")))
    n = len(cols)
    dim_expr = None
    key_expr = None
    for i, (name, c) in enumerate(dimensions):
        # grouping_id has a 1 bit for every column not grouped in the set.
        gid = (2 ** n - 1) ^ (1 << (n - 1 - i))
        cond = F.col("_gid") == gid
        dim_expr = F.when(cond, F.lit(name)) if dim_expr is None else dim_expr.when(cond, F.lit(name))
        key_val = F.col(c).cast("string")
        key_expr = F.when(cond, key_val) if key_expr is None else key_expr.when(cond, key_val)
    agg = (agg.withColumn("dimension", dim_expr).withColumn("group_key", key_expr)
           .where(F.col("group_key").isNotNull()))
    return finish_metrics(agg, ["dimension", "group_key"])


def dimension_table(report: DataFrame, dimension: str, key_name: str, key_type: str = "string") -> DataFrame:
    """The rows of one dimension of a multi-dimension report, key column renamed."""
    return (report.where(F.col("dimension") == dimension)
            .select(F.col("group_key").cast(key_type).alias(key_name), *METRIC_COLUMNS))


def report_summary(report: DataFrame) -> DataFrame:
    """Readable line per statistics row: trades, win rate in percent, expectancy.

    Values are rounded half away from zero to two decimals; a negative zero is
    printed as zero.
    """
    pct = F.round(F.col("win_rate") * 100.0, 2) + F.lit(0.0)
    exp = F.round(F.col("expectancy"), 2) + F.lit(0.0)
    exp_text = F.when(exp.isNull(), "n/a").otherwise(F.format_string("%.2f", exp))
    return (report
            .withColumn("win_rate_pct", pct)
            .withColumn("expectancy_pips", exp)
            .withColumn("line", F.concat(
                F.col("dimension"), F.lit(": "), F.col("group_key"), F.lit(", "),
                F.col("total_trades").cast("string"), F.lit(" trades, "),
                F.format_string("%.2f", F.col("win_rate_pct")), F.lit("% won, expectancy "),
                exp_text, F.lit(" pips")))
            .select("dimension", "group_key", "total_trades", "win_rate_pct", "expectancy_pips", "line"))
