"""The seven performance metrics shared by every statistics report.

``total_trades`` counts every row, ``wins`` the rows labelled exactly ``Win``
and ``losses`` the rest.  The mean win (loss) is taken over rows labelled
exactly ``Win`` (``Loss``) that carry a result; it is 0 when the side has no
rows and NULL when its rows carry no result.  Expectancy weighs the two means
by the win rate, so it need not equal the mean result when some results are
missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = ("total_trades", "wins", "losses", "win_rate",
                  "avg_win_pips", "avg_loss_pips", "expectancy")


def metric_partials(outcome: str = "Outcome", pips: str = "ResultPips") -> list[Column]:
    """Aggregate expressions whose results `finish_metrics` turns into the metrics.

    All are sums and counts, so Spark combines them map-side before the
    shuffle and a hot group costs no more than any other.
    """
    o, p = F.col(outcome), F.col(pips)
    win = o == F.lit("Win")
    loss = o == F.lit("Loss")
    return [
        F.count(F.lit(1)).alias("total_trades"),
        F.count_if(win).alias("wins"),
        F.avg(F.when(win, p)).alias("_avg_win"),
        F.avg(F.when(loss, p)).alias("_avg_loss"),
    ]


def finish_metrics(agg: DataFrame, keys: list[str]) -> DataFrame:
    """Turn the partial aggregates into the seven metrics, in their fixed order."""
    total, wins = F.col("total_trades"), F.col("wins")
    losses = total - wins
    win_rate = wins / total
    avg_win = F.when(wins == 0, F.lit(0.0)).otherwise(F.col("_avg_win"))
    avg_loss = F.when(losses == 0, F.lit(0.0)).otherwise(F.col("_avg_loss"))
    return (agg
            .withColumns({"losses": losses, "win_rate": win_rate,
                          "avg_win_pips": avg_win, "avg_loss_pips": avg_loss})
            .withColumn("expectancy",
                        F.col("win_rate") * F.col("avg_win_pips")
                        + (F.lit(1.0) - F.col("win_rate")) * F.col("avg_loss_pips"))
            .select(*keys, *METRIC_COLUMNS))


def key_present(keys: list[str]) -> Column:
    """Aggregate flag: true for a group whose key columns are all non-NULL.

    Dropping NULL-key groups after the aggregation with this flag, instead of
    filtering rows before it, keeps Catalyst from pushing the filter down
    through the projections that compute derived keys (which would inline and
    evaluate those expressions twice).
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return F.max(cond).alias("_present")


def drop_absent(agg: DataFrame) -> DataFrame:
    """Keep the groups flagged by `key_present` and drop the flag."""
    return agg.where(F.col("_present")).drop("_present")


def performance_stats(df: DataFrame, keys: list[str] | str, outcome: str = "Outcome",
                      pips: str = "ResultPips") -> DataFrame:
    """Seven metrics per group; rows whose key is NULL form no group."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    agg = df.groupBy(*keys).agg(*metric_partials(outcome, pips), key_present(keys))
    return finish_metrics(drop_absent(agg), keys)
