"""Robustness analyses of the pattern statistics.

* `seed_sweep` relabels every signal under many seeds to show how much of a
  pattern's win rate is the synthetic draw alone.
* `bootstrap_expectancy` gives a resampled confidence interval of each
  pattern's expectancy from real outcomes.

Both reduce the data to small per-group summaries in one partial aggregation
before any resampling, so their cost beyond that scan does not grow with the
data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.config import DEFAULT_CONFIG, ScoringConfig
from tradelens.functions.draws import keyed_uniform
from tradelens.functions.metrics import finish_metrics, metric_partials
from tradelens.operators import scoring


def seed_sweep(scored: DataFrame, seeds: int = 20, cfg: ScoringConfig = DEFAULT_CONFIG) -> DataFrame:
    """Win rate and expectancy per pattern under seeds 1..``seeds``.

    ``scored`` holds one row per signal with ``SuccessProbability``, the
    levels and ``Symbol``.  Each row is expanded once per seed inside its task
    and the per-(pattern, seed) metrics are partially aggregated, so the
    shuffle carries one small row per pattern, seed and task.
    """
    rows = (scored.where(F.col("EventType").isNotNull())
            .withColumn("seed", F.explode(F.sequence(F.lit(1), F.lit(seeds)))))
    u = keyed_uniform("signal_id", "outcome", F.col("seed"))
    rows = rows.withColumn("Outcome", scoring.outcome_label(F.col("SuccessProbability"), u))
    rows = rows.withColumn("ResultPips", scoring.jpy_scaled(scoring.raw_pips(F.col("Outcome"), cfg), "Symbol", cfg))
    per_seed = finish_metrics(rows.groupBy("EventType", "seed").agg(*metric_partials()),
                              ["EventType", "seed"])
    return per_seed.groupBy("EventType").agg(
        F.count(F.lit(1)).cast("int").alias("n_seeds"),
        F.avg("win_rate").alias("win_rate_mean"), F.min("win_rate").alias("win_rate_min"),
        F.max("win_rate").alias("win_rate_max"),
        F.avg("expectancy").alias("expectancy_mean"), F.min("expectancy").alias("expectancy_min"),
        F.max("expectancy").alias("expectancy_max"))


def _poisson1(u: Column) -> Column:
    """Poisson(1) count from a uniform draw by the inverse distribution function."""
    below, share, count = 0.0, math.exp(-1.0), 0
    expr = F.when(F.lit(False), 0)
    # Up to the count whose share no longer changes the sum: no draw can tell higher ones apart.
    while below + share > below:
        below += share
        expr = expr.when(u < below, count)
        count += 1
        share /= count
    return expr.otherwise(count)


def bootstrap_expectancy(joined: DataFrame, replicates: int = 200, blocks: int = 500,
                         level: float = 0.95, seed: int = 42, key: str = "signal_id",
                         outcome: str = "RealOutcome", pips: str = "RealPips") -> DataFrame:
    """Bootstrap confidence interval of each pattern's expectancy.

    Rows are spread over ``blocks`` random blocks by a keyed hash of the
    signal id, and one partial aggregation reduces each (pattern, block) to
    sums and counts.  Each replicate then reweights the blocks with Poisson(1)
    counts (the Poisson bootstrap) and recomputes the seven metrics from the
    weighted sums.  Expectancy is a smooth function of ratios of sums, for
    which resampling random blocks approximates resampling rows once blocks
    are many.  Work after the first aggregation is at most patterns x blocks x
    replicates rows, whatever the size of the data.

    Output per pattern: ``n``, ``expectancy`` on all rows, ``ci_low`` and
    ``ci_high`` (percentile interval), ``n_replicates`` and ``edge``:
    ``positive`` or ``negative`` when the interval excludes zero, else
    ``unclear``.
    """
    o, p = F.col(outcome), F.col(pips)
    win, loss = o == "Win", o == "Loss"
    d = joined.where(F.col("EventType").isNotNull())
    block = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(blocks))
    stats = d.groupBy("EventType", block.alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(win).alias("w"),
        F.sum(F.when(win, p)).alias("sw"), F.count(F.when(win, p)).alias("cw"),
        F.sum(F.when(loss, p)).alias("sl"), F.count(F.when(loss, p)).alias("cl"))
    rep = stats.withColumn("r", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
    u = keyed_uniform(F.concat_ws(":", F.col("r").cast("string"), F.col("block").cast("string")),
                      "bootstrap", seed)
    rep = rep.withColumn("_wt", _poisson1(u).cast("double"))
    sums = rep.groupBy("EventType", "r").agg(*[
        F.sum(F.col(c) * F.col("_wt")).alias(c) for c in ("n", "w", "sw", "cw", "sl", "cl")])
    expectancy = expectancy_from_sums()
    totals = stats.groupBy("EventType").agg(
        *[F.sum(c).cast("double").alias(c) for c in ("n", "w", "sw", "cw", "sl", "cl")])
    tail = (1.0 - level) / 2.0
    ci = (sums.withColumn("_e", expectancy).where(F.col("_e").isNotNull())
          .groupBy("EventType")
          .agg(F.percentile("_e", F.array(F.lit(tail), F.lit(1.0 - tail))).alias("_ci"),
               F.count(F.lit(1)).alias("n_replicates")))
    base = totals.select("EventType", F.col("n").cast("bigint").alias("n"),
                         expectancy_from_sums().alias("expectancy"))
    out = base.join(ci, "EventType", "left").select(
        "EventType", "n", "expectancy", F.col("_ci")[0].alias("ci_low"), F.col("_ci")[1].alias("ci_high"),
        F.coalesce("n_replicates", F.lit(0)).alias("n_replicates"))
    edge = (F.when(F.col("ci_low") > 0, F.lit("positive"))
            .when(F.col("ci_high") < 0, F.lit("negative")).otherwise(F.lit("unclear")))
    return out.withColumn("edge", edge)


def expectancy_from_sums() -> Column:
    """Expectancy from (weighted) sums, with the conventions of the seven metrics."""
    n, w = F.col("n"), F.col("w")
    losses = n - w
    win_rate = F.when(n > 0, w / n)
    avg_win = F.when(w == 0, F.lit(0.0)).otherwise(F.when(F.col("cw") > 0, F.col("sw") / F.col("cw")))
    avg_loss = F.when(losses == 0, F.lit(0.0)).otherwise(F.when(F.col("cl") > 0, F.col("sl") / F.col("cl")))
    return win_rate * avg_win + (F.lit(1.0) - win_rate) * avg_loss
