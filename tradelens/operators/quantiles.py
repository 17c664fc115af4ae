"""Exact and approximate quantiles per group, without gathering a group in one task.

Exact quantiles first collapse each group to its distinct values with their
multiplicities, then rank them with a distributed prefix sum: the distinct
values are range-partitioned by (group, value), running counts are taken
within each range bucket, and a small table of bucket totals turns those local
counts into global ranks.  A group that holds a
third of the data is therefore spread over many tasks.  Every later step is a
partial aggregation.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradelens.functions.metrics import drop_absent, key_present
from tradelens.operators.lineage import cut_lineage

#: Bins of the density, in bandwidths, and the moments kept of each; the terms left out are below 1e-13 of a kernel's height.
BIN_WIDTH = 0.5
MOMENTS = 14


def ranked_distinct_values(df: DataFrame, group: str, value: str) -> DataFrame:
    """Distinct (group, value) pairs with global ranks.

    Returns ``_g``, ``_v``, ``_c`` (multiplicity), ``_before`` (rows of the
    group with a smaller value) and ``_n`` (rows of the group).  NULL groups
    and NULL values are left out.

    The distinct values are range-partitioned on (group, value), and the
    range index is fixed by a checkpoint so that every later use sees the same
    buckets.  Running counts are taken inside each (bucket, group) slice,
    which holds at most one range partition, and a small table of slice
    totals supplies each slice's offset.
    """
    spark = df.sparkSession
    vals = drop_absent(df.select(F.col(group).alias("_g"), F.col(value).alias("_v"))
                       .groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c"), key_present(["_g", "_v"])))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vals = vals.persist(StorageLevel.MEMORY_AND_DISK)  # read by the range sampling and the checkpoint
    try:
        bucketed = cut_lineage(vals.repartitionByRange(parts, "_g", "_v").withColumn("_pid", F.spark_partition_id()))
    finally:
        vals.unpersist()
    slice_w = Window.partitionBy("_pid", "_g").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_before_local", F.coalesce(F.sum("_c").over(slice_w), F.lit(0)))
    totals = bucketed.groupBy("_pid", "_g").agg(F.sum("_c").alias("_part_total"))
    w = Window.partitionBy("_g").orderBy("_pid")
    offsets = (totals
               .withColumn("_offset", F.coalesce(F.sum("_part_total").over(
                   w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_n", F.sum("_part_total").over(Window.partitionBy("_g")))
               .select(F.col("_pid").alias("_opid"), F.col("_g").alias("_og"), "_offset", "_n"))
    joined = local.join(offsets, (F.col("_pid") == F.col("_opid")) & (F.col("_g") == F.col("_og")))
    return joined.select("_g", "_v", "_c", (F.col("_before_local") + F.col("_offset")).alias("_before"), "_n")


def exact_quantiles(df: DataFrame, group: str, value: str, probs: dict[str, float],
                    whisker: float | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles per group.

    For n values v(0) <= ... <= v(n-1), the p-quantile interpolates at
    position (n - 1) * p.  Output: ``group``, ``n`` and one column per entry of
    ``probs``.  With ``whisker`` (e.g. 1.5) and quartiles named ``q1`` and
    ``q3`` in ``probs``, also ``lo`` and ``hi``: the smallest value at least
    q1 - whisker * IQR and the largest at most q3 + whisker * IQR.
    """
    ranked = ranked_distinct_values(df, group, value)
    lo_rank = F.col("_before")
    hi_rank = F.col("_before") + F.col("_c")  # exclusive
    aggs = [F.first("_n").alias("n")]
    for name, p in probs.items():
        pos = (F.col("_n") - 1).cast("double") * F.lit(p)
        k = F.floor(pos)
        k1 = F.least(k + 1, F.col("_n") - 1)
        aggs.append(F.max(F.when((lo_rank <= k) & (k < hi_rank), F.col("_v"))).alias(f"_{name}_a"))
        aggs.append(F.max(F.when((lo_rank <= k1) & (k1 < hi_rank), F.col("_v"))).alias(f"_{name}_b"))
        aggs.append(F.first(pos - k).alias(f"_{name}_f"))
    picked = ranked.groupBy("_g").agg(*aggs)
    for name in probs:
        a, b, f = F.col(f"_{name}_a"), F.col(f"_{name}_b"), F.col(f"_{name}_f")
        picked = picked.withColumn(name, F.when(f == 0, a).otherwise(a + (b - a) * f))
    out = picked.select(F.col("_g").alias(group), "n", *probs.keys())
    if whisker is None:
        return out
    out = cut_lineage(out)  # one row per group, used for the fences and in the result
    fences = (out
              .withColumn("_lo_fence", F.col("q1") - F.lit(whisker) * (F.col("q3") - F.col("q1")))
              .withColumn("_hi_fence", F.col("q3") + F.lit(whisker) * (F.col("q3") - F.col("q1")))
              .select(F.col(group).alias("_fg"), "_lo_fence", "_hi_fence"))
    # Whiskers are values of the group, so the distinct values suffice.
    vals = ranked.select("_g", "_v")
    ends = (vals.join(fences, F.col("_g") == F.col("_fg"))
            .groupBy("_g")
            .agg(F.min(F.when(F.col("_v") >= F.col("_lo_fence"), F.col("_v"))).alias("lo"),
                 F.max(F.when(F.col("_v") <= F.col("_hi_fence"), F.col("_v"))).alias("hi")))
    return out.join(ends.withColumnRenamed("_g", group), group, "inner")


def approx_quantiles(df: DataFrame, group: str, value: str, probs: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group and task and merges
    the summaries, so memory does not grow with the group.  Each result is a
    value of the group whose rank is within n / accuracy of the exact one.
    """
    q = F.percentile_approx(F.col(value), list(probs.values()), accuracy)
    agg = drop_absent(df.groupBy(group).agg(F.count(value).alias("n"), q.alias("_q"), key_present([group])))
    return (agg.where(F.col("n") > 0)
            .select(group, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)]))


def gaussian_density(df: DataFrame, group: str, value: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density per group on an even grid of ``points`` points.

    The bandwidth is Scott's rule, h = s * n^(-1/5) with the sample standard
    deviation s; the grid runs from min - 2h to max + 2h.  Groups with fewer
    than two values or no spread have no curve.

    The input is read once: it is reduced to distinct values with counts and
    checkpointed.  The group parameters come from that table (a two-pass
    variance, accurate for large values).  Values are then summed up in bins of
    half a bandwidth, as moments around the middle of the bin, from which the bin's
    share of the density follows at any point (a fast Gauss transform).  So the grid
    multiplies bins, whose number hardly grows with the data, and not values.
    """
    counts = drop_absent(df.select(F.col(group).alias("_g"), F.col(value).alias("_v"))
                         .groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c"), key_present(["_g", "_v"])))
    counts = cut_lineage(counts)
    first = (counts.groupBy(F.col("_g").alias("_mg"))
             .agg(F.sum("_c").alias("_n"), (F.sum(F.col("_c") * F.col("_v")) / F.sum("_c")).alias("_mean"),
                  F.min("_v").alias("_min"), F.max("_v").alias("_max")))
    spread = (counts.join(first, F.col("_g") == F.col("_mg"))
              .groupBy("_mg", "_n", "_min", "_max")
              .agg(F.sum(F.col("_c") * (F.col("_v") - F.col("_mean")) ** 2).alias("_ss")))
    params = (spread.withColumn("_s", F.sqrt(F.col("_ss") / (F.col("_n") - 1)))
              .where((F.col("_n") >= 2) & (F.col("_s") > 0))
              .withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
              .withColumn("_a", F.col("_min") - 2 * F.col("_h"))
              .withColumn("_b", F.col("_max") + 2 * F.col("_h"))
              .select(F.col("_mg").alias("_pg"), "_n", "_h", "_a", "_b"))
    joined = counts.join(params, F.col("_g") == F.col("_pg"))
    at = (F.col("_v") - F.col("_a")) / F.col("_h") / BIN_WIDTH
    offset = (at - F.floor(at) - 0.5) * BIN_WIDTH
    bins = joined.groupBy("_g", "_n", "_h", "_a", "_b", F.floor(at).alias("_bin")).agg(
        F.array(*[F.sum(F.col("_c") * F.pow(offset, F.lit(k)) / math.factorial(k)) for k in range(MOMENTS)]).alias("_moments"))
    grid = bins.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("_a") + F.col("point") * (F.col("_b") - F.col("_a")) / F.lit(points - 1)
    z = (F.col("x") - F.col("_a")) / F.col("_h") - (F.col("_bin") + 0.5) * BIN_WIDTH
    return (grid.withColumn("x", x).withColumn("_z", z)
            .groupBy(F.col("_g").alias(group), "point")
            .agg(F.first("x").alias("x"),
                 (F.sum(_bin_density()) / F.first(F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))).alias("density"))
            .select(group, F.col("point").cast("int").alias("point"), "x", "density"))


def _bin_density() -> Column:
    """Sum of the Gaussian kernels of a bin's values at distance ``_z`` from its middle, from their ``_moments``.

    The kernel of a value near the middle is a series in its offset; the factors are Hermite polynomials of ``_z``, each of
    which follows from the two before it.
    """
    z = F.col("_z")

    def add(so_far: Column, moment: Column) -> Column:
        own, before, k = so_far["own"], so_far["before"], so_far["k"]
        return F.struct((so_far["total"] + moment * own).alias("total"), (z * own - k * before).alias("own"),
                        own.alias("before"), (k + 1.0).alias("k"))

    start = F.struct(*[F.lit(v).alias(c) for c, v in (("total", 0.0), ("own", 1.0), ("before", 0.0), ("k", 0.0))])
    series = F.aggregate("_moments", start, add, lambda end: end["total"])
    # Farther away the kernel is 0 in double precision.
    return F.when(F.abs(z) < 40, F.exp(-0.5 * z * z) * series).otherwise(0.0)
