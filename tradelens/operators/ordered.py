"""Steps over rows in order, such as the last value seen so far, with the order spread over all tasks.

A window over a whole symbol or pattern runs in one task, and the busiest one may hold a third of all rows.  Here
the rows are range-partitioned by key and order instead.  Each range is worked on by itself, and a small table with
one row for each range and key carries the result of earlier ranges into later ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tradelens.operators.lineage import cut_lineage

FROM_START = Window.unboundedPreceding


def in_ranges(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """Range-partition ``rows`` by ``key`` and ``order`` and add each row's ``_range``, fixed by a checkpoint.

    End ``order`` with a unique column, so that rows of equal key and time can be told apart and spread.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(rows.repartitionByRange(parts, key, *order).withColumn("_range", F.spark_partition_id()))


def _carry(rows: DataFrame, per_range: DataFrame, key: str) -> DataFrame:
    """Join what earlier ranges of a key left behind to the rows of each range."""
    there = per_range.withColumnsRenamed({"_range": "_earlier_range", key: "_earlier_key"})
    same = (F.col("_range") == F.col("_earlier_range")) & (F.col(key) == F.col("_earlier_key"))
    return rows.join(there, same, "left").drop("_earlier_range", "_earlier_key")


def last_seen(ranged: DataFrame, key: str, order: list[str], value: str, name: str, own_row: bool = True) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` of the same key up to each row, with or without the row itself.

    ``ranged`` comes from `in_ranges` with the same key and order.  Rows with a NULL key see their own range only.
    """
    until = Window.currentRow if own_row else -1
    inside = Window.partitionBy("_range", key).orderBy(*order).rowsBetween(FROM_START, until)
    local = ranged.withColumn("_local", F.last(value, ignorenulls=True).over(inside))
    ends = ranged.where(F.col(value).isNotNull()).groupBy("_range", key).agg(
        F.max_by(value, F.struct(*order)).alias("_end"))
    # Every range of a key needs what came before it, also ranges that have no value of their own.
    ranges = ranged.select("_range", key).distinct().join(ends, ["_range", key], "left")
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(FROM_START, -1)
    before = ranges.select("_range", key, F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    return _carry(local, before, key).withColumn(name, F.coalesce("_local", "_before")).drop("_local", "_before")


def _running(ranged: DataFrame, key: str, order: list[str], columns: list[str], fold: Callable[[str], Column],
             join: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace each of ``columns`` by its ``fold`` over the rows of the same key up to and including each row.

    ``join`` puts the value of a row's own range and that of the earlier ranges, NULL if there are none, together.
    """
    inside = Window.partitionBy("_range", key).orderBy(*order).rowsBetween(FROM_START, Window.currentRow)
    local = ranged.withColumns({c: fold(c).over(inside) for c in columns})
    whole = ranged.groupBy("_range", key).agg(*[fold(c).alias(f"_{c}") for c in columns])
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(FROM_START, -1)
    before = whole.select("_range", key, *[fold(f"_{c}").over(earlier).alias(f"_{c}") for c in columns])
    return _carry(local, before, key).withColumns({c: join(F.col(c), F.col(f"_{c}")) for c in columns}).drop(
        *[f"_{c}" for c in columns])


def running_totals(ranged: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """Replace each of ``columns`` by its total over the rows of the same key up to and including each row."""
    return _running(ranged, key, order, columns, F.sum, lambda own, before: own + F.coalesce(before, F.lit(0)))


def running_highs(ranged: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """Replace each of ``columns`` by its highest value so far, like `running_totals`."""
    return _running(ranged, key, order, columns, F.max, F.greatest)


def running_lows(ranged: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """Replace each of ``columns`` by its lowest value so far, like `running_totals`."""
    return _running(ranged, key, order, columns, F.min, F.least)


def as_of_join(rows: DataFrame, facts: DataFrame, key: str, row_time: str, row_id: str, fact_time: str, fact_id: str,
               name: str = "latest") -> DataFrame:
    """Add ``name`` to each row: the latest fact of the same key at or before the row's time, as a struct.

    Ties in time go to the larger ``fact_id``.  A row without such a fact, with a NULL key or with a NULL time gets NULL;
    no row is lost or repeated.  Rows and facts are sorted together once, so the cost does not depend on how
    many facts precede a row.
    """
    def events(table: DataFrame, time: str, tie: str, after: int, row: Column, fact: Column) -> DataFrame:
        return table.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(after).alias("_after"),
                            F.col(tie).alias("_id"), row.alias("_row"), fact.alias("_fact"))

    row, fact = F.struct(*rows.columns), F.struct(*facts.columns)
    dated = facts.where(F.col(fact_time).isNotNull() & F.col(key).isNotNull())
    together = events(rows, row_time, row_id, 1, row, F.lit(None).cast(dated.select(fact).schema[0].dataType)).unionByName(
        events(dated, fact_time, fact_id, 0, F.lit(None).cast(rows.select(row).schema[0].dataType), fact))
    order = ["_time", "_after", "_id"]
    seen = last_seen(in_ranges(together, "_key", *order), "_key", order, "_fact", name)
    known = F.when(F.col("_key").isNotNull() & F.col("_time").isNotNull(), F.col(name))
    return seen.where("_after = 1").select("_row.*", known.alias(name))
