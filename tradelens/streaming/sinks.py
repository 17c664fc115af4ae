"""Idempotent per-batch sinks for streaming jobs.

A micro-batch may be replayed after a failure.  Writing each batch into its
own ``epoch=<batch id>`` partition with dynamic partition overwrite makes a
replay replace exactly what the first attempt wrote and nothing else.

Aggregating jobs emit changed rows only (update mode); their output is a
change log, and the current table is the newest row per key, which
`current_from_changelog` reads with one partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch into the ``epoch=<epoch_id>`` partition of ``path``."""
    (df.withColumn("epoch", F.lit(epoch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(path))


def read_epochs(spark: SparkSession, path: str) -> DataFrame:
    """All rows of an epoch-partitioned table, without the epoch column."""
    return spark.read.parquet(path).drop("epoch")


def current_from_changelog(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest version of every key in an epoch-partitioned change log."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "epoch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest epoch of a table rewritten whole after every batch."""
    log = spark.read.parquet(path)
    newest = log.agg(F.max("epoch").alias("_e"))
    return log.join(F.broadcast(newest), log["epoch"] == newest["_e"], "inner").drop("epoch", "_e")
