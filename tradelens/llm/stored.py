"""Intermediate tables written once and read back, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradelens.sources.paths import fresh_run_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` into a new folder of the session's shared storage and return the written rows."""
    spark = table.sparkSession
    path = fresh_run_dir(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
