"""A stored table of current outcomes that batches of reports are merged into.

The table is split into buckets by signal.  A merge rewrites only the buckets that its reports touch, as new files beside
the old ones, and ends by appending the list of these buckets to ``commits``.  Readers follow that list, so they see a merge
whole or not at all, and one that failed half-way leaves nothing behind that counts.  Earlier files are never changed or
removed.  One merge may run at a time.

=============  =====================================================================================
``reports``    every distinct report merged so far, to recognise reports that are delivered again
``current``    one row per signal: its latest report and how many there were
``commits``    which merge wrote the current files of each bucket
=============  =====================================================================================
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators.outcomes import OUTCOME_COLUMNS, REPORT_COLUMNS, distinct_reports, latest_report

#: Parts of a new table.  Choose more for a table of billions of signals: a merge reads and writes whole buckets.
BUCKETS = 16
OUTCOME_SCHEMA = ("signal_id bigint, outcome_id bigint, Outcome string, ResultPips double, closed_at timestamp_ntz, "
                  "reported_at timestamp_ntz, n_reports bigint")


def _commits(spark: SparkSession, store_dir: str) -> list:
    """The newest merge of each bucket: one row per bucket, none for a table that does not exist yet.

    Fails if the folder holds another table, whose files lie in the folder itself.
    """
    try:
        commits = spark.read.parquet(f"{store_dir}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        try:
            spark.read.parquet(f"{store_dir}/*.parquet").select("number", "merge", "bucket", "buckets")
        except AnalysisException as other:
            if other.getCondition() != "PATH_NOT_FOUND":
                raise
        return []
    return commits.groupBy("bucket", "buckets").agg(F.max(F.struct("number", "merge")).alias("last")).select(
        "bucket", "buckets", "last.*").collect()


def _read_current(spark: SparkSession, store_dir: str, commits: list) -> DataFrame:
    if not commits:
        return spark.createDataFrame([], OUTCOME_SCHEMA)
    folders = [f"{store_dir}/current/merge={c.merge}/bucket={c.bucket}" for c in commits]
    return spark.read.schema(OUTCOME_SCHEMA).parquet(*folders)


def read_outcomes(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current outcome of every signal in the table."""
    return _read_current(spark, store_dir, _commits(spark, store_dir))


def merge_reports(spark: SparkSession, store_dir: str, batch: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Merge a batch of outcome reports into the table and return the current outcomes.

    Reports that the table has already are skipped, so merging a batch again changes nothing, and corrections
    win by report time whatever the order of the batches.  ``buckets`` counts for a new table only.
    """
    commits = _commits(spark, store_dir)
    buckets = commits[0].buckets if commits else buckets
    merge, bucket = uuid.uuid4().hex, F.pmod(F.xxhash64("signal_id"), F.lit(buckets)).cast("int")
    new = distinct_reports(batch).withColumn("bucket", bucket)
    if commits:
        # Only the buckets that the batch touches are read: Spark prunes the others when the join runs.
        known = spark.read.parquet(f"{store_dir}/reports")
        valid = spark.read.parquet(f"{store_dir}/commits").select("merge").distinct()
        new = new.join(known.join(valid, "merge", "left_semi").select("bucket", "outcome_id"), ["bucket", "outcome_id"],
                       "left_anti")
    added = f"{store_dir}/reports/merge={merge}"
    new.select(*REPORT_COLUMNS, "bucket").hint("rebalance", "bucket").write.partitionBy("bucket").parquet(added)
    new = spark.read.schema(f"{new.select(*REPORT_COLUMNS).schema.toDDL()}, bucket int").parquet(added)
    touched = sorted(row.bucket for row in new.select("bucket").distinct().collect())
    if not touched:
        return _read_current(spark, store_dir, commits)

    stored = _read_current(spark, store_dir, [c for c in commits if c.bucket in touched])
    counted = new.select(*REPORT_COLUMNS, F.lit(1).cast("long").alias("n_reports")).unionByName(
        stored.select(*REPORT_COLUMNS, "n_reports"))
    merged = counted.groupBy("signal_id").agg(latest_report().alias("_l"), F.sum("n_reports").alias("n_reports"))
    rows = merged.select("signal_id", "_l.*", "n_reports").select(*OUTCOME_COLUMNS, bucket.alias("bucket"))
    rows.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{store_dir}/current/merge={merge}")
    number = 1 + max((c.number for c in commits), default=0)
    spark.createDataFrame([(number, merge, b, buckets) for b in touched],
                          "number long, merge string, bucket int, buckets int").coalesce(1).write.mode("append").parquet(
        f"{store_dir}/commits")
    return read_outcomes(spark, store_dir)
