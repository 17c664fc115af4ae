"""Shuffled shards: a two-pass external shuffle of whole documents.

The first pass scatters the records over buckets by a seeded hash, as many as it takes for each to fit in
memory.  The second pass puts each bucket into random order (Fisher-Yates) and writes it.  The buckets one after
another are then a random order of all records, which are dealt to the shards in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.stored import stored


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 42, bucket_bytes: int = 16 << 20) -> DataFrame:
    """Deal all rows to ``shards`` shards in random order, so that their row counts differ by one at most.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc`` (a struct of all columns of the row), ``shard`` (from 0)
    and ``slot``, the row's place in its shard, from 0 without a gap.  The same seed and rows give the same order.

    Null ids and texts are scattered like any other value.  Rows that are equal in both columns share a bucket.
    """
    record = F.struct(F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
                      F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    volume = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    buckets = 1 + volume // bucket_bytes
    scattered = (docs.select(record.alias("record"))
                 .select(F.pmod("record.key", F.lit(buckets)).alias("bucket"), "record").repartition(buckets, "bucket"))
    # The order within a task fixes which random numbers a bucket gets.
    gathered = (scattered.groupBy("bucket").agg(F.sort_array(F.collect_list("record")).alias("records"))
                .sortWithinPartitions("bucket").withColumn("records", F.shuffle("records", seed)))
    mixed = stored(gathered.select("bucket", F.posexplode("records").alias("at", "record"))
                   .select("bucket", "at", "record.doc"), "shuffled_buckets")
    sizes = mixed.groupBy("bucket").count()
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    starts = stored(starts, "bucket_starts")  # its size is then known, so that a small one is broadcast at once
    place = F.col("start") + F.col("at")
    return mixed.join(starts, "bucket").select(
        "doc", (place % shards).cast("int").alias("shard"), F.floor(place / shards).alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=<n>``, in slot order; fails if ``path`` exists."""
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .select("doc.*", "slot", "shard").write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document of a table folder in 24 shards, with the size and checksum of its text."""
    placed = shuffled_shards(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), 24)
    text = F.coalesce("doc.text", F.lit(""))
    return placed.select("doc.doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
