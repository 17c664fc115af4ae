"""Boilerplate lines: lines that stand in the documents of many distinct sites.

How many sites a line spreads over is first estimated with one HyperLogLog sketch per line hash; sketches are
merged on the way to the reducers.  Lines that may spread far enough are then counted exactly, over one
document of each group of near-duplicates: a text that many sites copy makes none of its lines boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.ngram_join import classed_texts
from tradelens.llm.stored import stored

#: Relative standard deviation of the sketches; lines are dropped if their estimate is more than three of them too low.
SKETCH_ERROR = 0.1


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines_on_sites(docs: DataFrame, least_sites: int, site: str) -> DataFrame:
    """Where each document has lines that may stand on ``least_sites`` sites, copies included."""
    lines = docs.select("doc_id", F.unhex(F.md5("text")).alias("text_key"), F.col(site).alias("site"),
                        F.posexplode(F.split("text", "\n")).alias("at", "line")).where(F.trim("line") != "")
    lines = lines.withColumn("line", _line_key(F.col("line")))
    spread = lines.groupBy("line").agg(F.approx_count_distinct("site", SKETCH_ERROR).alias("sites"))
    spread = stored(spread.where(F.col("sites") >= (1 - 3 * SKETCH_ERROR) * least_sites).select("line"), "line_spread")
    return stored(lines.join(spread, "line").groupBy("doc_id", "text_key")
                  .agg(F.min("site").alias("site"), F.collect_set(F.struct("at", "line")).alias("lines")), "found_lines")


def widespread_lines(docs: DataFrame, found: DataFrame, least_sites: int) -> DataFrame:
    """Return ``line``, the hash of each line in ``found`` that distinct documents of ``least_sites`` or more sites contain."""
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.unhex(F.md5(docs["text"])) == found["text_key"])
    classes = classed_texts(docs.join(found, same, "left_semi").select("doc_id", "text"))
    first = classes.where("text_key = kept_key").select("text_key").distinct()
    texts = found.groupBy("text_key").agg(F.min(F.struct(F.col("site").isNull(), "doc_id", "site", "lines")).alias("doc"))
    return (texts.join(first, "text_key").select("doc.site", F.explode("doc.lines.line").alias("line")).distinct()
            .groupBy("line").agg(F.count("site").alias("sites")).where(F.col("sites") >= least_sites).select("line"))


def without_site_lines(docs: DataFrame, least_sites: int = 10, site: str = "source") -> DataFrame:
    """Remove the lines that spread over ``least_sites`` or more sites, and count them in ``n_removed``.

    ``docs`` needs ``doc_id``, ``text`` and the column named by ``site``; all of its columns are returned, except
    an ``n_removed`` of its own.
    Lines are compared without surrounding spaces, and blank lines are left alone.
    Equal and near-equal texts count as one document on one site, but lose boilerplate lines like all others.
    A null site counts as no site, and a null text stays null.  Rows that repeat a ``doc_id`` and a text are treated alike.
    """
    found = _lines_on_sites(docs, least_sites, site)
    common = stored(widespread_lines(docs, found, least_sites), "site_lines")
    places = (found.select(F.col("doc_id").alias("found_id"), "text_key", F.explode("lines").alias("found"))
              .select("found_id", "text_key", "found.at", "found.line").join(common, "line")
              .groupBy("found_id", "text_key").agg(F.collect_set("at").alias("places")))
    same = docs["doc_id"].eqNullSafe(places["found_id"]) & (F.unhex(F.md5(docs["text"])) == places["text_key"])
    kept = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda _, at: ~F.array_contains(places["places"], at)), "\n")
    goes = places["places"].isNotNull()
    columns = [F.when(goes, kept).otherwise(docs["text"]).alias("text") if name == "text" else docs[name]
               for name in docs.columns if name != "n_removed"]
    return docs.join(places, same, "left").select(
        *columns, F.when(goes, F.size(places["places"])).otherwise(0).cast("long").alias("n_removed"))


def lines_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Every document of a table folder without its boilerplate lines."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return without_site_lines(docs).select("doc_id", "text", "n_removed")
