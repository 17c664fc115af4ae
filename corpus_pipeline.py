"""From raw documents to tokens: the stages of corpus preparation, one after another.

Each stage takes the session, the documents that the stage before it kept and the folder of the input tables,
and returns a DataFrame.  ``run`` writes the result of each stage to shared storage and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.benchmark_search import without_items
from tradelens.llm.bpe import encode_texts, vocabulary_file
from tradelens.llm.ngram_join import one_per_class
from tradelens.llm.quality_rules import good_documents
from tradelens.llm.site_lines import without_site_lines
from tradelens.llm.stored import stored


def drop_bad_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that the quality rules judge good."""
    return good_documents(docs)


def drop_site_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take boilerplate lines out of the texts; every document stays."""
    cleaned = without_site_lines(docs).select(docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_per_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark table."""
    return without_items(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Return the tokens of each document and the text that they decode to."""
    return encode_texts(docs, vocabulary_file(), decoded=True)


STAGES = [
    ("quality rules", drop_bad_texts),
    ("line dedup", drop_site_lines),
    ("near-duplicate join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), "corpus")
    return STAGES[-1][1](spark, docs, tables)
